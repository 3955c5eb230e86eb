"""Funnel operators: stage rank, stage dates, screens, profile views, outreach counts.

All per-candidate event facts are computed in one ``groupBy`` pass over the
event fact instead of one scan per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import utc_day, utc_ts
from hirelens.operators.lookups import Lookups

_INTERVIEW = "%interview%"

# Outreach count columns and the sent event type each counts.
AUTOMATION_COUNTS = (
    ("automation_emails", "Email Sent"),
    ("automation_connections", "Linkedin Sent Contact"),
    ("automation_inmails", "Linkedin inMail sent"),
    ("automation_messages", "Message sent"),
)


def stage_rank(name="stage_current", stype="stage_current_type"):
    """Funnel rank 0-5 of a stage; the first matching rule wins."""
    n, t = F.col(name), F.col(stype)
    interview = F.lower(t).like(_INTERVIEW) | F.lower(n).like(_INTERVIEW)
    return (F.when(t == "Offer", 4)
             .when(t == "Hired", 5)
             .when(n.isin("Referred", "Downloaded", "Prospects", "Applied") | n.startswith("Sourced"), 0)
             .when(t.isin("Contacted", "Positive Response"), 1)
             .when(t == "Recruiter Screen", 2)
             .when(t.isin("Reference Check", "Offsite") | interview, 3)
             .otherwise(0))


def rank_stage(candidates: DataFrame, lookups: Lookups) -> DataFrame:
    """(candidate_id, stage_current, stage_current_type, stage_rank)."""
    out = candidates.select(F.col("_id").alias("candidate_id"), "Stage").join(
        lookups.stages(), F.col("Stage") == F.col("_stage_id"), "left")
    return out.select("candidate_id", F.col("_stage_name").alias("stage_current"),
                      F.col("_stage_type").alias("stage_current_type"),
                      stage_rank("_stage_name", "_stage_type").alias("stage_rank"))


def tells_of_stages(settings):
    """The events that ``event_facts`` takes anything from."""
    return F.col("moved_to_stage").isNotNull() | F.col("moved_to_stageType").isNotNull() | F.col("event_type").isin(
        settings.evaluation_type, *[sent for _, sent in AUTOMATION_COUNTS])


def event_facts(events: DataFrame, settings) -> DataFrame:
    """Per candidate_id, one pass over the event fact (duplicates kept).

    Latest move day into each stage type (ungated), latest evaluation day and
    the four outreach counts.
    """
    day = utc_day("date_created")
    t, n, et = F.col("moved_to_stageType"), F.col("moved_to_stage"), F.col("event_type")
    interview = t.isin("Offsite", "Interview") | F.lower(n).like(_INTERVIEW)
    automated = F.col("automation_step_order").isNotNull() & F.col("automation_flow_name").isNotNull()
    return events.where(F.col("candidate_id").isNotNull()).groupBy("candidate_id").agg(
        F.max(F.when((t == "Contacted") & (n != "Responded"), day)).alias("_moved_contacted"),
        F.max(F.when(t == "Recruiter Screen", day)).alias("_moved_screen"),
        F.max(F.when(interview, day)).alias("_moved_interview"),
        F.max(F.when(t == "Offer", day)).alias("_moved_offer"),
        F.max(F.when(t == "Hired", day)).alias("_moved_hired"),
        F.max(F.when(et == settings.evaluation_type, day)).alias("_evaluated"),
        *[F.count(F.when(automated & (et == sent), 1)).cast("int").alias(name) for name, sent in AUTOMATION_COUNTS],
    )


def gate_stage_dates(df: DataFrame) -> DataFrame:
    """Keep each move date only when the current rank reached that stage."""
    r = F.col("stage_rank")
    return (df.withColumn("date_contacted", F.when(r >= 1, F.col("_moved_contacted")))
              .withColumn("date_screen", F.when(r >= 2, F.col("_moved_screen")))
              .withColumn("date_interview", F.when(r >= 3, F.col("_moved_interview")))
              .withColumn("date_offer", F.when(r >= 4, F.col("_moved_offer")))
              .withColumn("date_hired", F.when(r >= 5, F.col("_moved_hired"))))


def screen_note_days(notes: DataFrame) -> DataFrame:
    """(candidate, latest screen-note day)."""
    return (notes.where(F.col("candidate").isNotNull())
                 .groupBy(F.col("candidate").alias("_sn_cand"))
                 .agg(F.max(utc_day(utc_ts("Created_Date"))).alias("_noted")))


def profile_view_days(events: DataFrame, settings) -> DataFrame:
    """(talent_id, latest profile-view day) over the event fact."""
    return (events.where((F.col("event_type") == settings.profile_view_type) & F.col("talent_id").isNotNull())
                  .groupBy(F.col("talent_id").alias("_pv_talent"))
                  .agg(F.max(utc_day("date_created")).alias("_viewed")))


def backfill_stage_dates(df: DataFrame) -> DataFrame:
    """Fill each missing funnel date from the next stage, then cap the viewed date.

    hired -> offer -> interview -> screen_actual -> screen -> contacted; the
    viewed date becomes the earlier of viewed and contacted (NULLs ignored).
    Applying it twice changes nothing.
    """
    c = F.col
    offer = F.coalesce(c("date_offer"), c("date_hired"))
    interview = F.coalesce(c("date_interview"), offer)
    screen_actual = F.coalesce(c("date_screen_actual"), interview)
    screen = F.coalesce(c("date_screen"), screen_actual)
    contacted = F.coalesce(c("date_contacted"), screen)
    return (df.withColumn("date_offer", offer)
              .withColumn("date_interview", interview)
              .withColumn("date_screen_actual", screen_actual)
              .withColumn("date_screen", screen)
              .withColumn("date_contacted", contacted)
              .withColumn("date_lnkdin_viewed", F.least(c("date_lnkdin_viewed"), contacted)))
