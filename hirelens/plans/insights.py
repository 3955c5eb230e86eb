"""Analyses of hiring speed, outreach and reach over the model tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelens.functions import day_diff, half_up_ratio, month_label, nonblank, utc_day
from hirelens.operators.events import active_days
from hirelens.operators.journeys import ANSWERED_BY
from hirelens.operators.lookups import broadcast_if_small
from hirelens.plans import marts
from hirelens.plans.models import Models

SENT_TYPES = tuple(ANSWERED_BY)


def _is_active():
    return ~F.col("is_candidate_archived") & ~F.col("is_candidate_disqualified")


# ---------------------------------------------------------------- speed
def hire_survival(m: Models, as_of: dt.date | None = None) -> DataFrame:
    """Share of candidates hired within so many days, per source, as the Kaplan-Meier estimate.

    Applications that are still open count until ``as_of``, so slow hires
    are not left out of the picture.  Only days with a hire have a row.
    """
    as_of = as_of or m.settings.as_of
    hired = F.coalesce(F.col("stage_current_type") == "Hired", F.lit(False))
    times = marts.mart_candidates(m).where(_is_active()).select("source", hired.alias("hired"), F.when(
        hired, day_diff("date_hired", "date_created")).otherwise(day_diff(F.lit(as_of), "date_created")).alias("day"))
    per_day = times.where("day >= 0").groupBy("source", "day").agg(
        F.count_if("hired").alias("hired"), F.count("*").alias("leaving"))
    # At most one row for each source and day.
    later = Window.partitionBy("source").orderBy(F.desc("day"))
    at_risk = per_day.withColumn("at_risk", F.sum("leaving").over(later)).where("hired > 0")
    earlier = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    left = F.product(1 - F.col("hired") / F.col("at_risk")).over(earlier)
    return at_risk.select("source", "day", "at_risk", "hired", (1 - left).alias("hired_share"))


# ---------------------------------------------------------------- outreach
START, HIRED, LOST = "(start)", "(hired)", "(lost)"


def _steps(m: Models) -> DataFrame:
    """How often one state follows another on the paths from first message to outcome: ``state``, ``next``, ``steps``."""
    outcome = (F.when(F.col("stage_current_type") == "Hired", HIRED)
               .when(F.col("is_candidate_archived") | F.col("is_candidate_disqualified"), LOST))
    ends = marts.mart_candidates(m).select("candidate_id", outcome.alias("outcome")).where("outcome IS NOT NULL")
    sent = m.event.where(F.col("event_type").isin(*SENT_TYPES)).select("candidate_id", "event_id", "date_created",
                                                                       "event_type").join(ends, "candidate_id")
    in_order = Window.partitionBy("candidate_id").orderBy(F.col("date_created").asc_nulls_last(), "event_id")
    states = sent.select("event_type", F.lag("event_type", 1, START).over(in_order).alias("before"),
                         F.when(F.lead("event_id").over(in_order).isNull(), F.col("outcome")).alias("end"))
    pairs = F.array(F.struct(F.col("before").alias("state"), F.col("event_type").alias("next")),
                    F.struct(F.col("event_type").alias("state"), F.col("end").alias("next")))
    return states.select(F.inline(pairs)).where("next IS NOT NULL").groupBy("state", "next").agg(
        F.count("*").alias("steps"))


def conversion_chance(steps: dict[tuple[str, str], int], without: str | None = None) -> float:
    """The chance of getting from start to hired; every step into ``without`` is lost."""
    states = sorted({s for s, _ in steps})
    chances, hired = np.zeros((len(states), len(states))), np.zeros(len(states))
    for (state, following), n in steps.items():
        share = n / sum(k for (s, _), k in steps.items() if s == state)
        if following == HIRED:
            hired[states.index(state)] += share
        elif following not in (LOST, without):
            chances[states.index(state), states.index(following)] += share
    return float(np.linalg.solve(np.eye(len(states)) - chances, hired)[states.index(START)])


def hire_attribution(m: Models) -> DataFrame:
    """What each kind of outreach adds to hires: ``channel``, ``messages``, ``removal_effect``, ``hires``.

    Messages before an outcome form a Markov chain.  A kind's removal effect is
    the share of hires that would be lost without it, and hires are credited in
    proportion.  Only the counts of steps between the few kinds reach the driver.
    """
    steps = {(r.state, r.next): r.steps for r in _steps(m).collect()}
    channels = sorted({s for s, _ in steps} - {START})
    hires = sum(n for (_, following), n in steps.items() if following == HIRED)
    whole = conversion_chance(steps) if hires else None
    effects = {c: 1 - conversion_chance(steps, c) / whole if hires else None for c in channels}
    rows = [(c, sum(n for (_, following), n in steps.items() if following == c), effects[c],
             hires * effects[c] / sum(effects.values()) if hires else None) for c in channels]
    return m.spark.createDataFrame(rows, "channel string, messages long, removal_effect double, hires double")


#: Sketch size (log2 of its registers): about 0.5 % standard error for large groups.
SKETCH_BITS = 15
REACH_KEYS = ("month", "client_id", "recruiter")


def reach_sketches(m: Models) -> DataFrame:
    """``messages`` and a mergeable sketch of the ``people`` reached, per month, client and recruiter; kept as a table."""
    def build():
        jobs = m.job.select(F.col("job_id").alias("_j"), "client_id")
        jobs = broadcast_if_small(jobs, jobs.count(), m.settings.broadcast_max_rows)
        sent = m.event.where(~F.col("is_event_duplicated") & nonblank("talent_id") & F.col("event_type").isin(*SENT_TYPES))
        return (sent.join(jobs, F.col("job_id") == F.col("_j"), "left")
                .groupBy(month_label(utc_day("date_created")).alias("month"), "client_id",
                         F.col("who_event_created_for").alias("recruiter"))
                .agg(F.count("*").alias("messages"), F.hll_sketch_agg("talent_id", SKETCH_BITS).alias("people")))
    return m._keep("reach_sketches", build)


def people_reached(sketches: DataFrame) -> DataFrame:
    """Distinct people per month, client and recruiter, with subtotals that count nobody twice.

    Sketches are merged, so any choice of months, clients and recruiters is
    answered without reading events again.  ``level`` is the number of columns
    that a row is grouped by; the others are NULL.
    """
    out = sketches.rollup(*REACH_KEYS).agg(
        F.grouping_id().alias("_left_out"), F.sum("messages").alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).cast("double").alias("people"))
    level = F.lit(len(REACH_KEYS)) - F.bit_count("_left_out")
    totals = out.select(level.cast("int").alias("level"), *REACH_KEYS, "messages", "people")
    return totals.where("messages IS NOT NULL")


# ---------------------------------------------------------------- recruiters
def recruiter_trend(m: Models) -> DataFrame:
    """Per recruiter and month: submissions to clients, screens, hires and the share of working days with activity."""
    cand = marts.mart_candidates(m)
    hired = _is_active() & (F.col("stage_current_type") == "Hired")

    def counted(df, user, day, name):
        return df.select(F.col(user).alias("user_id"), month_label(day).alias("month"), F.lit(name).alias("what"))

    days = active_days(m.event_log).where(F.weekday("day") < 5)
    rows = (counted(cand, "job_recruiter", "date_interview", "submissions")
            .unionByName(counted(m.screen, "user_recruiter", "date_created", "screens"))
            .unionByName(counted(cand.where(hired), "job_recruiter", "date_hired", "hires"))
            .unionByName(counted(days, "user_id", "day", "active_days")))
    names = ("submissions", "screens", "hires", "active_days")
    counts = rows.where("month IS NOT NULL").groupBy("user_id", "month").agg(
        *[F.count_if(F.col("what") == n).cast("int").alias(n) for n in names])
    first = F.to_date(F.concat("month", F.lit("-01")))
    workdays = F.size(F.filter(F.sequence(first, F.last_day(first)), lambda d: F.weekday(d) < 5))
    users = m.user.where("user_name IS NOT NULL").select("user_id", F.col("user_name").alias("name"))
    return (users.join(counts, "user_id").withColumn("workdays", workdays)
            .select("user_id", "name", "month", *names, "workdays",
                    half_up_ratio(100 * F.col("active_days"), "workdays", 1).alias("utilisation")))
