"""Named queries over an export folder: ``fn(spark, folder) -> DataFrame``.

Each function reads the raw tables of ``folder`` (``<folder>/<table>.parquet``)
and returns the result lazily.  Within one Spark application the model
tables of a folder are built once and shared by every query on it.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.config import DEFAULT_SETTINGS, Settings
from hirelens.functions import month_label, utc_day, utc_ts
from hirelens.operators import events as ev_ops
from hirelens.operators import  people, places, similar_names, stages
from hirelens.operators.keys import latest_by_key
from hirelens.plans import comparison, insights, integrity, marts, publish, reports, retention
from hirelens.plans.models import MODEL_TABLES, Models
from hirelens.session import fresh_dir, lasting_dir, materialize, run_dir
from hirelens.sources import sinks
from hirelens.sources.schemas import RAW_TABLES, raw_schema
from hirelens.sources.tables import RawTables, folder_state

_MODELS: dict[tuple, tuple[tuple, Models]] = {}


def folder_key(folder: str) -> str:
    """A short stable name for an input folder, used to keep its outputs apart."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]


def models_for(spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS) -> Models:
    """The shared ``Models`` of ``folder`` in this Spark application, built anew when its files have changed."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), settings)
    state = folder_state(spark, folder)
    if key not in _MODELS or _MODELS[key][0] != state:
        _MODELS[key] = state, Models(spark, RawTables(spark, folder), settings)
    return _MODELS[key][1]


def forget(folder: str) -> None:
    """Drop the shared models of ``folder``."""
    for key in [k for k in _MODELS if k[1] == folder.rstrip("/")]:
        del _MODELS[key]


# ---------------------------------------------------------------- snapshots and landing
def candidate_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current candidate rows (latest landing batch per id), written as a new table version."""
    m = models_for(spark, folder)
    snap = m.candidate_snapshot
    version = snap.agg(F.max("batch_id")).first()[0]
    return sinks.publish_version(snap, run_dir(spark, "tables", folder_key(folder), "candidate"), str(version))


def talent_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current talent rows (latest landing batch per id)."""
    return models_for(spark, folder).talent_snapshot


FIRST_MARK = "2026-06-01T00:00:00Z"


def events_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Land raw events into month folders (and 'unknown'); rows per month read back."""
    raw = RawTables(spark, folder)["hiring_event"]
    return sinks.land_by_month(raw, fresh_dir(spark, "events_by_month"))


#: The last year whose months are taken as landed unless told otherwise.
LANDED_THROUGH = 2025


# ---------------------------------------------------------------- event operators
def flag_event_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per event: is it a repeat (same raw talent, job, type and UTC day as an earlier event)?"""
    return models_for(spark, folder).raw_events.select(F.col("_id").alias("event_id"), "is_event_duplicated")


def drop_deleted_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the events that survive the delete test (Content marker or archived flag)."""
    return ev_ops.drop_deleted_events(models_for(spark, folder).raw_events).select(F.col("_id").alias("event_id"))


def resolve_event_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's candidate, talent, job (falling back to the candidate's) and event time."""
    m = models_for(spark, folder)
    return ev_ops.resolve_event_keys(m.raw_events, m.candidate_snapshot).select(
        F.col("_id").alias("event_id"), "candidate_id", "talent_id", "job_id", "date_created")


def first_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's first-touch recruiter: its candidate's earliest creator, else its person's."""
    return models_for(spark, folder).event.select("event_id", "who_created_event_first")


def attach_message_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's outreach message version; the email message overrides the LinkedIn one."""
    return models_for(spark, folder).event.select("event_id", "automation_message_version_id")


def flag_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Read and replied flags of sent outreach, from response events with the same key."""
    return models_for(spark, folder).event.select(
        "event_id", "automation_is_message_read", "automation_is_message_replied")


def current_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Each staff member's current role and sub-role from their latest role-change event."""
    return models_for(spark, folder).current_roles


# ---------------------------------------------------------------- people and jobs
def assign_ats_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's applicant-tracking id, kept only by the newest job sharing it."""
    raw = RawTables(spark, folder)["job"]
    return people.assign_ats_id(raw).select(F.col("_id").alias("job_id"), "job_ats_id")


def normalize_profile_url(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's profile URL in one comparable lower-case form."""
    snap = models_for(spark, folder).talent_snapshot
    return snap.select(F.col("_id").alias("talent_id"), people.normalize_profile_url("linkedin").alias("linkedin_link"))


def flag_talent_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: does an earlier-or-same-time person share their URL, profile id or main email?"""
    return models_for(spark, folder).talent.select("talent_id", "is_talent_duplicated")


def flag_email_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per email row: is it older than the newest row of the same address?"""
    return models_for(spark, folder).email.select("email_id", "is_email_duplicated")


def flag_candidate_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per application: is it a later application of the same person to the same job?"""
    return models_for(spark, folder).candidate.select("candidate_id", "is_candidate_duplicated")


def flag_ai_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per application: was it created by the AI sourcing feature?"""
    return models_for(spark, folder).candidate.select("candidate_id", "is_candidate_createdby_ai")


# ---------------------------------------------------------------- funnel operators
def rank_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate's current stage, stage type and funnel rank 0 to 5."""
    m = models_for(spark, folder)
    return stages.rank_stage(m.candidate_snapshot, m.lookups)


def _stage_inputs(m: Models) -> DataFrame:
    """Candidate ranks with the ungated per-candidate event facts."""
    facts = m.stage_facts.withColumnRenamed("candidate_id", "_f_id")
    return (stages.rank_stage(m.candidate_snapshot, m.lookups)
            .join(facts, F.col("candidate_id") == F.col("_f_id"), "left"))


def stage_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest move into each funnel stage per candidate, kept only if the current rank reached it."""
    m = models_for(spark, folder)
    return stages.gate_stage_dates(_stage_inputs(m)).select(
        "candidate_id", "date_contacted", "date_screen", "date_interview", "date_offer", "date_hired")


def actual_screen_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Day each candidate was actually screened: latest evaluation event, else latest screen note."""
    m = models_for(spark, folder)
    notes = stages.screen_note_days(m.raw["screen_note"])
    return (_stage_inputs(m).join(notes, F.col("candidate_id") == F.col("_sn_cand"), "left")
            .select("candidate_id", F.coalesce("_evaluated", "_noted").alias("date_screen_actual")))


def profile_view_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest profile-view day of each candidate's person, at any stage."""
    m = models_for(spark, folder)
    return (m.candidate_snapshot.join(m.profile_views, F.col("Talent") == F.col("_pv_talent"), "left")
                .select(F.col("_id").alias("candidate_id"), F.col("_viewed").alias("date_lnkdin_viewed")))


def automation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Automated outreach messages of each kind sent to each candidate."""
    return models_for(spark, folder).candidate_stage.select(
        "candidate_id", *[name for name, _ in stages.AUTOMATION_COUNTS])


# ---------------------------------------------------------------- models
def build_job(spark: SparkSession, folder: str) -> DataFrame:
    """The job model table."""
    return models_for(spark, folder).job


def build_user(spark: SparkSession, folder: str) -> DataFrame:
    """The user model table."""
    return models_for(spark, folder).user


def build_client(spark: SparkSession, folder: str) -> DataFrame:
    """The client model table, derived from jobs."""
    return models_for(spark, folder).client


def build_job_goal(spark: SparkSession, folder: str) -> DataFrame:
    """The hiring-goal model table."""
    return models_for(spark, folder).job_goal


def build_talent(spark: SparkSession, folder: str) -> DataFrame:
    """The person model table."""
    return models_for(spark, folder).talent


def build_email(spark: SparkSession, folder: str) -> DataFrame:
    """The email model table."""
    return models_for(spark, folder).email


def build_event(spark: SparkSession, folder: str) -> DataFrame:
    """The event fact model table."""
    return models_for(spark, folder).event


def build_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """The application model table."""
    return models_for(spark, folder).candidate


def build_candidate_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel model table."""
    return models_for(spark, folder).candidate_stage


def build_screen(spark: SparkSession, folder: str) -> DataFrame:
    """The recruiter screen model table."""
    return models_for(spark, folder).screen


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every model table (0 for an empty one)."""
    m = models_for(spark, folder)
    parts = [m.table(name).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit(final).alias("table_name"), "rows") for final, name in MODEL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build and materialise all ten model tables; returns their row counts."""
    return dataset_summary(spark, folder)


# ---------------------------------------------------------------- marts
def mart_candidates(spark: SparkSession, folder: str, since=None) -> DataFrame:
    """Candidates mart: each application with its funnel, job and client, optionally from a day on."""
    return marts.mart_candidates(models_for(spark, folder), since)


def mart_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs mart: every job with its client name."""
    return marts.mart_jobs(models_for(spark, folder))


def mart_recent_jobs(spark: SparkSession, folder: str, per_job: bool = False, created_since=None,
                     active_since=None) -> DataFrame:
    """Recent jobs mart: non-test jobs created since 2024 or with activity since 2025."""
    return marts.mart_recent_jobs(models_for(spark, folder), created_since, active_since, per_job)


def mart_events_detail(spark: SparkSession, folder: str, since="default") -> DataFrame:
    """Event detail mart: non-duplicate events from a start day (default 2025-01-01)."""
    return marts.mart_events_detail(models_for(spark, folder), since)


def mart_events_recent(spark: SparkSession, folder: str, as_of=None, days: int | None = None) -> DataFrame:
    """Recent events mart: non-duplicate events from 90 days before the as-of date on."""
    return marts.mart_events_recent(models_for(spark, folder), as_of, days)


def mart_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients mart: named clients only."""
    return marts.mart_clients(models_for(spark, folder))


def mart_screens(spark: SparkSession, folder: str, since=None) -> DataFrame:
    """Screens mart: screen notes, all or from a start day."""
    return marts.mart_screens(models_for(spark, folder), since)


def mart_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users mart: the user model unchanged."""
    return marts.mart_users(models_for(spark, folder))


def mart_job_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Job goals mart: the goal model unchanged."""
    return marts.mart_job_goals(models_for(spark, folder))


def events_monthly(spark: SparkSession, folder: str, since: str | None = None) -> DataFrame:
    """Monthly event counts per recruiter, event type and job, with reads and replies."""
    return marts.events_monthly(models_for(spark, folder), since)


# ---------------------------------------------------------------- reports
def month_options(spark: SparkSession, folder: str) -> DataFrame:
    """Months offered in the period picker."""
    return reports.month_options(models_for(spark, folder))


def recruiter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Recruiters offered in the recruiter filter."""
    return reports.recruiter_options(models_for(spark, folder))


def client_options(spark: SparkSession, folder: str) -> DataFrame:
    """Clients offered in the client filter."""
    return reports.client_options(models_for(spark, folder))


def overview_kpis(spark: SparkSession, folder: str, client=None, recruiter=None, period="all", as_of=None) -> DataFrame:
    """Open jobs, active candidates, active hires and screens under the filters."""
    return reports.overview_kpis(models_for(spark, folder), client, recruiter, period, as_of)


def funnel(spark: SparkSession, folder: str, client=None, recruiter=None, period="all", as_of=None) -> DataFrame:
    """Active candidates by current stage in the six funnel steps, zero-filled."""
    return reports.funnel(models_for(spark, folder), client, recruiter, period, as_of)


def hiring_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Active hires per hire month."""
    return reports.hiring_trend(models_for(spark, folder))


def recruiter_activity(spark: SparkSession, folder: str, since: str | None = None, k: int | None = None) -> DataFrame:
    """Event counts per event type for the most active recruiters by name."""
    return reports.recruiter_activity(models_for(spark, folder), since, k)


def avg_time_to_hire(spark: SparkSession, folder: str, client=None, recruiter=None) -> DataFrame:
    """Mean days from application to hire for active hires."""
    return reports.avg_time_to_hire(models_for(spark, folder), client, recruiter)


def open_job_stages(spark: SparkSession, folder: str, client=None, recruiter=None, period="all",
                    as_of=None) -> DataFrame:
    """Per open job: people, days open and active candidates at each current stage."""
    return reports.open_job_stages(models_for(spark, folder), client, recruiter, period, as_of)


def job_health(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic-light health of each open job from its screen and hire counts."""
    m = models_for(spark, folder)
    return reports.job_health(reports.open_job_stages(m), m.settings.idle_screens, m.settings.screens_per_hire)


def job_detail(spark: SparkSession, folder: str, client=None, recruiter=None, as_of=None) -> DataFrame:
    """Per open job: the pipeline counts over all time plus all active candidates."""
    return reports.job_detail(models_for(spark, folder), client, recruiter, as_of)


def recruiter_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per named user: screens, candidates sourced, hires, events and hires per screen."""
    return reports.recruiter_performance(models_for(spark, folder))


def top_recruiters(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """The users with most hires in the recruiter performance table."""
    return reports.top_recruiters(models_for(spark, folder), k)


def client_delivery(spark: SparkSession, folder: str, client=None, recruiter=None) -> DataFrame:
    """Per client: open non-test jobs, active candidates and hires."""
    return reports.client_delivery(models_for(spark, folder), client, recruiter)


def client_hiring_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: mean days from opening a job to each hire, jobs filled, candidates per open role."""
    return reports.client_hiring_velocity(models_for(spark, folder))


def client_goals(spark: SparkSession, folder: str, count_goals_once: bool = False) -> DataFrame:
    """Per client: summed hiring goals and hires on jobs that have goals."""
    return reports.client_goals(models_for(spark, folder), count_goals_once)


def client_fill_rate(spark: SparkSession, folder: str, count_goals_once: bool = False) -> DataFrame:
    """Client delivery with goal, fill rate and colour band."""
    return reports.client_fill_rate(models_for(spark, folder), count_goals_once)


def top_clients(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """The clients with most hires among those with at least one."""
    return reports.top_clients(models_for(spark, folder), k)


def filter_period(spark: SparkSession, folder: str, period: str = "ytd", as_of=None,
                  custom_from=None, custom_to=None) -> DataFrame:
    """Candidates whose creation day falls in a named reporting period."""
    m = models_for(spark, folder)
    cand = marts.mart_candidates(m)
    return reports.filter_period(cand, period, as_of or m.settings.as_of, custom_from, custom_to).select(
        "candidate_id", "date_created")


def time_to_hire_monthly(spark: SparkSession, folder: str, client=None, recruiter=None) -> DataFrame:
    """Mean, minimum and maximum days to hire per hire month, outliers left out."""
    return reports.time_to_hire_monthly(models_for(spark, folder), client, recruiter)


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days spent in each funnel step by active hires."""
    return reports.stage_durations(models_for(spark, folder))


def time_to_hire_kpis(spark: SparkSession, folder: str, client=None, recruiter=None) -> DataFrame:
    """Mean time to hire, contacted-to-screen and interview-to-offer days."""
    return reports.time_to_hire_kpis(models_for(spark, folder), client, recruiter)


# ---------------------------------------------------------------- publishing and the scheduled run
def publish_parquet_marts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish the eight Parquet marts (all dates); (mart, rows) read back from the files."""
    m = models_for(spark, folder)
    return publish.publish_parquet(m, out_dir or fresh_dir(spark, "parquet_marts"))


def publish_json_marts(spark: SparkSession, folder: str, out_dir: str | None = None, floor=None,
                       as_of=None) -> DataFrame:
    """Publish the JSON bundle datasets and summary; (mart, rows) read back from the files."""
    m = models_for(spark, folder)
    return publish.publish_json(m, out_dir or fresh_dir(spark, "json_marts"), marts._date(floor), marts._date(as_of))


# The last landing batch that the earlier of two compared runs sees.
COMPARED_BATCH = 2745


# ---------------------------------------------------------------- planned funnel analytics
def stage_conversion(spark: SparkSession, folder: str, client=None, recruiter=None, period="all",
                     as_of=None) -> DataFrame:
    """Candidates reaching each funnel step, step-to-step rates and candidates per hire."""
    return reports.stage_conversion(models_for(spark, folder), client, recruiter, period, as_of)


def lost_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Archived or disqualified candidates per not-interested reason."""
    return reports.lost_reasons(models_for(spark, folder))


def source_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates, screens and hires per sourcing channel, with the hire rate."""
    return reports.source_effectiveness(models_for(spark, folder))


def recent_jobs_per_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recent jobs mart with the per-job activity test: created since 2024, or a candidate since 2025 on that job."""
    return marts.mart_recent_jobs(models_for(spark, folder), per_job=True)


def client_fill_rate_goals_once(spark: SparkSession, folder: str) -> DataFrame:
    """Client fill rate with each hiring goal counted once, not once per hire on its job."""
    return reports.client_fill_rate(models_for(spark, folder), count_goals_once=True)


def conversion_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates reaching each funnel step per month of application, with step rates and people per hire."""
    return reports.conversion_trend(models_for(spark, folder))


def outreach_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Which outreach earns replies: messages sent, read and answered per flow, step and version."""
    return reports.outreach_performance(models_for(spark, folder))


def hiring_manager_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """What each hiring manager decided about the candidates for their jobs."""
    return reports.hiring_manager_decisions(models_for(spark, folder))


def talent_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each talent record, linked by profile URL, profile id or main email."""
    return people.talent_identities(models_for(spark, folder).talent)


def month_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Short labels of the months in the period picker and the hire charts."""
    return reports.month_labels(models_for(spark, folder))


def overview_from_marts(spark: SparkSession, folder: str, client=None, recruiter=None, period="all", as_of=None,
                        out_dir: str | None = None) -> DataFrame:
    """Publish the marts and answer the overview page from the published files alone.

    A later session gets the same figures from ``out_dir`` with
    ``reports.overview(Models.published(spark, out_dir))``.
    """
    out_dir = out_dir or fresh_dir(spark, "parquet_marts")
    publish_parquet_marts(spark, folder, out_dir)
    return reports.overview(Models.published(spark, out_dir), client, recruiter, period, as_of)


def dashboard_from_marts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish the marts and answer the dashboard's other tabs from the published files alone.

    A later session gets the same figures from ``out_dir`` with
    ``reports.dashboard(Models.published(spark, out_dir))``.
    """
    out_dir = out_dir or fresh_dir(spark, "parquet_marts")
    publish_parquet_marts(spark, folder, out_dir)
    return reports.dashboard(Models.published(spark, out_dir))


# ---------------------------------------------------------------- what happened when
HISTORY_COLUMNS = ["Stage", "archived", "disqualified"]


# ---------------------------------------------------------------- hiring and outreach analyses
def hire_survival(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Share of candidates hired by each day per source, open applications included."""
    return insights.hire_survival(models_for(spark, folder), marts._date(as_of))


def hire_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """What each kind of outreach adds to hires."""
    return insights.hire_attribution(models_for(spark, folder))


def people_reached(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct people reached per month, client and recruiter, with subtotals."""
    return insights.people_reached(insights.reach_sketches(models_for(spark, folder)))


def recruiter_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions, screens, hires and utilisation per recruiter and month."""
    return insights.recruiter_trend(models_for(spark, folder))


# ---------------------------------------------------------------- data quality
def similar_people(spark: SparkSession, folder: str) -> DataFrame:
    """People whose names differ by one typing error."""
    m = models_for(spark, folder)
    return similar_names.similar_people(m.talent, people.talent_identities(m.talent))


def talent_locations(spark: SparkSession, folder: str) -> DataFrame:
    """City and country of each person, read from the free-text address."""
    return places.talent_locations(models_for(spark, folder).talent_snapshot)


def broken_references(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Which ids of the raw tables point nowhere; the rows with such ids are set aside."""
    return integrity.check_references(models_for(spark, folder).raw, quarantine or fresh_dir(spark, "quarantine"))


def purge_inactive_people(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Rows kept and removed per table when everyone without recent activity is forgotten.

    The tables without them are written to ``out_dir``, or to a new folder.
    """
    m = models_for(spark, folder)
    return retention.purge_inactive(m.raw, people.talent_identities(m.talent), as_of or m.settings.as_of,
                                    m.settings.retention_months, out_dir or fresh_dir(spark, "purged-tables"))
