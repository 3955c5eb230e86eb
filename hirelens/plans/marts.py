"""Dashboard marts: the published tables that reports read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import month_label, utc_day
from hirelens.plans.models import Models

EVENT_DETAIL_COLUMNS = (
    "event_id", "candidate_id", "talent_id", "job_id", "date_created", "event_type", "moved_to_stage",
    "moved_to_stageType", "who_created_event", "who_event_created_for", "automation_flow_name",
    "automation_step_name", "automation_is_message_read", "automation_is_message_replied",
    "is_event_createdby_ai", "is_event_duplicated",
)

CANDIDATE_MART_EXTRA = ("client_id", "job_recruiter", "job_sourcer", "client_name", "job_title")

JOB_MART_COLUMNS = ("job_id", "job_title", "client_id", "client_name", "job_recruiter", "job_sourcer",
                    "date_created", "is_job_archived", "test")

RECENT_JOB_EXTRA = ("job_category", "job_subcategory", "job_location", "user_hiring_manager",
                    "is_external_recruiter", "executive_search")


def _date(v) -> dt.date | None:
    if v is None or isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v))


def _all_candidates(m: Models) -> DataFrame:
    def build():
        cand = m.candidate.drop("hired_salary", "candidate_ats_id")
        stage = m.candidate_stage.withColumnRenamed("candidate_id", "_st_id")
        jobs = m.job.select(F.col("job_id").alias("_j_id"), "client_id", "job_recruiter", "job_sourcer", "job_title")
        clients = m.client.select(F.col("client_id").alias("_cl_id"), "client_name")
        out = (cand.join(stage, F.col("candidate_id") == F.col("_st_id"))
                   .join(jobs, F.col("job_id") == F.col("_j_id"), "left")
                   .join(clients, F.col("client_id") == F.col("_cl_id"), "left"))
        cols = [c for c in cand.columns] + [c for c in m.candidate_stage.columns if c != "candidate_id"]
        return out.select(*cols, *CANDIDATE_MART_EXTRA)
    return m._keep("mart_candidates", build)


def mart_candidates(m: Models, since=None) -> DataFrame:
    """Each application with its funnel, job and client; optionally created on or after ``since``."""
    out = _all_candidates(m)
    since = _date(since)
    return out if since is None else out.where(F.col("date_created") >= F.lit(since))


def mart_jobs(m: Models) -> DataFrame:
    """Every job, test and archived included, with its client's name."""
    def build():
        clients = m.client.select(F.col("client_id").alias("_cl_id"), "client_name")
        return m.job.join(clients, F.col("client_id") == F.col("_cl_id"), "left").select(*JOB_MART_COLUMNS)
    return m._keep("mart_jobs", build)


def mart_recent_jobs(m: Models, created_since=None, active_since=None, per_job: bool = False) -> DataFrame:
    """Non-test jobs created since ``created_since`` or with activity since ``active_since``.

    With ``per_job`` False a recent candidate anywhere admits every non-test
    job, as the dashboard's export does; True keeps only jobs that have one.
    """
    s = m.settings
    created_since = _date(created_since) or s.jobs_created_since
    active_since = _date(active_since) or s.jobs_active_since
    clients = m.client.select(F.col("client_id").alias("_cl_id"), "client_name")
    jobs = m.job.join(clients, F.col("client_id") == F.col("_cl_id"), "left")
    non_test = jobs.where(F.col("test").isNull() | ~F.col("test"))
    recent = m.candidate_stage.where(F.col("date_created") >= F.lit(active_since))
    if per_job:
        active_jobs = (recent.join(m.candidate.select(F.col("candidate_id").alias("_c_id"), F.col("job_id").alias("_aj")),
                                   F.col("candidate_id") == F.col("_c_id"))
                             .select("_aj").distinct().withColumn("_active", F.lit(True)))
        out = non_test.join(active_jobs, F.col("job_id") == F.col("_aj"), "left")
    else:
        # One-row input: does any recent candidate exist at all?
        any_recent = recent.agg((F.count(F.lit(1)) > 0).alias("_active"))
        out = non_test.crossJoin(any_recent)
    keep = (F.col("date_created") >= F.lit(created_since)) | F.coalesce(F.col("_active"), F.lit(False))
    return out.where(keep).select(*JOB_MART_COLUMNS, *RECENT_JOB_EXTRA)


def mart_events_detail(m: Models, since="default") -> DataFrame:
    """Non-duplicate events whose UTC day is on or after ``since`` (None: all)."""
    since = m.settings.bundle_floor if since == "default" else _date(since)
    out = m.event.where(~F.col("is_event_duplicated"))
    if since is not None:
        out = out.where(utc_day("date_created") >= F.lit(since))
    return out.select(*EVENT_DETAIL_COLUMNS)


def mart_events_recent(m: Models, as_of=None, days: int | None = None) -> DataFrame:
    """Non-duplicate events from ``days`` before ``as_of`` onward (no upper bound)."""
    as_of = _date(as_of) or m.settings.as_of
    days = m.settings.recent_event_days if days is None else days
    return mart_events_detail(m, since=as_of - dt.timedelta(days=days))


def mart_clients(m: Models) -> DataFrame:
    """Clients with a real name."""
    return m.client.where(F.col("client_name").isNotNull() & (F.col("client_name") != "--None--"))


def mart_screens(m: Models, since=None) -> DataFrame:
    since = _date(since)
    return m.screen if since is None else m.screen.where(F.col("date_created") >= F.lit(since))


def mart_users(m: Models) -> DataFrame:
    return m.user


def mart_job_goals(m: Models) -> DataFrame:
    return m.job_goal


MONTHLY_KEYS = ("period", "recruiter", "event_type", "job_id")


def monthly_counts(events: DataFrame) -> DataFrame:
    """Non-duplicate events of an event fact per month, recruiter, event type and job.

    ``duplicates`` is always 0 because duplicates are left out first; it is
    kept so the published layout stays stable.  The aggregate combines
    map-side, so a busy recruiter's events are pre-counted in every task.
    """
    return events.where(~F.col("is_event_duplicated")).groupBy(
        month_label(utc_day("date_created")).alias("period"),
        F.col("who_event_created_for").alias("recruiter"), "event_type", "job_id",
    ).agg(
        F.count(F.lit(1)).cast("int").alias("count"),
        F.count(F.when(F.col("is_event_duplicated"), 1)).cast("int").alias("duplicates"),
        F.count(F.when(F.col("automation_is_message_read"), 1)).cast("int").alias("reads"),
        F.count(F.when(F.col("automation_is_message_replied"), 1)).cast("int").alias("replies"),
    )


def events_monthly(m: Models, since: str | None = None) -> DataFrame:
    """Monthly event counts of the model's event fact, from month ``since`` ('YYYY-MM') on."""
    out = m._keep("events_monthly", lambda: monthly_counts(m.event))
    return out if since is None else out.where(F.col("period") >= since)
