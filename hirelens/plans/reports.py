"""Dashboard reports as DataFrames.

Each report takes only the filters in its signature.  ``client`` and
``recruiter`` are ids matched on the candidate's (or job's) job row; the
period applies to the candidate's creation date.  "Active" means neither
archived nor disqualified; an "open" job is not archived and not a test.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import day_diff, half_up_ratio, month_label, round_half_even
from hirelens.operators import stages
from hirelens.operators.events import SENT_RULES
from hirelens.operators.lookups import broadcast_if_small
from hirelens.plans import marts
from hirelens.plans.models import Models


# ---------------------------------------------------------------- periods
def period_range(period: str, as_of: dt.date, custom_from=None, custom_to=None):
    """Inclusive (from, to) dates of a named period; None means no filter.

    Periods: this_week (from Monday), last_week, this_month, last_month,
    last_30 and last_90 (A-30 / A-90 to A), ytd, 'YYYY-MM', and custom with
    either end open.  'all' or an unknown key gives None.
    """
    a = as_of
    if period == "this_week":
        return a - dt.timedelta(days=a.weekday()), a
    if period == "last_week":
        monday = a - dt.timedelta(days=a.weekday() + 7)
        return monday, monday + dt.timedelta(days=6)
    if period == "this_month":
        return a.replace(day=1), a
    if period == "last_month":
        end = a.replace(day=1) - dt.timedelta(days=1)
        return end.replace(day=1), end
    if period == "last_30":
        return a - dt.timedelta(days=30), a
    if period == "last_90":
        return a - dt.timedelta(days=90), a
    if period == "ytd":
        return a.replace(month=1, day=1), a
    if period == "custom":
        if custom_from is None and custom_to is None:
            return None
        return (marts._date(custom_from), marts._date(custom_to))
    if re.fullmatch(r"(?!0000)[0-9]{4}-(0[1-9]|1[0-2])", period):
        start = dt.date(int(period[:4]), int(period[5:]), 1)
        nxt = dt.date(start.year + (start.month == 12), start.month % 12 + 1, 1)
        return start, nxt - dt.timedelta(days=1)
    return None


def filter_period(df: DataFrame, period: str = "all", as_of=None, custom_from=None, custom_to=None,
                  col: str = "date_created") -> DataFrame:
    """Rows whose ``col`` lies in the period; NULL dates pass only without a filter."""
    rng = period_range(period, marts._date(as_of) or dt.date.today(), custom_from, custom_to)
    if rng is None:
        return df
    lo, hi = rng
    cond = F.col(col).isNotNull()
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return df.where(cond)


# ---------------------------------------------------------------- helpers
def _active(c: str = "") -> F.Column:
    return ~F.col(f"{c}is_candidate_archived") & ~F.col(f"{c}is_candidate_disqualified")


def _open_job() -> F.Column:
    return ~F.col("is_job_archived") & (F.col("test").isNull() | ~F.col("test"))


def _job_filter(df: DataFrame, client=None, recruiter=None) -> DataFrame:
    if client is not None:
        df = df.where(F.col("client_id") == client)
    if recruiter is not None:
        df = df.where(F.col("job_recruiter") == recruiter)
    return df


def _small(m: Models, df: DataFrame) -> DataFrame:
    """Broadcast a job-sized side after counting it."""
    return broadcast_if_small(df, df.count(), m.settings.broadcast_max_rows)


def is_active() -> F.Column:
    """An active candidate: neither archived nor disqualified."""
    return _active()


def is_open_job() -> F.Column:
    """An open job: not archived, and not a test job (test NULL counts as not a test)."""
    return _open_job()


def filter_scope(candidates: DataFrame, jobs: DataFrame, client=None, recruiter=None,
                 broadcast_max_rows: int | None = None) -> DataFrame:
    """Candidates whose job (looked up in ``jobs`` by job_id) has the given client and recruiter.

    With neither filter the candidates pass unchanged, with no join.  The
    jobs side is counted and broadcast only within ``broadcast_max_rows``.
    """
    if client is None and recruiter is None:
        return candidates
    dims = jobs.select(F.col("job_id").alias("_mj_id"), F.col("client_id").alias("_mj_client"),
                       F.col("job_recruiter").alias("_mj_recruiter"))
    if broadcast_max_rows is not None:
        dims = broadcast_if_small(dims, dims.count(), broadcast_max_rows)
    c = candidates.join(dims, F.col("job_id") == F.col("_mj_id"), "left")
    if client is not None:
        c = c.where(F.col("_mj_client") == client)
    if recruiter is not None:
        c = c.where(F.col("_mj_recruiter") == recruiter)
    return c.drop("_mj_id", "_mj_client", "_mj_recruiter")


def _candidates_with_jobs(m: Models, client=None, recruiter=None, period="all", as_of=None) -> DataFrame:
    """Active candidates in the period, scoped to the client and recruiter of their mart_jobs row."""
    c = filter_period(marts.mart_candidates(m).where(_active()), period, as_of or m.settings.as_of)
    return filter_scope(c, marts.mart_jobs(m), client, recruiter, m.settings.broadcast_max_rows)


def _hires(m: Models, client=None, recruiter=None) -> DataFrame:
    """Active hires with both creation and hire dates, with ``tth`` in days."""
    c = _candidates_with_jobs(m, client, recruiter)
    return (c.where((F.col("stage_current_type") == "Hired") & F.col("date_created").isNotNull()
                    & F.col("date_hired").isNotNull())
             .withColumn("tth", day_diff("date_hired", "date_created")))


# ---------------------------------------------------------------- options
def recruiter_options(m: Models) -> DataFrame:
    """Users with a name ('' counts), for the recruiter filter."""
    return m.user.where(F.col("user_name").isNotNull()).select("user_id", "user_name").orderBy("user_name", "user_id")


def client_options(m: Models) -> DataFrame:
    """Distinct named clients of non-test jobs, for the client filter."""
    return (marts.mart_jobs(m).where((F.col("test").isNull() | ~F.col("test")) & F.col("client_name").isNotNull())
                 .select("client_id", "client_name").distinct())


def month_options(m: Models) -> DataFrame:
    """Months with events or new candidates, newest first."""
    ev = marts.events_monthly(m).select(F.col("period").alias("month"))
    cand = marts.mart_candidates(m).select(month_label("date_created").alias("month"))
    return ev.union(cand).where(F.col("month").isNotNull()).distinct()


# ---------------------------------------------------------------- overview
def overview_kpis(m: Models, client=None, recruiter=None, period="all", as_of=None) -> DataFrame:
    """One row: open jobs, active candidates, active hires and all screens."""
    jobs = _job_filter(marts.mart_jobs(m), client, recruiter).where(_open_job())
    open_roles = jobs.agg(F.count(F.lit(1)).cast("int").alias("open_roles"))
    cand = _candidates_with_jobs(m, client, recruiter, period, as_of).agg(
        F.count(F.lit(1)).cast("int").alias("active_candidates"),
        F.count(F.when(F.col("stage_current_type") == "Hired", 1)).cast("int").alias("hires"))
    screens = m.screen.agg(F.count(F.lit(1)).cast("int").alias("screens"))
    # Three one-row aggregates side by side.
    return open_roles.crossJoin(cand).crossJoin(screens)


def funnel(m: Models, client=None, recruiter=None, period="all", as_of=None) -> DataFrame:
    """Active candidates per current stage type in the six funnel steps, zero-filled."""
    steps = m.spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(m.settings.funnel_steps)], "position int, name string")
    counts = (_candidates_with_jobs(m, client, recruiter, period, as_of)
              .groupBy(F.col("stage_current_type").alias("_type")).agg(F.count(F.lit(1)).alias("_n")))
    return (steps.join(counts, F.col("name") == F.col("_type"), "left")
                 .select("position", "name", F.coalesce("_n", F.lit(0)).cast("int").alias("value")))


def hiring_trend(m: Models) -> DataFrame:
    """Active candidates with a hire date, per hire month."""
    c = marts.mart_candidates(m).where(_active() & F.col("date_hired").isNotNull())
    return c.groupBy(month_label("date_hired").alias("month")).agg(F.count(F.lit(1)).cast("int").alias("hires"))


def recruiter_activity(m: Models, since: str | None = None, k: int | None = None) -> DataFrame:
    """Event counts per recruiter name and type for the ``k`` most active names."""
    since = since or m.settings.monthly_since
    k = m.settings.activity_top_k if k is None else k
    users = m.user.select(F.col("user_id").alias("_u_id"), F.col("user_name").alias("name"))
    ev = marts.events_monthly(m, since=since)
    by_type = (ev.join(_small(m, users), F.col("recruiter") == F.col("_u_id"), "left")
                 .where(F.col("name").isNotNull() & (F.col("name") != ""))
                 .groupBy("name", "event_type").agg(F.sum("count").cast("long").alias("events")))
    totals = by_type.groupBy(F.col("name").alias("_t_name")).agg(F.sum("events").cast("long").alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col("_t_name").asc()).limit(k)
    return by_type.join(top, F.col("name") == F.col("_t_name")).select("name", "event_type", "events", "total")


def avg_time_to_hire(m: Models, client=None, recruiter=None) -> DataFrame:
    """Mean days from application to hire over active hires; 0 without any."""
    return _hires(m, client, recruiter).agg(
        F.coalesce(round_half_even(F.avg("tth")), F.lit(0)).cast("int").alias("avg_tth"))


# ---------------------------------------------------------------- jobs
def open_job_stages(m: Models, client=None, recruiter=None, period="all", as_of=None,
                    with_total: bool = False) -> DataFrame:
    """Per open job: recruiter and sourcer names, days open and active candidates per stage.

    Candidate filters sit in the join, so jobs without candidates keep zeros.
    """
    as_of = marts._date(as_of) or m.settings.as_of
    jobs = _job_filter(marts.mart_jobs(m), client, recruiter).where(_open_job())
    users = m.user.select("user_id", "user_name")
    rec = users.select(F.col("user_id").alias("_r_id"), F.col("user_name").alias("recruiter_name"))
    src = users.select(F.col("user_id").alias("_s_id"), F.col("user_name").alias("sourcer_name"))
    cand = filter_period(marts.mart_candidates(m).where(_active()), period, as_of)
    t = F.col("stage_current_type")
    aggs = [F.count(F.when(t == name, 1)).alias(col) for col, name in (
        ("contacted", "Contacted"), ("screen", "Recruiter Screen"), ("interview", "Interview"),
        ("offer", "Offer"), ("hired", "Hired"))]
    if with_total:
        aggs.append(F.countDistinct("candidate_id").alias("total_candidates"))
    per_job = cand.groupBy(F.col("job_id").alias("_pj_id")).agg(*aggs)
    out = (jobs.join(per_job, F.col("job_id") == F.col("_pj_id"), "left")
               .join(_small(m, rec), F.col("job_recruiter") == F.col("_r_id"), "left")
               .join(_small(m, src), F.col("job_sourcer") == F.col("_s_id"), "left"))
    counts = ["contacted", "screen", "interview", "offer", "hired"] + (["total_candidates"] if with_total else [])
    cols = ["job_id", "job_title", "client_name", "date_created", "recruiter_name", "sourcer_name"]
    cols += [F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in counts[:5]]
    cols.append(F.datediff(F.lit(as_of), F.col("date_created")).cast("int").alias("days_open"))
    if with_total:
        cols.append(F.coalesce(F.col("total_candidates"), F.lit(0)).cast("int").alias("total_candidates"))
    return out.select(*cols)


def job_health(stages_df: DataFrame, idle_screens: int = 25, screens_per_hire: int = 32) -> DataFrame:
    """'red' when screens pile up without hires or per hire; else 'green'."""
    s, h = F.col("screen"), F.col("hired")
    red = ((s >= idle_screens) & (h == 0)) | ((h > 0) & (s > F.lit(screens_per_hire) * h))
    return stages_df.select("job_id", "screen", "hired", F.when(red, "red").otherwise("green").alias("health"))


def job_detail(m: Models, client=None, recruiter=None, as_of=None) -> DataFrame:
    """Open-job pipeline over all time plus all active candidates of each job."""
    return open_job_stages(m, client, recruiter, "all", as_of, with_total=True)


# ---------------------------------------------------------------- people
def recruiter_performance(m: Models) -> DataFrame:
    """Per named user: screens, active candidates sourced, hires on their jobs, events, hires per screen."""
    users = m.user.where(F.col("user_name").isNotNull()).select("user_id", F.col("user_name").alias("name"))
    screens = m.screen.groupBy(F.col("user_recruiter").alias("_sc_u")).agg(F.count(F.lit(1)).alias("screens"))
    active = marts.mart_candidates(m).where(_active())
    sourced = active.groupBy(F.col("candidate_sourcer").alias("_so_u")).agg(F.count(F.lit(1)).alias("sourced"))
    jobs = marts.mart_jobs(m).select(F.col("job_id").alias("_mj_id"), F.col("job_recruiter").alias("_mj_rec"))
    hires = (active.where(F.col("stage_current_type") == "Hired")
                   .join(_small(m, jobs), F.col("job_id") == F.col("_mj_id"))
                   .groupBy(F.col("_mj_rec").alias("_hi_u")).agg(F.count(F.lit(1)).alias("hires")))
    events = (marts.events_monthly(m).groupBy(F.col("recruiter").alias("_ev_u"))
                   .agg(F.sum("count").alias("events")))
    out = (users.join(screens, F.col("user_id") == F.col("_sc_u"), "left")
                .join(sourced, F.col("user_id") == F.col("_so_u"), "left")
                .join(hires, F.col("user_id") == F.col("_hi_u"), "left")
                .join(events, F.col("user_id") == F.col("_ev_u"), "left"))
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("int") for c in ("screens", "sourced", "hires", "events")}
    out = out.select("user_id", "name", *[v.alias(c) for c, v in n.items()])
    ratio = F.coalesce(half_up_ratio("hires", "screens", 2), F.lit(0.0)).cast("double")
    return (out.where((F.col("screens") + F.col("sourced") + F.col("hires") + F.col("events")) != 0)
               .withColumn("ratio", ratio))


def top_recruiters(m: Models, k: int | None = None) -> DataFrame:
    k = m.settings.top_k if k is None else k
    return recruiter_performance(m).orderBy(F.col("hires").desc(), F.col("name").asc(), F.col("user_id").asc()).limit(k)


# ---------------------------------------------------------------- clients
def client_delivery(m: Models, client=None, recruiter=None) -> DataFrame:
    """Per client: open non-test jobs, active candidates and hires on its jobs."""
    clients = marts.mart_clients(m)
    if client is not None:
        clients = clients.where(F.col("client_id") == client)
    jobs = marts.mart_jobs(m).where(F.col("test").isNull() | ~F.col("test"))
    if recruiter is not None:
        jobs = jobs.where(F.col("job_recruiter") == recruiter)
    jobs = jobs.select(F.col("job_id").alias("_j_id"), F.col("client_id").alias("_j_client"), "is_job_archived")
    cand = (marts.mart_candidates(m).where(_active())
                 .select(F.col("candidate_id").alias("_c_id"), F.col("job_id").alias("_c_job"), "stage_current_type"))
    # Per job first, so a busy job's candidates are counted before the client join.
    per_job = cand.groupBy("_c_job").agg(
        F.countDistinct("_c_id").alias("_pj_cands"),
        F.countDistinct(F.when(F.col("stage_current_type") == "Hired", F.col("_c_id"))).alias("_pj_hires"))
    job_rows = jobs.join(per_job, F.col("_j_id") == F.col("_c_job"), "left")
    per_client = job_rows.groupBy("_j_client").agg(
        F.countDistinct(F.when(~F.col("is_job_archived"), F.col("_j_id"))).alias("open_roles"),
        F.sum(F.coalesce("_pj_cands", F.lit(0))).alias("pipeline_candidates"),
        F.sum(F.coalesce("_pj_hires", F.lit(0))).alias("hires"))
    out = clients.join(per_client, F.col("client_id") == F.col("_j_client"), "left").select(
        "client_id", F.col("client_name").alias("name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("open_roles", "pipeline_candidates", "hires")])
    return out.where((F.col("open_roles") > 0) | (F.col("pipeline_candidates") > 0) | (F.col("hires") > 0))


def client_hiring_velocity(m: Models) -> DataFrame:
    """Client delivery with jobs filled, mean days from a job's opening to each hire, and candidates per open role.

    Hires on archived jobs count, those on test jobs do not.  A hire without
    one of the two days is left out of the mean.
    """
    # Hire days are summed per job first, so a busy job is one row in the join.
    per_job = (marts.mart_candidates(m).where(_active() & (F.col("stage_current_type") == "Hired"))
               .groupBy(F.col("job_id").alias("_h_job"))
               .agg(F.count("date_hired").alias("_dated"), F.sum(F.unix_date("date_hired")).alias("_hire_days")))
    jobs = marts.mart_jobs(m).where(F.col("test").isNull() | ~F.col("test"))
    opened = F.unix_date("date_created")
    per_client = (jobs.join(per_job, F.col("job_id") == F.col("_h_job")).groupBy(F.col("client_id").alias("_v_client")).agg(
        F.count(F.lit(1)).alias("_filled"), F.sum(F.col("_hire_days") - F.col("_dated") * opened).alias("_days"),
        F.sum(F.when(opened.isNotNull(), F.col("_dated"))).alias("_n")))
    mean = F.when(F.col("_n") > 0, round_half_even(F.col("_days") / F.col("_n")))
    return client_delivery(m).join(per_client, F.col("client_id") == F.col("_v_client"), "left").select(
        "client_id", "name", "open_roles", "pipeline_candidates", "hires",
        F.coalesce("_filled", F.lit(0)).cast("int").alias("filled_jobs"), mean.cast("int").alias("avg_days_to_fill"),
        half_up_ratio("pipeline_candidates", "open_roles", 2).cast("double").alias("candidates_per_role"))


def client_goals(m: Models, count_goals_once: bool = False) -> DataFrame:
    """Per client: summed goals and distinct hires on jobs that have a goal.

    By default each goal counts once per hire on its job (at least once), as
    the dashboard's join does; ``count_goals_once`` counts it once.
    """
    jobs = marts.mart_jobs(m).select(F.col("job_id").alias("_mj_id"), F.col("client_id"))
    goals = m.job_goal.join(jobs, F.col("job_id") == F.col("_mj_id"))
    hired = (marts.mart_candidates(m).where(F.col("stage_current_type") == "Hired")
                  .select(F.col("job_id").alias("_h_job"), F.col("candidate_id").alias("_h_id")))
    hires_per_job = hired.groupBy("_h_job").agg(F.countDistinct("_h_id").alias("_job_hires"))
    goals = goals.join(hires_per_job, F.col("job_id") == F.col("_h_job"), "left")
    weight = F.lit(1) if count_goals_once else F.greatest(F.coalesce("_job_hires", F.lit(0)), F.lit(1))
    total = goals.groupBy("client_id").agg(F.sum(F.col("goal_number").cast("long") * weight).alias("total_goal"))
    # A candidate applies to one job, so the hires of a client's jobs add up.
    filled = (goals.select("job_id", F.col("client_id").alias("_gc"), "_job_hires").distinct()
                   .groupBy("_gc").agg(F.sum("_job_hires").alias("filled")))
    return (total.join(filled, F.col("client_id").eqNullSafe(F.col("_gc")), "left")
                 .select("client_id", F.col("total_goal").cast("long").alias("total_goal"),
                         F.coalesce("filled", F.lit(0)).cast("int").alias("filled")))


def client_fill_rate(m: Models, count_goals_once: bool = False) -> DataFrame:
    """Client delivery with goals, fill rate to one decimal and a colour band."""
    goals = client_goals(m, count_goals_once).select(
        F.col("client_id").alias("_g_client"), F.col("total_goal").alias("_goal"), F.col("filled").alias("_filled"))
    out = client_delivery(m).join(goals, F.col("client_id") == F.col("_g_client"), "left")
    goal = F.when(F.col("_g_client").isNotNull(), F.col("_goal")).otherwise(F.lit(0)).cast("long")
    filled = F.coalesce(F.col("_filled"), F.lit(0)).cast("int")
    out = out.select("client_id", "name", "open_roles", "pipeline_candidates", "hires",
                     goal.alias("goal"), filled.alias("filled"))
    rate = F.when(F.col("goal") > 0, half_up_ratio(F.col("filled") * 100, "goal", 1)).otherwise(F.lit(0.0))
    out = out.withColumn("fill_rate", rate.cast("double"))
    band = F.lit(m.settings.fill_band_default)
    for bound, name in reversed(m.settings.fill_bands):
        band = F.when(F.col("fill_rate") >= bound, name).otherwise(band)
    return out.withColumn("band", band)


def top_clients(m: Models, k: int | None = None) -> DataFrame:
    k = m.settings.top_k if k is None else k
    return (client_delivery(m).where(F.col("hires") >= 1)
            .orderBy(F.col("hires").desc(), F.col("name").asc(), F.col("client_id").asc()).limit(k))


# ---------------------------------------------------------------- hiring speed
def time_to_hire_monthly(m: Models, client=None, recruiter=None) -> DataFrame:
    """Mean, min and max days to hire per hire month, for 0 < days < 365."""
    h = _hires(m, client, recruiter).where((F.col("tth") > 0) & (F.col("tth") < 365))
    return h.groupBy(month_label("date_hired").alias("month")).agg(
        round_half_even(F.avg("tth")).alias("avg_tth"), F.min("tth").cast("int").alias("min_tth"),
        F.max("tth").cast("int").alias("max_tth"), F.count(F.lit(1)).cast("int").alias("hires"))


STAGE_STEPS = (
    ("created_to_contacted", "date_created", "date_contacted"),
    ("contacted_to_screen", "date_contacted", "date_screen"),
    ("screen_to_interview", "date_screen", "date_interview"),
    ("interview_to_offer", "date_interview", "date_offer"),
    ("offer_to_hired", "date_offer", "date_hired"),
)


def stage_durations(m: Models) -> DataFrame:
    """Mean days per funnel step over active hires; steps with a mean <= 0 drop out."""
    h = _hires(m)
    means = h.agg(*[round_half_even(F.avg(day_diff(end, start))).alias(name) for name, start, end in STAGE_STEPS])
    stack = ", ".join(f"'{name}', {i + 1}, {name}" for i, (name, _, _) in enumerate(STAGE_STEPS))
    rows = means.selectExpr(f"stack({len(STAGE_STEPS)}, {stack}) as (step, position, days)")
    return rows.where(F.col("days").isNotNull() & (F.col("days") > 0)).select(
        "step", F.col("position").cast("int").alias("position"), F.col("days").cast("int").alias("days"))


def time_to_hire_kpis(m: Models, client=None, recruiter=None) -> DataFrame:
    """Mean time to hire, contacted-to-screen and interview-to-offer days; 0 when unknown."""
    h = _hires(m, client, recruiter)
    return h.agg(_mean_or_zero(F.col("tth")).alias("avg_tth"),
                 _mean_or_zero(day_diff("date_screen", "date_contacted")).alias("avg_contact_to_screen"),
                 _mean_or_zero(day_diff("date_offer", "date_interview")).alias("avg_interview_to_offer"))


def _mean_or_zero(e) -> F.Column:
    return F.coalesce(round_half_even(F.avg(e)), F.lit(0)).cast("int")


# ---------------------------------------------------------------- all tabs in one table
#: The reports behind the dashboard's tabs and the column that names a row of each.
TAB_REPORTS = {
    "open_job_stages": (lambda m: open_job_stages(m), "job_id"),
    "job_health": (lambda m: job_health(open_job_stages(m), m.settings.idle_screens, m.settings.screens_per_hire),
                   "job_id"),
    "job_detail": (lambda m: job_detail(m), "job_id"),
    "recruiter_performance": (lambda m: recruiter_performance(m), "user_id"),
    "client_fill_rate": (lambda m: client_fill_rate(m), "client_id"),
    "time_to_hire_monthly": (lambda m: time_to_hire_monthly(m), "month"),
    "stage_durations": (lambda m: stage_durations(m), "step"),
    "time_to_hire_kpis": (lambda m: time_to_hire_kpis(m), None),
}


def figures(report: DataFrame, name: str, item: str | None) -> DataFrame:
    """A report's figures, one a row: ``report``, ``item``, ``detail`` (its column), ``value`` or ``text``."""
    numbers = [c for c, t in report.dtypes if t in ("int", "bigint", "double") and c != "position"]
    words = [c for c in report.columns if c in ("health", "band")]
    none = F.lit(None)
    cells = F.array(*[F.struct(F.lit(c).alias("detail"), F.col(c).cast("double").alias("value"),
                               none.cast("string").alias("text")) for c in numbers],
                    *[F.struct(F.lit(c).alias("detail"), none.cast("double").alias("value"), F.col(c).alias("text"))
                      for c in words])
    key = F.col(item) if item else none.cast("string")
    return report.select(F.lit(name).alias("report"), key.alias("item"), F.inline(cells))


def dashboard(m: Models) -> DataFrame:
    """Every figure of the pipeline, recruiter, client, time-to-hire and jobs tabs."""
    return reduce(DataFrame.unionByName, [figures(report(m), name, item) for name, (report, item) in TAB_REPORTS.items()])


# ---------------------------------------------------------------- planned funnel analytics
CONVERSION_STEPS = (
    ("Contacted", "date_contacted"), ("Recruiter Screen", "date_screen"), ("Screen Done", "date_screen_actual"),
    ("Interview", "date_interview"), ("Offer", "date_offer"), ("Hired", "date_hired"),
)


def stage_conversion(m: Models, client=None, recruiter=None, period="all", as_of=None) -> DataFrame:
    """How far candidates got: per funnel step, how many reached it, those turned down later included.

    ``reached`` counts candidates with the step's date (dates are backfilled,
    so reaching a step implies the earlier ones); ``rate`` is reached as a
    percentage of the previous step, to one place; ``per_hire`` is how many
    reached the step for each hire, to one place (the new-role estimate).
    Filters as in the funnel.  One aggregate pass, then six rows.
    """
    c = filter_scope(filter_period(marts.mart_candidates(m), period, as_of or m.settings.as_of), marts.mart_jobs(m),
                     client, recruiter, m.settings.broadcast_max_rows)
    counts = c.agg(*[F.count(col).cast("long").alias(f"_n{i}") for i, (_, col) in enumerate(CONVERSION_STEPS)])
    parts = ", ".join(
        f"'{name}', {i + 1}, _n{i}, {('_n' + str(i - 1)) if i else 'CAST(NULL AS BIGINT)'}"
        for i, (name, _) in enumerate(CONVERSION_STEPS))
    hires = f"_n{len(CONVERSION_STEPS) - 1}"
    rows = counts.selectExpr(f"stack({len(CONVERSION_STEPS)}, {parts}) as (step, position, reached, previous)",
                             f"{hires} as hires")
    return rows.select(
        "step", F.col("position").cast("int").alias("position"), F.col("reached").cast("long").alias("reached"),
        half_up_ratio(F.col("reached") * 100, "previous", 1).alias("rate"),
        half_up_ratio("reached", "hires", 1).alias("per_hire"))


def lost_reasons(m: Models) -> DataFrame:
    """Candidates lost (archived or disqualified) per not-interested reason; no reason is its own row."""
    c = marts.mart_candidates(m).where(F.col("is_candidate_archived") | F.col("is_candidate_disqualified"))
    return c.groupBy(F.col("reason_not_interested").alias("reason")).agg(
        F.count(F.lit(1)).cast("long").alias("lost"),
        F.count(F.when(F.col("is_candidate_disqualified"), 1)).cast("long").alias("disqualified"),
        F.count(F.when(F.col("is_candidate_archived"), 1)).cast("long").alias("archived"))


def source_effectiveness(m: Models) -> DataFrame:
    """Per sourcing channel: candidates, active ones, screened, hired and the hire rate in percent."""
    c = marts.mart_candidates(m)
    out = c.groupBy("source").agg(
        F.count(F.lit(1)).cast("long").alias("candidates"),
        F.count(F.when(_active(), 1)).cast("long").alias("active"),
        F.count("date_screen").cast("long").alias("screened"),
        F.count(F.when(F.col("stage_current_type") == "Hired", 1)).cast("long").alias("hired"))
    return out.withColumn("hire_rate", half_up_ratio(F.col("hired") * 100, "candidates", 1))


TREND_STEPS = (
    ("Contacted", "date_contacted", 1), ("Screen Scheduled", "date_screen", 2),
    ("Screen Completed", "date_screen_actual", 3), ("Interview", "date_interview", 3), ("Offer", "date_offer", 4),
    ("Hired", "date_hired", 5),
)


def conversion_trend(m: Models) -> DataFrame:
    """Per month of application: candidates reaching each funnel step, step rates and people per hire.

    A step is reached by its date or by the current stage's rank.  One
    aggregate by month, then six rows for each.
    """
    rank = stages.stage_rank()
    counts = m.candidate_stage.groupBy(month_label("date_created").alias("month")).agg(
        F.count(F.lit(1)).alias("_n0"),
        *[F.count(F.when(F.col(day).isNotNull() | (rank >= least), 1)).alias(f"_n{i}")
          for i, (_, day, least) in enumerate(TREND_STEPS, 1)])
    steps = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("step"), F.col(f"_n{i}").cast("int").alias("reached"),
                 F.col(f"_n{i - 1}").alias("before"), F.col(f"_n{len(TREND_STEPS)}").alias("hired"))
        for i, (name, _, _) in enumerate(TREND_STEPS, 1)]))
    return counts.select("month", steps.alias("s")).select("month", "s.*").select(
        "month", "position", "step", "reached", half_up_ratio(100 * F.col("reached"), "before", 1).alias("rate"),
        half_up_ratio("reached", "hired", 1).alias("per_hire"))


def outreach_performance(m: Models) -> DataFrame:
    """Messages sent, read and replied to per automation flow, step, kind and message version."""
    sent = m.event.where(~F.col("is_event_duplicated") & F.col("event_type").isin(*SENT_RULES))
    out = sent.groupBy(F.col("automation_flow_name").alias("flow"), F.col("automation_step_name").alias("step"),
                       "event_type", F.col("automation_message_version_id").alias("version")).agg(
        F.count(F.lit(1)).alias("sent"), F.countDistinct("candidate_id").alias("candidates"),
        F.count(F.when(F.col("automation_is_message_read"), 1)).alias("reads"),
        F.count(F.when(F.col("automation_is_message_replied"), 1)).alias("replies"))
    return out.withColumn("reply_rate", half_up_ratio(100 * F.col("replies"), "sent", 1))


DECISIONS = ("accepted", "rejected_met", "rejected_unmet", "rejected_other", "open")


def hiring_manager_decisions(m: Models) -> DataFrame:
    """Per hiring manager: candidates by what was decided about them, and the acceptance rate."""
    jobs = m.raw["job"].select(F.col("_id").alias("_j"), F.col("HiringManager").alias("_hm"))
    managers = m.raw["hiring_manager"].select(F.col("_id").alias("manager_id"), F.col("Name").alias("_name"))
    of_job = jobs.join(managers, F.col("_hm") == F.col("manager_id")).select("_j", "manager_id", "_name")
    rank = stages.stage_rank()
    turned_down = (F.coalesce("is_candidate_archived", F.lit(False))
                   | F.coalesce("is_candidate_disqualified", F.lit(False)))
    decision = (F.when(rank >= 4, "accepted").when(turned_down & (rank == 3), "rejected_met")
                .when(turned_down & F.col("date_screen_actual").isNotNull(), "rejected_unmet")
                .when(turned_down, "rejected_other").otherwise("open"))
    counts = (marts.mart_candidates(m).join(of_job, F.col("job_id") == F.col("_j"), "left")
              .groupBy("manager_id", F.coalesce("_name", F.lit("-not available-")).alias("name"))
              .agg(F.count(F.lit(1)).cast("int").alias("candidates"),
                   *[F.count(F.when(decision == d, 1)).cast("int").alias(d) for d in DECISIONS]))
    decided = F.col("accepted") + F.col("rejected_met") + F.col("rejected_unmet")
    return counts.withColumn("acceptance_rate", half_up_ratio(100 * F.col("accepted"), decided, 1))


def month_labels(m: Models) -> DataFrame:
    """The short label, such as 'Jan 25', of every month in the period picker and the hire charts."""
    months = month_options(m).union(hiring_trend(m).select("month")).where(F.col("month").isNotNull()).distinct()
    names = F.array(*[F.lit(n) for n in "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()])
    number = F.substring("month", -2, 2).cast("int")
    year = F.substring(F.substring_index("month", "-", 1), -2, 2)
    return months.select("month", F.concat(F.get(names, number - 1), F.lit(" "), year).alias("label"))


def overview(m: Models, client=None, recruiter=None, period="all", as_of=None) -> DataFrame:
    """All figures of the overview page as rows of (report, item, detail, value)."""
    def rows(report: str, df: DataFrame, item, value, detail=F.lit(None)) -> DataFrame:
        return df.select(F.lit(report).alias("report"), item.cast("string").alias("item"),
                         detail.cast("string").alias("detail"), value.cast("long").alias("value"))

    kpis = overview_kpis(m, client, recruiter, period, as_of)
    figures = F.explode(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in kpis.columns]))
    mean = avg_time_to_hire(m, client, recruiter)
    return (rows("overview_kpis", kpis.select(figures.alias("f")), F.col("f.item"), F.col("f.value"))
            .unionByName(rows("avg_time_to_hire", mean, F.lit("avg_tth"), F.col("avg_tth")))
            .unionByName(rows("funnel", funnel(m, client, recruiter, period, as_of), F.col("name"), F.col("value")))
            .unionByName(rows("hiring_trend", hiring_trend(m), F.col("month"), F.col("hires")))
            .unionByName(rows("recruiter_activity", recruiter_activity(m), F.col("name"), F.col("events"),
                              F.col("event_type"))))
