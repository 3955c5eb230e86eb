"""Hand-built cases for the building-block operators and their quirks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hirelens.functions import flag_loose, flag_strict, flag_three_way, flag_true_or_null, half_up_ratio
from hirelens.operators import events as ev_ops
from hirelens.operators import people, stages
from hirelens.operators.keys import latest_by_key, latest_of_repeated
from hirelens.plans import reports
from hirelens.sources.schemas import raw_schema

D = dt.date


def raw(spark, table, rows):
    """A raw table from dicts; columns not given are NULL."""
    schema = raw_schema(table)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_flag_parsers(spark):
    df = spark.createDataFrame([("True",), ("true",), ("1",), ("False",), (None,)], "v string")
    rows = df.select(flag_loose("v"), flag_three_way("v"), flag_true_or_null("v"), flag_strict("v")).collect()
    assert [tuple(r) for r in rows] == [
        (True, True, True, True), (True, None, True, False), (True, None, True, False),
        (False, False, None, False), (False, None, None, False)]


def test_profile_url(spark):
    df = spark.createDataFrame([("Example.com/A",), ("http://X",), ("undefined",), ("HTTP://X",), (" ",), (None,)],
                               "linkedin string")
    got = [r[0] for r in df.select(people.normalize_profile_url("linkedin")).collect()]
    assert got == ["https://example.com/a", "http://x", None, "https://http://x", None, None]


def test_talent_duplicates_ties_and_nulls(spark):
    ts = {1: dt.datetime(2025, 1, 1), 2: dt.datetime(2025, 1, 2), None: None}
    rows = [("a1", "u1", 1), ("a2", "u1", 2), ("a3", "u1", None), ("b1", "u2", 1), ("b2", "u2", 1),
            ("c1", "", 1), ("c2", "", 1)]
    df = spark.createDataFrame([(i, u, None, None, ts[t]) for i, u, t in rows],
                               "_id string, linkedin_link string, LinkedinMainID string, main_email string, _ts timestamp")
    got = dict(people.flag_talent_duplicates(df).collect())
    assert got == {"a1": False, "a2": True, "a3": False, "b1": True, "b2": True, "c1": False, "c2": False}


def test_email_duplicates_keep_newest(spark):
    emails = raw(spark, "talent_email", [
        {"_id": "e1", "email": "a@x", "Created_Date": "2025-01-01T00:00:00.000Z"},
        {"_id": "e2", "email": "a@x", "Created_Date": "2025-01-02T00:00:00.000Z"},
        {"_id": "e3", "email": "", "Created_Date": "2025-01-01T00:00:00.000Z"},
        {"_id": "e4", "email": "", "Created_Date": "2025-01-02T00:00:00.000Z"},
        {"_id": "e5", "email": None, "Created_Date": "2025-01-02T00:00:00.000Z"},
    ])
    got = dict(people.flag_email_duplicates(emails).collect())
    assert got == {"e1": True, "e2": False, "e3": False, "e4": False, "e5": False}


def test_deleted_event_ranks_first_and_makes_survivor_duplicate(spark, settings=None):
    from hirelens.config import DEFAULT_SETTINGS
    ev = raw(spark, "hiring_event", [
        {"_id": "x1", "batch_id": 1, "talent": "t", "job": "j", "event_type": "k", "archived": "True",
         "Created_Date": "2025-03-01T09:00:00.000Z"},
        {"_id": "x2", "batch_id": 1, "talent": "t", "job": "j", "event_type": "k",
         "Created_Date": "2025-03-01T10:00:00.000Z"},
        {"_id": "x2", "batch_id": 1, "talent": "t", "job": "j", "event_type": "k",
         "Created_Date": "2025-03-01T10:00:00.000Z"},
    ])
    flagged = ev_ops.flag_event_duplicates(ev_ops.distinct_events(ev, DEFAULT_SETTINGS))
    live = ev_ops.drop_deleted_events(flagged).select("_id", "is_event_duplicated").collect()
    assert [tuple(r) for r in live] == [("x2", True)]


def test_event_keys_fall_back_to_candidate(spark):
    from hirelens.config import DEFAULT_SETTINGS
    ev = raw(spark, "hiring_event", [
        {"_id": "x1", "batch_id": 1, "Candidate": "c1", "talent": "", "job": "", "ats_creation_time": "2025-02-30T00:00:00.000Z",
         "Created_Date": "2025-03-01T09:00:00.000Z"},
        {"_id": "x2", "batch_id": 1, "Candidate": "", "talent": "t9", "job": None,
         "Created_Date": "2025-03-01T09:00:00.000Z"},
    ])
    cand = raw(spark, "candidate", [{"_id": "c1", "batch_id": 1, "Job": "", "Talent": "t1",
                                     "Created_Date": "2025-01-01T00:00:00.000Z", "Modified_Date": "x"}])
    out = ev_ops.resolve_event_keys(ev_ops.distinct_events(ev, DEFAULT_SETTINGS), cand)
    got = {r["_id"]: (r["candidate_id"], r["talent_id"], r["job_id"], r["date_created"])
           for r in out.collect()}
    assert got == {"x1": ("c1", "t1", "--None--", dt.datetime(2025, 3, 1, 9)),
                   "x2": (None, "t9", None, dt.datetime(2025, 3, 1, 9))}


def test_first_touch_skips_blank_creators(spark):
    df = spark.createDataFrame([
        ("e1", "c1", "t1", "", dt.datetime(2025, 1, 1)), ("e2", "c1", "t1", "u2", dt.datetime(2025, 1, 2)),
        ("e3", "c1", "t1", "u1", dt.datetime(2025, 1, 3)), ("e4", None, "t1", "", dt.datetime(2025, 1, 4)),
        ("e5", None, "t2", None, dt.datetime(2025, 1, 4)),
    ], "_id string, candidate_id string, talent_id string, who_created_event string, date_created timestamp")
    got = dict(ev_ops.first_touch(df).select("_id", "who_created_event_first").collect())
    assert got == {"e1": "u2", "e2": "u2", "e3": "u2", "e4": "u2", "e5": None}


def test_email_version_overrides_even_when_null(spark):
    ev = spark.createDataFrame([("e1", "m1", "m2"), ("e2", "m1", ""), ("e3", "", "m9")],
                               "_id string, duxsoupMessage string, Nylas_email string")
    msgs = spark.createDataFrame([("m1", "a"), ("m2", None)], "_id string, version string")
    got = dict(ev_ops.attach_message_version(ev, msgs).select("_id", "automation_message_version_id").collect())
    assert got == {"e1": None, "e2": "a", "e3": None}


def test_engagement_ignores_time_and_needs_full_key(spark):
    rows = [
        ("s1", "c1", "f", "s", "Email Sent"), ("r1", "c1", "f", "s", "Email Replied"),
        ("s2", "c2", "f", None, "Email Sent"), ("r2", "c2", "f", None, "Email Replied"),
        ("s3", "c3", "f", "s", "Email Sent"),
        ("s4", "c4", "f", "s", "Linkedin Sent Contact"), ("r4", "c4", "f", "s", "Linkedin Connected"),
        ("s5", "c5", "f", "s", "Message sent"), ("r5", "c5", "f", "s", "Linkedin Responded"),
    ]
    df = spark.createDataFrame(rows, "_id string, candidate_id string, Automation_flow string, "
                                     "Automation_step string, event_type string")
    got = {r[0]: (r[1], r[2]) for r in ev_ops.flag_engagement(df).select(
        "_id", "automation_is_message_read", "automation_is_message_replied").collect()}
    assert got["s1"] == (True, True)
    assert got["s2"] == (None, None)
    assert got["s3"] == (None, None)
    assert got["s4"] == (True, None)
    assert got["s5"] == (None, True)
    assert got["r1"] == (None, None)


def test_stage_rank_rules(spark):
    df = spark.createDataFrame([("Applied", "Offer"), ("Applied", "Contacted"), ("Tech Interview", None),
                                ("Sourced - LI", "Hired"), ("Sourced - LI", "Contacted"), ("X", "Offsite"), (None, None)],
                               "stage_current string, stage_current_type string")
    got = [r[0] for r in df.select(stages.stage_rank()).collect()]
    assert got == [4, 0, 3, 5, 0, 3, 0]


def test_backfill_fills_and_is_idempotent(spark):
    cols = ["date_lnkdin_viewed", "date_contacted", "date_screen", "date_screen_actual", "date_interview",
            "date_offer", "date_hired"]
    df = spark.createDataFrame([(None, None, None, None, None, None, D(2025, 3, 10)),
                                (D(2025, 3, 5), D(2025, 3, 1), None, None, None, None, None)],
                               ", ".join(f"{c} date" for c in cols))
    once = stages.backfill_stage_dates(df)
    twice = stages.backfill_stage_dates(once)
    a = [tuple(r) for r in once.collect()]
    assert a == [tuple([D(2025, 3, 10)] * 7), (D(2025, 3, 1), D(2025, 3, 1), None, None, None, None, None)]
    assert a == [tuple(r) for r in twice.collect()]


def test_half_up_ratio(spark):
    df = spark.createDataFrame([(1, 8), (3, 40), (2, 3), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(half_up_ratio("a", "b", 2)).collect()]
    assert got == [0.13, 0.08, 0.67, None]


def test_period_ranges():
    sunday = D(2025, 3, 2)
    assert reports.period_range("this_week", sunday) == (D(2025, 2, 24), sunday)
    assert reports.period_range("last_week", sunday) == (D(2025, 2, 17), D(2025, 2, 23))
    assert reports.period_range("last_30", sunday) == (D(2025, 1, 31), sunday)
    assert reports.period_range("last_month", sunday) == (D(2025, 2, 1), D(2025, 2, 28))
    assert reports.period_range("2024-02", sunday) == (D(2024, 2, 1), D(2024, 2, 29))
    assert reports.period_range("all", sunday) is None
    assert reports.period_range("nonsense", sunday) is None
    assert reports.period_range("custom", sunday, None, "2025-01-05") == (None, D(2025, 1, 5))


def test_job_health_thresholds(spark):
    df = spark.createDataFrame([("a", 24, 0), ("b", 25, 0), ("c", 32, 1), ("d", 33, 1)],
                               "job_id string, screen int, hired int")
    got = dict(reports.job_health(df).select("job_id", "health").collect())
    assert got == {"a": "green", "b": "red", "c": "green", "d": "red"}


def test_latest_by_key_collapses_copies(spark):
    rows = [{"_id": "t1", "batch_id": 3, "Full_name": "A"}, {"_id": "t1", "batch_id": 3, "Full_name": "A"},
            {"_id": "t1", "batch_id": 1, "Full_name": "old"}]
    out = latest_by_key(raw(spark, "talent", rows)).collect()
    assert [(r["_id"], r["batch_id"], r["Full_name"]) for r in out] == [("t1", 3, "A")]


def test_only_rows_with_repeated_keys_move(spark):
    rows = [{"_id": f"t{i}", "batch_id": 1, "Full_name": "one"} for i in range(20)]
    rows += [{"_id": "t3", "batch_id": 2, "Full_name": "new"}, {"_id": None, "batch_id": 1}, {"_id": None, "batch_id": 2},
             {"_id": "t4", "batch_id": 1, "Full_name": "one"}]
    log = raw(spark, "talent", rows).repartition(3, "batch_id", "_id").localCheckpoint()
    out = latest_of_repeated(log)
    key = lambda r: str(tuple(r))
    assert sorted(out.collect(), key=key) == sorted(latest_by_key(log).collect(), key=key)
    assert sorted(latest_of_repeated(log, max_repeated=0).collect(), key=key) == sorted(out.collect(), key=key)
    place = lambda df: {r["_id"]: r["p"] for r in df.select("_id", F.spark_partition_id().alias("p")).collect()}
    before, after = place(log), place(out)
    assert all(after[f"t{i}"] == before[f"t{i}"] for i in range(20) if i not in (3, 4))


def test_candidate_duplicates_need_own_url(spark):
    cand = raw(spark, "candidate", [
        {"_id": "c1", "batch_id": 1, "Job": "j", "Talent": "t1", "linkedin": "u", "Created_Date": "2025-01-01T00:00:00.000Z"},
        {"_id": "c2", "batch_id": 1, "Job": "j", "Talent": "t2", "linkedin": None, "Created_Date": "2025-01-02T00:00:00.000Z"},
        {"_id": "c3", "batch_id": 1, "Job": "j", "Talent": "t1", "linkedin": "u", "Created_Date": "2025-01-03T00:00:00.000Z"},
    ])
    tal = raw(spark, "talent", [{"_id": "t1", "batch_id": 1, "linkedin": "L"}, {"_id": "t2", "batch_id": 1, "linkedin": "L"}])
    got = dict(people.flag_candidate_duplicates(cand, tal).collect())
    assert got == {"c1": False, "c2": False, "c3": True}


def test_land_by_month_keeps_unknown_and_boundary(spark, scratch):
    from hirelens.sources import sinks
    ev = raw(spark, "hiring_event", [
        {"_id": "a", "batch_id": 1, "Created_Date": "2025-02-01T00:00:00.000Z"},
        {"_id": "b", "batch_id": 1, "Created_Date": "2025-01-31T23:59:59.999Z"},
        {"_id": "c", "batch_id": 1, "Created_Date": None},
        {"_id": "d", "batch_id": 1, "Created_Date": "03/01"},
        {"_id": "d", "batch_id": 1, "Created_Date": "03/01"},
    ])
    got = dict(sinks.land_by_month(ev, f"{scratch}/months").collect())
    assert got == {"202502": 1, "202501": 1, "unknown": 3}


def test_month_short_label(spark):
    from hirelens.functions import month_short_label
    df = spark.createDataFrame([(D(2025, 1, 31),), (None,)], "d date")
    assert [r[0] for r in df.select(month_short_label("d")).collect()] == ["Jan 25", None]


def test_filter_scope_by_client_and_recruiter(spark):
    cands = spark.createDataFrame([("c1", "j1"), ("c2", "j2"), ("c3", None)], "candidate_id string, job_id string")
    jobs = spark.createDataFrame([("j1", "k1", "r1"), ("j2", "k2", "r1")],
                                 "job_id string, client_id string, job_recruiter string")
    def ids(df):
        return sorted(r[0] for r in df.collect())
    assert ids(reports.filter_scope(cands, jobs)) == ["c1", "c2", "c3"]
    assert ids(reports.filter_scope(cands, jobs, client="k2")) == ["c2"]
    assert ids(reports.filter_scope(cands, jobs, recruiter="r1", broadcast_max_rows=10)) == ["c1", "c2"]


def test_joins_by_candidate_shuffle_the_events_once(spark):
    from hirelens.config import DEFAULT_SETTINGS
    ev = raw(spark, "hiring_event", [
        {"_id": f"x{i}", "batch_id": 1, "Candidate": "c1", "event_type": kind, "Automation_flow": "f", "Automation_step": step,
         "who_created_event": f"u{i}", "Created_Date": f"2025-03-0{i}T09:00:00.000Z"}
        for i, (kind, step) in enumerate([("Email Sent", "s"), ("Email Replied", "s"), ("Email Sent", "other")], 1)])
    cand = raw(spark, "candidate", [{"_id": "c1", "batch_id": 1, "Job": "j", "Talent": "t"}])
    events = ev_ops.distinct_events(ev, DEFAULT_SETTINGS)
    own = events.withColumn("candidate_id", F.col("Candidate")).withColumn("date_created", F.col("event_time"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = ev_ops.first_touch_of_candidate(ev_ops.resolve_event_keys(events, cand), own)
        out = ev_ops.flag_engagement(out, responses=own)
        plan = out._jdf.queryExecution().executedPlan().toString()
        rows = {r["_id"]: (r.who_created_event_first, r.automation_is_message_replied) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert rows == {"x1": ("u1", True), "x2": ("u1", None), "x3": ("u1", None)}
    assert plan.count("hashpartitioning(coalesce(candidate_id") == 1


def test_gathered_events_stay_in_place_for_joins_by_candidate(spark):
    from hirelens.config import DEFAULT_SETTINGS
    sent = {"batch_id": 1, "Candidate": "c1", "event_type": "Email Sent", "Automation_flow": "f", "Automation_step": "s"}
    ev = raw(spark, "hiring_event", [
        {**sent, "_id": "x1", "who_created_event": "u1", "Nylas_email": "m", "Created_Date": "2025-03-01T09:00:00.000Z"},
        {**sent, "_id": "x1", "who_created_event": "u1", "Nylas_email": "m", "Created_Date": "2025-03-01T09:00:00.000Z"},
        {**sent, "_id": "x2", "duxsoupMessage": "gone", "Created_Date": "2025-03-01T10:00:00.000Z"},
        {**sent, "_id": "x3", "event_type": "Email Replied", "Created_Date": "2025-03-02T09:00:00.000Z"},
        {**sent, "_id": "x4", "Candidate": None, "talent": "t", "Created_Date": "2025-03-01T09:00:00.000Z"},
        {**sent, "_id": "x0", "archived": "True", "Created_Date": "2025-03-02T08:00:00.000Z", "event_type": "Email Replied"}])
    cand = raw(spark, "candidate", [{"_id": "c1", "batch_id": 1, "Job": "j", "Talent": "t"}])
    messages = raw(spark, "outreach_message", [{"_id": "m", "version": "v1"}])
    log = ev.withColumn("is_deleted", ev_ops.deleted_flag(DEFAULT_SETTINGS)).withColumn("event_time", ev_ops.event_time())
    live = ev_ops.drop_deleted_events(log)
    own = live.withColumn("candidate_id", F.col("Candidate")).withColumn("date_created", F.col("event_time"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = ev_ops.gather_by_candidate(live.drop("duxsoupMessage", "Nylas_email"), log, messages)
        out = ev_ops.first_touch_of_candidate(ev_ops.resolve_event_keys(out, cand), own)
        out = ev_ops.flag_engagement(out, responses=own)
        plan = out._jdf.queryExecution().executedPlan().toString()
        rows = sorted((r["_id"], r.is_event_duplicated, r.automation_message_version_id, r.who_created_event_first,
                       r.automation_is_message_replied, r.talent_id) for r in out.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The reply x3 repeats x0, which is deleted but still the first of its day.
    assert rows == [("x1", False, "v1", "u1", True, "t"), ("x2", True, None, "u1", True, "t"),
                    ("x3", True, None, "u1", None, "t"), ("x4", False, None, None, None, "t")]
    assert plan.count("Exchange hashpartitioning(_place") == 1
    assert "Exchange hashpartitioning(coalesce(candidate_id" not in plan
