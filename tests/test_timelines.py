"""Histories, similar names, outreach analyses and the dashboard from published files."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F
from hirelens.operators.similar_names import similar_name_pairs
from hirelens.plans import insights, integrity, queries, reports
from hirelens.plans.models import Models
from tests.compare import diff, rows_of_spark
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def one_error_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1
    places = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
    return len(places) == 1 or (len(places) == 2 and places[1] == places[0] + 1
                                and a[places[0]] == b[places[1]] and a[places[1]] == b[places[0]])


def test_finds_exactly_the_names_one_error_apart(spark):
    rng = random.Random(4)
    names = sorted({"".join(rng.choices("aábc", k=rng.randint(1, 6))) for _ in range(400)} | {"ann" * 400, "ann" * 400 + "x"})
    found = similar_name_pairs(spark.createDataFrame([(n, n) for n in names], "name_id string, name string"))
    got = sorted(tuple(sorted(r)) for r in found.collect())
    assert got == [p for p in itertools.combinations(names, 2) if one_error_apart(*p)]


def test_removal_effect_of_a_three_step_chain():
    # Half of the paths go from a to b; b gets everyone hired, a alone only every second one.
    steps = {(insights.START, "a"): 4, ("a", "b"): 2, ("a", insights.HIRED): 1, ("a", insights.LOST): 1,
             ("b", insights.HIRED): 2}
    assert insights.conversion_chance(steps) == pytest.approx(0.75)
    assert insights.conversion_chance(steps, "b") == pytest.approx(0.25)
    assert insights.conversion_chance(steps, "a") == pytest.approx(0)


def test_people_reached_stays_close_to_exact_counts(spark, folder):
    m = queries.models_for(spark, folder)
    sent = m.event.where(~F.col("is_event_duplicated") & (F.col("talent_id") != "")
                         & F.col("event_type").isin(*insights.SENT_TYPES))
    got = {r.month: r for r in queries.people_reached(spark, folder).where("level = 1").collect()}
    want = sent.groupBy(F.date_format("date_created", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("messages"), F.countDistinct("talent_id").alias("people")).collect()
    assert len(got) == len(want)
    for r in want:
        assert got[r.month].messages == r.messages
        assert got[r.month].people == pytest.approx(r.people, rel=0.05)


def test_every_tab_is_the_same_from_published_files(spark, folder, scratch):
    got = queries.dashboard_from_marts(spark, folder, scratch)
    assert diff(rows_of_spark(got), rows_of_spark(reports.dashboard(queries.models_for(spark, folder)))) == ""
    published = Models.published(spark, scratch)
    for name in ("client_delivery", "client_hiring_velocity", "conversion_trend", "client_goals"):
        assert diff(rows_of_spark(getattr(reports, name)(published)),
                    rows_of_spark(getattr(queries, name)(spark, folder))) == "", name
    with pytest.raises(LookupError, match="event"):
        reports.outreach_performance(published)


def test_rows_that_point_nowhere_are_set_aside(spark, folder, scratch):
    counts = integrity.check_references(queries.models_for(spark, folder).raw, scratch)
    kept = spark.read.parquet(scratch).groupBy("table_name", "column_name").count()
    want = counts.where("dangling > 0").select("table_name", "column_name", F.col("dangling").alias("count"))
    assert diff(rows_of_spark(kept), rows_of_spark(want)) == ""
    # The counts come from the saved ids; the raw tables are not read again for them.
    assert not [f for f in counts.inputFiles() if "hiring_event" in f]
