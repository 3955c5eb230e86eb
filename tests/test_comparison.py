"""Comparing two versions of a table, and the marts of two runs."""

from __future__ import annotations

from hirelens.plans import comparison, queries
from hirelens.plans.models import Models
from hirelens.sources.tables import RawTables
from tests.conftest import data_dir


def test_changed_rows_tells_added_removed_and_changed_apart(spark):
    schema = "a string, b string, n int"
    earlier = spark.createDataFrame(
        [("same", "x", 1), ("same null", None, None), (None, None, 1), ("gone", None, 1), ("text", "x", None)], schema)
    later = spark.createDataFrame(
        [("same", "x", 1), ("same null", None, None), (None, None, 2), ("new", None, None), ("text", "x", 3)], schema)
    found = comparison.changed_rows(earlier, later, ("a", "b")).collect()
    assert {(r["a"], r["b"]): r["change"] for r in found} == {
        (None, None): "changed", ("gone", None): "removed", ("new", None): "added", ("text", "x"): "changed"}


def test_a_run_compared_with_itself_shows_only_same(spark, scratch):
    folder = data_dir("odd")
    rows = comparison.compare_marts(Models(spark, RawTables(spark, folder)), Models(spark, RawTables(spark, folder)),
                                    scratch).collect()
    assert len(rows) == len(comparison.MART_KEYS)
    assert all(r["earlier"] == r["later"] == r["same"] and r["added"] == r["removed"] == r["changed"] == 0 for r in rows)
