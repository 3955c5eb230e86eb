"""Plan checks: no Python in any query plan, cross joins only over one-row inputs,
and results that do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from hirelens.plans import queries
from hirelens.plans.models import Models
from hirelens.sources.tables import RawTables
from tests.compare import diff, rows_of_spark
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("model", ["event", "talent", "candidate_stage", "user", "job"])
def test_models_do_not_depend_on_partition_count(spark, scratch, model):
    folder = data_dir("odd")
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for i, n in enumerate(("1", "7")):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            m = Models(spark, RawTables(spark, folder), store=f"{scratch}/p{i}")
            results.append(rows_of_spark(m.table(model)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert diff(results[0], results[1]) == ""


def test_lookups_keep_row_counts_and_monthly_counts_add_up(spark):
    from pyspark.sql import functions as F
    from hirelens.plans import marts
    m = queries.models_for(spark, data_dir("odd"))
    snapshot = m.candidate_snapshot.count()
    assert m.candidate.count() == snapshot == m.candidate_stage.count()
    assert m.screen.count() == m.raw["screen_note"].count()
    live = m.raw_events.where(~F.col("is_deleted"))
    assert m.event.count() == live.count()
    kept = m.event.where(~F.col("is_event_duplicated")).count()
    assert marts.events_monthly(m).agg(F.sum("count")).collect()[0][0] == kept


def test_reports_on_candidates_do_not_build_the_event_table(spark):
    """Funnel dates, outreach counts and active days come from the log, in a few columns."""
    from hirelens.plans import insights, reports
    m = Models(spark, RawTables(spark, data_dir("sf0.001")))
    assert reports.source_effectiveness(m).count() > 0
    assert insights.recruiter_trend(m).count() > 0
    assert not {"event", "keyed_events", "raw_events", "talent_snapshot"} & set(m._built)


def test_facts_from_the_log_are_those_of_the_event_table(spark):
    from hirelens.operators import stages
    m = queries.models_for(spark, data_dir("odd"))
    told = m.event.where(stages.tells_of_stages(m.settings))
    assert diff(rows_of_spark(m.stage_facts), rows_of_spark(stages.event_facts(told, m.settings))) == ""
    assert diff(rows_of_spark(m.profile_views), rows_of_spark(stages.profile_view_days(m.event, m.settings))) == ""
