"""Checks of the raw tables before a refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions import blank
from hirelens.session import fresh_dir, materialize
from hirelens.sources.tables import RawTables

#: Which column of which table names a row of which other table (for lookup, of which kind).
REFERENCES = {
    "job": {"Company": "company", "HiringManager": "hiring_manager", "recruiter_responsible": "staff"},
    "job_goal": {"Job": "job"},
    "talent_email": {"talent": "talent"},
    "candidate": {"Job": "job", "Talent": "talent", "sourcer": "staff", "Stage": "lookup.stages"},
    "hiring_event": {"Candidate": "candidate", "talent": "talent", "job": "job", "event_type": "lookup.EventType",
                     "duxsoupMessage": "outreach_message", "Nylas_email": "outreach_message"},
    "screen_note": {"candidate": "candidate", "recruiter": "staff"},
}


def _references(raw: RawTables, table: str) -> DataFrame:
    """One row for each reference of each row: ``table_name``, ``column_name``, ``target``, ``id`` and the row's ``_id``, ``batch_id``."""
    rows = raw[table]
    batch = F.col("batch_id") if "batch_id" in rows.columns else F.lit(None).cast("long").alias("batch_id")
    # A row is known by its id and batch, so the other columns needn't be compared to find repeats.
    rows = rows.select("_id", batch, *REFERENCES[table]).distinct()
    return rows.select(F.lit(table).alias("table_name"), "_id", "batch_id", F.inline(F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.lit(target).alias("target"), F.col(column).alias("id"))
        for column, target in REFERENCES[table].items()])))


def check_references(raw: RawTables, quarantine: str) -> DataFrame:
    """Per reference, how many rows leave it blank, find their row or point nowhere, and how many ids are missing.

    Rows that point nowhere are written to ``quarantine`` whole, as JSON, each
    with the reference that fails; ids compare exactly.
    """
    spark = raw.spark
    refs = reduce(DataFrame.unionByName, [_references(raw, t) for t in REFERENCES])
    targets = {t for columns in REFERENCES.values() for t in columns.values()}
    known = reduce(DataFrame.unionByName, [
        (raw[t.split(".")[0]].where(F.col("kind") == t.split(".")[1]) if "." in t else raw[t])
        .select(F.lit(t).alias("target"), F.col("_id").alias("id")) for t in sorted(targets)]).distinct()
    keys = ["table_name", "column_name", "target"]
    # Counted per id first: a busy id is one row in the join.  Written once, as the counts and the quarantine both read it.
    per_id = materialize(refs.groupBy(*keys, "id").agg(F.count("*").alias("n")).join(
        known.withColumn("known", F.lit(True)), ["target", "id"], "left"), fresh_dir(spark, "references"))
    is_blank = blank("id")
    missing = F.col("known").isNull() & ~is_blank
    lost = materialize(per_id.where(missing).select(*keys, "id"), fresh_dir(spark, "missing_ids"))
    # Only the names of the failing rows meet the missing ids; whole rows are fetched for those alone.
    dangling = materialize(refs.join(lost, [*keys, "id"]).distinct(), fresh_dir(spark, "dangling"))
    for table, columns in REFERENCES.items():
        rows = raw[table]
        row = F.to_json(F.struct(*[F.col(f"r.{c}") for c in rows.columns]), {"ignoreNullFields": "false"})
        same_row = F.col("r._id").eqNullSafe(F.col("d._id"))
        if "batch_id" in rows.columns:
            same_row &= F.col("r.batch_id").eqNullSafe(F.col("d.batch_id"))
        same_id = reduce(Column.__or__, [(F.col("column_name") == c) & (F.col(f"r.{c}") == F.col("d.id")) for c in columns])
        failing = rows.alias("r").join(dangling.where(F.col("table_name") == table).alias("d"), same_row & same_id)
        failing.select(*keys, "id", row.alias("row")).distinct().write.mode("append").parquet(quarantine)

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    table = F.substring_index("target", ".", 1).alias("target")
    return per_id.groupBy("table_name", "column_name", table).agg(
        F.sum("n").alias("rows"), total(is_blank).alias("blank"), total(F.col("known") & ~is_blank).alias("found"),
        total(missing).alias("dangling"), F.count_if(missing).alias("missing_ids"))
