"""Data retention: forgetting people who have not been active for a long time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import nonblank, nullif_blank, spread_key, utc_day, utc_ts
from hirelens.session import fresh_dir, materialize
from hirelens.sources.sinks import write_parquet
from hirelens.sources.tables import RawTables, table_path

#: Which columns of each table name a talent or a candidate.
OWNERS = {
    "talent": {"_id": "talent"},
    "talent_email": {"talent": "talent"},
    "candidate": {"Talent": "talent"},
    "hiring_event": {"talent": "talent", "Candidate": "candidate"},
    "screen_note": {"candidate": "candidate"},
}
MESSAGE_COLUMNS = ("duxsoupMessage", "Nylas_email")


def _last_activity(raw: RawTables) -> DataFrame:
    """``kind``, ``id`` and ``day``: the latest readable date of all rows that name a talent or candidate."""
    found = None
    for table, columns in OWNERS.items():
        day = utc_day(F.greatest(utc_ts("Created_Date"), utc_ts("Modified_Date"))).alias("day")
        rows = raw[table].select(day, F.inline(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id")) for column, kind in columns.items()])))
        rows = rows.where(nonblank("id")).groupBy("kind", "id").agg(F.max("day").alias("day"))
        found = rows if found is None else found.unionByName(rows)
    return found.groupBy("kind", "id").agg(F.max("day").alias("day"))


def inactive_ids(raw: RawTables, identities: DataFrame, as_of: dt.date, months: int) -> DataFrame:
    """``kind`` and ``id`` of the talents and candidates of everyone without activity in the ``months`` before ``as_of``.

    ``identities`` gives the ``person_id`` of each ``talent_id``.  A candidate
    belongs to the people of all its versions.  People without any readable
    date are not judged.
    """
    owned = identities.select("person_id", F.lit("talent").alias("kind"), F.col("talent_id").alias("id"))
    applications = raw["candidate"].select(F.col("Talent").alias("talent_id"), F.col("_id").alias("id")).where(
        nonblank("talent_id") & nonblank("id")).distinct()
    owned = owned.unionByName(applications.join(identities, "talent_id").select(
        "person_id", F.lit("candidate").alias("kind"), "id").distinct())
    owned = materialize(owned.join(_last_activity(raw), ["kind", "id"], "left"), fresh_dir(owned.sparkSession, "owned-ids"))
    gone = owned.groupBy("person_id").agg(F.max("day").alias("last")).where(F.col("last") < F.add_months(F.lit(as_of), -months))
    return owned.join(gone, "person_id", "left_semi").select("kind", "id").distinct()


def _without(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` is not among ``ids``; blank values never are, and are spread over the tasks."""
    ids = ids.select(F.col("id").alias("_gone"))
    return rows.join(ids, spread_key(nullif_blank(column), "_id") == F.col("_gone"), "left_anti")


def purge_inactive(raw: RawTables, identities: DataFrame, as_of: dt.date, months: int, out_dir: str) -> DataFrame:
    """Write the tables that hold personal data to ``out_dir`` without people inactive in the ``months`` before ``as_of``.

    All rows of such a person go, in every version and also where they belong
    to someone else too.  A message goes when events that named it have gone
    and none that is left names it.  The source tables stay as they are.
    ``<out_dir>/purged`` is written last, so tables beside it are complete and
    may take the place of the old ones.  Returns its rows: per table the number
    of rows before, removed and kept.  Purging the result again removes nothing.
    """
    spark = identities.sparkSession
    out_dir = out_dir.rstrip("/")
    gone = materialize(inactive_ids(raw, identities, as_of, months), fresh_dir(spark, "inactive-ids"))

    def write(table: str, rows: DataFrame) -> DataFrame:
        write_parquet(rows, table_path(out_dir, table))
        return spark.read.schema(raw[table].schema).parquet(table_path(out_dir, table))

    kept = {}
    for table, columns in OWNERS.items():
        rows = raw[table]
        for column, kind in columns.items():
            rows = _without(rows, column, gone.where(F.col("kind") == kind))
        kept[table] = write(table, rows)

    def named(events: DataFrame) -> DataFrame:
        return events.select(F.explode(F.array(*MESSAGE_COLUMNS)).alias("id")).where(nonblank("id")).distinct()

    unnamed = named(raw["hiring_event"]).join(named(kept["hiring_event"]), "id", "left_anti")
    kept["outreach_message"] = write("outreach_message", _without(raw["outreach_message"], "_id", unnamed))

    counts = [(table, raw[table].count(), rows.count()) for table, rows in kept.items()]
    report = spark.createDataFrame([(t, before, before - left, left) for t, before, left in counts],
                                   "table_name string, before long, removed long, kept long")
    write_parquet(report.coalesce(1), f"{out_dir}/purged")
    return spark.read.parquet(f"{out_dir}/purged")
