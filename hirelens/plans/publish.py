"""Publishing the dashboard datasets as Parquet and as JSON.

Each dataset is written by Spark tasks straight to its folder and counted by
reading the written files back, so a count describes what was published,
not what was planned.  No dataset passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.plans import marts
from hirelens.plans.models import Models
from hirelens.sources import sinks


def parquet_marts(m: Models) -> dict[str, tuple[DataFrame, str | None]]:
    """The eight Parquet datasets (all dates) and the column each is sorted by, newest first."""
    return {
        "candidates": (marts.mart_candidates(m), "date_created"),
        "events_monthly": (marts.events_monthly(m), None),
        "events_detail": (marts.mart_events_detail(m, since=None), "date_created"),
        "jobs": (marts.mart_jobs(m), None),
        "clients": (marts.mart_clients(m), None),
        "screens": (marts.mart_screens(m), None),
        "users": (marts.mart_users(m), None),
        "job_goals": (marts.mart_job_goals(m), None),
    }


def json_marts(m: Models, floor: dt.date | None = None, as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """The eight JSON bundle datasets, with the bundle's date floors."""
    s = m.settings
    floor = floor or s.bundle_floor
    as_of = as_of or s.as_of
    return {
        "candidates": marts.mart_candidates(m, since=floor),
        "recent_jobs": marts.mart_recent_jobs(m),
        "events_monthly": marts.events_monthly(m, since=floor.strftime("%Y-%m")),
        "events_recent": marts.mart_events_recent(m, as_of=as_of),
        "clients": marts.mart_clients(m),
        "screens": marts.mart_screens(m, since=floor),
        "users": marts.mart_users(m),
        "job_goals": marts.mart_job_goals(m),
    }


def _counts(spark, written: dict[str, tuple[str, str, object]]) -> DataFrame:
    """(mart, rows) read back from each written dataset."""
    parts = []
    for name, (path, fmt, schema) in written.items():
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.format(fmt).load(path)
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("mart"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def publish_parquet(m: Models, out_dir: str, partitions: int | None = None) -> DataFrame:
    """Write every Parquet mart as zstd Parquet under ``out_dir``; (mart, rows) read back.

    Candidates and event detail are range-partitioned and sorted newest
    first, so the files read back in order.  An empty mart is written as an
    empty dataset that still carries its schema.
    """
    out_dir = out_dir.rstrip("/")
    if partitions is None:
        partitions = int(m.spark.conf.get("spark.sql.shuffle.partitions"))
    written = {}
    for name, (df, sort_col) in parquet_marts(m).items():
        path = f"{out_dir}/{name}"
        sinks.write_parquet(df, path, sort_desc=sort_col, partitions=partitions)
        written[name] = (path, "parquet", df.schema)
    return _counts(m.spark, written)


def publish_json(m: Models, out_dir: str, floor: dt.date | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Write every JSON bundle dataset and the summary under ``out_dir``; (mart, rows) read back.

    In the files NaN, infinities and missing times are null, null fields are
    written, dates are YYYY-MM-DD text and timestamps ISO-8601 text.
    """
    s = m.settings
    floor = floor or s.bundle_floor
    as_of = as_of or s.as_of
    out_dir = out_dir.rstrip("/")
    written = {}
    for name, df in json_marts(m, floor, as_of).items():
        path = f"{out_dir}/{name}"
        sinks.write_json(df, path)
        written[name] = (path, "json", sinks.json_ready(df).schema)
    counts = _counts(m.spark, written)
    write_summary(counts, f"{out_dir}/summary", floor, as_of)
    return counts


SUMMARY_TOTALS = (
    ("total_jobs", "recent_jobs"), ("total_candidates", "candidates"), ("total_events_monthly", "events_monthly"),
    ("total_users", "users"), ("total_clients", "clients"),
)


def summary(counts: DataFrame, floor: dt.date, as_of: dt.date) -> DataFrame:
    """One row: generation time, period range and five dataset totals."""
    totals = counts.agg(*[
        F.coalesce(F.sum(F.when(F.col("mart") == mart, F.col("rows"))), F.lit(0)).cast("long").alias(name)
        for name, mart in SUMMARY_TOTALS])
    return totals.select(
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss").alias("generated_at"),
        F.lit(floor.strftime("%Y-%m")).alias("period_from"), F.lit(as_of.strftime("%Y-%m")).alias("period_to"),
        *[name for name, _ in SUMMARY_TOTALS])


def write_summary(counts: DataFrame, path: str, floor: dt.date, as_of: dt.date) -> None:
    summary(counts, floor, as_of).coalesce(1).write.mode("errorifexists").json(path)
