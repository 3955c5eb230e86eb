"""Loading raw tables from a folder of Parquet exports.

``<folder>/<table>.parquet`` holds each raw table.  Goals, screen notes and
messages may be missing and then read as empty tables; any other missing
table is an error, so a failed export never publishes empty datasets.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.session import fresh_dir, materialize
from hirelens.sources import scans
from hirelens.sources.schemas import FLAG_COLUMNS, raw_schema


OPTIONAL_TABLES = frozenset({"job_goal", "screen_note", "outreach_message"})


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema; an absent optional table is empty."""
    schema = raw_schema(table)
    try:
        return spark.read.schema(schema).parquet(table_path(folder, table))
    except AnalysisException as exc:
        if table in OPTIONAL_TABLES and exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def _listing(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """(name, is_folder) of the entries of ``folder``; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [(st.getPath().getName(), st.isDirectory()) for st in fs.listStatus(hpath)]


def folder_state(spark: SparkSession, folder: str) -> tuple:
    """Name, time and size of the entries of a folder: changes when a table is landed again."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = fs.listStatus(hpath) if fs.exists(hpath) else []
    return tuple(sorted((e.getPath().getName(), e.getModificationTime(), e.getLen()) for e in entries))


@dataclass(frozen=True)
class Loaded:
    """A raw table, where it came from ('csv', 'months', 'json', 'parquet' or 'none'), and what could not be read."""
    table: DataFrame
    source: str
    unreadable: tuple[str, ...] = ()
    bad_lines: int = 0


def load_export(spark: SparkSession, folder: str, table: str) -> Loaded:
    """Load one raw table from the best source landed in ``folder``.

    In order: a CSV export named after the table (any letter case, ``.csv``
    or ``.csv.gz``); monthly files, as JSON arrays in ``<table>_months/`` or as
    Parquet in ``<table>_shards/`` (one sub-folder per month, columns may
    drift); JSON arrays in ``<table>.json``; Parquet ``<table>.parquet``.  A
    source with nothing readable gives way to the next; sources are never
    mixed.  Every source is read with the declared schema.  An optional table
    with no source is empty, any other one is an error.
    """
    folder = folder.rstrip("/")
    schema, flags = raw_schema(table), FLAG_COLUMNS.get(table, ())
    names = {name.lower(): f"{folder}/{name}" for name, _ in _listing(spark, folder)}
    tried: list[str] = []
    for suffix in (".csv.gz", ".csv"):
        if path := names.get(f"{table.lower()}{suffix}"):
            try:
                scan = scans.scan_csv(spark, path, schema)
                # Text is parsed in full here, so damage anywhere in the file shows before the table is used.
                return Loaded(materialize(scan.rows, fresh_dir(spark, f"raw-{table}")), "csv", tuple(tried),
                              scan.malformed_count().first()[0])
            except (PySparkException, Py4JJavaError) as exc:
                if not any(reason in str(exc) for reason in scans.BROKEN_ARCHIVE):
                    raise
                tried.append(path)
    for source, name in (("months", f"{table}_months"), ("shards", f"{table}_shards"), ("json", f"{table}.json")):
        if not (path := names.get(name.lower())):
            continue
        if source == "shards":
            union = scans.union_shards(spark, scans.list_folders(spark, path))
            tried += [shard for shard, _ in union.skipped]
            have = set(union.table.columns)
            rows = union.table.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                                        for f in schema.fields])
            if not union.skipped or not rows.isEmpty():
                return Loaded(rows, "months", tuple(tried))
        else:
            scan = scans.scan_json_files(spark, path, schema, fresh_dir(spark, f"raw-{table}"), flags)
            tried += scan.unreadable
            if not scan.unreadable or not scan.rows.isEmpty():
                return Loaded(scan.rows, source, tuple(tried), scan.bad_records)
    source = "parquet" if f"{table.lower()}.parquet" in names else "none"
    return Loaded(read_raw(spark, folder, table), source, tuple(tried))


def load_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table from the best source landed in ``folder``."""
    return load_export(spark, folder, table).table


class RawTables:
    """The raw tables of one export folder, read lazily and at most once each."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            if self.folder:
                self._cache[table] = read_raw(self.spark, self.folder, table)
            else:
                self._cache[table] = self.spark.createDataFrame([], raw_schema(table))
        return self._cache[table]

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "RawTables":
        """Raw tables given as DataFrames; absent tables are empty."""
        tables = cls(spark, folder="")
        for name, df in frames.items():
            tables._cache[name] = df
        return tables


def read_mart(spark: SparkSession, folder: str, name: str, view: bool = True) -> DataFrame:
    """A published Parquet mart by name (``<folder>/<name>``), also registered as a temporary view."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}")
    if view:
        df.createOrReplaceTempView(name)
    return df
