"""Sinks: Parquet marts, JSON datasets, month-partitioned landing, table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.session import shuffles_removed


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system behind it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


MAX_RECORDS_PER_FILE = 2_000_000


def write_parquet(df: DataFrame, path: str, sort_desc: str | None = None, partitions: int | None = None,
                  max_records_per_file: int = MAX_RECORDS_PER_FILE, mode: str = "errorifexists") -> None:
    """Publish ``df`` as zstd Parquet, optionally sorted newest first by ``sort_desc``.

    Sorting uses a range repartition so each file holds one slice of the
    order and files together read back in order; the first column is a
    second range key, so a busy day is cut across tasks.  Files are cut at ``max_records_per_file`` rows so a large
    slice still gives files of a servable size.  An existing dataset at
    ``path`` is an error unless ``mode`` says otherwise.
    """
    out = df
    if sort_desc is not None:
        n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
        order = F.col(sort_desc).desc_nulls_last()
        out = df.repartitionByRange(n, order, F.col(df.columns[0])).sortWithinPartitions(order, F.col(df.columns[0]))
    with shuffles_removed(df.sparkSession):
        (out.write.mode(mode).option("compression", "zstd").option("maxRecordsPerFile", max_records_per_file)
            .parquet(path))


def land_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Land a raw table as JSON Lines; NULL fields are left out of each record."""
    with shuffles_removed(df.sparkSession):
        df.write.mode(mode).json(path)


def json_ready(df: DataFrame) -> DataFrame:
    """Values as the JSON bundle wants them.

    NaN and infinities become null; dates become YYYY-MM-DD text; timestamps
    become ISO-8601 UTC text, date only when the time is exactly midnight.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c) | c.isin(float("inf"), float("-inf")), F.lit(None)).otherwise(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.TimestampType):
            c = iso_utc_text(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def iso_utc_text(ts):
    """ISO-8601 UTC text of a timestamp, independent of the session zone.

    Midnight gives the date alone, as the bundle's readers expect.
    """
    micros = F.unix_micros(ts)
    day_us = F.lit(86_400_000_000)
    days = F.floor(micros / day_us).cast("int")
    rest = micros - days.cast("long") * day_us
    day_text = F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")
    clock = F.format_string("%sT%02d:%02d:%02d.%03dZ", day_text, (rest / 3_600_000_000).cast("int"),
                            (rest % 3_600_000_000 / 60_000_000).cast("int"), (rest % 60_000_000 / 1_000_000).cast("int"),
                            (rest % 1_000_000 / 1000).cast("int"))
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(rest == 0, day_text).otherwise(clock)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a JSON dataset with null fields kept."""
    with shuffles_removed(df.sparkSession):
        json_ready(df).write.mode(mode).option("ignoreNullFields", "false").json(path)


def month_of_text(col: str = "Created_Date"):
    """YYYYMM from the first seven characters of the text; 'unknown' when too short."""
    c = F.col(col)
    return F.when(c.isNull() | (F.length(c) < 7), F.lit("unknown")).otherwise(
        F.regexp_replace(F.substring(c, 1, 7), "-", ""))


def write_month_partitions(df: DataFrame, path: str, month: str = "month", spread: str = "_id") -> None:
    """Write ``df`` partitioned by ``month``, replacing only the months present in ``df``.

    Rows are range-partitioned on (month, ``spread``): a large month is cut
    across many tasks and small months share one, so no task holds a whole
    month and each month gets few files.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, F.col(month), F.col(spread))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(month).parquet(path))


def land_by_month(df: DataFrame, path: str, col: str = "Created_Date") -> DataFrame:
    """Write ``df`` partitioned by creation month, replacing only the months landed.

    Rows without a usable month go to the ``unknown`` partition.  Returns the
    rows per month read back from what was written.
    """
    out = df.withColumn("month", month_of_text(col))
    write_month_partitions(out, path)
    spark = df.sparkSession
    landed = spark.read.schema(out.schema).parquet(path)
    return landed.groupBy(F.col("month").cast("string").alias("month")).agg(F.count(F.lit(1)).alias("rows"))


def publish_version(df: DataFrame, root: str, version: str) -> DataFrame:
    """Write ``df`` as a new version folder of a table and read it back.

    A version is written once; the table being read is never overwritten.
    Writing a version that already committed returns the committed data, so
    a replayed run is harmless.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/version={version}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        with shuffles_removed(spark):
            df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
