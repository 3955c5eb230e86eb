"""Session helpers: the shared work folder and materialised tables."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only
    a local-mode session without the setting gets a fresh local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="hirelens-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder of this application under the shared folder."""
    app = spark.sparkContext.applicationId
    return "/".join([shared_dir(spark), "hirelens", app, *parts])


def lasting_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder that later applications find again."""
    return "/".join([shared_dir(spark), "hirelens", "lasting", *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder of this application for one sink run."""
    return run_dir(spark, "out", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Writes inside remove their shuffle files when they end.

    Otherwise the files stay until the driver happens to collect garbage, and
    a job of many writes fills the executors' disks.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage.

    A lost executor then re-reads the written files instead of recomputing
    the plan, and later readers prune columns at the scan.
    """
    with shuffles_removed(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
