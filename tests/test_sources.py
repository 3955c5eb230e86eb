"""Scans and sinks on small hand-made files, with drifting and malformed input."""

from __future__ import annotations

import gzip
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from hirelens.session import materialize
from hirelens.sources import sinks


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_json_sink_keeps_nulls_and_cleans_values(spark, scratch):
    import datetime as dt
    df = spark.createDataFrame([(float("nan"), dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 2, 3, 4, 5, 6000),
                                 dt.date(2025, 1, 3), None)],
                               "x double, midnight timestamp, t timestamp, d date, s string")
    sinks.write_json(df, f"{scratch}/j")
    line = spark.read.text(f"{scratch}/j").collect()[0][0]
    assert json.loads(line) == {"x": None, "midnight": "2025-01-02", "t": "2025-01-02T03:04:05.006Z",
                                "d": "2025-01-03", "s": None}


def test_write_parquet_sorted_newest_first(spark, scratch):
    import datetime as dt
    days = [dt.date(2025, 1, d) for d in (5, 1, 9, 3)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "date_created date")
    sinks.write_parquet(df, f"{scratch}/p", sort_desc="date_created", partitions=2)
    back = spark.read.parquet(f"{scratch}/p").withColumn("f", F.input_file_name()).collect()
    by_file = {}
    for r in back:
        by_file.setdefault(r["f"], []).append(r["date_created"])
    ordered = [d for f in sorted(by_file) for d in by_file[f]]
    assert ordered == sorted([d for d in days if d], reverse=True) + [None]


def test_read_mart_registers_a_view(spark, scratch):
    from hirelens.sources.tables import read_mart
    spark.createDataFrame([("j1",)], "job_id string").write.parquet(f"{scratch}/jobs")
    read_mart(spark, scratch, "jobs")
    assert spark.sql("SELECT count(*) FROM jobs").collect()[0][0] == 1


def test_load_raw_picks_the_best_source(spark, scratch):
    from hirelens.sources.tables import load_raw
    folder = _local(scratch)
    os.makedirs(folder, exist_ok=True)
    # Made-up export: a CSV named in another letter case wins over JSON and Parquet.
    with gzip.open(f"{folder}/Hiring_Event.csv.gz", "wb") as f:
        f.write(b'"_id","batch_id","Content"\n"e1","3","a\nb"\n"e2","",""\n')
    with open(f"{folder}/hiring_event.json", "w") as f:
        f.write('[{"_id": "json"}]')
    ev = {r["_id"]: r for r in load_raw(spark, scratch, "hiring_event").collect()}
    assert set(ev) == {"e1", "e2"} and ev["e1"]["batch_id"] == 3 and ev["e1"]["Content"] == "a\nb"
    assert ev["e2"]["batch_id"] is None and ev["e2"]["Content"] is None
    # Shards with drifting columns.
    spark.createDataFrame([("t1", "A")], "_id string, Full_name string").write.parquet(f"{scratch}/talent_shards/m=2024-12")
    spark.createDataFrame([("t2", "x", 5)], "_id string, linkedin string, batch_id long").write.parquet(
        f"{scratch}/talent_shards/m=2025-01")
    tal = {r["_id"]: r for r in load_raw(spark, scratch, "talent").collect()}
    assert tal["t1"]["Full_name"] == "A" and tal["t1"]["linkedin"] is None and tal["t2"]["batch_id"] == 5
    # JSON only, then nothing at all.
    with open(f"{folder}/staff.json", "w") as f:
        f.write('[{"_id": "s1", "First_Name": "Ana"}]')
    assert [r["First_Name"] for r in load_raw(spark, scratch, "staff").collect()] == ["Ana"]
    with open(f"{folder}/candidate.json", "w") as f:
        f.write('[{"_id": "c1", "archived": true, "disqualified": false}]')
    c = load_raw(spark, scratch, "candidate").collect()[0]
    assert (c["archived"], c["disqualified"]) == ("True", "False")
    assert load_raw(spark, scratch, "job_goal").count() == 0


def test_load_export_falls_back_and_reports(spark, scratch):
    from hirelens.sources.tables import load_export
    folder = _local(scratch)
    os.makedirs(f"{folder}/staff_months/month=2025-01")
    # Made-up damage: no gzip data, and a JSON array that breaks off.
    with open(f"{folder}/staff.csv.gz", "w") as f:
        f.write("no gzip data")
    with open(f"{folder}/staff_months/month=2025-01/a.json", "w") as f:
        f.write('[{"_id": "s1"}, {"_id": "s2"}]')
    with open(f"{folder}/staff_months/month=2025-01/b.json", "w") as f:
        f.write('[{"_id": "s3"}, {"_id":')
    with open(f"{folder}/staff.json", "w") as f:
        f.write('[{"_id": "old"}]')
    found = load_export(spark, scratch, "staff")
    assert (found.source, found.bad_lines) == ("months", 0)
    assert sorted(r["_id"] for r in found.table.collect()) == ["s1", "s2"]
    assert [name.rsplit("/", 1)[1] for name in found.unreadable] == ["staff.csv.gz", "b.json"]


def test_load_export_fails_without_a_required_table(spark, scratch):
    from pyspark.errors import AnalysisException
    from hirelens.sources.tables import load_export
    assert load_export(spark, scratch, "job_goal").source == "none"
    with pytest.raises(AnalysisException):
        load_export(spark, scratch, "hiring_event")


def test_a_finished_write_leaves_no_shuffle_files(spark, scratch):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    materialize(spark.range(1000).repartition(3, "id"), scratch)
    deadline = time.time() + 20
    while disk.getAllFiles().size() > before and time.time() < deadline:
        time.sleep(0.2)
    assert disk.getAllFiles().size() <= before
