"""Forgetting inactive people: what goes, what stays, and that a second run finds nothing more."""

from __future__ import annotations

import datetime as dt

import pytest

from hirelens.operators.people import talent_identities
from hirelens.plans.models import Models
from hirelens.plans.retention import purge_inactive
from hirelens.sources.schemas import raw_schema
from hirelens.sources.tables import RawTables, read_raw
from tests.conftest import data_dir

AS_OF = dt.date(2026, 7, 15)
OLD, LIMIT = "2024-07-14T23:59:59.999Z", "2024-07-15T00:00:00.000Z"
TABLES = ("talent", "talent_email", "candidate", "hiring_event", "screen_note", "outreach_message")


def purge(spark, frames, folder):
    raw = RawTables.from_frames(spark, frames)
    report = purge_inactive(raw, talent_identities(Models(spark, raw, store=f"{folder}/models").talent), AS_OF, 24,
                            f"{folder}/out")
    return ({r["table_name"]: (r["before"], r["removed"], r["kept"]) for r in report.collect()},
            {t: read_raw(spark, f"{folder}/out", t) for t in TABLES})


def test_removes_inactive_people_with_all_that_refers_to_them(spark, scratch):
    rows = {
        "talent": [
            {"_id": "idle", "batch_id": 1, "Created_Date": OLD}, {"_id": "idle", "batch_id": 1, "Created_Date": OLD},
            {"_id": "busy", "batch_id": 1, "Created_Date": OLD},
            # Active through the other record of the same person.
            {"_id": "twin", "batch_id": 1, "Created_Date": OLD, "LinkedinMainID": "x"},
            {"_id": "twin2", "batch_id": 1, "Modified_Date": LIMIT, "LinkedinMainID": "x"},
            {"_id": "undated", "batch_id": 1, "Created_Date": "soon"}],
        "talent_email": [{"_id": "m1", "talent": "idle"}, {"_id": "m2", "talent": ""}, {"_id": "m3", "talent": None}],
        # One application first belonged to an inactive person, then to an active one.
        "candidate": [{"_id": "moved", "batch_id": 1, "Talent": "idle"}, {"_id": "moved", "batch_id": 2, "Talent": "busy"},
                      {"_id": "own", "batch_id": 1, "Talent": "busy"}],
        "hiring_event": [
            {"_id": "e1", "batch_id": 1, "talent": "idle", "duxsoupMessage": "only"},
            {"_id": "e2", "batch_id": 1, "Candidate": "moved", "Nylas_email": "both", "Created_Date": OLD},
            {"_id": "e3", "batch_id": 1, "Candidate": "own", "Nylas_email": "both", "Created_Date": LIMIT},
            {"_id": "e4", "batch_id": 1, "talent": "", "Candidate": None}],
        "screen_note": [{"_id": "s1", "candidate": "moved"}, {"_id": "s2", "candidate": "own"}],
        "outreach_message": [{"_id": "only"}, {"_id": "both"}, {"_id": "never named"}],
    }
    frames = {t: spark.createDataFrame([tuple(r.get(c) for c in raw_schema(t).names) for r in found], raw_schema(t))
              for t, found in rows.items()}
    report, kept = purge(spark, frames, scratch)
    assert report == {"talent": (6, 2, 4), "talent_email": (3, 1, 2), "candidate": (3, 1, 2), "hiring_event": (4, 2, 2),
                      "screen_note": (2, 1, 1), "outreach_message": (3, 1, 2)}
    assert {t: sorted(r["_id"] for r in df.collect()) for t, df in kept.items()} == {
        "talent": ["busy", "twin", "twin2", "undated"], "talent_email": ["m2", "m3"], "candidate": ["moved", "own"],
        "hiring_event": ["e3", "e4"], "screen_note": ["s2"], "outreach_message": ["both", "never named"]}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_a_second_run_removes_nothing(spark, scratch, name):
    first, kept = purge(spark, {t: read_raw(spark, data_dir(name), t) for t in TABLES}, f"{scratch}/first")
    assert sum(removed for _, removed, _ in first.values()) > 0
    second, _ = purge(spark, kept, f"{scratch}/second")
    assert {t: (left, 0, left) for t, (_, _, left) in first.items()} == second


def test_empty_tables(spark, scratch):
    report, _ = purge(spark, {}, scratch)
    assert report == {t: (0, 0, 0) for t in TABLES}
