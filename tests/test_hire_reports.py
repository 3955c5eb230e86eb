"""Hiring-speed and conversion reports on hand-made candidates, and reports over published marts."""

from __future__ import annotations

import datetime as dt

import pytest

from hirelens.operators import people
from hirelens.operators.components import connected_components
from hirelens.plans import queries, reports
from hirelens.plans.models import Models
from hirelens.sources.tables import RawTables, read_raw
from tests.compare import diff, rows_of_spark
from tests.conftest import data_dir

DAY = dt.date(2025, 1, 1)
CANDIDATES = ("candidate_id string, job_id string, stage_current_type string, is_candidate_archived boolean, "
              "is_candidate_disqualified boolean, date_created date, date_contacted date, date_screen date, "
              "date_screen_actual date, date_interview date, date_offer date, date_hired date")


def hired(name, days, *, archived=False, kind="Hired"):
    """A candidate hired after ``days``, contacted on the first day and screened two days later."""
    day = lambda n: DAY + dt.timedelta(days=n)
    return (name, "j", kind, archived, False, DAY, DAY, day(2), day(2), day(3), day(6), day(days))


def models(spark, candidates, goals=()):
    m = Models(spark, RawTables.from_frames(spark, {}))
    jobs = [("j", "Job", "c", "Client", None, None, DAY, False, False)]
    m._built = {
        "mart_candidates": spark.createDataFrame(candidates, CANDIDATES),
        "mart_jobs": spark.createDataFrame(jobs, "job_id string, job_title string, client_id string, client_name string, "
                                                 "job_recruiter string, job_sourcer string, date_created date, "
                                                 "is_job_archived boolean, test boolean"),
        "job_goal": spark.createDataFrame(list(goals), "goal_id string, job_id string, goal_number int"),
        "client": spark.createDataFrame([("c", "Client", False, False)], "client_id string, client_name string, "
                                                                         "is_client_archived boolean, test boolean"),
    }
    return m


def test_hiring_speed(spark):
    m = models(spark, [hired("a", 0), hired("b", 1), hired("c", 364), hired("d", 365), hired("e", 9, archived=True)])
    months = {r.month: (r.avg_tth, r.min_tth, r.max_tth, r.hires) for r in reports.time_to_hire_monthly(m).collect()}
    assert months == {"2025-01": (1, 1, 1, 1), "2025-12": (364, 364, 364, 1)}  # 0 and 365 days are outliers
    assert reports.avg_time_to_hire(m).first()[0] == 182  # 182.5, to the even number
    assert {r.month: r.hires for r in reports.hiring_trend(m).collect()} == {"2025-01": 2, "2025-12": 1, "2026-01": 1}
    assert tuple(reports.time_to_hire_kpis(m).first()) == (182, 2, 3)
    durations = {r.step: r.days for r in reports.stage_durations(m).collect()}
    assert durations == {"contacted_to_screen": 2, "screen_to_interview": 1, "interview_to_offer": 3,
                         "offer_to_hired": 176}  # 176.5; created_to_contacted is 0 and left out


def test_one_month_with_several_hires(spark):
    m = models(spark, [hired("a", 2), hired("b", 5), hired("c", 31)])
    months = {r.month: tuple(r)[1:] for r in reports.time_to_hire_monthly(m).collect()}
    assert months == {"2025-01": (4, 2, 5, 2), "2025-02": (31, 31, 31, 1)}  # 3.5 is rounded to the even 4


def test_conversion_counts_people_turned_down(spark):
    turned_down = ("x", "j", "Contacted", True, False, DAY, DAY, None, None, None, None, None)
    rows = {r.step: (r.reached, r.per_hire) for r in
            reports.stage_conversion(models(spark, [hired("a", 3), turned_down])).collect()}
    assert rows["Contacted"] == (2, 2.0) and rows["Hired"] == (1, 1.0)


def test_fill_rate_of_a_goal_counted_per_hire(spark):
    m = models(spark, [hired(n, 3) for n in "abc"], [("g", "j", 2)])
    row = reports.client_fill_rate(m).first()
    assert (row.goal, row.filled, row.fill_rate, row.band) == (6, 3, 50.0, "orange")


@pytest.mark.parametrize("period", ["2025-13", "0000-01", "2025-1x", "nonsense"])
def test_unknown_period_is_no_filter(period):
    assert reports.period_range(period, DAY) is None


def test_missing_required_table_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_raw(spark, scratch, "hiring_event")
    assert read_raw(spark, scratch, "job_goal").count() == 0


def test_two_models_of_one_folder_do_not_share_files(spark):
    raw = RawTables(spark, data_dir("sf0.001"))
    one, two = Models(spark, raw), Models(spark, raw)
    want = one.job.count()
    assert two.job.count() == want == one.job.count() and one.store != two.store


def test_overview_reads_published_files_alone(spark, scratch):
    folder = data_dir("odd")
    got = queries.overview_from_marts(spark, folder, out_dir=f"{scratch}/marts")
    files = got.inputFiles()
    assert files and all("/marts/" in f for f in files)
    later = reports.overview(Models.published(spark, f"{scratch}/marts"))
    direct = reports.overview(queries.models_for(spark, folder))
    assert diff(rows_of_spark(got), rows_of_spark(direct)) == diff(rows_of_spark(later), rows_of_spark(direct)) == ""


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 102), (102, 101), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_people_are_linked_through_others(spark):
    rows = [("t3", "u", None, ""), ("t1", "u", "p", None), ("t2", None, "p", "m"), ("t4", "", None, ""), ("t5", None, None, "p")]
    talent = spark.createDataFrame(rows, "talent_id string, linkedin_link string, LinkedinMainID string, main_email string")
    got = {r.talent_id: (r.person_id, r.records) for r in people.talent_identities(talent).collect()}
    assert got == {"t1": ("t1", 3), "t2": ("t1", 3), "t3": ("t1", 3), "t4": ("t4", 1), "t5": ("t5", 1)}
