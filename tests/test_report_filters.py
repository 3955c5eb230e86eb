"""Reports under client, recruiter and period filters, against a plain-Python recount of the marts."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from hirelens.plans import marts, queries, reports
from tests.conftest import data_dir

AS_OF = dt.date(2026, 7, 15)


@pytest.fixture(scope="module")
def world(spark):
    m = queries.models_for(spark, data_dir("sf0.001"))
    cands = [r.asDict() for r in marts.mart_candidates(m).collect()]
    jobs = {r["job_id"]: r.asDict() for r in marts.mart_jobs(m).collect()}
    screens = m.screen.count()
    busiest = collections.Counter(jobs[c["job_id"]]["client_id"] for c in cands if c["job_id"] in jobs).most_common(1)
    recruiter = collections.Counter(j["job_recruiter"] for j in jobs.values() if j["job_recruiter"]).most_common(1)
    return m, cands, jobs, screens, busiest[0][0], recruiter[0][0]


def _active(c):
    return not c["is_candidate_archived"] and not c["is_candidate_disqualified"]


def _in_scope(c, jobs, client, recruiter, period):
    job = jobs.get(c["job_id"], {})
    if client is not None and job.get("client_id") != client:
        return False
    if recruiter is not None and job.get("job_recruiter") != recruiter:
        return False
    rng = reports.period_range(period, AS_OF)
    if rng is not None:
        lo, hi = rng
        d = c["date_created"]
        if d is None or (lo and d < lo) or (hi and d > hi):
            return False
    return True


@pytest.mark.parametrize("filters", [("client", None, "all"), (None, "recruiter", "all"),
                                     ("client", "recruiter", "ytd"), (None, None, "last_90")])
def test_funnel_and_kpis_under_filters(world, filters):
    m, cands, jobs, screens, busiest, recruiter = world
    client = busiest if filters[0] else None
    rec = recruiter if filters[1] else None
    period = filters[2]
    kept = [c for c in cands if _active(c) and _in_scope(c, jobs, client, rec, period)]
    by_type = collections.Counter(c["stage_current_type"] for c in kept)
    want = [(i + 1, n, by_type.get(n, 0)) for i, n in enumerate(m.settings.funnel_steps)]
    got = sorted(tuple(r) for r in reports.funnel(m, client, rec, period, AS_OF).collect())
    assert got == want
    open_roles = sum(1 for j in jobs.values() if not j["is_job_archived"] and not j["test"]
                     and (client is None or j["client_id"] == client) and (rec is None or j["job_recruiter"] == rec))
    kpi = reports.overview_kpis(m, client, rec, period, AS_OF).collect()[0]
    assert tuple(kpi) == (open_roles, len(kept), by_type.get("Hired", 0), screens)


def test_open_job_stages_under_filters(world):
    m, cands, jobs, _, busiest, _ = world
    rows = {r["job_id"]: r for r in reports.open_job_stages(m, client=busiest, period="ytd", as_of=AS_OF).collect()}
    want_jobs = {j for j, r in jobs.items() if r["client_id"] == busiest and not r["is_job_archived"] and not r["test"]}
    assert set(rows) == want_jobs
    for job_id, row in rows.items():
        kept = [c for c in cands if c["job_id"] == job_id and _active(c) and _in_scope(c, jobs, None, None, "ytd")]
        types = collections.Counter(c["stage_current_type"] for c in kept)
        assert (row["contacted"], row["screen"], row["interview"], row["offer"], row["hired"]) == (
            types["Contacted"], types["Recruiter Screen"], types["Interview"], types["Offer"], types["Hired"])
        assert row["days_open"] == (AS_OF - jobs[job_id]["date_created"]).days
