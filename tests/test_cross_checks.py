"""Verify that each job with a cross-check SQL query returns exactly the same rows as that query."""

from __future__ import annotations

import pytest

from spokewise.cli import jobs
from spokewise.plans.cross_checks import list_cross_checks, load_cross_check_sql
from tests.awkward_data import write_edge_case_datasets
from tests.oracle import assert_matches_sql, run_side_by_side

EQUIVALENT_JOBS = {
    "skill_demand_sql": "skill_demand",
    "station_flow_late_repair": "station_flow",
}
CHECKED_JOBS = [
    job
    for job in jobs().values()
    if job.__name__ in {*list_cross_checks(), *EQUIVALENT_JOBS}
]


@pytest.fixture(scope="module", params=["stored", "awkward"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "stored":
        return data_dir
    path = tmp_path_factory.mktemp("awkward")
    write_edge_case_datasets(path)
    return str(path)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }
    with run_side_by_side(
        spark, [job for job in CHECKED_JOBS if job in selected_jobs], folder
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", CHECKED_JOBS, ids=lambda job: job.__name__)
def test_job_matches_cross_check_sql(job, results, folder):
    query = load_cross_check_sql(EQUIVALENT_JOBS.get(job.__name__, job.__name__))
    assert_matches_sql(results[job].result(), query, folder)
