"""Every job with an SQL definition returns exactly what DuckDB computes from that definition."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from guildhall.definitions import load_definition, find_definition_files
from guildhall.jobs import JOBS
from guildhall.plans import year_end
from tests.support.results import assert_matches_sql, create_raw_database
from tests.support.sessions import few_rows_as_many

# The SQL definitions of date-dependent jobs compute their results as of year end.
JOBS_INCLUDING_YEAR_END = JOBS | {job.__name__: job for job in year_end.JOBS}
DEFINED_JOBS = [name for name in JOBS if name in find_definition_files()]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Return a completed comparison future per selected job. They run concurrently to save time."""
    source_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_ids = {item.name.partition("[")[2] for item in request.session.items}
    job_names = [
        name for name in DEFINED_JOBS if f"{request.param}-{name}]" in selected_ids
    ]

    def compare(name):
        assert_matches_sql(
            JOBS_INCLUDING_YEAR_END[name](spark, source_dir),
            load_definition(name),
            source_dir,
        )

    overrides = few_rows_as_many(spark) if request.param == "awkward" else nullcontext()
    with overrides, ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in job_names}


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()


def test_edge_case_data_produces_rows_for_every_job(awkward_dir):
    conn = create_raw_database(awkward_dir)
    assert [
        name for name in DEFINED_JOBS if not conn.sql(load_definition(name)).fetchall()
    ] == []


def test_no_unused_sql_definitions():
    all_sql = "".join(
        path.read_text(encoding="utf-8") for path in find_definition_files().values()
    )
    unused = [
        n
        for n in find_definition_files()
        if n not in JOBS and "{{" + n + "}}" not in all_sql
    ]
    assert unused == []
