"""Compare job outputs with independent reference SQL queries on three datasets.

- ``sample``: the sample data.
- ``odd``: edge-case rows, run in a time zone far from UTC through the code paths for very large inputs.
- ``bare``: only the county list and county boundaries.

A small job uses only one core, so the selected cases run concurrently in a thread pool.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cindergrid.jobs import JOBS
from cindergrid.streaming.loads import weather_load
from tests.odd_data import generate_edge_case_rows
from tests.stated_results import REFERENCE_QUERIES
from tests.support import LARGE_INPUT_CONF, Tables, assert_rows_equal_unordered, run_sql

CASES = [
    *((data, job) for data in ("sample", "odd") for job in REFERENCE_QUERIES),
    *(("bare", job) for job in JOBS),
]

# Expected row counts for jobs without a reference query when the fire and weather inputs are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "risk_map_export": 15,
    "county_overlap_audit": 2,
    "approx_fire_power_quantiles": 1,
    "approx_burning_cells": 1,
    "learn_risk_weights": 9,
}


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, tmp_path_factory) -> dict[str, str]:
    minimal_tables = Tables(tmp_path_factory.mktemp("bare"))
    for table_name in ("gazetteer_lines", "county_shapes"):
        minimal_tables.add(table_name, generate_edge_case_rows()[table_name])
    return {"sample": sample_dir, "odd": odd_dir, "bare": minimal_tables.dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    large_input_session = spark.newSession()
    for key, value in {
        **LARGE_INPUT_CONF,
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }.items():
        large_input_session.conf.set(key, value)
    # Run one stream up front: the first stream in a process initializes callbacks, which is not thread-safe.
    weather_load(spark, folders["bare"])

    def run_job(data: str, job):
        return job(
            large_input_session if data == "odd" else spark, folders[data]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["data"], case["job"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "job"), CASES)
def test_job_output_matches_expected(results, folders, data, job):
    result = results[data, job].result()
    if job in REFERENCE_QUERIES:
        expected = run_sql(REFERENCE_QUERIES[job], folders[data])
        assert expected.num_rows > 0 or data == "bare"
        assert_rows_equal_unordered(result, expected)
    else:
        assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(job.__name__, 0)
