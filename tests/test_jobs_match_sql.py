"""Tests that every job expressible in SQL matches its reference query.

Each job runs on the sample tables, on edge-case tables with the large-scale plans, and on empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from offblock.catalog import jobs
from offblock.plans import (
    billing_sql,
    causes_sql,
    corrections_sql,
    estimates_sql,
    ground_sql,
    history_sql,
    monthly_sql,
    network_sql,
    pairing_checks_sql,
    punctuality_sql,
    quality_sql,
    sectors_sql,
    terms_sql,
    traces_sql,
)
from offblock.streaming import results_sql
from tests.compare import assert_matches_sql

JOBS = jobs()
STATEMENTS = {
    name.lower(): statement
    for module in (
        billing_sql,
        causes_sql,
        corrections_sql,
        estimates_sql,
        ground_sql,
        history_sql,
        monthly_sql,
        network_sql,
        pairing_checks_sql,
        punctuality_sql,
        quality_sql,
        sectors_sql,
        terms_sql,
        traces_sql,
        results_sql,
    )
    for name, statement in vars(module).items()
    if name.isupper() and name.lower() in JOBS
}
SETUPS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("large_scale", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def comparisons(request):
    """Yield futures for the selected comparisons, run concurrently because one small job leaves most cores idle."""

    def assert_job_matches_sql(name, session, data_dir):
        assert_matches_sql(JOBS[name](session, data_dir), STATEMENTS[name], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["setup"]): pool.submit(
            assert_job_matches_sql,
            case["name"],
            *map(request.getfixturevalue, SETUPS[case["setup"]])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", SETUPS)
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name, setup):
    comparisons[name, setup].result()
