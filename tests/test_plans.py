"""Tests that each plan expressible in SQL returns the same results as its SQL definition."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import resources

import pytest

from flowgauge.plans.catalog import PLANS
from flowgauge.plans.definitions import load_sql_definition
from tests.awkward import everything_hot
from tests.building import write_tables

SQL_DEFINITION_NAMES = {
    path.stem for path in (resources.files("flowgauge.plans") / "sql").iterdir()
}

# Plans whose results depend on realistic traffic patterns.
REAL_TRAFFIC_PLANS = [
    "host_minute_features",
    "rejected_lines",
    "log_file_quality",
    "ledger_entries",
    "missing_capture_slots",
    "feature_table_audit",
    "feature_drift",
    "network_traffic_matrix",
    "heavy_prefixes",
    "smoothed_host_baseline",
    "subnet_peak_rates",
    "two_way_connections",
    *(name for name, plan in PLANS.items() if plan.__module__.endswith("security")),
]


def run_selected_plans(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the selected tests' plans concurrently, since a single plan leaves cores idle."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    plan_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(lambda name: PLANS[name](spark, data_dir).toArrow(), name)
            for name in plan_names
        }


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_tables):
    with everything_hot():
        return run_selected_plans(request, spark, awkward_tables)


@pytest.fixture(scope="module")
def site_results(request, spark, site_tables):
    return run_selected_plans(request, spark, site_tables)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    return run_selected_plans(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", PLANS)
def test_plan_on_empty_tables(empty_results, name):
    expected_row_counts = {"feature_correlations": 496, "service_traffic_rollup": 1}
    assert empty_results[name].result().num_rows == expected_row_counts.get(name, 0)
