"""Every query expressible in SQL must match its reference SQL, including duplicate rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_reference_sql
from tillbook.cli import discover_queries

QUERIES = discover_queries()

REFERENCE_SQL_ALIASES = {
    "report_migration": "migrated_report",
}
# Queries that rely on approximations, models or wall-clock time are tested separately.
QUERIES_WITHOUT_REFERENCE_SQL = {
    "approx_active_customers",
    "approx_fast_movers",
    "approx_margin_quantiles",
    "customer_segments",
    "part_demand_forecast",
    "part_recommendations",
    "purchase_cost_estimates",
    "report_audit_sample",
    "return_abuse_scores",
    "return_risk_scores",
}


def pytest_generate_tests(metafunc):
    if "data_set" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_set", metafunc.config.getoption("data", "tangled").split(",")
        )


def compare(spark, name, folder):
    result_df = QUERIES[name](spark, folder)
    return assert_matches_reference_sql(
        result_df, REFERENCE_SQL_ALIASES.get(name, name), folder
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tangled, empty):
    """Run the selected comparisons concurrently, since query planning dominates their runtime."""
    synthetic_datasets = {"tangled": tangled, "empty": empty}
    selected_cases = [
        (item.callspec.params["data_set"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (dataset, name): pool.submit(
            compare,
            spark,
            name,
            synthetic_datasets.get(dataset, str(data_dir / dataset)),
        )
        for dataset, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ["report_line_facts"])
def test_report_matches_reference_sql_on_real_extract(spark, extract, name):
    assert compare(spark, name, extract) > 0
