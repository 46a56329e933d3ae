"""Tests that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetkeeper.queries import all_queries, load_sql
from tests.support import assert_matches_sql

MAX_CONCURRENT_QUERIES = 6
# These results are not fully specified or can't be expressed in SQL. Other tests cover them.
OPEN_QUERIES = {
    "add_second_index",
    "alert_stream",
    "balanced_tenant_ranges",
    "changed_keys_estimate",
    "cluster_by_key",
    "lag_breach_risk",
    "lag_percentiles",
    "run_free_form_scripts",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Compare the selected queries concurrently, since each is mostly idle on small tables."""

    def compare_with_sql(name, data_dir):
        assert_matches_sql(
            all_queries()[name](spark, data_dir), data_dir, load_sql(name)
        )

    selected_tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            name: [
                pool.submit(compare_with_sql, name, path)
                for path in (sample_dir, odd_dir, empty_dir)
            ]
            for name in (test.callspec.params["name"] for test in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


def test_sql_comparison_detects_duplicate_row(spark, odd_dir):
    result_df = all_queries()["resolve_tenants"](spark, odd_dir)
    with pytest.raises(AssertionError, match="unexpected"):
        assert_matches_sql(
            result_df.union(result_df.limit(1)), odd_dir, load_sql("resolve_tenants")
        )
