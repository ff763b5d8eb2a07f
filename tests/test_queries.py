"""Check that each catalog query with a SQL equivalent returns the same rows as its reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from callsieve.plans.catalog import all_queries
from tests.compare import assert_matches_sql

# These queries have no unique correct result or no SQL equivalent; other test modules cover them.
CHECKED_ELSEWHERE = {
    "encode_messages",
    "publish_calls",
    "approx_knn_neighbours",
    "approx_distinct_callers",
    "approx_duration_quantiles",
    "approx_heavy_callers",
    "cluster_calls",
    "logistic_scam_model",
    "learned_scam_risk",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Yield a future per selected query. They run concurrently because one small query leaves most cores idle."""

    def compare_with_sql(name):
        query = all_queries()[name]
        sql = getattr(importlib.import_module(f"{query.__module__}_sql"), name.upper())
        assert_matches_sql(query(spark.newSession(), awkward_dir), sql, awkward_dir)

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare_with_sql, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name not in CHECKED_ELSEWHERE]
)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
