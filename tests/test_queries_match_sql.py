"""Tests that each query with reference SQL matches its output on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillroll.plans.catalog import QUERIES, get_query_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Run the selected comparisons concurrently, since they are mostly idle on small tables."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir}

    def compare(name, tables):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]),
            get_query_sql(name),
            data_dirs[tables],
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
