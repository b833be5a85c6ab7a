"""Tests that recommendations and their shuffle cost are the same for small and large catalogs."""

import re

from tests.comparison import get_physical_plan
from tillroll.operators.products.recommend import recommend_products
from tillroll.sources.tables import create_small_table


def test_scores_are_aggregated_within_customer_partitions(spark, either_size):
    purchases = [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (3, "z"), (None, "a")]
    edges = [("a", "b", 100), ("a", "c", 110), ("b", "c", 120), ("b", "d", 200)]
    result = recommend_products(
        create_small_table(spark, purchases, "customer_id bigint, stock_code string"),
        create_small_table(
            spark, edges, "product_a string, product_b string, weight bigint"
        ),
    )
    assert not re.search(r"hashpartitioning\([^)]*companion", get_physical_plan(result))
    expected = [(1, 1, "c", 230), (1, 2, "d", 200), (2, 1, "b", 120), (2, 2, "a", 110)]
    assert sorted(result.collect()) == expected
