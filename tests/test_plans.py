"""Tests for the physical plan properties needed to scale to large inputs."""

import pytest

from tests.comparison import get_physical_plan
from tillroll.operators.graph import components
from tillroll.operators.products import cooccurrence, pairs
from tillroll.plans import inputs
from tillroll.plans.catalog import QUERIES
from tillroll.sources.scratch import measure


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(QUERIES["top_products"](spark, sample_dir))
    assert (
        "struct<invoice_no:string,stock_code:string,quantity:bigint,unit_price:double>"
        in plan
    )
    assert "GreaterThan(quantity,0)" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name",
    [
        "field_profile",
        "top_product_cooccurrence",
        "rfm_monthly_snapshots",
        "poisson_by_product",
    ],
)
def test_queries_avoid_cross_joins_and_python_udfs(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not any(op in plan for op in ("NestedLoop", "Cartesian", "Python", "Pandas"))


def test_table_above_size_limit_is_not_broadcast(spark, too_large_to_broadcast):
    table = measure(spark.range(10))
    assert "Broadcast" not in get_physical_plan(
        spark.range(1000).join(table.join_side, "id")
    )


@pytest.mark.parametrize(
    "count",
    [pairs.compute_pair_weights, pairs.find_frequent_pairs, pairs.find_top_pairs],
)
def test_pair_counting_scans_input_once(spark, sample_dir, count):
    products = inputs.load_product_lines(spark, sample_dir).select(
        "invoice_no", "stock_code"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    count(products.mapInArrow(track_rows_read, products.schema)).toArrow()
    assert rows_read.value == products.count()


def test_small_baskets_skip_tile_shuffle(spark, monkeypatch):
    tiled_invoices = []
    original_partners_by_tile = cooccurrence._partners_by_tile

    def spy_partners_by_tile(entries, *args):
        tiled_invoices.extend(row.invoice_no for row in entries.collect())
        return original_partners_by_tile(entries, *args)

    monkeypatch.setattr(cooccurrence, "BLOCK_PRODUCTS", 10)
    monkeypatch.setattr(cooccurrence, "_partners_by_tile", spy_partners_by_tile)
    invoice_expr = "if(id < 40, 'large', string(id DIV 2)) AS invoice_no"
    weights = pairs.compute_pair_weights(
        spark.range(50).selectExpr(invoice_expr, "string(id) AS stock_code")
    )
    assert (set(tiled_invoices), weights.count()) == ({"large"}, 40 * 39 // 2 + 5)


def test_giant_component_is_extracted_after_coalesce(spark, monkeypatch):
    edge_exprs = (
        "string(id) AS product_a",
        "if(id < 30, 'x', 'y') AS product_b",
        "100L AS weight",
    )
    edges = measure(spark.range(40, numPartitions=20).selectExpr(*edge_exprs))
    monkeypatch.setattr(components.Graph, "from_pairs", lambda df: df)
    giant_edges = components.giant_component(edges)
    assert get_physical_plan(giant_edges).index("Join") < get_physical_plan(
        giant_edges
    ).index("Coalesce")
    assert sorted(giant_edges.collect()) == sorted(
        (str(i), "x", 100) for i in range(30)
    )
