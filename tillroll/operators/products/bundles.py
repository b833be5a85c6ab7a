"""Frequent itemset mining for bundles of three or more products.

Itemsets are extended one product at a time, in ascending order of degree in the frequent-pair
graph. Each itemset tracks its basket suffixes: the later products in each basket that form a
frequent pair with the itemset's first product. Suffixes stay short even for best sellers, identical
suffixes are merged, and only frequent itemsets are extended. This avoids enumerating every subset
of a basket or generating candidates that appear in no basket.
"""

import math
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from tillroll.functions.columns import column_map, aliased_columns
from tillroll.operators.ordering import with_preceding_sum
from tillroll.operators.products.pairs import (
    MIN_EDGE_WEIGHT,
    symmetrize_pairs,
    find_frequent_pairs,
)
from tillroll.sources.scratch import SizedTable, measure, written

# Target number of baskets per partition.
BLOCK_BASKETS = 20_000


def frequent_bundles(
    products: DataFrame, min_baskets: int = MIN_EDGE_WEIGHT
) -> DataFrame:
    """Return each frequent bundle's sorted product list, size, invoice count and support."""
    entries = written(products.select("invoice_no", "stock_code"))
    num_invoices = entries.select("invoice_no").distinct().count()
    product_ids, partners = _build_forward_adjacency(
        written(find_frequent_pairs(entries, min_baskets))
    )
    suffixes = _build_initial_suffixes(
        entries, partners, max(1, math.ceil(num_invoices / BLOCK_BASKETS))
    )

    levels = []
    while not levels or levels[-1].rows:
        merged = written(
            suffixes.groupBy("ids", "tail").agg(
                *aliased_columns(invoices="sum(invoices)")
            )
        )
        candidates = merged.selectExpr(
            "*", "posexplode(tail) AS (position, id)"
        ).select(
            *aliased_columns(
                ids="array_append(ids, id)",
                tail="slice(tail, position + 2, size(tail))",
            ),
            "invoices",
        )
        support_counts = candidates.groupBy("ids").agg(
            *aliased_columns(held_by="sum(invoices)")
        )
        frequent_itemsets = measure(
            support_counts.filter(f"held_by >= {min_baskets}"), written
        )
        levels.append(
            _add_array_size(
                frequent_itemsets, frequent_itemsets.rows * (len(levels) + 2)
            )
        )
        suffixes = candidates.filter("size(tail) > 0").join(levels[-1].join_side, "ids")
    return (
        reduce(DataFrame.union, (level.frame for level in levels))
        .filter("size(ids) > 2")
        .withColumns(column_map(id="explode(ids)"))
        .join(product_ids.join_side, "id")
        .groupBy("ids", "held_by")
        .agg(*aliased_columns(products="sort_array(collect_list(stock_code))"))
        .selectExpr("products", "size(products) AS bundle_size", "held_by AS invoices")
        .withColumns(column_map(support=f"invoices / {max(1, num_invoices)}"))
    )


def _add_array_size(table: SizedTable, ids: int) -> SizedTable:
    """Return `table` with its size estimate including an array column of `ids` total elements."""
    return replace(table, size_bytes=table.size_bytes + 16 * table.rows + 4 * ids)


def _build_forward_adjacency(edges: DataFrame) -> tuple[SizedTable, SizedTable]:
    """Return product IDs assigned by ascending degree, and each product's higher-ID neighbours."""
    directed_edges = symmetrize_pairs(edges, "stock_code", "partner")
    sort_keys = directed_edges.groupBy("stock_code").agg(
        *aliased_columns(place="struct(count(*), stock_code)")
    )
    ranked = with_preceding_sum(written(sort_keys), [], "place")
    product_ids = measure(ranked.selectExpr("stock_code", "int(preceding) AS id"))
    partners = measure(
        directed_edges.join(product_ids.join_side, "stock_code")
        .join(product_ids.join_side.toDF("partner", "partner_id"), "partner")
        .groupBy("stock_code", "id")
        .agg(
            *aliased_columns(
                later="collect_list(if(id < partner_id, partner_id, NULL))"
            )
        )
    )
    return product_ids, _add_array_size(partners, edges.count())


def _build_initial_suffixes(
    entries: DataFrame, partners: SizedTable, blocks: int
) -> DataFrame:
    """Return a suffix row for each basket item with two or more higher-ID neighbours in its basket."""
    return (
        entries.filter("invoice_no IS NOT NULL")
        .join(partners.join_side, "stock_code")
        .repartition(blocks, "invoice_no")
        .groupBy("invoice_no")
        .agg(
            *aliased_columns(
                held="collect_set(id)", members="collect_set(struct(id, later))"
            )
        )
        .selectExpr("held", "inline(members)")
        # Wrapping the intersection in explode stops the filter from re-evaluating it.
        .selectExpr(
            "array(id) AS ids", "explode(array(array_intersect(held, later))) AS tail"
        )
        .filter("size(tail) > 1")
        .selectExpr("ids", "sort_array(tail) AS tail", "1L AS invoices")
    )
