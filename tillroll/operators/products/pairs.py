"""Product pairs and their weight, the number of baskets containing both products.

When only frequent pairs are needed, bounds prune most candidates without changing the result.
`products` has invoice_no and stock_code; duplicate rows do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import aliased_columns
from tillroll.operators.checks import evaluate_rules
from tillroll.operators.ordering import top_n_per_group
from tillroll.operators.products.cooccurrence import (
    build_product_catalog,
    count_pairs,
    find_large_baskets,
)
from tillroll.operators.uniqueness import surplus_rows
from tillroll.session import run_concurrently
from tillroll.sources.scratch import SizedTable, checkpoint, measure, written

PAIR_COLUMNS = ["product_a", "product_b"]
# Minimum number of shared baskets for an edge in the co-purchase graph.
MIN_EDGE_WEIGHT = 100

_PAIR_RANK_ORDER = "weight DESC, product_a, product_b"


def _prepare_pair_inputs(
    products: DataFrame,
    keys: Sequence[str] = (),
    min_lines: int = 1,
    carried: Sequence[str] = (),
) -> tuple[DataFrame, SizedTable, SizedTable]:
    """Return the entries (materialized to scan `products` once), catalog and large baskets."""
    entries = written(products.select(*keys, "invoice_no", "stock_code", *carried))
    catalog, large_baskets = run_concurrently(
        products.sparkSession,
        lambda: build_product_catalog(entries, keys, min_lines),
        lambda: find_large_baskets(entries),
    )
    return entries, catalog, large_baskets


def compute_pair_weights(products: DataFrame) -> DataFrame:
    """Return product_a < product_b and `weight` for every pair that shares a basket."""
    return count_pairs(*_prepare_pair_inputs(products))


def compute_pair_weight_deltas(
    new_entries: DataFrame, old_entries: DataFrame
) -> DataFrame:
    """Compute the weight increments from adding `new_entries` to the disjoint `old_entries`."""
    entries = new_entries.selectExpr(
        "invoice_no", "stock_code", "false AS is_old"
    ).union(old_entries.selectExpr("invoice_no", "stock_code", "true AS is_old"))
    return count_pairs(
        *_prepare_pair_inputs(entries, carried=["is_old"]), is_old="is_old"
    )


def _add_shared_basket_counts(weights: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each pair's shared basket count in `entries` to its weight. Assumes few baskets."""
    invoices_by_product = checkpoint(
        entries.groupBy("stock_code").agg(F.collect_set("invoice_no"))
    )
    shared_count_sql = "coalesce(array_size(array_intersect(holding_a, holding_b)), 0)"
    return (
        weights.join(
            invoices_by_product.toDF("product_a", "holding_a"), "product_a", "left"
        )
        .join(invoices_by_product.toDF("product_b", "holding_b"), "product_b", "left")
        .select(*PAIR_COLUMNS, *aliased_columns(weight=f"weight + {shared_count_sql}"))
    )


def find_frequent_pairs(
    products: DataFrame, min_weight: int = MIN_EDGE_WEIGHT
) -> DataFrame:
    """Return the pairs that share at least `min_weight` baskets, with their exact weights."""
    products, catalog, large_baskets = _prepare_pair_inputs(
        products, min_lines=min_weight
    )
    num_deferred = min(large_baskets.rows, min_weight // 2)
    if not num_deferred:
        return count_pairs(products, catalog, large_baskets).filter(
            f"weight >= {min_weight}"
        )
    # Defer the largest baskets, which are too few to make a pair frequent on their own. Skip pair
    # generation for them and only look up the candidates that could still reach min_weight.
    baskets_by_size = large_baskets.frame.orderBy(F.desc("blocks"), "invoice_no")
    deferred = measure(baskets_by_size.limit(num_deferred)).join_side
    remaining_large = measure(large_baskets.frame.join(deferred, "invoice_no", "anti"))
    partial_weights = count_pairs(
        products.join(deferred, "invoice_no", "anti"), catalog, remaining_large
    )
    candidates = partial_weights.filter(f"weight >= {min_weight - num_deferred}")
    exact_weights = _add_shared_basket_counts(
        candidates, products.join(deferred, "invoice_no", "semi")
    )
    return exact_weights.filter(f"weight >= {min_weight}")


def rank_pairs(
    weights: DataFrame, keys: Sequence[str] = (), count: int = 15
) -> DataFrame:
    """Return the top `count` pairs by weight in each group, with their pair_rank."""
    ranked = top_n_per_group(weights, keys, _PAIR_RANK_ORDER, count, "pair_rank")
    return ranked.select(*keys, "pair_rank", *PAIR_COLUMNS, "weight")


def find_top_pairs(
    products: DataFrame, keys: Sequence[str] = (), count: int = 15
) -> DataFrame:
    """Find the top `count` pairs by weight in each group of `keys`, without counting all pairs.

    A first pass over a few best sellers gives a lower bound on the top `count` weights. Only
    products with at least that many lines can be in the result, so the rest are pruned.
    """
    products, catalog, large_baskets = _prepare_pair_inputs(products, keys)

    def rank_candidate_pairs(candidates: DataFrame) -> DataFrame:
        return rank_pairs(
            count_pairs(products, measure(candidates), large_baskets, keys), keys, count
        )

    frequency_order = "line_count DESC, stock_code"
    seed_pairs = rank_candidate_pairs(
        top_n_per_group(catalog.frame, keys, frequency_order, 4 * count, "place")
    )
    lower_bounds = seed_pairs.filter(f"pair_rank = {count}").selectExpr(
        *keys, "weight AS sure"
    )
    if keys:
        with_bounds = catalog.frame.join(lower_bounds, list(keys), "left")
    else:
        with_bounds = catalog.frame.withColumn("sure", lower_bounds.scalar())
    return rank_candidate_pairs(
        with_bounds.filter("line_count >= coalesce(sure, 1)").drop("sure")
    )


def estimate_frequent_pairs(
    products: DataFrame,
    min_weight: int = MIN_EDGE_WEIGHT,
    target_occurrences: int = 60,
    seed: int = 42,
) -> DataFrame:
    """Return the pairs whose weight_estimate, from a random basket sample, reaches `min_weight`.

    The sample is sized so that a pair of that weight is expected `target_occurrences` times, which
    bounds the relative standard error by 1/sqrt(target_occurrences). A higher `min_weight`
    therefore needs a smaller sample.
    """
    min_sample_weight = min(target_occurrences, min_weight)
    uniform_hash_sql = f"shiftrightunsigned(xxhash64(invoice_no, {seed}), 11) / {2**53}"
    sample = products.filter(f"{uniform_hash_sql} < {min_sample_weight} / {min_weight}")
    estimate_sql = f"bigint(round(weight * {min_weight} / {min_sample_weight}))"
    return find_frequent_pairs(sample, min_sample_weight).select(
        *PAIR_COLUMNS, *aliased_columns(weight_estimate=estimate_sql)
    )


def symmetrize_pairs(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each pair in both directions, as the columns `src_col`, `dst_col` and weight."""
    stack_sql = f"stack(2, product_a, product_b, product_b, product_a) AS ({src_col}, {dst_col})"
    return pairs.selectExpr(stack_sql, "weight")


def get_pair_products(pairs: DataFrame) -> DataFrame:
    """Return the distinct products in `pairs` as stock_code."""
    return pairs.select(
        F.explode(F.array(*PAIR_COLUMNS)).alias("stock_code")
    ).distinct()


def check_pairs(pairs: DataFrame) -> DataFrame:
    """Check that pairs are unique, have a positive weight and satisfy product_a < product_b."""
    duplicate_count = surplus_rows(pairs, PAIR_COLUMNS)
    return evaluate_rules(
        pairs,
        unique_pairs=f"{duplicate_count} + count_if(product_a IS NULL OR product_b IS NULL)",
        positive_weights="count_if((weight > 0) IS NOT TRUE)",
        no_self_pairs="count_if(product_a = product_b)",
        ordered_pairs="count_if(product_a > product_b)",
    )


def compute_basket_totals(products: DataFrame) -> DataFrame:
    """Return one row with the counts of basket entries, invoices, products and ordered pairs."""
    entries = products.select("invoice_no", "stock_code").distinct()
    totals = entries.agg(
        *aliased_columns(
            entries="count(*)",
            invoices="count(DISTINCT invoice_no)",
            products="count(DISTINCT stock_code)",
        )
    )
    return totals.withColumn(
        "cooccurrences",
        compute_pair_weights(products).selectExpr("2 * count(*)").scalar(),
    )
