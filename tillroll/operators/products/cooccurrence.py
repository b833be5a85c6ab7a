"""Product co-occurrence counts: the sparse basket matrix multiplied by its transpose.

Counts are computed row by row (the "stripes" pattern). Each pair is keyed by its less frequent
product, the owner, whose task receives one compact partner array per basket and aggregates them.
Pairs are therefore never shuffled as individual rows, and best sellers own too few pairs to become
hot keys. Two skew cases are handled separately, and neither affects the result:

* A large basket is never collected into one array. It is split into blocks, and each pair of
  blocks is processed as a tile.
* The few pairs whose products are both too frequent for one task are aggregated map-side, and only
  the partial counts are shuffled.

`products` has invoice_no and stock_code, plus optional `keys` that split the data into independent
groups. Duplicate rows do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import column_map, aliased_columns
from tillroll.session import get_parallelism
from tillroll.sources.scratch import SizedTable, measure

BLOCK_PRODUCTS = 2000
# Keep stripes small enough for their counters to fit in the CPU cache.
PAIRS_PER_STRIPE = 500_000

_USUAL_PARTNERS = 10
_MOST_STRIPES_PER_SLOT = 16
# Low bits of an id hold a serial number; high bits hold the frequency class, log2(line_count).
_SERIAL_BITS = 56


def find_large_baskets(products: DataFrame) -> SizedTable:
    """Find invoices that need multiple `blocks`. Approximate sizes suffice for load balancing."""
    blocks_sql = f"int(ceil(approx_count_distinct(stock_code, 0.2) / {BLOCK_PRODUCTS}))"
    return measure(
        products.groupBy("invoice_no")
        .agg(*aliased_columns(blocks=blocks_sql))
        .filter("blocks > 1")
    )


def build_product_catalog(
    products: DataFrame, keys: Sequence[str] = (), min_lines: int = 1
) -> SizedTable:
    """Return products with their line_count and an `id` ordered by frequency class.

    Pruning by `min_lines` is safe because a pair's weight cannot exceed either product's line count.
    """
    line_counts = products.groupBy(*keys, "stock_code").agg(
        *aliased_columns(line_count="count(*)")
    )
    id_sql = f"shiftleft(bigint(log2(line_count)), {_SERIAL_BITS}) + monotonically_increasing_id()"
    return measure(
        line_counts.filter(f"line_count >= {min_lines}").withColumns(
            column_map(id=id_sql)
        )
    )


def _estimate_stripe_count(spark: SparkSession, lines: int, large: SizedTable) -> int:
    """Estimate the stripes needed for the expected pairs, bounded by the session's settings."""
    num_tiles = (
        large.rows and large.frame.selectExpr("sum(blocks * blocks)").collect()[0][0]
    )
    estimated_pairs = lines * _USUAL_PARTNERS + num_tiles * BLOCK_PRODUCTS**2 // 2
    parallelism = get_parallelism(spark)
    max_stripes = _MOST_STRIPES_PER_SLOT * max(
        parallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(max(parallelism, estimated_pairs // PAIRS_PER_STRIPE), max_stripes)


def _suffix_ids_sql(ids: str) -> str:
    return f"slice({ids}, position + 2, size({ids}))"


def _partners_by_basket(
    entries: DataFrame, basket: Sequence[str], is_old: str | None
) -> DataFrame:
    agg_exprs = {"ids": "sort_array(collect_set(id))"}
    partners_sql = _suffix_ids_sql("ids")
    if is_old:
        agg_exprs["new_ids"] = f"collect_set(if({is_old}, NULL, id))"
        partners_sql = f"if(array_contains(new_ids, owner), {partners_sql}, new_ids)"
    return (
        entries.groupBy(*basket)
        .agg(*aliased_columns(**agg_exprs))
        .selectExpr(
            *agg_exprs, "posexplode(slice(ids, 1, size(ids) - 1)) AS (position, owner)"
        )
        .select("owner", *aliased_columns(partners=partners_sql))
    )


def _partners_by_tile(
    entries: DataFrame, basket: Sequence[str], is_old: str | None, partitions: int
) -> DataFrame:
    # Old rows use a second range of block numbers and are only paired with the first range.
    block_sql = f"pmod(hash(id), blocks) + if({is_old or 'false'}, blocks, 0)"
    num_paired_blocks_sql = f"if(block < blocks, {2 if is_old else 1} * blocks, blocks)"
    tile_keys = [*basket, "low", "high"]
    return (
        entries.groupBy(*basket, "blocks", *aliased_columns(block=block_sql))
        .agg(*aliased_columns(ids="sort_array(collect_set(id))"))
        .withColumns(
            column_map(met=f"explode(sequence(0, {num_paired_blocks_sql} - 1))")
        )
        .select(
            *basket,
            "ids",
            *aliased_columns(low="least(block, met)", high="greatest(block, met)"),
        )
        .repartition(partitions, *tile_keys)
        .groupBy(*tile_keys)
        .agg(*aliased_columns(sides="collect_list(ids)"))
        .selectExpr("*", "posexplode(sides) AS (side, ids)")
        .selectExpr("*", "posexplode(ids) AS (position, owner)")
        .select(
            "owner",
            *aliased_columns(
                partners=f"if(low = high, {_suffix_ids_sql('ids')}, get(sides, 1 - side))"
            ),
        )
    )


def _count_partners(partner_lists: DataFrame) -> DataFrame:
    # With plain explode, the optimizer adds an emptiness check that builds each array twice more.
    pairs = partner_lists.selectExpr(
        "owner", "explode_outer(partners) AS partner"
    ).filter("owner < partner")
    return pairs.groupBy("owner", "partner").agg(*aliased_columns(weight="count(*)"))


def count_pairs(
    products: DataFrame,
    catalog: SizedTable,
    large: SizedTable,
    keys: Sequence[str] = (),
    is_old: str | None = None,
) -> DataFrame:
    """Return the keys, product_a < product_b and weight for all pairs of products in `catalog`.

    If `is_old` names a column, pairs where it is true for both rows are excluded.
    """
    [(total_lines, max_lines)] = catalog.frame.selectExpr(
        "coalesce(sum(line_count), 0)", "coalesce(max(line_count), 0)"
    ).collect()
    num_stripes = _estimate_stripe_count(products.sparkSession, total_lines, large)
    entries = products.join(catalog.join_side, [*keys, "stock_code"])
    basket_keys = [*keys, "invoice_no"]
    if large.rows:
        small_entries, large_entries = (
            entries.join(large.join_side, "invoice_no", how)
            for how in ("anti", "inner")
        )
        tile_partners = _partners_by_tile(
            large_entries, basket_keys, is_old, num_stripes
        )
        partner_lists = _partners_by_basket(small_entries, basket_keys, is_old).union(
            tile_partners
        )
    else:
        partner_lists = _partners_by_basket(entries, basket_keys, is_old)

    min_hot_class = (total_lines // num_stripes).bit_length()
    is_hot_key = f"shiftright(owner, {_SERIAL_BITS}) >= {min_hot_class}"
    if max_lines.bit_length() > min_hot_class:
        stripe_partners = partner_lists.filter(f"NOT {is_hot_key}").repartition(
            num_stripes, "owner"
        )
        weights = _count_partners(stripe_partners).union(
            _count_partners(partner_lists.filter(is_hot_key))
        )
    else:
        weights = _count_partners(partner_lists.repartition(num_stripes, "owner"))
    return (
        weights.join(
            catalog.join_side.selectExpr(*keys, "id AS owner", "stock_code AS code"),
            "owner",
        )
        .join(
            catalog.join_side.selectExpr("id AS partner", "stock_code AS other"),
            "partner",
        )
        .select(
            *keys,
            *aliased_columns(
                product_a="least(code, other)", product_b="greatest(code, other)"
            ),
            "weight",
        )
    )
