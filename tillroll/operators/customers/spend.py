"""Spend by customer segment and product community."""

from pyspark.sql import DataFrame

from tillroll.functions.columns import column_map, aliased_columns, over
from tillroll.functions.money import money_sum
from tillroll.sources.scratch import measure

NO_COMMUNITY = 0


def spend_by_community(
    product_lines: DataFrame, segments: DataFrame, communities: DataFrame
) -> DataFrame:
    """Return the customer count and spend for each (segment, community) pair with sales.

    `product_lines` is the output of `filter_product_lines`; products without a community are
    assigned to community 0. `segment_pct` is the community's share of the segment's spend.
    `affinity` divides that by its share of total spend, so a value above 1 means the segment
    favours the community.
    """
    community_lookup = measure(communities.select("stock_code", "community")).join_side
    segment_lookup = measure(segments.select("customer_id", "segment")).join_side
    spend_totals = (
        product_lines.filter("customer_id IS NOT NULL")
        .join(community_lookup, "stock_code", "left")
        .groupBy(
            "customer_id",
            *aliased_columns(community=f"coalesce(community, {NO_COMMUNITY})"),
        )
        .agg(*aliased_columns(amount=money_sum("total_amount")))
        .join(segment_lookup, "customer_id")
        .groupBy("segment", "community")
        .agg(*aliased_columns(customers="count(*)", amount=money_sum("amount")))
    )
    community_pct = f"100 * sum(amount) {over(['community'])} / sum(amount) OVER ()"
    spend_shares = spend_totals.withColumns(
        column_map(segment_pct=f"100 * amount / sum(amount) {over(['segment'])}")
    )
    return spend_shares.withColumns(
        column_map(affinity=f"segment_pct / ({community_pct})")
    )
