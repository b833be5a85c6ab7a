"""Window operations that stay parallel regardless of group size.

A standard window sorts each group in one task. These functions range-partition the rows, apply the
window within each partition, and exchange only one summary row per group and partition.
Keys must be non-null, and `order_by` should be unique within a group: pre-aggregate ties first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.functions.columns import column_map, aliased_columns, over
from tillroll.sources.scratch import checkpoint


def _range_partition(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    # Range bounds are resampled on each evaluation; checkpoint so all consumers see the same ones.
    partitioned = df.repartitionByRange(*keys, order_by)
    return checkpoint(
        partitioned.withColumns(column_map(slice_no="spark_partition_id()"))
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    weight: str = "1",
    **group_sums: str,
) -> DataFrame:
    """Add `preceding`, the group's exclusive prefix sum of `weight`, and `group_sums` totals."""
    partitioned = _range_partition(df, keys, order_by)
    partition_keys = [*keys, "slice_no"]
    sum_exprs = {name: f"sum({sql})" for name, sql in group_sums.items()}
    partition_offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*aliased_columns(slice_weight=f"sum({weight})", **sum_exprs))
        .select(
            *partition_keys,
            *aliased_columns(
                carried=f"sum(slice_weight) {over(keys, 'slice_no')} - slice_weight"
            ),
            *aliased_columns(
                **{name: f"sum({name}) {over(keys)}" for name in group_sums}
            ),
        )
    )
    running_sum = (
        f"sum({weight}) {over(partition_keys, f'{order_by} ROWS UNBOUNDED PRECEDING')}"
    )
    return partitioned.join(partition_offsets, partition_keys).select(
        *df.columns,
        *group_sums,
        *aliased_columns(preceding=f"carried + {running_sum} - {weight}"),
    )


def with_previous_value(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Add `previous`, the lag of `order_by` within each group (null for the first row)."""
    partitioned = _range_partition(df, keys, order_by)
    partition_keys = [*keys, "slice_no"]
    boundary_values = (
        partitioned.groupBy(*partition_keys)
        .agg(*aliased_columns(slice_end=f"max({order_by})"))
        .select(
            *partition_keys,
            *aliased_columns(carried=f"lag(slice_end) {over(keys, 'slice_no')}"),
        )
    )
    return partitioned.join(boundary_values, partition_keys).select(
        *df.columns,
        *aliased_columns(
            previous=f"coalesce(lag({order_by}) {over(partition_keys, order_by)}, carried)"
        ),
    )


def with_running_max(
    df: DataFrame, keys: Sequence[str], order_by: str, value: str
) -> DataFrame:
    """Add `running_max`, the group's maximum `value` up to and including the current row."""
    partitioned = _range_partition(df, keys, order_by)
    partition_keys = [*keys, "slice_no"]
    preceding_window = over(
        keys, "slice_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    boundary_values = (
        partitioned.groupBy(*partition_keys)
        .agg(*aliased_columns(slice_max=f"max({value})"))
        .select(
            *partition_keys,
            *aliased_columns(carried=f"max(slice_max) {preceding_window}"),
        )
    )
    running_max = f"greatest(carried, max({value}) {over(partition_keys, order_by)})"
    return partitioned.join(boundary_values, partition_keys).select(
        *df.columns, *aliased_columns(running_max=running_max)
    )


def build_dense_index(df: DataFrame, column: str, index_column: str) -> DataFrame:
    """Assign consecutive zero-based indices to distinct `column` values in ascending order."""
    distinct_values = df.select(column).distinct()
    return with_preceding_sum(distinct_values, [], column).withColumnRenamed(
        "preceding", index_column
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_column: str
) -> DataFrame:
    """Return the first `n` rows per group by `order_by`, numbered from 1 in `rank_column`.

    Spark applies the limit per input partition first, so large groups are never shuffled in full.
    """
    ranked = df.withColumns(
        column_map(**{rank_column: f"row_number() {over(keys, order_by)}"})
    )
    return ranked.filter(f"{rank_column} <= {n}")
