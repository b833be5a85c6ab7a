"""Merge raw lines from multiple sources and reconcile row counts per source."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tillroll.functions.columns import column_map, aliased_columns
from tillroll.functions.money import money_sum
from tillroll.operators.cleaning import classify_lines
from tillroll.sources.schemas import RAW_COLUMNS


def merge_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate raw lines, adding per-source counts and the first `source` containing each."""
    tagged_dfs = (
        lines.selectExpr(*RAW_COLUMNS, f"'{name}' AS source")
        for name, lines in sources.items()
    )
    priority_cases = " ".join(f"WHEN {name} > 0 THEN '{name}'" for name in sources)
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*RAW_COLUMNS)
        .agg(
            *aliased_columns(
                **{name: f"count_if(source = '{name}')" for name in sources}
            )
        )
        .withColumns(column_map(source=f"CASE {priority_cases} END"))
    )


def summarize_sources_by_month(merged: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return each source's monthly input row count and totals for the lines attributed to it."""
    stack_args = ", ".join(f"'{name}', {name}, source = '{name}'" for name in sources)
    return (
        classify_lines(merged)
        .selectExpr(
            "* EXCEPT (source)",
            f"stack({len(sources)}, {stack_args}) AS (offerer, copies, is_credited)",
        )
        .filter("copies > 0")
        .groupBy(
            *aliased_columns(source="offerer", line_month="trunc(line_date, 'month')")
        )
        .agg(
            *aliased_columns(
                offered_lines="sum(copies)",
                stored_lines="count_if(is_credited)",
                sale_lines="count_if(is_credited AND transaction_type = 'Sale')",
                invoices="count(DISTINCT if(is_credited, invoice_no, NULL))",
                net_amount=money_sum("if(is_credited, total_amount, 0)"),
            )
        )
    )
