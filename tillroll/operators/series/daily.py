"""Sale invoice arrival times and daily counts."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.functions.calendar import DAYS_PER_WEEK, date_literal
from tillroll.functions.columns import column_map, aliased_columns, over
from tillroll.operators.checks import evaluate_rules
from tillroll.operators.cleaning import filter_sales
from tillroll.operators.products.baskets import filter_product_lines
from tillroll.sources.scratch import checkpoint, measure


def get_invoice_arrivals(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each sale invoice's arrival time, taken from its earliest sale line within `keys`."""
    return (
        filter_sales(lines)
        .groupBy(*keys, "invoice_no")
        .agg(*aliased_columns(arrived_at="min(invoice_date)"))
    )


@dataclass(frozen=True)
class DailySeries:
    """Daily invoice counts over a shared date range, with one series per value of `keys`.

    `counts` has the keys, sale_date and invoices. It is sparse: days without arrivals are omitted.
    """

    counts: DataFrame
    keys: tuple[str, ...]
    first_date: datetime.date | None
    last_date: datetime.date | None

    @property
    def days(self) -> int:
        return (self.last_date - self.first_date).days + 1 if self.first_date else 0

    def days_by_weekday(self) -> list[int]:
        """Count the occurrences of each weekday in the date range, starting with Monday."""
        first_weekday = self.first_date.weekday() if self.first_date else 0
        return [
            len(
                range(
                    (weekday - first_weekday) % DAYS_PER_WEEK, self.days, DAYS_PER_WEEK
                )
            )
            for weekday in range(DAYS_PER_WEEK)
        ]

    def calendar(self) -> DataFrame:
        """Return a date spine with the keys and sale_date for every series and day."""
        dates_sql = (
            f"sequence({date_literal(self.first_date)}, {date_literal(self.last_date)})"
        )
        series_keys = self.counts.groupBy(*self.keys).count()
        return series_keys.select(
            *self.keys, *aliased_columns(sale_date=f"explode({dates_sql})")
        )

    def filled(self) -> DataFrame:
        """Return `counts` with missing days filled with zero."""
        padded = self.counts.unionByName(
            self.calendar().selectExpr("*", "0L AS invoices")
        )
        return padded.groupBy(*self.keys, "sale_date").agg(
            *aliased_columns(invoices="sum(invoices)")
        )


def _count_per_day(invoices: DataFrame, keys: Sequence[str]) -> DataFrame:
    per_day = invoices.groupBy(*keys, *aliased_columns(sale_date="to_date(arrived_at)"))
    return per_day.agg(*aliased_columns(invoices="count(*)"))


def _get_date_range(
    df: DataFrame, date_sql: str
) -> tuple[datetime.date | None, datetime.date | None]:
    return tuple(df.selectExpr(f"min({date_sql})", f"max({date_sql})").collect()[0])


def build_daily_series(invoices: DataFrame, keys: Sequence[str] = ()) -> DailySeries:
    """Aggregate the output of `get_invoice_arrivals` into daily counts over its full date range."""
    counts = checkpoint(_count_per_day(invoices, keys))
    return DailySeries(counts, tuple(keys), *_get_date_range(counts, "sale_date"))


def build_series_by_country(lines: DataFrame) -> DailySeries:
    """Build one series per country, using each invoice's earliest line (ties: lowest country)."""
    earliest = aliased_columns(first="min(struct(arrived_at, country))")
    invoices = (
        get_invoice_arrivals(lines, ["country"]).groupBy("invoice_no").agg(*earliest)
    )
    return build_daily_series(invoices.select("first.*"), ["country"])


def build_series_by_product(lines: DataFrame) -> DailySeries:
    """Build one invoice count series per product, over the date range of all sale invoices."""
    invoices = measure(get_invoice_arrivals(lines))
    entries = filter_product_lines(lines).select("invoice_no", "stock_code").distinct()
    counts = _count_per_day(
        entries.join(invoices.join_side, "invoice_no"), ["stock_code"]
    )
    return DailySeries(
        counts, ("stock_code",), *_get_date_range(invoices.frame, "to_date(arrived_at)")
    )


def check_arrivals(invoices: DataFrame) -> DataFrame:
    """Check that every invoice appears exactly once and has a non-null arrival time."""
    return evaluate_rules(
        invoices,
        unique_invoices="count(*) - count(DISTINCT invoice_no)",
        timed_invoices="count_if(arrived_at IS NULL)",
    )


def check_series(daily_counts: DataFrame, invoices: int) -> DataFrame:
    """Check that one zero-filled series has no gaps or negative counts and sums to `invoices`."""
    with_date_diffs = daily_counts.withColumns(
        column_map(step=f"datediff(sale_date, lag(sale_date) {over([], 'sale_date')})")
    )
    return evaluate_rules(
        with_date_diffs,
        gap_free="count_if(step != 1)",
        no_negative_counts="count_if((invoices >= 0) IS NOT TRUE)",
        sums_to_invoices=f"abs(coalesce(sum(invoices), 0) - {invoices})",
    )
