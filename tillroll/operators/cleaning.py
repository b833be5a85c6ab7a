"""Deduplicate and enrich raw invoice lines. Cleaning never filters out rows by value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import weekday_name
from tillroll.functions.columns import column_map
from tillroll.functions.text import strip_whitespace
from tillroll.session import get_parallelism
from tillroll.sources.schemas import RAW_COLUMNS

TRANSACTION_TYPES = ("Sale", "Cancellation", "Adjustment", "Other")
IS_CANCELLATION = "startswith(invoice_no, 'C')"
LINE_AMOUNT = "quantity * unit_price"
# Target rows per partition, small enough to aggregate and sort in task memory.
LINES_PER_PERIOD = 400_000

_DERIVED_COLUMNS = {
    "is_cancellation": IS_CANCELLATION,
    "has_customer_id": "customer_id IS NOT NULL",
    "has_description": "description IS NOT NULL",
    "is_zero_price": "unit_price = 0",
    "is_negative_price": "unit_price < 0",
    "is_negative_quantity": "quantity < 0",
    "transaction_type": f"""
        CASE WHEN {IS_CANCELLATION} THEN 'Cancellation'
             WHEN quantity < 0 THEN 'Adjustment'
             WHEN quantity > 0 AND unit_price > 0 THEN 'Sale'
             ELSE 'Other' END""",
    "total_amount": LINE_AMOUNT,
    "line_date": "to_date(invoice_date)",
    "line_year": "year(invoice_date)",
    "line_month": "month(invoice_date)",
    "line_day": "day(invoice_date)",
    "line_hour": "hour(invoice_date)",
    "weekday_name": weekday_name("weekday(invoice_date)"),
}


def classify_lines(raw: DataFrame) -> DataFrame:
    """Add flags, transaction type, amount and date parts, leaving the input columns unchanged."""
    return raw.withColumns(column_map(**_DERIVED_COLUMNS))


def enrich_lines(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the 22 cleaned columns plus any `extra_columns`, without deduplicating.

    Analyses that count distinct invoices can use this directly to avoid the deduplication shuffle.
    """
    trimmed_columns = {
        name: F.expr(strip_whitespace(name)) for name in ("description", "country")
    }
    return classify_lines(
        raw.select(*RAW_COLUMNS, *extra_columns).withColumns(trimmed_columns)
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Deduplicate and enrich raw rows. Rows that only become identical after trimming are kept."""
    return enrich_lines(raw.select(*RAW_COLUMNS).distinct())


def repartition_by_period(raw: DataFrame) -> DataFrame:
    """Range-partition raw rows into short time periods, co-locating duplicates.

    Deduplication and monthly writes then need no further shuffle. An invoice's lines also stay
    together, so they compress much better than with hash partitioning.
    """
    num_partitions = max(
        get_parallelism(raw.sparkSession), raw.count() // LINES_PER_PERIOD
    )
    partition_keys = ("invoice_date", "invoice_no", "stock_code")
    return raw.select(*RAW_COLUMNS).repartitionByRange(num_partitions, *partition_keys)


def filter_sales(lines: DataFrame) -> DataFrame:
    """Return sale lines, which have a positive quantity and unit price."""
    # transaction_type enables partition pruning on the stored table; the quantity and price
    # predicates are pushed down to the scan when reading raw lines.
    return lines.filter("transaction_type = 'Sale' AND quantity > 0 AND unit_price > 0")


def filter_identified_sales(lines: DataFrame) -> DataFrame:
    """Return sale lines with a non-null customer_id."""
    return filter_sales(lines).filter("customer_id IS NOT NULL")
