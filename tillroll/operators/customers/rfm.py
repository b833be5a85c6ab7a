"""Recency, frequency and monetary value (RFM) per customer.

There are two definitions. `compute_sales_rfm` uses only purchases and feeds the segmentation;
`compute_net_rfm` covers all transactions, including cancellations. Both pre-aggregate by customer
and invoice, which distributes large accounts across tasks and avoids skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import column_map, aliased_columns, over
from tillroll.functions.money import to_mills, money_sum
from tillroll.operators.cleaning import filter_identified_sales
from tillroll.operators.distribution import QUARTILES, describe
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import create_small_table

MEASURES = ("recency", "frequency", "monetary")
LOG_MEASURES = {f"log_{name}": f"log1p({name})" for name in MEASURES}
_QUANTILES = QUARTILES | {"p90": 0.9, "p95": 0.95, "p99": 0.99}


def aggregate_purchases(lines: DataFrame) -> DataFrame:
    """Return the latest line timestamp and total amount per customer and sale invoice."""
    return (
        filter_identified_sales(lines)
        .groupBy("customer_id", "invoice_no")
        .agg(
            *aliased_columns(
                last_purchase="max(invoice_date)", monetary=money_sum("total_amount")
            )
        )
    )


def aggregate_customer_totals(invoices: DataFrame) -> DataFrame:
    """Roll up `aggregate_purchases` output to last_purchase, frequency and monetary per customer.

    Unlike recency, these values do not depend on a reference date.
    """
    return invoices.groupBy("customer_id").agg(
        *aliased_columns(
            last_purchase="max(last_purchase)",
            frequency="count(*)",
            monetary=money_sum("monetary"),
        )
    )


def _days_since_last_purchase(customers: DataFrame, timestamp_column: str) -> Column:
    latest_date = customers.agg(F.expr(f"to_date(max({timestamp_column}))")).scalar()
    return F.datediff(latest_date, F.to_date("last_purchase"))


def with_recency(totals: DataFrame) -> DataFrame:
    """Add recency in days, as of the day after the latest purchase across all customers."""
    customers = checkpoint(totals)
    recency = (_days_since_last_purchase(customers, "last_purchase") + 1).alias(
        "recency"
    )
    return customers.select(
        "customer_id", "last_purchase", recency, "frequency", "monetary"
    )


def compute_sales_rfm(lines: DataFrame) -> DataFrame:
    """Compute RFM from sales with a customer ID: recency >= 1, frequency >= 1 and monetary > 0."""
    return with_recency(aggregate_customer_totals(aggregate_purchases(lines))).drop(
        "last_purchase"
    )


def compute_net_rfm(lines: DataFrame) -> DataFrame:
    """Compute RFM over all transaction types, with log-scaled columns for plotting.

    Each invoice uses its earliest line timestamp. Recency is relative to the table's latest date.
    """
    invoices = lines.groupBy("customer_id", "invoice_no").agg(
        *aliased_columns(
            opened_at="min(invoice_date)",
            closed_at="max(invoice_date)",
            amount=money_sum("total_amount"),
        )
    )
    accounts = checkpoint(
        invoices.groupBy("customer_id").agg(
            *aliased_columns(
                last_purchase="max(opened_at)",
                last_line="max(closed_at)",
                frequency="count(*)",
                monetary=money_sum("amount"),
            )
        )
    )
    return accounts.filter("customer_id IS NOT NULL").select(
        "customer_id",
        "last_purchase",
        _days_since_last_purchase(accounts, "last_line").alias("recency"),
        "frequency",
        "monetary",
        *aliased_columns(
            log_frequency="log1p(frequency)",
            signed_log_monetary="signum(monetary) * log1p(abs(monetary))",
        ),
    )


def _describe_measures(customers: DataFrame, measures: list[str]) -> DataFrame:
    unpivoted = customers.unpivot([], measures, "measure", "reading")
    # Null placeholders keep every measure in the output for empty input; aggregates ignore them.
    placeholders = create_small_table(
        customers.sparkSession, zip(measures), "measure string"
    )
    stats = describe(
        unpivoted.unionByName(placeholders, allowMissingColumns=True),
        ["measure"],
        "reading",
        _QUANTILES,
    )
    return stats.withColumnRenamed("observations", "customers")


def describe_sales_rfm(rfm: DataFrame) -> DataFrame:
    """Return moments, range and exact quantiles of the sales RFM measures and their logarithms."""
    with_logs = rfm.select(*MEASURES, *aliased_columns(**LOG_MEASURES))
    return _describe_measures(with_logs, with_logs.columns)


def describe_net_rfm(rfm: DataFrame) -> DataFrame:
    """Return moments, range and exact quantiles of the net RFM measures."""
    return _describe_measures(rfm, list(MEASURES))


def build_monthly_snapshots(lines: DataFrame) -> DataFrame:
    """Compute each customer's sales RFM at the start of every month after their first purchase."""
    invoice_months = (
        filter_identified_sales(lines)
        .groupBy(
            "customer_id",
            "invoice_no",
            *aliased_columns(since="date_add(last_day(line_date), 1)"),
        )
        .agg(
            *aliased_columns(
                last_date="max(line_date)", spent=f"sum({to_mills('total_amount')})"
            )
        )
    )
    is_first_month = f"since = min(since) {over(['customer_id', 'invoice_no'])}"
    active_months = checkpoint(
        invoice_months.withColumns(column_map(is_new=is_first_month))
        .groupBy("customer_id", "since")
        .agg(
            *aliased_columns(
                last_date="max(last_date)",
                invoices="count_if(is_new)",
                spent="sum(spent)",
            )
        )
    )
    # Forward-fill each customer's running totals until their next active month.
    month_window = over(["customer_id"], "since")
    running_totals = active_months.select(
        "*",
        active_months.agg(F.max("since")).scalar().alias("final"),
        *aliased_columns(
            frequency=f"sum(invoices) {month_window}",
            monetary=f"sum(spent) {month_window} / 1000",
            until=f"add_months(lead(since) {month_window}, -1)",
        ),
    )
    snapshot_dates = (
        "explode(sequence(since, coalesce(until, final), INTERVAL 1 MONTH))"
    )
    return running_totals.withColumns(column_map(as_of=snapshot_dates)).selectExpr(
        "as_of",
        "customer_id",
        "datediff(as_of, last_date) AS recency",
        "frequency",
        "monetary",
    )
