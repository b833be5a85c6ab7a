"""Match return lines to their most likely original sales."""

from pyspark.sql import DataFrame

from tillroll.functions.columns import column_map, aliased_columns
from tillroll.functions.text import strip_whitespace
from tillroll.operators.cleaning import (
    IS_CANCELLATION,
    clean_lines,
    enrich_lines,
    filter_identified_sales,
)
from tillroll.operators.ordering import with_running_max
from tillroll.sources.scratch import checkpoint, measure

_PURCHASE_KEYS = ["customer_id", "stock_code"]
_PURCHASE_TIME_KEYS = [*_PURCHASE_KEYS, "invoice_date"]


def match_returns(raw: DataFrame) -> DataFrame:
    """As-of join each distinct return line to the customer's latest sale of the same product.

    The sale must be at or before the return, and ties go to the lowest invoice number. Guest and
    unmatched returns get nulls. A running max over the union of sales and returns avoids a
    many-to-many join.
    """
    normalized_code = column_map(stock_code=f"upper({strip_whitespace('stock_code')})")
    return_lines = clean_lines(
        raw.filter(f"{IS_CANCELLATION} AND quantity < 0")
    ).withColumns(normalized_code)
    returns = checkpoint(
        return_lines.select(
            "invoice_no", *_PURCHASE_TIME_KEYS, "quantity", "total_amount"
        )
    )
    return_keys = returns.filter("customer_id IS NOT NULL").select(*_PURCHASE_TIME_KEYS)
    sales = (
        filter_identified_sales(enrich_lines(raw))
        .withColumns(normalized_code)
        .select(*_PURCHASE_TIME_KEYS, "invoice_no")
    )
    events = (
        sales.join(
            measure(return_keys.select(*_PURCHASE_KEYS).distinct()).join_side,
            _PURCHASE_KEYS,
            "semi",
        )
        .unionByName(return_keys, allowMissingColumns=True)
        .groupBy(*_PURCHASE_TIME_KEYS)
        .agg(*aliased_columns(sold="min(invoice_no)"))
        .select(
            *_PURCHASE_TIME_KEYS,
            *aliased_columns(sale="if(sold IS NULL, NULL, struct(invoice_date, sold))"),
        )
    )
    latest_sales = with_running_max(
        checkpoint(events), _PURCHASE_KEYS, "invoice_date", "sale"
    )
    return returns.join(latest_sales, _PURCHASE_TIME_KEYS, "left").select(
        "invoice_no",
        "stock_code",
        "customer_id",
        "invoice_date",
        "quantity",
        *aliased_columns(
            amount="total_amount",
            sale_invoice_no="running_max.sold",
            sold_at="running_max.invoice_date",
            days_to_return="datediff(invoice_date, running_max.invoice_date)",
        ),
    )
