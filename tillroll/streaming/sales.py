"""Streaming aggregates per day and country, per customer, and per product pair."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import aliased_columns
from tillroll.functions.money import money_sum
from tillroll.jobs.incremental import PairWeights, unseen_lines
from tillroll.operators.cleaning import clean_lines, enrich_lines
from tillroll.operators.customers import rfm
from tillroll.operators.sales import TOTAL_FIELDS
from tillroll.sources.batches import HISTORY, AppendTable, UpsertTable
from tillroll.sources.scratch import checkpoint
from tillroll.streaming.base import UpsertJob, deduplicate_feed, deduplicate_stream


class DailySalesStream(UpsertJob):
    """Maintains the line count, invoice count and net amount per booking date and country."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        key_fields = {"line_date": "date", "country": "string"}
        self._totals = UpsertTable(
            spark, f"{root}/daily_sales", key_fields | TOTAL_FIELDS, list(key_fields)
        )

    def _changes(self, feed: DataFrame) -> DataFrame:
        # Streaming aggregations do not support distinct counts, so deduplicate and then count.
        invoices = deduplicate_stream(
            enrich_lines(feed).select(*self._totals.keys, "invoice_no")
        )
        lines = enrich_lines(deduplicate_feed(feed)).select(
            *self._totals.keys, "total_amount"
        )
        aggregations = aliased_columns(
            line_count="count(total_amount)",
            invoices="count(invoice_no)",
            net_amount=money_sum("total_amount"),
        )
        combined = lines.unionByName(invoices, allowMissingColumns=True)
        return combined.groupBy(*self._totals.keys).agg(*aggregations)

    def _apply(self, batch: int, changes: DataFrame) -> None:
        self._totals.write(batch, changes)

    def table(self) -> DataFrame:
        return self._totals.current()


class CustomerStream(UpsertJob):
    """Maintains sales RFM metrics per customer, initialized from the raw lines in `history`."""

    def __init__(self, history: DataFrame, root: str):
        super().__init__(history.sparkSession, root)
        invoice_fields = {"invoice_no": "string", "customer_id": "bigint"}
        customer_fields = {
            "customer_id": "bigint",
            "last_purchase": "timestamp_ntz",
            "frequency": "bigint",
            "monetary": "double",
        }
        self._history = history
        self._invoices = AppendTable(
            self.spark, f"{root}/invoices", invoice_fields, list(invoice_fields)
        )
        self._customers = UpsertTable(
            self.spark, f"{root}/customers", customer_fields, ["customer_id"]
        )

    def _prepare(self) -> None:
        if not self._customers.has(HISTORY):
            purchases = checkpoint(rfm.aggregate_purchases(clean_lines(self._history)))
            self._invoices.write(HISTORY, purchases)
            self._customers.write(HISTORY, rfm.aggregate_customer_totals(purchases))

    def _changes(self, feed: DataFrame) -> DataFrame:
        return deduplicate_feed(feed.filter("customer_id IS NOT NULL"))

    def _apply(self, batch: int, changes: DataFrame) -> None:
        purchases = checkpoint(
            rfm.aggregate_purchases(enrich_lines(unseen_lines(changes, self._history)))
        )
        existing = self._invoices.lookup(purchases, before=batch)
        self._invoices.write(batch, purchases.join(existing, existing.columns, "anti"))
        new_invoices = self._invoices.batch(batch).selectExpr("*", "1 AS frequency")
        self._customers.accumulate(
            batch,
            purchases.unionByName(new_invoices, allowMissingColumns=True),
            last_purchase="max(last_purchase)",
            frequency="sum(frequency)",
            monetary=money_sum("monetary"),
        )

    def table(self) -> DataFrame:
        """Return RFM metrics. Recency is computed on read, as it changes daily for all customers."""
        return rfm.with_recency(self._customers.current())


class PairWeightStream(UpsertJob):
    """Maintains co-purchase weights for product pairs from the baskets in the feed."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._weights = PairWeights(spark, root)

    def _apply(self, batch: int, changes: DataFrame) -> None:
        self._weights.apply(batch, changes)

    def table(self) -> DataFrame:
        return self._weights.table()
