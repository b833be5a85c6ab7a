"""Streaming jobs that clean transaction lines and audit the data quality of feed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.columns import column_map, aliased_columns
from tillroll.jobs.incremental import on_dates_of
from tillroll.operators.cleaning import enrich_lines
from tillroll.operators.quality import AUDIT_CONDITIONS
from tillroll.sources.batches import AppendTable, UpsertTable
from tillroll.sources.schemas import RAW_COLUMNS, RAW_FIELDS
from tillroll.sources.transactions import PARTITION_COLUMNS, read_transactions
from tillroll.streaming.base import FeedJob, UpsertJob, deduplicate_feed

# Maps each counter to the SQL predicate a message must satisfy to increment it.
_COUNTERS = {
    "raw_rows": "true",
    "exact_duplicates": "true",
    "late_rows": "received_at - invoice_date > INTERVAL 24 HOURS",
    **AUDIT_CONDITIONS,
}


class CleanLineStream(FeedJob):
    """Appends deduplicated lines, with all 22 clean columns, to a transactions table."""

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        writer = enrich_lines(deduplicate_feed(feed)).writeStream.format("parquet")
        return writer.partitionBy(*PARTITION_COLUMNS).option(
            "path", f"{self.root}/transactions"
        )

    def table(self) -> DataFrame:
        return read_transactions(self.spark, f"{self.root}/transactions")


class QualityStream(UpsertJob):
    """Maintains audit counters per received date, including duplicate and late message counts.

    Every message is first counted as a duplicate, then each distinct line decrements the count on
    its earliest received date. If a copy with an earlier received date is processed later, the
    decrement moves to that date.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        first_seen_fields = RAW_FIELDS | {"first_date": "date", "replaced_date": "date"}
        audit_fields = {"received_date": "date"} | dict.fromkeys(_COUNTERS, "bigint")
        self._sightings = AppendTable(
            spark, f"{root}/first_sightings", first_seen_fields, ["invoice_date"]
        )
        self._audit = UpsertTable(
            spark, f"{root}/quality_audit", audit_fields, ["received_date"]
        )

    def _apply(self, batch: int, changes: DataFrame) -> None:
        messages = changes.withColumns(column_map(received_date="to_date(received_at)"))
        existing = on_dates_of(messages, self._sightings.rows(before=batch))
        first_seen_updates = (
            messages.unionByName(existing, allowMissingColumns=True)
            .groupBy(*RAW_COLUMNS)
            .agg(
                *aliased_columns(
                    first_date="min(received_date)", replaced_date="min(first_date)"
                )
            )
            .filter("replaced_date IS NULL OR first_date < replaced_date")
        )
        self._sightings.write(batch, first_seen_updates)

        delta_expr = "stack(2, first_date, -1, replaced_date, 1) AS (received_date, exact_duplicates)"
        adjustments = (
            self._sightings.batch(batch)
            .selectExpr(delta_expr)
            .filter("received_date IS NOT NULL")
        )
        increments = messages.withColumns(
            column_map(**{n: f"int({c})" for n, c in _COUNTERS.items()})
        )
        deltas = increments.unionByName(adjustments, allowMissingColumns=True)
        self._audit.accumulate(
            batch, deltas, **{name: f"sum({name})" for name in _COUNTERS}
        )

    def table(self) -> DataFrame:
        return self._audit.current()
