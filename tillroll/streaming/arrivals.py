"""Streaming hourly sales invoice counts, and activity states for days after the history."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.calendar import date_literal, truncate_to_hour
from tillroll.functions.columns import column_map, aliased_columns
from tillroll.operators.cleaning import enrich_lines
from tillroll.operators.series import daily, markov
from tillroll.sources.batches import HISTORY, AppendTable, UpsertTable
from tillroll.sources.scratch import checkpoint
from tillroll.streaming.base import UpsertJob


class ArrivalStream(UpsertJob):
    """Counts sales invoices per hour.

    A late-arriving line with an earlier timestamp reassigns its invoice to the earlier hour.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        arrival_fields = {
            "invoice_no": "string",
            "hour_start": "timestamp_ntz",
            "left_hour": "timestamp_ntz",
        }
        hourly_fields = {"hour_start": "timestamp_ntz", "invoices": "bigint"}
        self._arrivals = UpsertTable(
            spark, f"{root}/invoice_arrivals", arrival_fields, ["invoice_no"]
        )
        self._hours = UpsertTable(
            spark, f"{root}/hourly_arrivals", hourly_fields, ["hour_start"]
        )

    def _apply(self, batch: int, changes: DataFrame) -> None:
        hour_cols = aliased_columns(hour_start=truncate_to_hour("arrived_at"))
        incoming = checkpoint(
            daily.get_invoice_arrivals(enrich_lines(changes)).select(
                "invoice_no", *hour_cols
            )
        )
        existing = self._arrivals.lookup(incoming, before=batch)
        previous_hours = existing.selectExpr("invoice_no", "hour_start AS left_hour")
        joined = incoming.join(previous_hours, "invoice_no", "left")
        self._arrivals.write(
            batch, joined.filter("left_hour IS NULL OR hour_start < left_hour")
        )

        delta_expr = "stack(2, hour_start, 1, left_hour, -1) AS (hour_start, invoices)"
        deltas = (
            self._arrivals.batch(batch)
            .selectExpr(delta_expr)
            .filter("hour_start IS NOT NULL")
        )
        self._hours.accumulate(batch, deltas, invoices="sum(invoices)")

    def table(self) -> DataFrame:
        return self._hours.current().filter("invoices > 0")


class ActivityStream(ArrivalStream):
    """Classifies days after `history` using fixed weekday means and thresholds computed from it."""

    def __init__(self, history: DataFrame, root: str):
        super().__init__(history.sparkSession, root)
        self._history = history
        fields = markov.LIMIT_FIELDS | {"history_end": "date"}
        self._limits = AppendTable(self.spark, f"{root}/weekday_limits", fields)

    def _prepare(self) -> None:
        if not self._limits.has(HISTORY):
            series = daily.build_daily_series(
                daily.get_invoice_arrivals(enrich_lines(self._history))
            )
            limits = markov.weekday_limits(checkpoint(markov.rate_days(series)))
            history_end = column_map(history_end=date_literal(series.last_date))
            self._limits.write(HISTORY, limits.withColumns(history_end))

    def table(self) -> DataFrame:
        limits = self._limits.batch(HISTORY)
        by_date = (
            super().table().groupBy(*aliased_columns(sale_date="to_date(hour_start)"))
        )
        daily_counts = by_date.agg(*aliased_columns(invoices="sum(invoices)"))
        is_after_history = (
            daily_counts["sale_date"] > limits.selectExpr("max(history_end)").scalar()
        )
        return markov.rate_against(daily_counts.filter(is_after_history), limits)
