"""Ingestion jobs that clean historical lines, load the transactions table and import exports."""

import logging

from pyspark.sql import DataFrame, Observation

from tillroll.functions.columns import aliased_columns
from tillroll.operators import cleaning, consolidation, exports, quality, sales
from tillroll.operators.checks import enforce_rules, evaluate_rules
from tillroll.sources.clean_csv import read_clean_csv, write_clean_csv
from tillroll.sources.scratch import checkpoint, materialize_with_shuffle_cleanup
from tillroll.sources.transactions import read_transactions, write_transactions
from tillroll.sources.warehouse import Warehouse

CLEAN = "clean"
LOAD = "load"
EXPORTS = "exports"
CONSOLIDATED = "consolidated"
CLEAN_CSV = "clean_lines"

_log = logging.getLogger(__name__)


def clean(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Audit, clean and validate the raw lines, then publish the result as CSV and return it.

    Duplicates introduced by trimming and missing types are reported but do not fail the job.
    """
    counted_df = materialize_with_shuffle_cleanup(
        quality.count_copies(cleaning.repartition_by_period(raw))
    )
    lines_df = cleaning.enrich_lines(counted_df)
    with warehouse.publish(CLEAN) as output:
        [audit] = output.report("quality_audit", quality.audit(counted_df)).collect()
        _log.info("raw lines: %s", audit.asDict())
        checks = quality.clean_line_rules(
            lines_df, audit.raw_rows - audit.exact_duplicates
        )
        output.write("checks", enforce_rules(checks, advisory=("duplicates", "types")))
        write_clean_csv(lines_df, output.path(CLEAN_CSV))
    return lines_df


def read_published_lines(warehouse: Warehouse) -> DataFrame:
    """Read the cleaned lines from the current CSV. Raises if none has been published."""
    return read_clean_csv(warehouse.spark, warehouse.path(CLEAN, CLEAN_CSV))


def load(warehouse: Warehouse) -> DataFrame:
    """Replace the transactions table with the published CSV and return its validated totals."""
    spark = warehouse.spark
    lines_df = read_published_lines(warehouse)
    with warehouse.publish(LOAD) as output:
        path = output.path("transactions")
        observation = Observation()
        write_transactions(
            lines_df.observe(observation, *aliased_columns(rows="count(*)")), path
        )
        totals_df = output.write(
            "type_totals", sales.type_totals(read_transactions(spark, path))
        )
        # Tasks retried after executor loss are observed twice, so recount on a mismatch.
        rows_written = sum(row.line_count for row in totals_df.collect())
        rows_read = (
            rows_written
            if rows_written and observation.get["rows"] == rows_written
            else lines_df.count()
        )
        output.write(
            "checks",
            enforce_rules(
                quality.load_rules(totals_df, rows_read), advisory=("types",)
            ),
        )
    return totals_df


def load_directly(warehouse: Warehouse, raw: DataFrame) -> None:
    """Replace the transactions table with the cleaned `raw` lines, skipping the intermediate CSV."""
    lines_df = cleaning.clean_lines(cleaning.repartition_by_period(raw))
    with warehouse.publish(LOAD) as output:
        write_transactions(lines_df, output.path("transactions"))


def transactions_path(warehouse: Warehouse) -> str:
    """Return the path of the current transactions table. Raises if none has been loaded."""
    return warehouse.path(LOAD, "transactions")


def transactions(warehouse: Warehouse) -> DataFrame:
    """Read the current transactions table, the input to every analysis job."""
    return read_transactions(warehouse.spark, transactions_path(warehouse))


def ingest_exports(warehouse: Warehouse, records_df: DataFrame) -> DataFrame:
    """Publish and return the valid export records as raw lines, quarantining invalid records."""
    parsed_df = checkpoint(exports.parse_records(records_df))
    with warehouse.publish(EXPORTS) as output:
        lines_df, quarantine_df = output.write_all(
            raw_lines=exports.filter_valid_lines(parsed_df),
            quarantine=exports.filter_rejected_records(parsed_df),
        )
        rows_written = (
            lines_df.select("record_id")
            .union(quarantine_df.select("record_id"))
            .count()
        )
        count_diff_expr = (
            f"abs(count(*) - count_if({exports.IS_HEADER}) - {rows_written})"
        )
        output.write_all(
            rejections=quarantine_df.groupBy("file_name", "reason").agg(
                *aliased_columns(records="count(*)")
            ),
            checks=enforce_rules(
                evaluate_rules(records_df, records_add_up=count_diff_expr)
            ),
        )
    return lines_df


def consolidate(
    warehouse: Warehouse,
    history_df: DataFrame,
    records_df: DataFrame,
    feed_df: DataFrame,
) -> DataFrame:
    """Merge the three inputs into one published table and return a summary by source and month."""
    parsed_df = checkpoint(exports.parse_records(records_df))
    sources = {
        "history": history_df,
        "export": exports.filter_valid_lines(parsed_df),
        "feed": feed_df,
    }
    merged_df = checkpoint(consolidation.merge_sources(sources))
    with warehouse.publish(CONSOLIDATED) as output:
        lines_df, quarantine_df, summary_df = output.write_all(
            transactions=cleaning.enrich_lines(merged_df, "source"),
            quarantine=exports.filter_rejected_records(parsed_df),
            account=consolidation.summarize_sources_by_month(merged_df, list(sources)),
        )
        header_count = parsed_df.filter("verdict = 'header'").count()
        input_count = history_df.count() + records_df.count() + feed_df.count()
        dropped_count = (
            input_count - lines_df.count() - quarantine_df.count() - header_count
        )
        duplicate_count_expr = f"coalesce(sum({' + '.join(sources)} - 1), 0)"
        output.write(
            "checks",
            enforce_rules(
                evaluate_rules(
                    merged_df,
                    lines_add_up=f"abs({duplicate_count_expr} - {dropped_count})",
                )
            ),
        )
    return summary_df
