"""Parquet storage for the transactions table, using data skipping in place of indexes.

Partitions allow pruning by type and month, sorted row groups by country and time, and Bloom
filters by invoice and customer.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files
from tillroll.sources.schemas import CLEAN_COLUMNS, CLEAN_FIELDS, to_ddl

PARTITION_COLUMNS = ("transaction_type", "line_year", "line_month")
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#invoice_no": "true",
    "parquet.bloom.filter.enabled#customer_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def write_transactions(lines: DataFrame, path: str) -> None:
    """Write cleaned lines to the new directory `path` without a shuffle.

    Each input partition writes files for every month it contains. To avoid small files, each
    should span only a few months, as `repartition_by_period` ensures.
    """
    (
        lines.sortWithinPartitions(*PARTITION_COLUMNS, "country", "invoice_date")
        .write.options(**_BLOOM_FILTER_OPTIONS)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read the transactions table with its columns in the declared order."""
    stored_df = spark.read.schema(to_ddl(CLEAN_FIELDS)).parquet(
        files.require_path(spark, path)
    )
    return stored_df.select(*CLEAN_COLUMNS)


def read_stored_schema(spark: SparkSession, path: str) -> dict[str, str]:
    """Infer the schema from the stored files, or return the declared schema for an empty table."""
    if not files.glob_paths(spark, path, "[^_.]*"):
        return dict(CLEAN_FIELDS)
    return dict(spark.read.parquet(path).dtypes)
