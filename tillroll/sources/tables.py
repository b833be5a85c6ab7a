"""Readers for the three input tables in a data directory, each a Parquet file or directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.functions.columns import aliased_columns
from tillroll.sources import files
from tillroll.sources.schemas import EXPORT_FIELDS, FEED_FIELDS, RAW_FIELDS, to_ddl
from tillroll.sources.scratch import checkpoint

INVOICE_LINES = "invoice_lines.parquet"
INVOICE_FEED = "invoice_feed.parquet"
EXPORT_RECORDS = "export_records.parquet"


def _read(spark: SparkSession, path: str, fields: dict[str, str]) -> DataFrame:
    return spark.read.schema(to_ddl(fields)).parquet(files.require_path(spark, path))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw historical invoice lines."""
    return _read(spark, f"{data_dir}/{INVOICE_LINES}", RAW_FIELDS)


def read_invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed messages received since the historical snapshot, one invoice line each."""
    return _read(spark, f"{data_dir}/{INVOICE_FEED}", FEED_FIELDS)


def read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed CSV export records."""
    return _read(spark, f"{data_dir}/{EXPORT_RECORDS}", EXPORT_FIELDS)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as text lines and assign consecutive record IDs."""
    lines = checkpoint(
        spark.read.text(files.require_path(spark, path)).selectExpr(
            "monotonically_increasing_id() AS id",
            "struct(_metadata.file_path, _metadata.file_block_start) AS split",
            "_metadata.file_name AS file_name",
            "value AS raw_text",
        )
    )
    split_offsets = lines.groupBy("split").agg(
        *aliased_columns(
            shift="sum(count(*)) OVER (ORDER BY split) - count(*) - min(id)"
        )
    )
    lines_with_offsets = lines.join(split_offsets, "split")
    return lines_with_offsets.selectExpr(
        "id + shift AS record_id", "file_name", "raw_text"
    )


def stream_invoice_feed(
    spark: SparkSession, data_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the invoice feed as a stream of existing and newly added files."""
    files.require_path(spark, f"{data_dir}/{INVOICE_FEED}")
    reader = spark.readStream.schema(to_ddl(FEED_FIELDS)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A plain streaming source path must be a directory, so use a glob to also match a single file.
    return reader.parquet(f"{data_dir}/{{{INVOICE_FEED}}}")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model parameters) via Arrow, avoiding Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
