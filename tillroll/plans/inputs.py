"""Input loaders and warehouse setup shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import ingest
from tillroll.operators import cleaning
from tillroll.operators.customers import features, rfm
from tillroll.operators.customers.segments import SegmentModel
from tillroll.operators.products.baskets import filter_product_lines
from tillroll.operators.series import daily
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import read_invoice_feed, read_invoice_lines
from tillroll.sources.warehouse import Warehouse


def load_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical invoice lines, cleaned and deduplicated."""
    return cleaning.clean_lines(
        cleaning.repartition_by_period(read_invoice_lines(spark, data_dir))
    )


def load_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical lines including duplicates, which do not affect invoice counts."""
    return cleaning.enrich_lines(read_invoice_lines(spark, data_dir))


def load_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed lines including duplicates, with the same schema as `load_all_lines`."""
    return cleaning.enrich_lines(read_invoice_feed(spark, data_dir))


def load_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical merchandise sale lines, including duplicates."""
    return filter_product_lines(load_all_lines(spark, data_dir))


def load_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical sale invoices with their arrival timestamps."""
    return daily.get_invoice_arrivals(load_all_lines(spark, data_dir))


def load_overall_series(spark: SparkSession, data_dir: str) -> daily.DailySeries:
    """Load the daily time series of historical sale invoice counts."""
    return daily.build_daily_series(load_arrivals(spark, data_dir))


def fit_customer_segments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SegmentModel]:
    """Return the customers' scaled RFM features and the segmentation model fitted to them."""
    customers, scaling = features.scale(
        rfm.compute_sales_rfm(load_clean_lines(spark, data_dir))
    )
    return customers, SegmentModel.fit(customers, scaling)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a new scratch path on shared storage."""
    return output_dir or new_scratch_path(spark, "output")


def warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Return a warehouse rooted at the path given by `resolve_output_dir`."""
    return Warehouse(spark, resolve_output_dir(spark, output_dir))


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    """Build the transactions table from the history in `data_dir` and return its warehouse."""
    target = warehouse(spark, output_dir)
    ingest.load_directly(target, read_invoice_lines(spark, data_dir))
    return target
