"""Customer RFM and segmentation queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import segmentation
from tillroll.operators import cleaning, sketches
from tillroll.operators.customers import features, rfm, segments
from tillroll.operators.customers.pca import Components
from tillroll.plans import inputs
from tillroll.plans.shared_sql import AMOUNT, LINES_CTES, RFM_CTES
from tillroll.session import run_concurrently
from tillroll.sources.schemas import RAW_COLUMNS
from tillroll.sources.tables import read_invoice_feed, read_invoice_lines


def rfm_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and net spend, including cancellations."""
    return rfm.compute_net_rfm(inputs.load_clean_lines(spark, data_dir))


RFM_NET_SQL = f"""{LINES_CTES},
bills AS (
    SELECT customer_id, min(invoice_date) AS opened_at, sum(exact_amount) AS exact_amount
    FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id, invoice_no)
SELECT customer_id, max(opened_at) AS last_purchase,
       ((SELECT max(line_date) FROM lines) - max(opened_at)::DATE)::INT AS recency,
       count(*) AS frequency, {AMOUNT} AS monetary, ln(1 + frequency) AS log_frequency,
       sign(monetary) * ln(1 + abs(monetary)) AS signed_log_monetary
FROM bills GROUP BY customer_id"""


def rfm_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and spend from sales only."""
    return rfm.compute_sales_rfm(inputs.load_clean_lines(spark, data_dir))


RFM_SALES_SQL = f"{RFM_CTES} SELECT * FROM rfm"


def rfm_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform, standardize and validate the skewed RFM features."""
    customers, _ = features.scale(rfm_sales(spark, data_dir))
    return customers.drop(*rfm.MEASURES)


_LOGS = f"""{RFM_CTES},
logs AS (
    SELECT *, ln(1 + recency) AS log_recency, ln(1 + frequency) AS log_frequency,
           ln(1 + monetary) AS log_monetary
    FROM rfm)"""

_Z_SCORES = ", ".join(
    f"""if(min(log_{name}) OVER () = max(log_{name}) OVER (), 0,
           (log_{name} - avg(log_{name}) OVER ()) / stddev_pop(log_{name}) OVER ()) AS z_{name}"""
    for name in rfm.MEASURES
)

RFM_SCALED_FEATURES_SQL = f"""{_LOGS}
SELECT customer_id, log_recency, log_frequency, log_monetary, {_Z_SCORES} FROM logs"""


def rfm_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales RFM distribution and upper tail, before and after the log transform."""
    return rfm.describe_sales_rfm(rfm_sales(spark, data_dir))


_DESCRIBE_READINGS = """
SELECT measure, count(*) AS customers, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95,
       quantile_cont(x, 0.99) AS p99, max(x) AS max_value
FROM readings GROUP BY ALL"""

RFM_DISTRIBUTION_SQL = f"""{_LOGS},
readings AS (UNPIVOT logs ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME measure VALUE x)
{_DESCRIBE_READINGS}"""


def rfm_net_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the net RFM distribution, where spend may be zero or negative."""
    return rfm.describe_net_rfm(rfm_net(spark, data_dir))


RFM_NET_DISTRIBUTION_SQL = f"""WITH accounts AS ({RFM_NET_SQL}),
readings AS (UNPIVOT accounts ON recency, frequency, monetary INTO NAME measure VALUE x)
{_DESCRIBE_READINGS}"""


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build month-end snapshots of each customer's sales RFM."""
    return rfm.build_monthly_snapshots(inputs.load_clean_lines(spark, data_dir))


RFM_MONTHLY_SNAPSHOTS_SQL = f"""{RFM_CTES},
months AS (
    SELECT unnest(generate_series(last_day(min(line_date)) + 1, last_day(max(line_date)) + 1,
                                  INTERVAL 1 MONTH))::DATE AS as_of
    FROM purchases)
SELECT as_of, customer_id, (as_of - max(line_date))::INT AS recency,
       count(DISTINCT invoice_no) AS frequency, {AMOUNT} AS monetary
FROM months JOIN purchases ON line_date < as_of GROUP BY as_of, customer_id"""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day and 28-day active customer counts for each day."""
    return sketches.active_customers(inputs.load_all_lines(spark, data_dir))


def rfm_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the first two principal components of the RFM features."""
    customers, _ = features.scale(rfm_sales(spark, data_dir))
    return Components.fit(customers, features.FEATURES).loadings(spark, rfm.MEASURES)


def rfm_pca_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer onto the first two principal components."""
    customers, _ = features.scale(rfm_sales(spark, data_dir))
    return Components.fit(customers, features.FEATURES).project(
        customers, "customer_id"
    )


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means customer clusterings for k = 2 to 10 and flag the best."""
    customers, _ = features.scale(rfm_sales(spark, data_dir))
    return segments.compare_clusterings(customers)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the high- and low-activity segments by size and typical RFM values."""
    return segments.segment_profile(*inputs.fit_customer_segments(spark, data_dir))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score for each customer."""
    return segments.segment_silhouettes(*inputs.fit_customer_segments(spark, data_dir))


def customer_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment customers and publish the model comparison, profiles and principal components."""
    return segmentation.segment_customers(
        inputs.build_warehouse(spark, data_dir, output_dir)
    )


def segment_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a model fitted on historical data and report segment changes after adding the feed."""
    warehouse = inputs.warehouse(spark, output_dir)
    feed_lines = read_invoice_feed(spark, data_dir).select(*RAW_COLUMNS)
    combined_lines = cleaning.clean_lines(
        read_invoice_lines(spark, data_dir).union(feed_lines)
    )
    _, updated_rfm = run_concurrently(
        spark,
        lambda: segmentation.fit_segments(
            warehouse, inputs.load_clean_lines(spark, data_dir)
        ),
        lambda: rfm.compute_sales_rfm(combined_lines),
    )
    return segmentation.rescore(warehouse, updated_rfm)
