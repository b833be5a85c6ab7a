"""Summary queries over invoice lines: profiles, rollups and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import explore
from tillroll.operators import profile, returns, sales, sketches
from tillroll.operators.products import best_sellers
from tillroll.plans import inputs
from tillroll.plans.ingestion import CLEAN_INVOICE_LINES_SQL
from tillroll.plans.shared_sql import AMOUNT, LINES_CTES, strip_sql
from tillroll.sources.schemas import CLEAN_FIELDS
from tillroll.sources.tables import read_invoice_lines


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cleaned column: data type, null and distinct counts, range and mean."""
    return profile.field_profile(inputs.load_clean_lines(spark, data_dir))


def _field_sql(name: str, data_type: str) -> str:
    numeric_expr = name if data_type in ("int", "bigint", "double") else "NULL"
    return f"""
SELECT '{name}' AS field_name, '{data_type}' AS data_type, count(*) AS row_count,
       count(*) - count({name}) AS missing, 100 * missing / nullif(row_count, 0) AS missing_pct,
       count(DISTINCT {f"round({name}, 3)" if name == "total_amount" else name}) AS distinct_values,
       min({numeric_expr})::DOUBLE AS min_value, max({numeric_expr})::DOUBLE AS max_value,
       avg({name if name in profile.FIELDS_WITH_MEAN else "NULL"})::DOUBLE AS mean_value
FROM clean"""


FIELD_PROFILE_SQL = f"WITH clean AS ({CLEAN_INVOICE_LINES_SQL})" + " UNION ALL ".join(
    _field_sql(*field) for field in CLEAN_FIELDS.items()
)


def transaction_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count and amount by transaction type."""
    return sales.type_summary(inputs.load_clean_lines(spark, data_dir))


TRANSACTION_TYPE_SUMMARY_SQL = f"""{LINES_CTES}
SELECT transaction_type, count(*) AS line_count, {AMOUNT} AS amount FROM lines GROUP BY ALL"""


def weekday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, invoice count and net amount by day of the week."""
    return sales.weekday_summary(inputs.load_clean_lines(spark, data_dir))


WEEKDAY_SUMMARY_SQL = f"""{LINES_CTES}
SELECT dayname(line_date) AS weekday_name, count(*) AS line_count,
       count(DISTINCT invoice_no) AS invoices, {AMOUNT} AS amount
FROM lines GROUP BY ALL"""


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by net amount, with their line, invoice and customer counts."""
    return sales.country_summary(inputs.load_clean_lines(spark, data_dir))


COUNTRY_SUMMARY_SQL = f"""{LINES_CTES}
SELECT country, count(*) AS line_count, 100 * count(*) / (SELECT count(*) FROM lines) AS line_pct,
       count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers,
       {AMOUNT} AS amount, (row_number() OVER (ORDER BY amount DESC, country))::INT AS amount_rank
FROM lines GROUP BY country"""


def daily_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales for every calendar day, with a seven-day moving average."""
    return sales.daily_net_sales(inputs.load_clean_lines(spark, data_dir))


DAILY_NET_SALES_SQL = f"""{LINES_CTES},
dates AS (
    SELECT unnest(generate_series(min(line_date), max(line_date), INTERVAL 1 DAY))::DATE
               AS line_date
    FROM lines)
SELECT line_date, coalesce({AMOUNT}, 0) AS net_amount, count(DISTINCT invoice_no) AS invoices,
       avg(net_amount) OVER (ORDER BY line_date ROWS 6 PRECEDING) AS moving_average
FROM dates LEFT JOIN lines USING (line_date) GROUP BY line_date"""


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines to one row per invoice, with amount, timestamp and country."""
    return sales.invoice_summary(inputs.load_clean_lines(spark, data_dir))


INVOICE_SUMMARY_SQL = f"""{LINES_CTES}
SELECT invoice_no, {AMOUNT} AS amount, min(invoice_date) AS invoice_date,
       first(country ORDER BY invoice_date, country) AS country
FROM lines GROUP BY invoice_no"""


def invoice_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for invoice amounts, including exact quartiles."""
    return sales.amount_distribution(invoice_summary(spark, data_dir))


INVOICE_AMOUNT_DISTRIBUTION_SQL = f"""
SELECT count(*) AS invoices, avg(amount) AS mean_amount, stddev_samp(amount) AS std_amount,
       min(amount) AS min_amount, quantile_cont(amount, 0.25) AS p25, median(amount) AS p50,
       quantile_cont(amount, 0.75) AS p75, max(amount) AS max_amount
FROM ({INVOICE_SUMMARY_SQL})"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 stock codes by sale invoice count."""
    return best_sellers.top_products(inputs.load_all_lines(spark, data_dir))


TOP_PRODUCTS_SQL = f"""{LINES_CTES}
SELECT stock_code, count(DISTINCT invoice_no) AS invoices,
       (row_number() OVER (ORDER BY invoices DESC, stock_code))::INT AS product_rank
FROM sales GROUP BY stock_code QUALIFY product_rank <= 15"""


def top_product_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full co-occurrence matrix of the 15 most frequent stock codes."""
    return best_sellers.top_product_matrix(inputs.load_all_lines(spark, data_dir))


TOP_PRODUCT_COOCCURRENCE_SQL = f"""{LINES_CTES},
holders AS (
    SELECT stock_code, list(DISTINCT invoice_no) AS held
    FROM sales SEMI JOIN ({TOP_PRODUCTS_SQL}) USING (stock_code) GROUP BY ALL)
SELECT a.stock_code AS product_a, b.stock_code AS product_b,
       if(product_a = product_b, 0, len(list_intersect(a.held, b.held))) AS shared_invoices
FROM holders a, holders b"""


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the transactions, publish their profile and summaries, and return the overview."""
    return explore.explore(inputs.build_warehouse(spark, data_dir, output_dir))


EDA_REPORT_SQL = f"""{LINES_CTES},
absent AS (
    SELECT dayname(DATE '2024-01-01' + range::INT) AS weekday FROM range(7)
    EXCEPT SELECT dayname(line_date) FROM lines)
SELECT count(*) AS line_count, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT stock_code) AS products, count(DISTINCT customer_id) AS customers,
       count(DISTINCT line_date) AS active_days, min(invoice_date) AS first_at,
       max(invoice_date) AS last_at, {AMOUNT} AS net_amount, min(total_amount) AS min_amount,
       max(total_amount) AS max_amount,
       100 * avg((customer_id IS NULL)::INT) AS missing_customer_pct,
       100 * avg((description IS NULL)::INT) AS missing_description_pct,
       (SELECT max(line_pct) FROM ({COUNTRY_SUMMARY_SQL})) AS top_country_pct,
       (SELECT coalesce(string_agg(weekday, ', ' ORDER BY weekday), 'None') FROM absent)
           AS absent_weekdays
FROM lines"""


def chart_data_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sales, customer and co-purchase chart data and return its summary metrics."""
    return explore.prepare_charts(inputs.build_warehouse(spark, data_dir, output_dir))


CHART_DATA_REPORT_SQL = f"""{LINES_CTES},
active AS (SELECT line_date, {AMOUNT} AS amount FROM lines GROUP BY ALL),
countries AS ({COUNTRY_SUMMARY_SQL}),
matrix AS ({TOP_PRODUCT_COOCCURRENCE_SQL}),
accounts AS (
    SELECT count(DISTINCT invoice_no) AS frequency, {AMOUNT} AS monetary
    FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT (SELECT line_date FROM active ORDER BY amount DESC, line_date LIMIT 1) AS peak_date,
       (SELECT max(amount) FROM active) AS peak_amount,
       (SELECT line_date FROM active ORDER BY amount, line_date LIMIT 1) AS low_date,
       (SELECT min(amount) FROM active) AS low_amount,
       count(*) AS calendar_days, count(*) FILTER (net_amount = 0) AS zero_days,
       (SELECT country FROM countries WHERE amount_rank = 1) AS top_country,
       (SELECT country FROM countries WHERE amount_rank = 2) AS second_country,
       (SELECT count(*) FROM accounts) AS customers,
       (SELECT median(frequency) FROM accounts) AS median_frequency,
       (SELECT median(monetary) FROM accounts) AS median_monetary,
       (SELECT coalesce(max(shared_invoices), 0) FROM matrix) AS max_cooccurrence
FROM ({DAILY_NET_SALES_SQL})"""


def approx_field_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column, per month and overall."""
    return sketches.field_distincts(read_invoice_lines(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of line amounts per transaction type."""
    return sketches.amount_quantiles(inputs.load_clean_lines(spark, data_dir))


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to its most likely original sale."""
    return returns.match_returns(read_invoice_lines(spark, data_dir))


CANCELLATION_MATCHING_SQL = f"""{LINES_CTES},
coded AS (SELECT * REPLACE (upper({strip_sql("stock_code")}) AS stock_code) FROM lines),
sold AS (
    SELECT customer_id, stock_code, invoice_date AS sold_at, min(invoice_no) AS sale_invoice_no
    FROM coded WHERE transaction_type = 'Sale' AND customer_id IS NOT NULL GROUP BY ALL)
SELECT invoice_no, r.stock_code, r.customer_id, invoice_date, quantity, total_amount AS amount,
       sale_invoice_no, sold_at, (line_date - sold_at::DATE)::INT AS days_to_return
FROM (FROM coded WHERE transaction_type = 'Cancellation' AND quantity < 0) r
ASOF LEFT JOIN sold s
    ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND sold_at <= invoice_date"""
