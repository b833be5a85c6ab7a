"""Sale invoice arrival queries: counts, interarrival times and activity states."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import arrivals
from tillroll.operators.checks import enforce_rules
from tillroll.operators.series import counts, daily, gaps, markov
from tillroll.plans import inputs
from tillroll.plans.shared_sql import (
    SERIES_CTES,
    markov_chain_ctes,
    chi_square_tail_sql,
)
from tillroll.sources.scratch import checkpoint


def daily_invoice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sale invoices per calendar day and validate the series."""
    invoices = checkpoint(inputs.load_arrivals(spark, data_dir))
    daily_counts = daily.build_daily_series(invoices).filled()
    enforce_rules(daily.check_series(daily_counts, invoices.count()))
    return daily_counts


DAILY_INVOICE_COUNTS_SQL = f"{SERIES_CTES} SELECT sale_date, invoices FROM daily"


def count_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of daily invoice counts at daily and weekly lags."""
    return counts.autocorrelations(inputs.load_overall_series(spark, data_dir))


COUNT_AUTOCORRELATION_SQL = f"""{SERIES_CTES}
SELECT lag_days, count(b.invoices) AS pairs,
       nullif(corr(a.invoices, b.invoices), 'NaN') AS autocorrelation
FROM (SELECT unnest([1, 2, 7, 14, 28]) AS lag_days) LEFT JOIN daily a ON true
LEFT JOIN daily b ON b.sale_date = a.sale_date - lag_days GROUP BY ALL"""


def weekday_count_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and the dispersion index of daily counts by weekday."""
    return counts.weekday_statistics(inputs.load_overall_series(spark, data_dir))


WEEKDAY_COUNT_STATISTICS_SQL = f"""{SERIES_CTES}
SELECT (isodow(sale_date) - 1)::INT AS weekday_number, dayname(sale_date) AS weekday_name,
       count(*) AS day_count, avg(invoices) AS mean_count, median(invoices) AS median_count,
       var_samp(invoices) AS variance_count, min(invoices) AS min_count, max(invoices) AS max_count,
       variance_count / nullif(mean_count, 0) AS dispersion
FROM daily GROUP BY 1, 2"""


def hourly_arrival_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival rate and dispersion for each hour of the week."""
    return counts.hourly_intensity(inputs.load_arrivals(spark, data_dir))


HOURLY_ARRIVAL_INTENSITY_SQL = f"""{SERIES_CTES},
hourly AS (
    SELECT sale_date, hour_of_day, count(invoice_no) AS n
    FROM calendar CROSS JOIN range(24) AS hours(hour_of_day)
    LEFT JOIN (SELECT *, hour(arrived_at) AS hour_of_day FROM arrivals)
    USING (sale_date, hour_of_day) GROUP BY ALL)
SELECT (isodow(sale_date) - 1)::INT AS weekday_number, hour_of_day::INT AS hour_of_day,
       count(*) AS day_count, sum(n)::BIGINT AS invoices, avg(n) AS mean_count,
       var_samp(n) / nullif(avg(n), 0) AS dispersion
FROM hourly GROUP BY ALL"""


_GAP_MINUTES = """
count(gap) AS intervals, count(*) FILTER (gap = 0) AS zero_intervals,
count(*) FILTER (gap > 0) AS positive_intervals, avg(nullif(gap, 0)) AS mean_minutes,
median(nullif(gap, 0)) AS median_minutes, quantile_cont(nullif(gap, 0), 0.9) AS p90_minutes"""


def interarrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sale invoice interarrival times over the full date range."""
    return gaps.overall_gaps(inputs.load_arrivals(spark, data_dir))


INTERARRIVAL_GAPS_SQL = f"""{SERIES_CTES}
SELECT {_GAP_MINUTES}, max(nullif(gap, 0)) / 60 AS max_hours
FROM (SELECT epoch(arrived_at - lag(arrived_at) OVER (ORDER BY arrived_at)) / 60 AS gap
      FROM arrivals)"""


def within_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize intraday interarrival times for comparison with an exponential distribution."""
    return gaps.same_day_gaps(inputs.load_arrivals(spark, data_dir))


WITHIN_DAY_GAPS_SQL = f"""{SERIES_CTES}
SELECT {_GAP_MINUTES}, stddev_samp(nullif(gap, 0)) / mean_minutes AS variation
FROM (SELECT epoch(arrived_at - lag(arrived_at) OVER same_day) / 60 AS gap
      FROM arrivals WINDOW same_day AS (PARTITION BY sale_date ORDER BY arrived_at))"""


def customer_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time between orders for each customer."""
    return gaps.customer_gaps(
        daily.get_invoice_arrivals(
            inputs.load_all_lines(spark, data_dir), ["customer_id"]
        )
    )


CUSTOMER_PURCHASE_GAPS_SQL = f"""{SERIES_CTES},
waits AS (
    SELECT customer_id, epoch(min(invoice_date) - lag(min(invoice_date)) OVER own) / 86400 AS gap
    FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id, invoice_no
    WINDOW own AS (PARTITION BY customer_id ORDER BY min(invoice_date)))
SELECT customer_id, count(gap) AS intervals, count(*) FILTER (gap = 0) AS zero_intervals,
       avg(nullif(gap, 0)) AS mean_days, median(nullif(gap, 0)) AS median_days,
       quantile_cont(nullif(gap, 0), 0.9) AS p90_days,
       stddev_samp(nullif(gap, 0)) / mean_days AS variation
FROM waits GROUP BY customer_id"""


def arrival_process_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish validated daily counts with count and gap statistics, and return their dispersion."""
    return arrivals.describe_arrivals(
        inputs.build_warehouse(spark, data_dir, output_dir)
    )


ARRIVAL_PROCESS_REPORT_SQL = f"""{SERIES_CTES}
SELECT coalesce(sum(n), 0)::BIGINT AS invoices, min(sale_date) AS first_date,
       max(sale_date) AS last_date, count(*) AS calendar_days,
       count(*) FILTER (n > 0) AS active_days, count(*) FILTER (n = 0) AS zero_days,
       avg(n) AS mean_count, var_samp(n) AS variance_count,
       var_samp(n) / avg(n) AS dispersion_index,
       min(n) AS min_count, median(n) AS median_count, max(n) AS max_count
FROM (SELECT sale_date, invoices AS n FROM daily)"""


def poisson_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test whether arrivals are Poisson with one rate per weekday, and publish the results."""
    return arrivals.check_poisson_fit(
        inputs.build_warehouse(spark, data_dir, output_dir)
    )


def _poisson_sql(series_table: str, key: str, keys_table: str) -> str:
    return f"""{SERIES_CTES},
expected AS (
    SELECT *, invoices AS n, avg(n) OVER (PARTITION BY {key}, isodow(sale_date)) AS e
    FROM {series_table} WHERE isodow(sale_date) != 6),
tested AS (
    SELECT {key}, coalesce(sum(n), 0)::BIGINT AS invoices, count(n) AS operating_days,
           count(*) FILTER (n = 0) AS observed_zero_days,
           coalesce(sum(exp(-e)), 0) AS expected_zero_days,
           coalesce(sum((n - e) ** 2 / nullif(e, 0)), 0) AS chi_square,
           count(n) - count(DISTINCT isodow(sale_date)) AS degrees_freedom
    FROM (SELECT DISTINCT {key} FROM {keys_table}) LEFT JOIN expected USING ({key}) GROUP BY {key})
SELECT *, chi_square / nullif(degrees_freedom, 0) AS dispersion,
       {chi_square_tail_sql("chi_square", "degrees_freedom")} AS p_value
FROM tested"""


POISSON_REPORT_SQL = f"""
SELECT * EXCLUDE (country, invoices)
FROM ({_poisson_sql("daily", "country", "(SELECT 'all' AS country)")})"""


def poisson_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Poisson test per country, since the domestic market dominates the overall test."""
    return counts.poisson_test(
        daily.build_series_by_country(inputs.load_all_lines(spark, data_dir))
    )


POISSON_BY_COUNTRY_SQL = _poisson_sql("country_daily", "country", "arrivals")


def poisson_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each product's daily demand is Poisson after controlling for weekday."""
    test_results = counts.poisson_test(
        daily.build_series_by_product(inputs.load_all_lines(spark, data_dir))
    )
    return test_results.withColumnRenamed("observed_zero_days", "zero_days").select(
        "stock_code", "invoices", "zero_days", "chi_square", "dispersion", "p_value"
    )


POISSON_BY_PRODUCT_SQL = f"""
SELECT stock_code, invoices, observed_zero_days AS zero_days, chi_square, dispersion, p_value
FROM ({_poisson_sql("product_daily", "stock_code", "entries")})"""


_OVERALL_CHAIN = f"{SERIES_CTES}, {markov_chain_ctes(by_country=False)}"


def activity_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each operating day as low, medium or high activity for its weekday."""
    return markov.activity_states(
        markov.rate_days(inputs.load_overall_series(spark, data_dir))
    )


ACTIVITY_STATES_SQL = f"""{_OVERALL_CHAIN}
SELECT sale_date, invoices, weekday_mean, activity_ratio, state FROM states"""


def activity_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for low, medium and high activity days."""
    return markov.state_summary(
        markov.rate_days(inputs.load_overall_series(spark, data_dir))
    )


ACTIVITY_STATE_SUMMARY_SQL = f"""{_OVERALL_CHAIN}
SELECT state, count(invoices) AS day_count, avg(invoices) AS mean_invoices,
       median(invoices) AS median_invoices, avg(activity_ratio) AS mean_ratio
FROM state_names LEFT JOIN states USING (state) GROUP BY ALL"""


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the transition matrix between the states of consecutive operating days."""
    return markov.transition_matrix(
        markov.chains(markov.rate_days(inputs.load_overall_series(spark, data_dir)))
    )


STATE_TRANSITIONS_SQL = f"{_OVERALL_CHAIN} SELECT * EXCLUDE (country) FROM matrix"


def stationary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-run share of days in each state of the activity Markov chain."""
    daily_activity = markov.rate_days(inputs.load_overall_series(spark, data_dir))
    return markov.stationary_distribution(markov.chains(daily_activity))


def markov_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a separate transition matrix for every country."""
    series = daily.build_series_by_country(inputs.load_all_lines(spark, data_dir))
    return markov.transition_matrix(
        markov.chains(markov.rate_days(series), series.keys), series.keys
    )


MARKOV_BY_COUNTRY_SQL = (
    f"{SERIES_CTES}, {markov_chain_ctes(by_country=True)} SELECT * FROM matrix"
)


def markov_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the activity Markov chain and test consecutive daily states for independence."""
    return arrivals.model_activity(inputs.build_warehouse(spark, data_dir, output_dir))


_CHAIN_DIAGNOSTICS = f"""
cells AS (
    SELECT country, state, next_state, transitions AS n,
           sum(n) OVER (PARTITION BY country, state)
               * sum(n) OVER (PARTITION BY country, next_state)
               / nullif(sum(n) OVER (PARTITION BY country), 0) AS e
    FROM matrix),
tested AS (
    SELECT country, low_upper, medium_upper, sum(n)::BIGINT AS transitions,
           sum(n) FILTER (state = next_state) / nullif(sum(n), 0) AS persistence,
           if(min(e) > 0, sum((n - e) ** 2 / nullif(e, 0)), NULL) AS chi_square
    FROM cells LEFT JOIN terciles USING (country) GROUP BY ALL)
SELECT *, {chi_square_tail_sql("chi_square", "4")} AS p_value FROM tested"""

MARKOV_REPORT_SQL = (
    f"SELECT * EXCLUDE (country) FROM ({_OVERALL_CHAIN}, {_CHAIN_DIAGNOSTICS})"
)


def activity_persistence_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure state persistence and test consecutive daily states for independence, per country."""
    series = daily.build_series_by_country(inputs.load_all_lines(spark, data_dir))
    return markov.diagnostics(
        markov.chains(markov.rate_days(series), series.keys), series.keys
    )


ACTIVITY_PERSISTENCE_BY_COUNTRY_SQL = (
    f"{SERIES_CTES}, {markov_chain_ctes(by_country=True)}, {_CHAIN_DIAGNOSTICS}"
)
