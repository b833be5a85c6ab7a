"""Queries that forecast daily sale invoice counts and evaluate them on an eight-week holdout."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import forecast
from tillroll.operators.checks import enforce_rules
from tillroll.operators.series import daily, holdout, sarima
from tillroll.operators.series.ljung_box import baseline_residuals, ljung_box
from tillroll.plans import inputs
from tillroll.plans.shared_sql import SERIES_CTES, chi_square_tail_sql
from tillroll.sources.scratch import checkpoint

_BASELINE_DATE = "d.test_start - 7 + ((d.sale_date - d.test_start) % 7)::INT"


def _fit_overall_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return sarima.fit_or_fail(
        holdout.split(inputs.load_overall_series(spark, data_dir))
    )


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last eight weeks by repeating the last training week."""
    splits = checkpoint(holdout.split(inputs.load_overall_series(spark, data_dir)))
    test_days = holdout.held_out_days(splits).select("sale_date", "actual", "baseline")
    train_test_days = holdout.in_phases(holdout.training_context(splits), test_days)
    enforce_rules(holdout.split_rules(train_test_days))
    return train_test_days


SEASONAL_NAIVE_FORECAST_SQL = f"""{SERIES_CTES}
SELECT d.sale_date, if(d.sale_date < d.test_start, 'train', 'test') AS phase, d.invoices AS actual,
       if(phase = 'test', b.invoices, NULL) AS baseline
FROM daily d LEFT JOIN daily b ON b.sale_date = {_BASELINE_DATE}
WHERE d.sale_date >= d.test_start - 42"""


def baseline_errors_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal naive forecast errors per product, as a benchmark for other models."""
    return holdout.baseline_errors(
        daily.build_series_by_product(inputs.load_all_lines(spark, data_dir))
    )


BASELINE_ERRORS_BY_PRODUCT_SQL = f"""{SERIES_CTES}
SELECT d.stock_code, sum(d.invoices)::BIGINT AS test_invoices,
       avg(abs(d.invoices - b.invoices)) AS mae, sqrt(avg((d.invoices - b.invoices) ** 2)) AS rmse,
       100 * avg(2 * abs(d.invoices - b.invoices) / nullif(d.invoices + b.invoices, 0)) AS smape
FROM product_daily d
JOIN product_daily b ON b.stock_code = d.stock_code AND b.sale_date = {_BASELINE_DATE}
WHERE d.sale_date >= d.test_start GROUP BY ALL"""


def baseline_ljung_box_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Ljung-Box autocorrelation test on each country's week-over-week differences."""
    series = daily.build_series_by_country(inputs.load_all_lines(spark, data_dir))
    return ljung_box(baseline_residuals(series), series.keys)


BASELINE_LJUNG_BOX_BY_COUNTRY_SQL = f"""{SERIES_CTES},
changes AS (
    SELECT country, sale_date, invoices - lag(invoices, 7) OVER days AS change FROM country_daily
    WINDOW days AS (PARTITION BY country ORDER BY sale_date) QUALIFY row_number() OVER days > 14),
centred AS (
    SELECT *, change - avg(change) OVER own AS e, count(*) OVER own AS n,
           n * var_pop(change) OVER own AS squares
    FROM changes WINDOW own AS (PARTITION BY country)),
terms AS (
    SELECT a.country, k, a.n,
           a.n * (a.n + 2) * (sum(a.e * b.e) / nullif(a.squares, 0)) ** 2 / (a.n - k) AS term
    FROM centred a CROSS JOIN range(1, 15) AS distances(k)
    JOIN centred b ON b.country = a.country AND b.sale_date = a.sale_date - k::INT
    GROUP BY a.country, k, a.n, a.squares),
tested AS (
    SELECT country, lag_days, sum(term) FILTER (k <= lag_days AND n > lag_days) AS statistic
    FROM (SELECT DISTINCT country, unnest([7, 14]) AS lag_days FROM arrivals)
    LEFT JOIN terms USING (country) GROUP BY ALL)
SELECT *, {chi_square_tail_sql("statistic", "lag_days")} AS p_value FROM tested"""


def sarima_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit six SARIMA candidates on the training set and select one by AIC."""
    return sarima.candidate_table(_fit_overall_models(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the selected model with the seasonal naive baseline on the holdout set."""
    return holdout.accuracy(sarima.forecasts(_fit_overall_models(spark, data_dir)))


def sarima_residual_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the selected model's residuals for autocorrelation."""
    return sarima.residual_test(_fit_overall_models(spark, data_dir))


def forecast_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the last eight weeks with the best model and publish its accuracy metrics."""
    return forecast.forecast_invoices(
        inputs.build_warehouse(spark, data_dir, output_dir)
    )


def sarima_by_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select a model for each country and forecast its last eight weeks."""
    series = daily.build_series_by_country(inputs.load_all_lines(spark, data_dir))
    return forecast.forecast_each(inputs.warehouse(spark, output_dir), series)


def forecast_accuracy_by_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the accuracy of each country's model with the seasonal naive baseline."""
    return holdout.accuracy(sarima_by_country(spark, data_dir, output_dir), ["country"])


def sarima_by_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish per-product forecasts and return each product's model and holdout errors."""
    series = daily.build_series_by_product(inputs.load_all_lines(spark, data_dir))
    warehouse = inputs.warehouse(spark, output_dir)
    model_columns = ["stock_code", "model", "coefficients"]
    errors = holdout.accuracy(forecast.forecast_each(warehouse, series), model_columns)
    fits = warehouse.read(forecast.stage_of(series), "models").select(
        "stock_code", "converged"
    )
    return errors.join(fits, "stock_code").selectExpr(
        *model_columns,
        "converged AND model IS NOT NULL AS converged",
        "sarima_mae AS mae",
        "baseline_mae",
    )


def forecast_fit_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every attempted model fit with its convergence status or failure reason."""
    lines = inputs.load_all_lines(spark, data_dir)
    series_by_level = {
        "overall": inputs.load_overall_series(spark, data_dir),
        "country": daily.build_series_by_country(lines),
        "product": daily.build_series_by_product(lines),
    }
    return forecast.log_fits(inputs.warehouse(spark, output_dir), series_by_level)


def forecast_outlook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an eight-week-ahead forecast and flag feed days outside its 95% intervals."""
    warehouse = inputs.warehouse(spark, output_dir)
    outlook = forecast.publish_outlook(
        warehouse, inputs.load_overall_series(spark, data_dir)
    )
    lines = inputs.load_all_lines(spark, data_dir).union(
        inputs.load_feed_lines(spark, data_dir)
    )
    return holdout.against_arrivals(outlook, daily.get_invoice_arrivals(lines))
