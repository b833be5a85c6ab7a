"""Tests for seasonal models against a day-by-day reference recursion and on held-out days."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force, made_up
from tests.comparison import run_sql
from tillroll.errors import ValidationError
from tillroll.plans import forecasts as queries
from tillroll.plans.shared_sql import SERIES_CTES
from tillroll.sources.warehouse import Warehouse


def counts_by(key, table, data_dir):
    sql = f"{SERIES_CTES} SELECT {key}, list(invoices ORDER BY sale_date) FROM {table} GROUP BY ALL"
    return dict(zip(*run_sql(sql, data_dir).to_pydict().values()))


def get_open_test_days(data_dir):
    sql = f"""{SERIES_CTES}
    SELECT isodow(sale_date) != 6 FROM daily WHERE sale_date >= test_start ORDER BY sale_date"""
    return np.array(run_sql(sql, data_dir).column(0))


def compute_error_metrics(actual, forecast):
    abs_error = np.abs(actual - forecast)
    denominator = actual + forecast
    return [
        abs_error.mean(),
        np.sqrt((abs_error**2).mean()),
        200 * (abs_error[denominator > 0] / denominator[denominator > 0]).mean(),
    ]


def test_outlook_computes_prediction_intervals_and_flags_anomalies(spark, tmp_path):
    counts = np.random.default_rng(0).poisson([30, 40, 35, 50, 25, 0, 15] * 12).tolist()
    feed_lines = made_up.make_daily_lines(
        [0] * len(counts) + [30, 0, 200], country="Feed"
    )
    feed = [
        row | {"message_id": i, "received_at": made_up.MONDAY}
        for i, row in enumerate(feed_lines)
    ]
    data_dir = made_up.write_tables(tmp_path, made_up.make_daily_lines(counts), feed)

    days = sorted(queries.forecast_outlook(spark, data_dir).collect())

    _, ar1, ar2, ma, sar, sma = coefficients = days[0].coefficients
    identity, lag1, lag7 = (np.eye(56, k=-lag) for lag in (0, 1, 7))
    ar = (
        (identity - ar1 * lag1 - ar2 * lag1 @ lag1)
        @ (identity - sar * lag7)
        @ (identity - lag7)
    )
    psi_weights = np.linalg.solve(ar, (identity + ma * lag1) @ (identity + sma * lag7))
    margin = 1.96 * np.sqrt(days[0].sigma2 * (psi_weights**2).sum(axis=1))
    log_mean = np.log1p(
        brute_force.sarima_residuals_and_forecasts(counts, coefficients, 56)[1]
    )
    expected = np.expm1([log_mean, log_mean - margin, log_mean + margin]).clip(
        min=0
    ) * (np.arange(56) % 7 != 5)
    assert np.array([day[5:8] for day in days]) == pytest.approx(expected.T)
    assert [day[8:] for day in days] == [(30, False), (0, True), (200, True)] + [
        (None, None)
    ] * 53


def test_model_beats_baseline_on_noisy_weekly_seasonality(spark, tmp_path):
    daily_counts = np.random.default_rng(0).poisson([30, 40, 35, 50, 25, 0, 15] * 30)
    accuracy = queries.forecast_accuracy(
        spark, made_up.write_tables(tmp_path, made_up.make_daily_lines(daily_counts))
    )
    assert accuracy.first().rmse_gain_pct > 10


def test_forecast_requires_at_least_64_days(spark, tmp_path):
    too_short_dir, min_length_dir = (
        made_up.write_tables(
            tmp_path / str(num_days),
            made_up.make_daily_lines([*range(1, 9), *[1] * (num_days - 8)]),
        )
        for num_days in (63, 64)
    )
    for query in (
        queries.seasonal_naive_forecast,
        queries.sarima_candidates,
        queries.sarima_by_product,
    ):
        with pytest.raises(ValidationError, match="more than 63 days"):
            query(spark, too_short_dir)
    days = sorted(queries.seasonal_naive_forecast(spark, min_length_dir).collect())
    assert [day.baseline for day in days] == [None] * 8 + [2, 3, 4, 5, 6, 7, 8] * 8
    with pytest.raises(ValidationError, match="no candidate"):
        queries.sarima_candidates(spark, min_length_dir)


def test_fit_failure_is_recorded_without_blocking_other_series(spark, tmp_path):
    dense_lines = made_up.make_daily_lines(
        np.random.default_rng(0).integers(1, 9, 120), country="Busy"
    )
    sparse_lines = made_up.make_daily_lines([0] * 100 + [2], country="New")
    output_dir = str(tmp_path / "out")
    data_dir = made_up.write_tables(tmp_path, dense_lines + sparse_lines)
    days = queries.sarima_by_country(spark, data_dir, output_dir).collect()
    assert [day[4:] for day in days if day.country == "New"] == [
        (None, None, None)
    ] * 56
    assert sum(day.forecast is not None for day in days) == 56
    failures = Warehouse(spark, output_dir).read("forecast_by_country", "failures")
    assert [row.country for row in failures.collect()] == ["New"]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
class TestQueries:
    @pytest.fixture(autouse=True)
    def series(self, request, tables):
        self.data_dir = request.getfixturevalue(tables)
        self.is_open = get_open_test_days(self.data_dir)

    def expected(self, counts, coefficients):
        """Return the actual counts, baseline and forecast for the test period."""
        forecast = (
            brute_force.sarima_residuals_and_forecasts(counts[:-56], coefficients, 56)[
                1
            ]
            * self.is_open
        )
        return np.array(counts[-56:]), np.resize(counts[-63:-56], 56), forecast

    def test_each_country_is_forecast_by_its_own_model(self, spark):
        days = sorted(queries.sarima_by_country(spark, self.data_dir).collect())
        accuracy = {
            row.country: row
            for row in queries.forecast_accuracy_by_country(
                spark, self.data_dir
            ).collect()
        }
        for country, counts in counts_by(
            "country", "country_daily", self.data_dir
        ).items():
            country_days = [day for day in days if day.country == country]
            assert [day.actual for day in country_days] == counts[-56:]
            if country_days[0].model:
                actual, baseline, forecast = self.expected(
                    counts, country_days[0].coefficients
                )
                assert [day.baseline for day in country_days] == list(baseline)
                assert [day.forecast for day in country_days] == pytest.approx(
                    forecast, rel=1e-6, abs=1e-6
                )
                assert accuracy[country].sarima_mae == pytest.approx(
                    np.abs(actual - forecast).mean(), abs=1e-6, rel=1e-6
                )
