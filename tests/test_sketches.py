"""Tests that sketch estimates match the exact results within their error bounds."""

from datetime import timedelta

import pytest

from tests.comparison import run_sql
from tillroll.plans.customers import approx_active_customers
from tillroll.plans.shared_sql import LINES_CTES, RFM_CTES
from tillroll.plans.summaries import approx_amount_quantiles, approx_field_distincts
from tillroll.sources.schemas import RAW_COLUMNS


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.03, abs=1) if count else 0


def test_distinct_values(spark, data_dir):
    sql = " UNION ALL ".join(
        f"""SELECT coalesce(month, 'all'), '{name}', count(*) - count({name}),
                   count(DISTINCT {name})
            FROM (SELECT *, strftime(invoice_date, '%Y-%m') AS month FROM invoice_lines)
            GROUP BY ROLLUP (month)""" for name in RAW_COLUMNS
    )
    exact = sorted(zip(*run_sql(sql, data_dir).to_pydict().values()))
    result = sorted(approx_field_distincts(spark, data_dir).collect())
    assert result == [(*row[:3], approx_count(row[3])) for row in exact]


def test_amount_quantiles(spark, data_dir):
    lines = run_sql(f"{LINES_CTES} SELECT * FROM lines", data_dir).to_pandas()
    result = approx_amount_quantiles(spark, data_dir).collect()
    assert (
        len({row[:2] for row in result})
        == len(result)
        == 7 * lines.transaction_type.nunique()
    )
    for transaction_type, pct, count, estimate in result:
        amounts = lines.total_amount[lines.transaction_type == transaction_type]
        assert count == len(amounts)
        assert (amounts == estimate).any()
        assert (amounts < estimate).sum() <= (pct / 100 + 0.001) * count + 1
        assert (amounts <= estimate).sum() >= (pct / 100 - 0.001) * count - 1


def test_active_customers(spark, data_dir):
    sql = f"{RFM_CTES} SELECT line_date, list(customer_id) FROM purchases GROUP BY ALL"
    buyers = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    dates = [
        min(buyers) + timedelta(days)
        for days in range((max(buyers) - min(buyers)).days + 1)
    ]

    def count_active(day, window):
        return len(
            {
                buyer
                for lag in range(window)
                for buyer in buyers.get(day - timedelta(lag), ())
            }
        )

    expected = [
        (day, window, approx_count(count_active(day, window)))
        for day in dates
        for window in (7, 28)
    ]
    assert sorted(approx_active_customers(spark, data_dir).collect()) == expected
