"""Tests for daily series, gaps, the Poisson test and Markov chains on hand-checkable inputs."""

import math
from datetime import date

import numpy as np
import pytest

from tests.comparison import run_sql
from tests.made_up import MONDAY, frame, make_daily_lines
from tillroll.operators.cleaning import enrich_lines
from tillroll.operators.series import daily
from tillroll.plans import arrivals as queries


def make_daily_series(spark, daily_counts):
    return daily.build_daily_series(
        daily.get_invoice_arrivals(
            enrich_lines(frame(spark, make_daily_lines(daily_counts)))
        )
    )


def test_series_checks_detect_gaps_and_missing_invoices(spark):
    days = make_daily_series(spark, [1, 0, 0, 2]).filled()
    assert [row.invoices for row in sorted(days.collect())] == [1, 0, 0, 2]
    checks = daily.check_series(days.where("invoices > 0"), invoices=5)
    assert [rule.violations for rule in checks.collect()] == [1, 0, 2]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_stationary_distribution_is_invariant_under_transition(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    transitions = run_sql(queries.STATE_TRANSITIONS_SQL, data_dir).to_pandas()
    matrix = transitions.pivot(
        index="state", columns="next_state", values="probability"
    ).to_numpy()
    distribution = np.array(
        [
            row.probability
            for row in sorted(
                queries.stationary_distribution(spark, data_dir).collect()
            )
        ]
    )
    assert distribution.sum() == pytest.approx(1)
    assert distribution @ matrix == pytest.approx(distribution)
