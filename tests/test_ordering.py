"""Tests that ordered operations match a global sort without any task processing a whole group."""

import numpy as np
import pytest
from tillroll.operators.ordering import build_dense_index, with_previous_value
from tillroll.sources.tables import create_small_table

pytestmark = pytest.mark.usefixtures("many_partitions")

QUANTILES = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1.0}


def test_previous_values_cross_partition_boundaries(spark):
    rows = [
        (key, i * i) for key, size in enumerate([1, 900, 2, 40]) for i in range(size)
    ]
    result = with_previous_value(
        create_small_table(spark, rows[::-1], "key int, x int"), ["key"], "x"
    ).collect()
    assert sorted(result) == [
        (key, x, (round(x**0.5) - 1) ** 2 if x else None) for key, x in rows
    ]


def test_dense_index_orders_text_by_code_point(spark):
    codes = [
        *map(str, range(300)),
        "",
        "a",
        "B",
        "\N{HERB}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    ]
    result = build_dense_index(
        create_small_table(spark, zip(codes * 2), "code string"), "code", "position"
    )
    assert dict(result.collect()) == {
        code: position for position, code in enumerate(sorted(codes))
    }
