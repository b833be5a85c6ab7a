"""Tests that a refresh cleans up the shuffle files of its large intermediate tables."""

from pathlib import Path

import pytest

from tests.comparison import get_physical_plan
from tests.made_up import frame
from tillroll.operators.products import baskets
from tillroll.sources.tables import create_small_table


def list_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def raise_interrupted(table, *_):
    raise InterruptedError(table)


def test_basket_checks_count_duplicates_without_shuffling_entries(spark):
    rows = [("1", "A"), ("1", "A"), ("1", "C"), ("2", "A"), (None, "A"), ("2", "POST")]

    checks = baskets.check_baskets(
        create_small_table(spark, rows, "invoice_no string, stock_code string")
    )

    assert "hashpartitioning(invoice_no" not in get_physical_plan(checks)
    violations = {row[0]: row.violations for row in checks.collect()}
    assert violations == {"unique_entries": 2, "merchandise_only": 1}
