"""Tests that loading the transactions table avoids unnecessary shuffles."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import get_physical_plan
from tests.made_up import frame, make_line, write_tables
from tillroll.jobs import ingest
from tillroll.operators import cleaning
from tillroll.plans import inputs
from tillroll.session import get_parallelism
from tillroll.sources.warehouse import Warehouse


def load_via_csv(warehouse, raw):
    ingest.clean(warehouse, raw)
    ingest.load(warehouse)


@pytest.mark.parametrize(
    ("load", "expected"), [(load_via_csv, 0), (ingest.load_directly, 1)]
)
def test_partitioning_by_month_adds_no_shuffle(
    spark, tmp_path, monkeypatch, load, expected
):
    shuffle_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        if path.endswith("/transactions"):
            shuffle_counts.append(
                len(re.findall(r"\) Exchange", get_physical_plan(writer._df)))
            )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    raw = frame(spark, [make_line(i, day=i * 37 % 360) for i in range(720)] * 2)
    warehouse = Warehouse(spark, str(tmp_path))
    load(warehouse, raw)

    transactions = ingest.transactions(warehouse)
    assert shuffle_counts == [expected]
    assert Counter(transactions.collect()) == Counter(
        cleaning.clean_lines(raw).collect()
    )
    assert len(transactions.inputFiles()) < 12 + get_parallelism(spark)


def test_deduplication_avoids_map_side_aggregation(spark, tmp_path):
    raw = [make_line(i, day=i % 30, customer_id=None) for i in range(90)] * 2

    lines = inputs.load_clean_lines(spark, write_tables(tmp_path, raw))

    assert (
        "Aggregate"
        not in get_physical_plan(lines).partition("Exchange")[2].partition("Scan")[0]
    )
    assert sorted(int(row.invoice_no) for row in lines.collect()) == list(range(90))
