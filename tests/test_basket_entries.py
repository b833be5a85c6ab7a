"""Tests that basket entries are built without sorting entire input splits."""

from tests.comparison import get_physical_plan
from tests.made_up import frame, make_line
from tillroll.operators.products.baskets import build_basket_entries


def test_lines_are_sorted_only_after_shuffle(spark, tmp_path):
    lines = [make_line(description=text) for text in ("MUG", None, "CUP")] + [
        make_line(2, description=None)
    ]
    frame(spark, lines).repartition(2).write.parquet(
        lines_path := str(tmp_path / "lines")
    )

    entries = build_basket_entries(spark.read.parquet(lines_path))

    assert (
        "Sort"
        not in get_physical_plan(entries).partition("Exchange")[2].partition("Scan")[0]
    )
    assert sorted(entries.collect()) == [("1", "A", "CUP"), ("2", "A", None)]
