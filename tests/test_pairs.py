"""Tests for pair counting against a brute-force enumeration of every basket."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from tillroll.operators.products import bundles, cooccurrence, pairs
from tillroll.sources.tables import create_small_table

ENTRY_SCHEMA = "invoice_no string, stock_code string"


@pytest.fixture(params=[4, 1000], ids=["in blocks", "whole"])
def entries(monkeypatch, request):
    """Return entries with duplicates, popular products and one basket with a third of all rows."""
    monkeypatch.setattr(cooccurrence, "BLOCK_PRODUCTS", request.param)
    rng = random.Random(0)
    rows = [
        (str(rng.randrange(60)), f"p{int(rng.paretovariate(0.6)) % 50}")
        for _ in range(500)
    ]
    return [*rows, *[("huge", f"p{i}") for i in range(50)] * 5, ("lone", "p1")]


def brute_force_pair_counts(entries):
    baskets = defaultdict(set)
    for invoice, code in entries:
        baskets[invoice].add(code)
    return Counter(
        pair for codes in baskets.values() for pair in combinations(sorted(codes), 2)
    )


def as_rows(weights):
    return sorted((*pair, weight) for pair, weight in weights.items())


def test_tiled_baskets_count_every_pair_once(spark, entries, either_size):
    result = pairs.compute_pair_weights(
        create_small_table(spark, entries, ENTRY_SCHEMA)
    ).collect()
    assert sorted(result) == as_rows(brute_force_pair_counts(entries))


def test_pruning_keeps_all_frequent_pairs(spark, entries, either_size):
    result = pairs.find_frequent_pairs(
        create_small_table(spark, entries, ENTRY_SCHEMA), min_weight=6
    ).collect()
    assert sorted(result) == [
        row for row in as_rows(brute_force_pair_counts(entries)) if row[2] >= 6
    ]


def test_top_pairs_are_not_limited_to_best_sellers(spark, entries):
    single_item_entries = [
        (f"alone{product}-{i}", f"loner{product}")
        for product in range(10)
        for i in range(300)
    ]
    result = pairs.find_top_pairs(
        create_small_table(spark, entries + single_item_entries, ENTRY_SCHEMA), count=3
    ).collect()
    expected = sorted(
        as_rows(brute_force_pair_counts(entries)), key=lambda row: -row[2]
    )[:3]
    assert sorted(result) == [(rank, *row) for rank, row in enumerate(expected, 1)]


def test_weight_deltas_equal_change_in_pair_counts(spark, entries):
    old = set(random.Random(1).sample(sorted(set(entries)), 200))
    new = set(entries) - old
    result = pairs.compute_pair_weight_deltas(
        create_small_table(spark, new, ENTRY_SCHEMA),
        create_small_table(spark, old, ENTRY_SCHEMA),
    )
    assert sorted(result.collect()) == as_rows(
        brute_force_pair_counts(entries) - brute_force_pair_counts(old)
    )


def test_bundles_match_brute_force_enumeration(spark, monkeypatch):
    monkeypatch.setattr(bundles, "BLOCK_BASKETS", 25)
    rng = random.Random(0)
    baskets = [{code for code in "abcdefg" if rng.random() < 0.55} for _ in range(80)]
    rows = [(str(i), code) for i, codes in enumerate(baskets) for code in codes]
    subsets = (
        subset for size in range(3, 8) for subset in combinations("abcdefg", size)
    )
    counts = {
        subset: sum(codes.issuperset(subset) for codes in baskets) for subset in subsets
    }
    result = bundles.frequent_bundles(
        create_small_table(spark, rows * 2, ENTRY_SCHEMA), min_baskets=10
    ).collect()
    assert {row.bundle_size for row in result} >= {3, 4}
    assert sorted(result) == [
        (list(subset), len(subset), count, count / sum(map(bool, baskets)))
        for subset, count in sorted(counts.items())
        if count >= 10
    ]


def test_bundles_avoid_candidate_explosion_for_best_sellers(
    spark, monkeypatch, either_size
):
    materialized = []
    original_written = bundles.written

    def spy_written(df):
        materialized.append(original_written(df))
        return materialized[-1]

    monkeypatch.setattr(bundles, "written", spy_written)
    baskets = [("m", f"{prefix}{i}") for prefix in "az" for i in range(40)] + [
        ("b", "m", "y")
    ]
    rows = [(str(i), code) for i, codes in enumerate(baskets * 2) for code in codes]
    result = bundles.frequent_bundles(
        create_small_table(spark, rows, ENTRY_SCHEMA), min_baskets=2
    ).collect()
    assert result == [(["b", "m", "y"], 3, 2, 1 / len(baskets))]
    assert max(table.count() for table in materialized) <= len(rows)


def test_pair_checks_count_each_violation_type(spark):
    rows = [("a", "b", 1), ("a", "b", 2), ("a", "c", 0), ("d", "d", 1), ("f", "e", 1)]
    checks = pairs.check_pairs(
        create_small_table(
            spark, rows, "product_a string, product_b string, weight bigint"
        )
    )
    assert [rule.violations for rule in checks.collect()] == [1, 1, 1, 1]
