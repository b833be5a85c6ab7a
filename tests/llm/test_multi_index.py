import math

import numpy as np
import pytest

from tests.llm.texts import read_sample_rows, with_conflicting_columns
from tillroll.llm import multi_index, queries
from tillroll.sources.tables import create_small_table


def table(spark, rows):
    return create_small_table(spark, rows, "vec_id long, embedding array<double>")


def brute_force_knn(rows, query_rows, k=10):
    """Return the exact k-nearest-neighbour distances, keyed by (query_id, rank, vec_id)."""
    nearest = {}
    for query_id, query in query_rows:
        ranked = sorted(
            (math.dist(query, vector), n) for n, vector in rows if n != query_id
        )
        nearest |= {
            (query_id, rank, n): score for rank, (score, n) in enumerate(ranked[:k], 1)
        }
    return nearest


def collect_scores(df):
    return {tuple(row[:3]): row.score for row in df.collect()}


def recall(actual, expected):
    return len({key[::2] for key in actual} & {key[::2] for key in expected}) / len(
        expected
    )


def test_cells_are_ordered_by_summed_distance():
    first_dists = np.random.default_rng(0).random(7)
    second_dists = np.random.default_rng(1).random(5)

    probe_order = list(multi_index.cells_by_distance(first_dists, second_dists))

    assert (
        probe_order
        == np.argsort(np.add.outer(first_dists, second_dists).ravel()).tolist()
    )


def test_clustered_vectors_with_skewed_cell_need_few_probes(spark, many_partitions):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 9))[np.arange(3000) % 40] + rng.normal(
        0, 0.1, (3000, 9)
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = multi_index.build_index(
        table(spark, rows), training_rows=1000, shard_rows=200
    )

    n_probes = multi_index.calibrate_probe_count(index, 10, 0.98)
    actual = collect_scores(
        multi_index.search(index, table(spark, rows[::50]), 10, n_probes)
    )

    assert index.sizes.sum() == len(rows)
    assert index.shards.selectExpr("max(size(entries))").first()[0] < 300
    assert n_probes < np.count_nonzero(index.sizes) / 4
    assert recall(actual, brute_force_knn(rows, rows[::50])) >= 0.95


def test_handles_edge_cases_and_ties(spark):
    valid_rows = [
        (0, [1, 0, 0]),
        (3, [1, 1, 0]),
        (2, [1, 0, 1]),
        (1, [1, 0, 0]),
        (4, [9, 9, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1],
        [math.nan] * 3,
        [1.0, 1, -math.inf],
        [1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (4, [99.0] * 3),
        (None, [1.0, 0, 0]),
        *enumerate(invalid_vectors, 5),
    ]
    vectors = with_conflicting_columns(table(spark, rows), "cell", "score", "rank")

    result = multi_index.nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id > 4")
    )

    assert collect_scores(result) == pytest.approx(
        brute_force_knn(valid_rows, valid_rows[:1])
    )


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_tables_without_neighbours(spark, rows):
    vectors = table(spark, rows)

    assert multi_index.nearest_neighbours(vectors, vectors).collect() == []


def test_query_meets_recall_target_with_exact_scores_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample_dir, "embeddings")
    }
    expected = brute_force_knn(
        vectors.items(), [row for row in vectors.items() if row[0] % 100 == 0]
    )

    actual = collect_scores(queries.nearest_vectors(spark, sample_dir))

    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    for (query_id, _, vec_id), score in actual.items():
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-14
        )
