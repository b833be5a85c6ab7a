import random
import re

import numpy as np
import pytest

from tests.llm.texts import (
    make_documents_df,
    perturb_text,
    to_sorted_tuples,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tillroll.llm import minhash, queries
from tillroll.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tillroll.llm.minhash import SimilarityConfig
from tillroll.llm.words import WordSplitter


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(tokens[i : i + 5]) or text or "" for i in range(max(1, len(tokens) - 4))
    }


def brute_force_clusters(rows, threshold=0.8):
    """Return (doc_id, class_id, class_size, n_links) per row using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(text) for _, text in rows]
    adjacency = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if (n := len(a & b)) / (len(a) + len(b) - n) >= threshold
        }
        for a in shingle_sets
    ]
    results = []
    for (doc_id, _), neighbours in zip(rows, adjacency, strict=True):
        cluster = neighbours
        while (
            expanded := set().union(*(adjacency[member] for member in cluster))
        ) != cluster:
            cluster = expanded
        doc_ids = [rows[member][0] for member in cluster if rows[member][0] is not None]
        results.append(
            (doc_id, min(doc_ids, default=None), len(cluster), len(neighbours) - 1)
        )
    return to_sorted_tuples(results)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "?!"),
    (4, "two words"),
    (5, "Two, words!"),
    (6, generate_text(1, 104)),
    (7, " ".join(words(1, 104)[:84])),
    (8, " ".join(words(1, 104)[21:])),
    (9, generate_text(2, 60_000)),
    (10, perturb_text(generate_text(2, 60_000), 500)),
    (11, generate_text(3, 50)),
    (11, generate_text(3, 50)),
    (11, generate_text(4, 50)),
    (None, generate_text(4, 50)),
    (None, generate_text(5, 50)),
]


def test_clusters_edge_cases_and_pair_at_exact_threshold(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "class_id", "form", "digest"
    )

    result = to_sorted_tuples(cluster_near_duplicates(docs).collect())

    assert result == brute_force_clusters(EDGE_CASE_ROWS)
    assert {(7, 6, 2, 1), (8, 8, 1, 0)} <= set(result)


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "component"
    )

    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    expected = [EDGE_CASE_ROWS[index] for index in (0, 2, 3, 5, 7, 8, 10, 12, 14)]
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_tiling_skewed_buckets_preserves_all_links(spark, many_partitions, threshold):
    rng = random.Random(0)
    texts = [
        perturb_text(generate_text(6, 200), rng.randint(40, 200), seed)
        for seed in range(90)
    ]
    texts += [
        f"{generate_text(7, 60)} {generate_text(100 + seed, rng.randint(3, 40))}"
        for seed in range(60)
    ]
    texts += [
        " ".join(words(8, 400)[start : start + 100]) for start in range(0, 300, 6)
    ]
    rows = list(enumerate(texts + texts[:1] * 100))

    result = cluster_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(threshold), block_forms=16
    )

    assert to_sorted_tuples(result.collect()) == brute_force_clusters(rows, threshold)


def test_pruning_cutoff_matches_beta_posterior():
    config = SimilarityConfig(tolerance=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior_tail(n_matches, n_compared):
        density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return density[grid >= config.threshold].sum() / density.sum()

    for n_compared in (18, 54, 126):
        min_matches = config.matches_needed(n_compared)
        assert compute_posterior_tail(min_matches - 1, n_compared) < 1e-3
        assert compute_posterior_tail(min_matches, n_compared) >= 1e-3


def test_pruning_keeps_only_similar_pairs():
    text = generate_text(9, 1000)
    shingle_sets = minhash.shingle_sets(
        WordSplitter(), [text, perturb_text(text, 60), perturb_text(text, 9)], 5
    )

    _, right_indices = minhash.prune_pairs(
        minhash.compute_signatures(shingle_sets),
        np.array([0, 0]),
        np.array([1, 2]),
        SimilarityConfig(),
    )

    assert right_indices.tolist() == [1]


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]

    result = queries.near_duplicate_classes(spark, sample_dir)

    assert to_sorted_tuples(result.collect()) == brute_force_clusters(rows)
