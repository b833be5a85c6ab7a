"""Tests for graph algorithms against dense linear algebra references on edge-case topologies."""

import random
import tracemalloc
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests import brute_force
from tillroll.operators.graph import components
from tillroll.sources import scratch
from tillroll.sources.scratch import measure
from tillroll.sources.tables import create_small_table


def make_edge(a, b, weight=100):
    return (*sorted([str(a), str(b)]), weight)


def path(nodes):
    return [make_edge(a, b) for a, b in pairwise(nodes)]


def make_clique(nodes):
    return [make_edge(a, b) for a, b in combinations(nodes, 2)]


def make_clustered_graph(num_nodes=48, num_clusters=4):
    """Build a connected random graph with mostly intra-cluster edges."""
    rng = random.Random(3)
    return [
        make_edge(a, b, rng.randrange(100, 900))
        for a, b in combinations(range(num_nodes), 2)
        if b == a + 1 or rng.random() < (0.5 if (a - b) % num_clusters == 0 else 0.02)
    ]


TEST_GRAPHS = {
    "one_edge": path("ab"),
    "long_path": path(range(40)),
    "star": [make_edge("hub", leaf) for leaf in range(30)],
    "equal_arms": [
        edge for arm in range(12) for edge in path(["hub", f"{arm}a", f"{arm}b"])
    ],
    "clique": make_clique(range(25)),
    "dense": [make_edge(a, b, 100 + a * b % 97) for a, b in combinations(range(60), 2)],
    "clustered": make_clustered_graph(),
}


def make_graph(spark, edges):
    return measure(
        create_small_table(
            spark, edges, "product_a string, product_b string, weight bigint"
        )
    )


def collect_values_by_node(df):
    return [row[1] for row in sorted(df.collect())]


def test_components_follow_long_paths_and_break_ties_by_label(spark, either_size):
    path_nodes = random.Random(0).sample(range(1000), 150)
    prefixed_nodes = [f"x{node}" for node in path_nodes]
    edges = [
        *path(path_nodes),
        *path(prefixed_nodes),
        *make_clique("abc"),
        *path(["\N{HERB}", "\N{FULLWIDTH DIGIT ONE}"]),
    ]
    random.Random(1).shuffle(edges)
    labels = brute_force.connected_components(edges)
    sizes = Counter(labels.values())
    giant_label = min(map(str, path_nodes))
    result = components.connected_components(make_graph(spark, edges)).collect()
    assert sorted(result) == [
        (node, label, sizes[label], label == giant_label)
        for node, label in labels.items()
    ]


def test_threshold_sweep_keeps_thresholds_without_edges(spark):
    edges = make_graph(spark, [("a", "b", 5), ("b", "c:1", 3), ("d", "e", 9)])
    result = sorted(components.threshold_sweep(edges, (1, 4, 6, 10)).collect())
    assert result == [
        (1, 5, 3, 2, 3),
        (4, 4, 2, 2, 2),
        (6, 2, 1, 1, 2),
        (10, 0, 0, 0, 0),
    ]


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    original_value = spark.conf.get(scratch._FREE_SHUFFLES)
    first = scratch.temporary_tables(spark)
    second = scratch.temporary_tables(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(scratch._FREE_SHUFFLES) == "true"
    assert spark.conf.get(scratch._FREE_SHUFFLES) == original_value


def assert_valid_communities(edges, labels, modularity):
    nodes, weights = brute_force.build_adjacency_matrix(edges)
    assert modularity == pytest.approx(
        brute_force.modularity(weights, np.array(labels)), abs=1e-12
    )
    assert modularity >= brute_force.louvain_modularity(weights) - 0.02
    sort_keys = [
        (-labels.count(label), nodes[labels.index(label)])
        for label in range(1, max(labels) + 1)
    ]
    assert sort_keys == sorted(sort_keys)
