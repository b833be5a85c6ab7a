"""Connected components, labelled by their smallest node.

Each iteration first runs union-find within each partition, like a map-side combine. Large-star and
small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) then merge
components across partitions. The number of iterations is logarithmic in the longest path length.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillroll.functions.columns import array_expr, column_map, aliased_columns
from tillroll.operators.graph.model import Graph
from tillroll.operators.products.pairs import PAIR_COLUMNS
from tillroll.sources.scratch import SizedTable, checkpoint, measure, written
from tillroll.sources.tables import create_small_table

# Default minimum edge weights compared by `threshold_sweep`.
SWEEP_THRESHOLDS = (50, 75, 100, 150, 200, 300)

_BATCHES_PER_MERGE = 100


def union_find(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge `edges` (one per row) into `roots` and return each node's smallest connected node."""
    roots, edges = roots.copy(), roots[edges]
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _merge_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace edges with one link from each non-root node to its local component's minimum node."""
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        node_indices, nodes = pd.factorize(
            pd.concat(chunk).to_numpy().ravel(), sort=True
        )
        roots = union_find(np.arange(len(nodes)), node_indices.reshape(-1, 2))
        links = pd.DataFrame({"node": nodes, "parent": nodes[roots]})
        yield links[roots != np.arange(len(nodes))]


def _with_smallest_parent(links: DataFrame) -> DataFrame:
    min_parents = links.groupBy("node").agg(
        *aliased_columns(smallest="least(node, min(parent))")
    )
    return links.join(measure(min_parents, written).join_side, "node")


def _merge_across_tasks(links: DataFrame) -> DataFrame:
    neighbours = _with_smallest_parent(links.union(links.select("parent", "node")))
    large_star = neighbours.where("parent > node").selectExpr(
        "parent AS node", "smallest AS parent"
    )
    return (
        _with_smallest_parent(checkpoint(large_star.distinct()))
        .selectExpr("if(parent = smallest, node, parent) AS node", "smallest AS parent")
        .distinct()
    )


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_flags = endpoints.groupBy("node").agg(
        *aliased_columns(tangled="bool_or(has_parent) AND count(*) > 1")
    )
    return node_flags.where("tangled").isEmpty()


def label_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) rows for a two-column edge list of string or integer node IDs."""
    node_type = edges.dtypes[0][1]
    while True:
        links = checkpoint(
            edges.mapInPandas(_merge_locally, f"node {node_type}, parent {node_type}")
        )
        if _is_forest_of_stars(links):
            return links.union(links.select("parent", "parent").distinct()).toDF(
                "node", "component"
            )
        edges = _merge_across_tasks(links)


def connected_components(edges: SizedTable) -> DataFrame:
    """Return each node with its component label, component size and giant component flag.

    The giant component has the most nodes; ties are broken by the smallest label.
    """
    labels = label_components(edges.frame.select(*PAIR_COLUMNS))
    sizes = measure(
        labels.groupBy("component").agg(*aliased_columns(component_size="count(*)"))
    )
    [(giant_label,)] = sizes.frame.selectExpr(
        "min(struct(-component_size, component)).component"
    ).collect()
    return labels.join(sizes.join_side, "component").select(
        "node",
        "component",
        "component_size",
        (labels["component"] == giant_label).alias("is_giant"),
    )


def giant_component(edges: SizedTable, components: DataFrame | None = None) -> Graph:
    """Return the giant component's subgraph, reusing `connected_components` output if provided."""
    components = connected_components(edges) if components is None else components
    giant_nodes = measure(components.where("is_giant").selectExpr("node AS product_a"))
    # Nodes are unique, so an inner join is safe. A semi join would be pushed below the coalesce
    # of the edge partitions, making one task repeat the join setup for each input partition.
    return Graph.from_pairs(edges.frame.join(giant_nodes.join_side, "product_a"))


def threshold_sweep(
    edges: SizedTable, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute graph size and component statistics for each minimum edge weight.

    Node IDs are prefixed with the threshold so all graphs share one connected components run.
    """
    threshold_edges = edges.frame.withColumns(
        column_map(threshold=f"explode({array_expr(sorted(set(thresholds)))})")
    )
    threshold_edges = threshold_edges.where("weight >= threshold")
    prefixed_edges = threshold_edges.select(
        *aliased_columns(
            **{name: f"concat(threshold, ':', {name})" for name in PAIR_COLUMNS}
        )
    )
    component_stats = (
        label_components(prefixed_edges)
        .groupBy("component")
        .count()
        .groupBy(*aliased_columns(threshold="int(substring_index(component, ':', 1))"))
        .agg(
            *aliased_columns(
                nodes="sum(count)",
                components="count(*)",
                largest_component="max(count)",
            )
        )
    )
    return (
        create_small_table(
            threshold_edges.sparkSession, zip(set(thresholds)), "threshold int"
        )
        .join(
            threshold_edges.groupBy("threshold").agg(
                *aliased_columns(edges="count(*)")
            ),
            "threshold",
            "left",
        )
        .join(component_stats, "threshold", "left")
        .fillna(0)
        .select("threshold", "nodes", "edges", "components", "largest_component")
    )
