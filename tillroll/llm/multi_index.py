"""Approximate nearest neighbours with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and each pair of centroids defines a cell.
A query probes cells in order of summed centroid distance, and the candidates in those cells are
reranked using their original vectors. Cells are packed contiguously into equal-sized shards, so a
skewed cell spans several shards. Queries are grouped into blocks and joined to the shards they probe.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import batches, corpus, models
from tillroll.llm.batches import RecordBatches

TRAINING_ROWS = 20_000
CALIBRATION_ROWS = 400
MAX_CENTROIDS = 1024
ROWS_PER_CELL = 8
KMEANS_ITERATIONS = 12
SHARD_ROWS = 4096
QUERIES_PER_BLOCK = 256
CANDIDATE_SCHEMA = "query_id long, vec_id long, cell int, score double"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second vector halves. Centroids i and j map to cell i * n + j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        return cls(
            *(
                _kmeans(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances from each half of the vectors to that half's centroids."""
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        return _squared_distances(first_half, self.first), _squared_distances(
            second_half, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first_dists, second_dists = self.distances(vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )


@dataclass(frozen=True)
class MultiIndex:
    """A sharded index. `sizes` holds entry counts per cell; `shards` holds `entries` per `shard`."""

    codebooks: Codebooks
    sizes: np.ndarray
    shards: DataFrame
    shard_rows: int


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, target_recall: float = 0.98
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and Euclidean `score` for each query's approximate top `k`.

    Both inputs need `vec_id` and `embedding`. Ties are broken by the smaller id, and self-matches
    are excluded. Rows with a null id are ignored, as are vectors that are null, zero, non-finite,
    contain a null or differ from the most common dimension. Duplicate ids keep their nearest match.
    """
    index = build_index(vectors)
    if index is None:
        schema = "query_id long, rank int, vec_id long, score double"
        return vectors.sparkSession.createDataFrame([], schema)
    return search(index, queries, k, calibrate_probe_count(index, k, target_recall))


def build_index(
    vectors: DataFrame, training_rows: int = TRAINING_ROWS, shard_rows: int = SHARD_ROWS
) -> MultiIndex | None:
    """Index all valid vectors, training on at most `training_rows`. Return None if none are valid."""
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("dimension"))
        .count()
    )
    most_common = dimension_counts.orderBy(F.desc("count"), "dimension").first()
    if most_common is None:
        return None
    dimension, num_rows = most_common
    valid_vectors = _filter_valid_vectors(vectors).filter(
        F.size("embedding") == dimension
    )
    num_centroids = min(MAX_CENTROIDS, math.ceil(math.sqrt(num_rows / ROWS_PER_CELL)))
    codebooks = Codebooks.fit(
        _sample_vectors(valid_vectors, training_rows)[1], num_centroids
    )

    def assign_cells(embedding_batches: Iterator[pa.Array]) -> Iterator[list]:
        return ([codebooks.cells(_to_matrix(batch))] for batch in embedding_batches)

    cell_col = batches.map_column(F.col("embedding"), assign_cells, "cell int")
    entries = corpus.materialize(corpus.with_struct_fields(valid_vectors, cell_col))
    cells, counts = (
        column.to_numpy() for column in entries.groupBy("cell").count().toArrow()
    )
    cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_sizes[cells] = counts

    cell_layout = pa.table(
        {
            "cell": cells,
            "size": counts,
            "offset": batches.lengths_to_offsets(cell_sizes)[cells],
        }
    )
    shard_col = F.expr(
        f"(offset + pmod(xxhash64(vec_id, embedding), size)) div {shard_rows}"
    )
    shards = (
        entries.join(
            F.broadcast(vectors.sparkSession.createDataFrame(cell_layout)), "cell"
        )
        .groupBy(shard_col.alias("shard"))
        .agg(F.collect_set(F.struct("vec_id", "embedding", "cell")).alias("entries"))
    )
    return MultiIndex(codebooks, cell_sizes, corpus.materialize(shards), shard_rows)


def calibrate_probe_count(index: MultiIndex, k: int, target_recall: float) -> int:
    """Estimate how many non-empty cells a query must probe to reach `target_recall` at `k`.

    Recall is measured against brute-force search, using up to `CALIBRATION_ROWS` entries as queries.
    """
    query_ids, query_vectors = _sample_vectors(
        index.shards.selectExpr("inline(entries)"), CALIBRATION_ROWS, seed=1
    )

    def brute_force_search(shard_batches: RecordBatches) -> Iterator[list]:
        for batch in shard_batches:
            for entries in batch["entries"]:
                yield _rerank(
                    entries.values, query_ids, query_vectors, [None] * len(query_ids), k
                )

    ground_truth = _select_top_k(
        batches.map_batches(index.shards, brute_force_search, CANDIDATE_SCHEMA), k
    ).toArrow()
    truth_query_ids = ground_truth["query_id"].to_numpy()
    truth_cells = ground_truth["cell"].to_numpy()
    probe_counts = [1]
    for query_id, first_dists, second_dists in zip(
        query_ids, *index.codebooks.distances(query_vectors), strict=True
    ):
        cell_dists = np.add.outer(first_dists, second_dists).ravel()
        truth_cell_dists = cell_dists[truth_cells[truth_query_ids == query_id]]
        probe_counts.extend(
            np.searchsorted(
                np.sort(cell_dists[index.sizes > 0]), truth_cell_dists, "right"
            )
        )
    return int(np.quantile(probe_counts, target_recall, method="higher"))


def search(index: MultiIndex, queries: DataFrame, k: int, visits: int) -> DataFrame:
    """Return each query's top `k` from its nearest `visits` non-empty cells, or more to fill `k`."""
    valid_queries = (
        _filter_valid_vectors(queries)
        .filter(F.size("embedding") == index.codebooks.dimension)
        .distinct()
    )
    cell_metadata = models.broadcast(
        queries.sparkSession, (index.codebooks, index.sizes)
    )
    plan_probes = partial(
        _plan_probes,
        cells=cell_metadata,
        shard_rows=index.shard_rows,
        visits=visits,
        k=k,
    )
    schema = "shard long, query_id long, embedding array<double>, cells array<int>"
    probes = corpus.materialize(
        batches.map_batches(
            corpus.repartition_by(valid_queries, "vec_id"), plan_probes, schema
        )
    )
    block_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("blocks")
    )
    query_blocks = (
        probes.join(corpus.materialize(block_counts), "shard")
        .groupBy("shard", F.pmod(F.hash("query_id"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("query_id", "embedding", "cells")).alias("probes"))
    )

    def rerank_batches(pair_batches: RecordBatches) -> Iterator[list]:
        for batch in pair_batches:
            for entries, block in zip(batch["entries"], batch["probes"], strict=True):
                query_ids, embeddings, probed_cells = block.values.flatten()
                probed_cells = probed_cells.to_numpy(zero_copy_only=False)
                yield _rerank(
                    entries.values,
                    query_ids.to_numpy(),
                    _to_matrix(embeddings),
                    probed_cells,
                    k,
                )

    block_shard_pairs = corpus.materialize(query_blocks).join(index.shards, "shard")
    candidates = batches.map_batches(
        block_shard_pairs, rerank_batches, CANDIDATE_SCHEMA
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[int]:
    """Yield all cells by ascending `first_dists[i] + second_dists[j]`, merging rows with a heap."""
    rows = np.argsort(first_dists).tolist()
    columns = np.argsort(second_dists).tolist()
    row_costs = first_dists[rows].tolist()
    column_costs = second_dists[columns].tolist()
    heap = [(row_costs[0] + column_costs[0], 0, 0)]
    while heap:
        _, row, column = heappop(heap)
        yield rows[row] * len(columns) + columns[column]
        if column == 0 and row + 1 < len(rows):
            heappush(heap, (row_costs[row + 1] + column_costs[0], row + 1, 0))
        if column + 1 < len(columns):
            heappush(heap, (row_costs[row] + column_costs[column + 1], row, column + 1))


def _plan_probes(
    queries: RecordBatches, cells: Broadcast, shard_rows: int, visits: int, k: int
) -> Iterator[list]:
    """Yield one row per query and target shard, listing the cells to probe in that shard."""
    codebooks, cell_sizes = cells.value
    offsets = batches.lengths_to_offsets(cell_sizes)
    size_by_cell = cell_sizes.tolist()
    for batch in batches.iter_slices(queries, "embedding"):
        vectors = _to_matrix(batch["embedding"])
        distances = codebooks.distances(vectors)
        for query_id, vector, *centroid_dists in zip(
            batch["vec_id"], vectors, *distances, strict=True
        ):
            probed_cells, num_candidates = [], 0
            for cell in cells_by_distance(*centroid_dists):
                if size_by_cell[cell]:
                    probed_cells.append(cell)
                    num_candidates += size_by_cell[cell]
                    if len(probed_cells) >= visits and num_candidates > k:
                        break
            sorted_cells = np.sort(probed_cells)
            first_shards = offsets[sorted_cells] // shard_rows
            shard_counts = (
                (offsets[sorted_cells + 1] - 1) // shard_rows - first_shards + 1
            )
            shards = batches.expand_ranges(first_shards, shard_counts)
            run_starts = batches.find_run_starts(shards)
            cells_per_shard = np.split(
                np.repeat(sorted_cells, shard_counts).astype(np.int32), run_starts[1:]
            )
            yield [
                shards[run_starts],
                [query_id] * len(run_starts),
                [vector] * len(run_starts),
                cells_per_shard,
            ]


def _rerank(
    entries: pa.StructArray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    probed_cells: list,
    k: int,
) -> list[np.ndarray]:
    """Return each query's `k` nearest entries in a shard, within its probed cells (all if None).

    Candidates are shortlisted by matrix multiplication, with a tolerance for rounding error.
    Final scores are computed from the vector differences.
    """
    ids, embeddings, cells = entries.flatten()
    ids = ids.to_numpy()
    vectors = _to_matrix(embeddings)
    cells = cells.to_numpy()
    max_squared_norm = np.vecdot(vectors, vectors).max()
    shortlist_size = k + len(ids) - len(np.unique(ids))
    results = []
    for query_id, query, approx_dists, query_cells in zip(
        query_ids,
        queries,
        _squared_distances(queries, vectors),
        probed_cells,
        strict=True,
    ):
        rows = np.flatnonzero(
            (ids != query_id) & (query_cells is None or np.isin(cells, query_cells))
        )
        if len(rows) > shortlist_size:
            cutoff = np.partition(approx_dists[rows], shortlist_size - 1)[
                shortlist_size - 1
            ]
            rows = rows[
                ~(
                    approx_dists[rows]
                    > cutoff + 1e-12 * (max_squared_norm + query @ query)
                )
            ]
        scores = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
        top_indices = np.lexsort((ids[rows], scores))[:shortlist_size]
        rows = rows[top_indices]
        results.append(
            (np.full(len(rows), query_id), ids[rows], cells[rows], scores[top_indices])
        )
    return [np.concatenate(column) for column in zip(*results, strict=True)]


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score"), F.min_by("cell", "score").alias("cell")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduplicated.withColumn("rank", rank).filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )


def _sample_vectors(
    vectors: DataFrame, sample_size: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    table = (
        vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id", "embedding"))
        .limit(sample_size)
        .toArrow()
    )
    return table["vec_id"].to_numpy(), _to_matrix(table["embedding"].combine_chunks())


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return (
        np.vecdot(points, points)[:, None]
        - 2 * points @ targets.T
        + np.vecdot(targets, targets)
    )


def _kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit a k-means codebook, initialised from the first distinct points of a shuffled sample."""
    distinct_indices = np.sort(np.unique(points.sum(axis=1), return_index=True)[1])
    centroids = points[distinct_indices[:num_centroids]]
    chunks = np.array_split(points, math.ceil(len(points) / 1000))
    for _ in range(KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [_squared_distances(chunk, centroids).argmin(1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
