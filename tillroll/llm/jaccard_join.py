"""Jaccard similarity self-join on word shingles, and near-duplicate removal.

Documents are first deduplicated by shingle set (the `form` column), so exact duplicates are compared
once. Sets whose signatures match on an LSH band share a bucket. Similar sets share many buckets, so
each set can skip its largest ones, such as those skewed by boilerplate. Each bucket is split into
blocks, and each pair of blocks is a tile of bounded size that is processed by one task.

Tiles are processed in two passes. The first reads only signatures and keeps the rows of candidate
pairs that pass Bayesian pruning. The second joins in the texts and verifies those pairs. Each pair
is evaluated only in its first shared band and is never materialized as a row: a tile returns link
counts and a spanning forest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import batches, corpus, minhash
from tillroll.llm.batches import RecordBatches
from tillroll.llm.corpus import ROW_KEY_COLUMNS, ROW_KEY_SCHEMA
from tillroll.llm.minhash import SimilarityConfig
from tillroll.llm.words import WordSplitter
from tillroll.operators.graph.components import label_components, union_find

SHINGLE_SETS_PER_BLOCK = 1024
SHINGLES_PER_BLOCK = 2**19
TILE_BYTES = 2**20
DEFAULT_SIMILARITY = SimilarityConfig()

# A row's role in a tile: its block is self-joined, or is the left or right side of a block pair.
ALONE, LEFT, RIGHT = range(3)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_forms: int = SHINGLE_SETS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document with `doc_id`, `class_id`, `class_size` and `n_links`.

    Two documents are linked if they are similar. `n_links` counts a document's neighbors, including
    exact duplicates. Each cluster is a connected component whose `class_id` is its smallest id.

    Case and punctuation are ignored. Texts without words, including null and empty ones, are linked
    only to identical texts. Every row counts as a document regardless of its id, so a repeated row
    is a duplicate. `block_forms` controls the tile size and does not affect the result.
    """
    signatures, shingle_sets = _deduplicate_shingle_sets(docs, similarity)
    members = _assign_components(docs, shingle_sets, similarity, block_forms)
    clusters = members.groupBy("component").agg(
        F.min("id_key").alias("first"), F.sum("copies").alias("class_size")
    )
    assignments = members.drop(*ROW_KEY_COLUMNS).join(
        corpus.materialize(clusters), "component"
    )
    return signatures.join(corpus.materialize(assignments), "digest").select(
        corpus.key_to_doc_id("id_key").alias("doc_id"),
        corpus.key_to_doc_id("first").alias("class_id"),
        "class_size",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row with the smallest id from each cluster of `cluster_near_duplicates`."""
    _, shingle_sets = _deduplicate_shingle_sets(docs, similarity)
    members = _assign_components(docs, shingle_sets, similarity, SHINGLE_SETS_PER_BLOCK)
    min_keys = members.groupBy("component").agg(
        F.min(F.struct(*ROW_KEY_COLUMNS)).alias("first")
    )
    canonical_docs = corpus.join_on_row_keys(
        docs, corpus.materialize(min_keys.select("first.*")), "left_semi"
    )
    return corpus.unnest_docs(canonical_docs.dropDuplicates(ROW_KEY_COLUMNS))


def _deduplicate_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's digest and signature, and one row with a unique id per digest."""
    signatures = corpus.materialize(
        batches.map_batches(
            corpus.select_keyed_texts(docs),
            partial(_compute_signature_batches, similarity=similarity),
            f"{ROW_KEY_SCHEMA}, digest binary, shingles long, signature binary",
        )
    )
    shingle_sets = signatures.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*ROW_KEY_COLUMNS, "shingles", "signature")).alias("first"),
    )
    set_id = F.monotonically_increasing_id().alias("form")
    return signatures, corpus.materialize(
        shingle_sets.select(set_id, "digest", "copies", "first.*")
    )


def _assign_components(
    docs: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_forms: int,
) -> DataFrame:
    """Return each shingle set with its connected `component` and per-document `n_links`."""
    tiles = _partition_by_tile(_assign_tiles(shingle_sets, similarity, block_forms))
    candidates = tiles.mapInArrow(
        partial(_filter_candidates, similarity=similarity), tiles.schema
    )
    with_texts = corpus.materialize(candidates).join(
        corpus.select_keyed_texts(docs).dropDuplicates(ROW_KEY_COLUMNS), ROW_KEY_COLUMNS
    )
    verified = corpus.materialize(
        batches.map_batches(
            _partition_by_tile(with_texts),
            partial(_verify_candidates, similarity=similarity),
            "form long, root long, links long",
        )
    )
    forest_edges = verified.filter("form != root").select("form", "root").distinct()
    labels = label_components(forest_edges).toDF("form", "component")
    link_counts = verified.groupBy("form").agg(F.sum("links").alias("links"))
    return corpus.materialize(
        shingle_sets.join(link_counts, "form", "left")
        .join(labels, "form", "left")
        .selectExpr(
            *ROW_KEY_COLUMNS,
            "digest",
            "copies",
            "coalesce(component, form) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )


def _assign_tiles(
    shingle_sets: DataFrame, similarity: SimilarityConfig, block_forms: int
) -> DataFrame:
    """Return one row per shingle set and tile. `bands` is a bitmask of the bands the set uses.

    Applies prefix filtering: with buckets sorted by size, the first of n shared buckets cannot be
    among the last n - 1 of either set, so those are dropped.
    """
    width, num_bands, min_shared_bands = similarity.banding()
    buckets = shingle_sets.withColumn(
        "band", F.explode(F.lit(list(range(num_bands))))
    ).selectExpr(
        "form",
        "shingles",
        "band",
        f"xxhash64(band, substring(signature, band * {4 * width} + 1, {4 * width})) AS bucket",
    )
    size_in_blocks = F.greatest(
        F.count("*") / block_forms, F.sum("shingles") / SHINGLES_PER_BLOCK
    )
    num_blocks = F.least(F.ceil(size_in_blocks), F.count("*")).alias("blocks")
    bucket_list = F.collect_list(F.struct("occurrences", "bucket", "band", "blocks"))
    prefix_buckets = (
        buckets.join(
            corpus.find_duplicate_keys(buckets, "bucket", F.count("*"), num_blocks),
            "bucket",
        )
        .groupBy("form")
        .agg(F.sort_array(bucket_list).alias("seats"))
        .filter(F.size("seats") >= min_shared_bands)
        .selectExpr(
            "form", f"slice(seats, 1, size(seats) - {min_shared_bands - 1}) AS seats"
        )
        .selectExpr(
            "*", "aggregate(seats, 0L, (set, seat) -> set | (1L << seat.band)) AS bands"
        )
    )
    member_columns = [*ROW_KEY_COLUMNS, "form", "copies", "signature", "bands"]
    return (
        prefix_buckets.join(shingle_sets, "form")
        .selectExpr(*member_columns, "inline(seats)")
        .withColumn("own", F.expr("pmod(hash(form), blocks)"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .selectExpr(
            *member_columns,
            "band",
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            f"if(own = other, {ALONE}, if(own < other, {LEFT}, {RIGHT})) AS role",
        )
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return corpus.repartition_by(members, "tile").sortWithinPartitions("tile", "role")


def _compute_signature_batches(
    texts: RecordBatches, similarity: SimilarityConfig
) -> Iterator[list]:
    splitter = WordSplitter()
    for batch in batches.iter_slices(texts, "text"):
        sets = minhash.shingle_sets(
            splitter, batch["text"].to_pylist(), similarity.shingle_words
        )
        yield [
            *batch.select(ROW_KEY_COLUMNS).columns,
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            [len(shingles) for shingles in sets],
            [signature.tobytes() for signature in minhash.compute_signatures(sets)],
        ]


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Yield chunks of row index pairs that share no earlier band and pass Bayesian pruning."""
    tile, role, band, band_mask = (
        tiles[name].to_numpy() for name in ("tile", "role", "band", "bands")
    )
    signatures = batches.unpack_binary(tiles["signature"], np.uint32)[0].reshape(
        -1, minhash.NUM_HASHES
    )
    width, num_bands, _ = similarity.banding()
    row_indices = np.arange(len(tile))
    band_indices = np.arange(num_bands)[:, None]
    is_earlier = (band_indices < band) & ((band_mask >> band_indices) & 1 == 1)
    earlier_keys = np.where(
        is_earlier,
        minhash.band_keys(signatures, width, num_bands),
        row_indices.view("u8"),
    )

    tile_ends = np.searchsorted(tile, tile, "right")
    block_offsets = np.append(batches.find_run_starts(tile, role), len(tile))
    right_starts = np.where(
        role == ALONE,
        row_indices + 1,
        np.repeat(block_offsets[1:], np.diff(block_offsets)),
    )
    pair_counts = tile_ends - right_starts
    for chunk in batches.chunk_by_size(pair_counts, 2**16):
        left = np.repeat(row_indices[chunk], pair_counts[chunk])
        right = batches.expand_ranges(right_starts[chunk], pair_counts[chunk])
        for keys in earlier_keys[: band[chunk].max()]:
            keys_differ = keys[left] != keys[right]
            left = left[keys_differ]
            right = right[keys_differ]
        yield minhash.prune_pairs(signatures, left, right, similarity)


def _filter_candidates(
    members: RecordBatches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for tiles in batches.iter_group_slices(members, "tile", "signature", TILE_BYTES):
        is_candidate = np.zeros(tiles.num_rows, bool)
        for left, right in _iter_candidate_pairs(tiles, similarity):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.filter(is_candidate)


def _verify_candidates(
    members: RecordBatches, similarity: SimilarityConfig
) -> Iterator[list]:
    splitter = WordSplitter()
    for tiles in batches.iter_group_slices(members, "tile", "text", TILE_BYTES):
        sets = minhash.shingle_sets(
            splitter, tiles["text"].to_pylist(), similarity.shingle_words
        )
        set_ids = tiles["form"].to_numpy()
        doc_counts = tiles["copies"].to_numpy()
        roots = np.arange(len(set_ids))
        link_counts = np.zeros(len(set_ids), np.int64)
        for left, right in _iter_candidate_pairs(tiles, similarity):
            is_similar = minhash.jaccard(sets, left, right) >= similarity.threshold
            edges = np.column_stack([left[is_similar], right[is_similar]])
            np.add.at(link_counts, edges.ravel(), doc_counts[edges[:, ::-1]].ravel())
            roots = union_find(roots, edges)
        linked_rows = np.flatnonzero(link_counts)
        yield [
            set_ids[linked_rows],
            set_ids[roots[linked_rows]],
            link_counts[linked_rows],
        ]
