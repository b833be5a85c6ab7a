"""Exact substring deduplication: remove byte strings of a given length that repeat in a corpus.

Duplicates are found with suffix arrays over small shards, partitioned so that identical strings are
co-located. Each window of the given length has an anchor (its minimizer, the substring with the
smallest hash), and consecutive windows with the same anchor form a piece. Identical windows have
the same anchor, so shards consist of whole anchor groups, and pieces with a unique anchor are never
shuffled to a shard.

Skewed anchors with too many pieces are salted across several shards. Each shard emits one copy of
each distinct window, and these are compared in the next pass with the whole window as the anchor.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import batches, corpus, spans
from tillroll.llm.batches import RecordBatches
from tillroll.llm.corpus import ROW_KEY_COLUMNS, ROW_KEY_SCHEMA
from tillroll.llm.hashing import SubstringHasher, sliding_window_argmin
from tillroll.llm.suffix_array import permuted_lcp_array, suffix_array

SHARD_BYTES = 2**19
MAX_PIECES_PER_GROUP = 2000
# A chunk ("stretch") is a whole text, or a slice of one starting at byte offset `origin`.
CHUNK_KEY_COLUMNS = [*ROW_KEY_COLUMNS, "stretch_key"]
SPANS_TYPE = "array<struct<start: long, stop: long>>"


def remove_repeats(
    docs: DataFrame, min_length: int = 200, group_pieces: int = MAX_PIECES_PER_GROUP
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that occurs more than once.

    Texts are read as UTF-8 bytes, and substrings never span documents. All occurrences are removed,
    including the first and any that overlap. Adds `removed`, the merged spans as byte offsets, and
    `kept`, the remaining bytes. `kept` is binary because a span may split a multi-byte character.

    Null texts are treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows count as repeats. `group_pieces` sets the number of pieces per anchor in a shard
    and does not affect the result.
    """
    spans_df = find_repeated_spans(docs, min_length, group_pieces)
    doc_spans_df = spans_df.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    joined_df = corpus.join_on_row_keys(docs, corpus.materialize(doc_spans_df))
    data = F.coalesce(F.col("doc.text").cast("binary"), F.lit(b""))
    dedup_result = batches.map_column(
        F.struct(data.alias("data"), "spans"),
        _remove_repeated_spans,
        f"removed {SPANS_TYPE}, kept binary",
    )
    return corpus.unnest_docs(
        joined_df.withColumn("cut", dedup_result),
        removed=F.col("cut.removed"),
        kept=F.col("cut.kept"),
    )


def find_repeated_spans(
    docs: DataFrame, min_length: int, group_pieces: int
) -> DataFrame:
    """Return row keys, `start` and `stop` of byte spans covering all repeats. Spans may overlap."""
    if min_length < 1 or group_pieces < 2:
        raise ValueError("min_length must be at least 1 and group_pieces at least 2")
    pending_df = docs.filter(F.octet_length("text") >= min_length).select(
        *corpus.row_keys(), F.expr("0L AS start"), F.expr("binary(text) AS data")
    )
    anchor_length = max(1, min_length // 4)
    span_dfs = []
    while not span_dfs or not pending_df.isEmpty():
        chunks_df = pending_df.selectExpr(
            *ROW_KEY_COLUMNS,
            "(start << 32) + length(data) AS stretch_key",
            "start AS origin",
            "data",
        )
        pieces_df = _group_pieces_by_anchor(
            chunks_df, anchor_length, min_length, group_pieces
        )
        results_df = corpus.materialize(
            batches.map_batches(
                corpus.repartition_by(pieces_df, "group").sortWithinPartitions("group"),
                partial(_search_shards, window=min_length),
                f"{ROW_KEY_SCHEMA}, start long, stop long, data binary",
            )
        )
        span_dfs.append(results_df.filter("data IS NULL").drop("data"))
        anchor_length = min_length
        pending_df = results_df.filter("data IS NOT NULL")
    return reduce(DataFrame.union, span_dfs)


def _group_pieces_by_anchor(
    stretches: DataFrame, anchor_length: int, window: int, group_pieces: int
) -> DataFrame:
    """Return pieces with a non-unique anchor. `group` is the anchor key, salted when `is_split`."""
    anchors_df = corpus.materialize(
        batches.map_batches(
            stretches,
            partial(_find_anchors, anchor_length=anchor_length, window=window),
            f"{ROW_KEY_SCHEMA}, stretch_key long, anchor long, start int, length int, places int",
        )
    )
    num_salts = F.ceil(F.col("occurrences") / group_pieces)
    group_key = F.xxhash64(
        "anchor", F.pmod(F.xxhash64(*CHUNK_KEY_COLUMNS, "start"), num_salts)
    )
    piece_range = F.struct(
        "start", "length", group_key.alias("group"), (num_salts > 1).alias("is_split")
    )
    ranges_df = (
        anchors_df.join(
            corpus.find_duplicate_keys(anchors_df, "anchor", F.sum("places")), "anchor"
        )
        .groupBy(*CHUNK_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set(piece_range)).alias("cuts"))
    )
    unique_df = stretches.groupBy(*CHUNK_KEY_COLUMNS).agg(
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("origin", "data")),
    )
    schema = f"{ROW_KEY_SCHEMA}, copies long, origin long, data binary, group long, is_split boolean"
    return batches.map_batches(
        unique_df.join(corpus.materialize(ranges_df), CHUNK_KEY_COLUMNS),
        _extract_pieces,
        schema,
    )


def _find_anchors(
    stretches: RecordBatches, anchor_length: int, window: int
) -> Iterator[list]:
    """Yield one row per piece. `places` counts its anchor occurrences (several in periodic text)."""
    hasher = SubstringHasher()
    for batch in batches.iter_slices(stretches, "data"):
        data, offsets = batches.unpack_binary(batch["data"])
        for base in range(0, len(data) - window + 1, batches.SLICE_BYTES // 8):
            segment = data[base : base + batches.SLICE_BYTES // 8 + window - 1]
            hashes = hasher(
                segment, slice(None, -anchor_length), slice(anchor_length, None)
            )
            anchor_positions = sliding_window_argmin(hashes, window - anchor_length + 1)

            boundaries = np.concatenate([offsets, offsets - window + 1]) - base
            boundaries = boundaries[
                (boundaries >= 0) & (boundaries < len(anchor_positions))
            ]
            run_starts = np.union1d(
                batches.find_run_starts(anchor_positions), boundaries
            )
            window_counts = np.diff(run_starts, append=len(anchor_positions))
            anchors = hashes[anchor_positions[run_starts]].view(np.int64)
            run_starts = run_starts + base
            rows = np.searchsorted(offsets, run_starts, "right") - 1
            in_bounds = run_starts + window <= offsets[rows + 1]
            rows = rows[in_bounds]
            anchors = anchors[in_bounds]
            window_counts = window_counts[in_bounds]
            starts = run_starts[in_bounds] - offsets[rows]

            first_runs = batches.find_run_starts(rows, anchors, starts // window)
            if len(first_runs):
                yield [
                    *batch.select(CHUNK_KEY_COLUMNS).take(rows[first_runs]).columns,
                    anchors[first_runs],
                    starts[first_runs],
                    np.add.reduceat(window_counts, first_runs) + window - 1,
                    np.diff(first_runs, append=len(rows)),
                ]


def _extract_pieces(stretches: RecordBatches) -> Iterator[list]:
    for batch in batches.iter_slices(stretches, "data"):
        data, offsets = batches.unpack_binary(batch["data"])
        parent_rows = batches.parent_indices(batches.value_lengths(batch["cuts"]))
        starts, lengths, groups, is_split = map(
            np.asarray, batch["cuts"].flatten().flatten()
        )
        for piece_slice in batches.chunk_by_size(lengths, SHARD_BYTES):
            rows = parent_rows[piece_slice]
            yield [
                *batch.select([*ROW_KEY_COLUMNS, "copies"]).take(rows).columns,
                batch["origin"].to_numpy()[rows] + starts[piece_slice],
                _extract_byte_ranges(
                    data, offsets[rows] + starts[piece_slice], lengths[piece_slice]
                ),
                groups[piece_slice],
                is_split[piece_slice],
            ]


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return batches.pack_binary(
        data[batches.expand_ranges(starts, lengths)],
        batches.lengths_to_offsets(lengths),
    )


def _search_shards(pieces: RecordBatches, window: int) -> Iterator[list]:
    for shard in batches.iter_group_slices(pieces, "group", "data", SHARD_BYTES):
        origins = shard["origin"].to_numpy()
        for rows, starts, lengths, data in _search_shard(shard, window):
            starts = origins[rows] + starts
            yield [
                *shard.select(ROW_KEY_COLUMNS).take(rows).columns,
                starts,
                starts + lengths,
                data,
            ]


def _search_shard(shard: pa.RecordBatch, window: int) -> Iterator[tuple]:
    """Yield (rows, starts, lengths, data) for repeated spans, then for spans needing another pass.

    `data` is null for repeated spans. Pieces are deduplicated before building the suffix array, in
    which suffixes that start with the same window are adjacent. Each suffix is weighted by its
    piece's occurrence count, and is ignored if its window crosses a piece boundary.
    """
    encoded = shard["data"].dictionary_encode()
    row_piece_ids = encoded.indices.to_numpy()
    text, offsets = batches.unpack_binary(encoded.dictionary)
    byte_to_piece = batches.parent_indices(np.diff(offsets))
    suffixes = suffix_array(text)
    window_ids = np.cumsum(permuted_lcp_array(text, suffixes)[suffixes] < window)
    in_bounds = (np.arange(len(text)) + window <= offsets[1:][byte_to_piece])[suffixes]
    suffixes = suffixes[in_bounds]
    window_ids = window_ids[in_bounds]

    def to_spans(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positions = np.sort(positions)
        run_starts = batches.find_run_starts(
            positions - np.arange(len(positions)), byte_to_piece[positions]
        )
        lengths = np.diff(run_starts, append=len(positions)) + window - 1
        return byte_to_piece[positions[run_starts]], positions[run_starts], lengths

    rows_by_piece = np.argsort(row_piece_ids, kind="stable")
    row_counts = np.bincount(row_piece_ids)
    row_offsets = batches.lengths_to_offsets(row_counts)
    copies = np.bincount(row_piece_ids, shard["copies"].to_numpy())
    pieces, starts, lengths = to_spans(
        suffixes[
            np.bincount(window_ids, copies[byte_to_piece[suffixes]])[window_ids] > 1
        ]
    )
    rows = rows_by_piece[batches.expand_ranges(row_offsets[pieces], row_counts[pieces])]
    row_spans = (
        np.repeat(values, row_counts[pieces])
        for values in (starts - offsets[pieces], lengths)
    )
    yield rows, *row_spans, pa.nulls(len(rows))

    is_split = np.asarray(shard["is_split"])[rows_by_piece[row_offsets[:-1]]]
    first_positions = np.minimum.reduceat(suffixes, batches.find_run_starts(window_ids))
    pieces, starts, lengths = to_spans(
        first_positions[is_split[byte_to_piece[first_positions]]]
    )
    rows = rows_by_piece[row_offsets[pieces]]
    yield rows, starts - offsets[pieces], lengths, _extract_byte_ranges(
        text, starts, lengths
    )


def _remove_repeated_spans(documents: Iterator[pa.StructArray]) -> Iterator[list]:
    for batch in documents:
        texts, repeated_spans = batch.flatten()
        deduped_texts = texts.to_pylist()
        removed_spans = [[] for _ in range(len(batch))]
        offsets = batches.lengths_to_offsets(batches.value_lengths(repeated_spans))
        starts, stops = (
            field.to_numpy() for field in repeated_spans.flatten().flatten()
        )
        for row in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            merged_spans = spans.merged(starts[row_slice], stops[row_slice])
            deduped_texts[row] = spans.remove_spans(deduped_texts[row], *merged_spans)
            removed_spans[row] = list(zip(*merged_spans, strict=True))
        yield [removed_spans, deduped_texts]
