"""Suffix array (SA-IS) and longest common prefix (LCP) construction for one shard of text.

Based on Nong, Zhang and Chan (2009) and Kärkkäinen, Manzini and Puglisi (2009).
"""

import numpy as np

from tillroll.llm.batches import lengths_to_offsets, expand_ranges, find_run_starts


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    if not len(text):
        return np.empty(0, np.int32)
    symbols = np.zeros(len(text) + 1, np.uint16)
    symbols[:-1] = text
    symbols[:-1] += 1
    return _sort_suffixes(symbols, 257)[1:]


def _sort_suffixes(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Run SA-IS on a sequence terminated by a unique 0 sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = lengths_to_offsets(np.bincount(symbols, minlength=alphabet_size))

    # One induced sort orders the leftmost S-type (LMS) substrings, whatever their initial order.
    sorted_lms = lms_positions[np.argsort(symbols[lms_positions], kind="stable")]
    suffixes = _induced_sort(symbols, is_s_type, buckets, sorted_lms)
    sorted_lms = suffixes[is_lms[suffixes]]

    lms_indices = np.cumsum(is_lms, dtype=np.int32)[sorted_lms] - 1
    lengths = np.diff(lms_positions, append=len(symbols) - 1)[lms_indices] + 1
    ranks = _name_substrings(symbols, sorted_lms, lengths)
    num_distinct = int(ranks[-1]) + 1
    if num_distinct < len(sorted_lms):
        reduced = np.empty(len(sorted_lms), np.min_scalar_type(num_distinct))
        reduced[lms_indices] = ranks
        sorted_lms = lms_positions[_sort_suffixes(reduced, num_distinct)]
    return _induced_sort(symbols, is_s_type, buckets, sorted_lms)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (those smaller than the next). A run of equal symbols shares one type."""
    run_starts = find_run_starts(symbols)
    run_symbols = symbols[run_starts]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True),
        np.diff(run_starts, append=len(symbols)),
    )


def _name_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings, so equal substrings share a rank."""
    is_new = np.append(True, lengths[1:] != lengths[:-1])
    candidates = np.flatnonzero(~is_new)
    if len(candidates):
        candidate_lengths = lengths[candidates]
        positions = expand_ranges(starts[candidates], candidate_lengths)
        prev_positions = positions + np.repeat(
            starts[candidates - 1] - starts[candidates], candidate_lengths
        )
        mismatches = np.flatnonzero(symbols[positions] != symbols[prev_positions])
        is_new[np.repeat(candidates, candidate_lengths)[mismatches]] = True
    return np.cumsum(is_new) - 1


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    indices = np.arange(len(sorted_values))
    run_starts = indices.copy()
    run_starts[1:] *= sorted_values[1:] != sorted_values[:-1]
    return indices - np.maximum.accumulate(run_starts)


def _induced_sort(
    symbols: np.ndarray,
    is_s_type: np.ndarray,
    buckets: np.ndarray,
    sorted_lms: np.ndarray,
) -> np.ndarray:
    """Place the LMS suffixes at their bucket tails, then induce the L-type and S-type suffixes."""
    size, max_symbol = len(symbols), len(buckets) - 2
    suffixes = np.zeros(size, np.int32)
    reversed_lms = sorted_lms[::-1]
    first_symbols = symbols[reversed_lms]
    suffixes[buckets[1:][first_symbols] - 1 - _positions_within_runs(first_symbols)] = (
        reversed_lms
    )

    l_type_counts = np.bincount(symbols[~is_s_type], minlength=max_symbol + 1)
    slot_counts = np.column_stack(
        [l_type_counts, np.diff(buckets) - l_type_counts]
    ).ravel()
    is_l_slot = np.repeat(np.tile([True, False], max_symbol + 1), slot_counts)
    _induction_pass(suffixes, is_l_slot, buckets[:-1].copy(), symbols, ~is_s_type)

    # The S-type pass is the L-type pass in reverse. The sentinel is already in place.
    is_s_slot = ~is_l_slot
    should_induce = is_s_type.copy()
    is_s_slot[0] = should_induce[-1] = False
    _induction_pass(
        suffixes[::-1],
        is_s_slot[::-1],
        size - buckets[:0:-1],
        max_symbol - symbols,
        should_induce,
    )
    return suffixes


def _induction_pass(
    suffixes: np.ndarray,
    is_empty: np.ndarray,
    bucket_heads: np.ndarray,
    symbols: np.ndarray,
    should_induce: np.ndarray,
) -> None:
    """Scan `suffixes` forwards, appending each predecessor flagged in `should_induce` to its bucket.

    All entries before the next empty slot are final, so they are processed in one vectorised step.
    """
    empty_buffer = bytearray(is_empty.tobytes() + b"\1")
    empty_flags = np.frombuffer(empty_buffer, np.uint8)
    position = 0
    while position < len(suffixes):
        stop = empty_buffer.find(1, position)
        predecessors = np.subtract(suffixes[position:stop], 1, dtype=np.intp)
        predecessors = predecessors.compress(should_induce.take(predecessors))
        position = stop
        if len(predecessors):
            bucket_ids = symbols.take(predecessors)
            sort_order = bucket_ids.argsort(kind="stable")
            bucket_ids = bucket_ids.take(sort_order).astype(np.intp)
            slots = bucket_heads.take(bucket_ids) + _positions_within_runs(bucket_ids)
            suffixes[slots] = predecessors.take(sort_order)
            empty_flags[slots] = 0
            np.add.at(bucket_heads, bucket_ids, 1)


def permuted_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length in bytes with its predecessor in `suffixes`.

    If the bytes preceding both suffixes match, the value is reducible: it is the previous
    position's value minus one. Only irreducible positions are compared, eight bytes at a time.
    """
    size = len(text)
    positions = np.arange(size)
    prev_suffix = np.full(size, size)
    prev_suffix[suffixes[1:]] = suffixes[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (prev_suffix[1:] == prev_suffix[:-1] + 1) & (
        text[:-1] == text[prev_suffix[1:] - 1]
    )

    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(size + 1, "<u8", padded, strides=(1,)).copy()
    match_ends = np.zeros(size, np.int64)
    pending = np.flatnonzero(~is_reducible)
    offsets = pending
    prev_offsets = prev_suffix[pending]
    while len(pending):
        diff_bits = uint64_windows[offsets] ^ uint64_windows[prev_offsets]
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        matched_bytes = np.minimum(
            matched_bytes, size - np.maximum(offsets, prev_offsets)
        )
        match_ends[pending] = offsets + matched_bytes
        active = np.flatnonzero(matched_bytes == 8)
        pending = pending[active]
        offsets = offsets[active] + 8
        prev_offsets = prev_offsets[active] + 8
    return np.maximum.accumulate(match_ends) - positions
