import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.exact_repeats import remove_repeats
from tillroll.llm.suffix_array import permuted_lcp_array, suffix_array


def brute_force_remove_repeats(rows, length):
    """Return (doc_id, removed spans, kept bytes) per row by counting all `length`-byte windows."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        retained = bytes(
            byte for byte, flag in zip(text, repeat_mask, strict=True) if not flag
        )
        results.append(
            (doc_id, [run.span() for run in re.finditer(b"\1+", repeat_mask)], retained)
        )
    return results


def collect_results(df):
    rows = df.collect()
    return to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.removed)), row.kept) for row in rows
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab", b"aab", b"\xff", b"abaab" * 4]),
        max_size=60,
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts):
    text = b"".join(parts)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = {
        b: len(commonprefix([text[a:], text[b:]])) for a, b in pairwise(expected)
    }

    suffix_order = suffix_array(np.frombuffer(text, np.uint8))

    assert suffix_order.tolist() == expected
    permuted_lcp = permuted_lcp_array(np.frombuffer(text, np.uint8), suffix_order)
    assert permuted_lcp.tolist() == [
        expected_lcp.get(start, 0) for start in range(len(text))
    ]


def test_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 70_000)
    min_length_text = "".join(random.Random(3).choices("abcdefgh", k=200))
    rows = [
        (1, f"{generate_text(4, 50)} {passage} {generate_text(5, 50)}"),
        (2, passage + generate_text(6, 40)),
        (3, None),
        (4, ""),
        (5, "x" * 201),
        (6, "y" * 200),
        (7, "né" * 40_000),
        (8, long_text + long_text[1000:1400]),
        (9, f"<{min_length_text[:199]}>"),
        (10, f"[{min_length_text[:199]}]"),
        (11, min_length_text[:100]),
        (12, min_length_text[100:]),
        (13, min_length_text),
        (14, generate_text(7, 80)),
        (14, generate_text(7, 80)),
        (14, generate_text(8, 80)),
        (None, generate_text(9, 30) + passage),
        (None, generate_text(10, 80)),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "kept", "spans")

    result = remove_repeats(docs)

    assert collect_results(result) == to_sorted_tuples(
        brute_force_remove_repeats(rows, 200)
    )
    assert result.columns == [*docs.columns, "removed"]


@pytest.mark.parametrize("group_pieces", [8, 2000])
def test_skewed_anchors_match_brute_force(spark, many_partitions, group_pieces):
    rng = random.Random(0)
    shared_text = generate_text(11, 5)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    rows = [
        (i, make_noise() + shared_text[: rng.randint(8, 30)] + make_noise())
        for i in range(300)
    ]
    rows += [(300 + i % 50, generate_text(12, 10)) for i in range(150)]

    result = remove_repeats(
        make_documents_df(spark, rows), min_length=20, group_pieces=group_pieces
    )

    assert collect_results(result) == to_sorted_tuples(
        brute_force_remove_repeats(rows, 20)
    )


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = []
    for doc_id, spans, retained in brute_force_remove_repeats(rows, 200):
        n_removed = sum(stop - start for start, stop in spans)
        digest = hashlib.sha256(retained).hexdigest()
        expected.append(
            (doc_id, len(retained) + n_removed, n_removed, len(spans), digest)
        )

    result = queries.repeated_bytes(spark, sample_dir)

    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)
