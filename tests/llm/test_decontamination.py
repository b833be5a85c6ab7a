import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    make_documents_df,
    perturb_text,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tillroll.llm import decontamination, latent, queries
from tillroll.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tillroll.llm.words import WordSplitter
from tillroll.sources.tables import create_small_table


def make_benchmark_df(spark, rows):
    return create_small_table(spark, rows, "item_id long, text string, answer string")


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


@given(*[st.lists(st.integers(2, 6), max_size=32)] * 2)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for a in left:
        prev_row, row = row, [0]
        for j, b in enumerate(right):
            row.append(prev_row[j] + 1 if a == b else max(row[-1], prev_row[j + 1]))
    padded = (
        np.array([seq + [0] * (32 - len(seq))], np.uint32) for seq in (left, right)
    )

    assert decontamination.lcs_lengths(*padded).tolist() == [row[-1]]


def test_flags_copies_and_paraphrases_in_edge_case_rows(spark):
    question = generate_text(1, 40)
    essay = generate_text(2, 400)
    paraphrase = " ".join(
        word if i % 5 < 3 else "other" for i, word in enumerate(words(1, 40))
    )
    items = [
        (1, question, "forty two"),
        (1, question, "forty two"),
        (2, essay, None),
        (3, None, None),
        (4, "too short", ""),
        (None, generate_text(3, 20), None),
    ]
    rows = [
        (1, f"{generate_text(4, 70_000)} {question.upper()}!"),
        (
            2,
            f"{generate_text(5, 50)} {perturb_text(question, 6)} {generate_text(6, 50)}",
        ),
        (3, f"{generate_text(7, 50)} {paraphrase} Answer: forty-two."),
        (4, f"{generate_text(7, 50)} {paraphrase} Answer: seven."),
        (5, " ".join(sorted(words(1, 40)))),
        (6, " ".join(words(8, 30) + words(2, 400)[200:270])),
        (7, None),
        (8, ""),
        (9, "too short"),
        (9, question),
        (9, question),
        (None, generate_text(3, 20)),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "leaks", "item_id")

    result = flag_contaminated(docs, make_benchmark_df(spark, items)).collect()

    actual = {
        (row.doc_id, row.text): [leak.item_id for leak in row.leaks] for row in result
    }
    assert len(result) == len(rows)
    expected = [[1], [1], [1], [], [], [2], [], [], [], [1], [1], [None]]
    assert [actual[row] for row in rows] == expected
    assert all(
        row.contaminated == bool(row.leaks) and row.item_id == "mine" for row in result
    )


def test_searches_benchmark_much_larger_than_latent_rank_in_blocks(spark):
    items = [
        (item_id, generate_text(item_id, 15 + item_id % 45), None)
        for item_id in range(1500)
    ]
    rows = [
        (
            n,
            f"{generate_text(5000 + n, 40 + n % 30)} {perturb_text(text, 12)} {generate_text(9000 + n, 50)}",
        )
        for n, text, _ in items[::14]
    ]

    leaks = find_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        LeakRules(),
        block_bytes=2**18,
    )

    assert {(row.id_key, row.item_id) for row in leaks.collect()} == {
        (n, n) for n, _ in rows
    }


def test_detects_short_items_regardless_of_passage_coverage(spark):
    items = [
        (item_id, generate_text(item_id, 8 + item_id % 3), None)
        for item_id in range(3000)
    ]
    rows = [
        (
            n,
            f"{generate_text(5000 + n, 40 + n % 30)} {text} {generate_text(9000 + n, 50)}",
        )
        for n, text, _ in items[::5]
    ]

    leaks = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), LeakRules()
    ).collect()

    assert {(row.id_key, row.item_id) for row in leaks} == {(n, n) for n, _ in rows}


def test_detects_short_item_with_zero_latent_projection():
    zero_basis = np.zeros((latent.NUM_TERMS, 1), np.float32)
    item = WordSplitter()([generate_text(1, 8)])
    grid = latent.PassageGrid.of(item)
    block = decontamination.ItemBlock(
        [7], item, WordSplitter()([""]), grid, grid.directions(zero_basis)
    )
    text = f"{generate_text(2, 45)} {generate_text(1, 8)} {generate_text(3, 50)}"
    batch = pa.record_batch({"id_key": [1], "text_key": [1], "text": [text]})
    broadcasts = SimpleNamespace(value=zero_basis), SimpleNamespace(value=block)

    assert [
        columns[2]
        for columns in decontamination._search_item_block(
            [batch], *broadcasts, LeakRules()
        )
    ] == [[7]]


def test_empty_tables(spark):
    docs = make_documents_df(spark, [(1, generate_text(1, 40))])
    items = make_benchmark_df(spark, [(1, generate_text(1, 40), None)])

    assert drop_contaminated(docs, items.limit(0)).collect() == docs.collect()
    assert flag_contaminated(docs.limit(0), items).collect() == []
    assert flag_contaminated(docs.limit(0), items.limit(0)).collect() == []


def test_query_flags_exactly_the_contaminated_sample_documents(
    spark, larger_sample_dir
):
    items = [
        normalize_text(row["text"])
        for row in read_sample_rows(larger_sample_dir, "benchmark")
    ]
    rows = read_sample_rows(larger_sample_dir, "documents")
    texts = {row["doc_id"]: normalize_text(row["text"]) for row in rows}
    expected = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }

    result = queries.benchmark_leaks(spark, larger_sample_dir).collect()

    assert len(result) == len(texts)
    assert {row.doc_id for row in result if row.contaminated} == expected


def test_detects_perturbed_items_injected_into_sample_data(spark, larger_sample_dir):
    rng = random.Random(0)
    items = read_sample_rows(larger_sample_dir, "benchmark")
    rows, injected_pairs = [], set()
    for row in read_sample_rows(larger_sample_dir, "documents"):
        parts = row["text"].split(" ")
        if rng.random() < 0.2:
            item = rng.choice(items)
            parts.insert(
                rng.randint(0, len(parts)), perturb_text(item["text"], 8, row["doc_id"])
            )
            injected_pairs.add((row["doc_id"], item["item_id"]))
        rows.append((row["doc_id"], " ".join(parts)))
    benchmark_df = queries.read_table(spark, larger_sample_dir, "benchmark")

    leaks = find_leaks(
        make_documents_df(spark, rows), benchmark_df, LeakRules()
    ).collect()

    assert injected_pairs <= {(row.id_key, row.item_id) for row in leaks}
