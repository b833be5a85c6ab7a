import zlib
from pathlib import Path

import pytest

from tests.llm.texts import (
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.toxicity import NgramCounter, ToxicityModel
from tillroll.sources.tables import create_small_table

# Synthetic insults for testing.
INSULTS = ["qwyxhead", "jacquyx", "whyxhcq"]


def make_labels_df(spark, rows):
    return create_small_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{generate_text(n, 60)} {INSULTS[n % 3] if n < 30 else ''}")
        for n in range(200)
    ]
    labels = [(n, int(n < 30)) for n in range(200)]
    edge_case_rows = [(200, None), (201, ""), (None, INSULTS[0]), rows[0]]
    edge_case_labels = [(200, 0), (201, 1), (None, 0), (0, 0), (1, None), (999, 1)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows + edge_case_rows), "toxic", "shingle"
    )
    return ToxicityModel.fit(docs, make_labels_df(spark, labels + edge_case_labels))


def test_counts_ngrams_per_text_within_word_boundaries():
    row_indices, _, counts = NgramCounter().counts(["ab AB", "", "a"])

    assert row_indices.tolist() == [0, 0, 0, 2]
    assert counts.tolist() == pytest.approx([1.6931, 1.6931, 1.6931, 1], abs=1e-4)


def test_scores_full_text_of_edge_case_rows(spark, model):
    long_text = generate_text(1000, 70_000)
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1001, 60)),
        (4, f"{generate_text(1001, 60)} QWYXHEADS!"),
        (4, f"{generate_text(1001, 60)} QWYXHEADS!"),
        (5, long_text),
        (None, f"{long_text} {' '.join(INSULTS)}"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "score")

    scores = {row.doc_id: row.score for row in model.score(docs).collect()}
    filtered_df = model.drop_toxic(docs.filter("doc_id < 5"), 0.7)

    assert 0 <= scores[1] == scores[2] <= scores[3] < 0.3 and 0.7 < scores[4] <= 1
    assert scores[5] < scores[None]
    assert to_sorted_tuples(filtered_df.collect()) == to_sorted_tuples(
        docs.filter("doc_id < 4").collect()
    )


def test_empty_table(spark, model):
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("marks", [[], [(1, 1)]])
def test_score_defaults_to_half_when_a_class_is_missing(spark, marks):
    docs = make_documents_df(spark, [(1, generate_text(1, 20))])

    assert (
        ToxicityModel.fit(docs, make_labels_df(spark, marks)).score(docs).first().score
        == 0.5
    )


def test_query_precision_and_recall_on_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }

    result = queries.toxicity_scores(spark, data_dir).collect()

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    assert all(row.predicted == (row.score >= 0.7) for row in result)
    outcomes = [
        (labels.get(row.doc_id), row.predicted) for row in result if row.held_out
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(case) for case in ((1, 1), (1, 0), (0, 1))
    )
    assert true_pos / (true_pos + false_neg) > 0.9
    assert true_pos / (true_pos + false_pos) > 0.97
