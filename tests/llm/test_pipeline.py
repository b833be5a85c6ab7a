import pytest

import corpus_pipeline
from tests.llm.texts import (
    make_documents_df,
    perturb_text,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm import bpe, corpus, queries
from tillroll.sources.tables import create_small_table

# The insult and email address are synthetic test data.
TOXIC_ROWS = [(doc_id, f"{generate_text(doc_id, 50)} qwyxhead") for doc_id in range(20)]
CLEAN_ROWS = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(20, 150)]
EDGE_CASE_ROWS = [
    (200, generate_text(200, 60_000)),
    (201, perturb_text(generate_text(200, 60_000), 300)),
    (202, f"{generate_text(202, 40)} {generate_text(999, 30)}"),
    (203, "Write to Mary Smith at mary@corp.org"),
    (204, None),
    (205, ""),
    (None, generate_text(206, 50)),
    CLEAN_ROWS[0],
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents_df(
        spark, TOXIC_ROWS + CLEAN_ROWS + EDGE_CASE_ROWS
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    tables = {
        "documents": with_conflicting_columns(docs, "score", "n_replaced", "token_ids"),
        "labels": spark.range(150).selectExpr("id AS doc_id", "int(id < 20) AS toxic"),
        "benchmark": create_small_table(
            spark, [(1, generate_text(999, 30))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    spark.conf.set(queries.SURROGATE_KEY_SETTING, "key for the tests")
    yield str(output_dir)
    spark.conf.unset(queries.SURROGATE_KEY_SETTING)


def test_stages_transform_documents_and_preserve_schema(spark, data_dir):
    stage_dfs = [queries.read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(corpus.materialize(stage(spark, stage_dfs[-1], data_dir)))

    stage_rows = [{row.doc_id: row for row in df.collect()} for df in stage_dfs]
    dropped_ids = [
        set(stage_rows[stage]) - set(stage_rows[stage + 1]) for stage in range(5)
    ]
    assert dropped_ids == [set(range(20)), {201, 205}, {202}, set(), set()]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert [
        doc_id for doc_id, row in stage_rows[4].items() if row != stage_rows[0][doc_id]
    ] == [203]
    assert "mary" not in stage_rows[4][203].text.lower()
    assert stage_rows[4][203].n_chars == len(stage_rows[4][203].text)
    decoded = bpe.decode(stage_dfs[-1], queries.load_vocabulary()).collect()
    assert len(decoded) == len(stage_rows[4]) and all(
        row.round_trips for row in decoded
    )
    assert all(row.decoded == (stage_rows[4][row.doc_id].text or "") for row in decoded)


def test_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = queries.read_table(spark, data_dir, name)
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
