"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, anonymise and tokenize.

Each stage consumes the previous stage's output. All but the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, corpus, decontamination, jaccard_join, queries, surrogates
from tillroll.llm.queries import read_table
from tillroll.llm.toxicity import ToxicityModel


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    training_dfs = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return ToxicityModel.fit(*training_dfs).drop_toxic(docs, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Null and empty texts are treated as duplicates of each other.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars` for modified texts."""
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    replaced_df = surrogates.replace_personal_data(
        nested_df, queries.get_surrogate_key(spark)
    )
    column_updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("text") != F.col("doc.text"), F.length("text"))
        column_updates["n_chars"] = F.coalesce(new_length, "doc.n_chars")
    return corpus.unnest_docs(replaced_df, **column_updates)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and whether they decode back to the original text.

    Null text is treated as an empty string.
    """
    encoded_df = bpe.encode(docs, queries.load_vocabulary(), round_trip=True)
    return encoded_df.selectExpr(
        "doc_id", "n_tokens", "token_ids", "decoded = coalesce(text, '') AS round_trips"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = corpus.materialize(stage(spark, docs, sf_dir))
    return docs
