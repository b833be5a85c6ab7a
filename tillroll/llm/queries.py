"""Predefined queries that run the corpus operators on the tables in a data directory."""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    decontamination,
    exact_repeats,
    jaccard_join,
    multi_index,
    surrogates,
)
from tillroll.llm.toxicity import ToxicityModel
from tillroll.sources import files

VOCABULARY_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7
SURROGATE_KEY_SETTING = "spark.tillroll.surrogates.secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet file or directory from `data_dir`."""
    return spark.read.parquet(files.require_path(spark, f"{data_dir}/{name}.parquet"))


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.load(os.path.join(vocabulary_dir, VOCABULARY_FILE))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's HMAC key. If unset, anyone can recompute surrogates from guessed values."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    if not key:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is unset: surrogates are not secret", stacklevel=2
        )
    return key.encode()


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_repeats.remove_repeats(docs).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "bigint(coalesce(octet_length(text), 0) - length(kept)) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, load_vocabulary(), packed=True, round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    return (
        ToxicityModel.fit(docs, labels.filter(~is_held_out))
        .score(docs)
        .select("doc_id", is_held_out.alias("held_out"), "score")
        .withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def anonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus the replacement count."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, get_surrogate_key(spark))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return multi_index.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item ids and maximum overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "leaks.item_id AS item_ids",
        "coalesce(array_max(leaks.overlap), 0) AS overlap",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
