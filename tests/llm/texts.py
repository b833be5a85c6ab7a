"""Test helpers for generating synthetic text and small document DataFrames."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillroll.sources.tables import create_small_table

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"]


def words(seed, n_words):
    """Generate `n_words` synthetic words deterministically from `seed`."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(seed, n_words):
    return " ".join(words(seed, n_words))


def make_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) rows."""
    return create_small_table(spark, rows, "doc_id long, text string")


def read_sample_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def perturb_text(text, interval, seed=0):
    """Apply a random word substitution, deletion or insertion every `interval` words."""
    rng, tokens = random.Random(seed), text.split()
    for i in reversed(range(rng.randrange(interval), len(tokens), interval)):
        noise_token = f"x{rng.randrange(10**6)}"
        tokens[i : i + 1] = rng.choice([[noise_token], [], [tokens[i], noise_token]])
    return " ".join(tokens)


def with_conflicting_columns(df, *names):
    """Add columns, all set to "mine", whose names collide with an operator's own columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in ("doc", "id_key", "a.b", *names)}
    )
