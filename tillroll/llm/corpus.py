"""Shared helpers for keying and joining documents and materializing intermediate tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.scratch import written

ROW_KEY_COLUMNS = ["id_key", "text_key"]
ROW_KEY_SCHEMA = "id_key long, text_key long"
NULL_ID_KEY = 2**63 - 1

# Applied while materializing a step, to clean up its shuffle files and keep Arrow batches small.
STAGING_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls in a text column to empty strings and replace invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def row_keys(id_column: str = "doc_id") -> list[Column]:
    """Build a composite key to distinguish documents with null or duplicate ids. Nulls sort last."""
    return [
        F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID_KEY)).alias("id_key"),
        F.xxhash64("text").alias("text_key"),
    ]


def key_to_doc_id(key: str) -> Column:
    """Convert an `id_key` back to its nullable document id."""
    return F.nullif(F.col(key), F.lit(NULL_ID_KEY))


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the row keys and full sanitized text of each document."""
    return docs_df.select(*row_keys(), sanitize_text().alias("text"))


def join_on_row_keys(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left", **extra_keys: Column
) -> DataFrame:
    """Join documents to `results_df` on the row keys and any `extra_keys`.

    Document columns are nested in the `doc` struct to avoid name collisions. The struct is built
    after the join so that unused columns are pruned before the shuffle. `results_df` grows with
    the corpus, so it is never broadcast.
    """
    alias_to_name = {f"doc_{index}": name for index, name in enumerate(docs_df.columns)}
    keyed_df = docs_df.select(*row_keys(), *extra_keys.values(), "*").toDF(
        *ROW_KEY_COLUMNS, *extra_keys, *alias_to_name
    )
    doc_struct = F.struct(
        *(F.col(alias).alias(name) for alias, name in alias_to_name.items())
    )
    joined_df = keyed_df.join(
        results_df.hint("merge"), [*ROW_KEY_COLUMNS, *extra_keys], how
    )
    return joined_df.withColumn("doc", doc_struct).drop(*alias_to_name)


def unnest_docs(joined_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the `doc` struct and add `result_columns`, overwriting columns with the same name."""
    doc_columns = [
        result_columns.pop(name.lower(), F.col("doc")[name]).alias(name)
        for name in joined_df.schema["doc"].dataType.names
    ]
    return joined_df.select(
        *doc_columns, *(column.alias(name) for name, column in result_columns.items())
    )


def with_struct_fields(docs_df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, overwriting columns with the same name."""
    nested_df = docs_df.select(F.struct("*").alias("doc"), struct.alias("added"))
    field_names = nested_df.schema["added"].dataType.names
    return unnest_docs(
        nested_df, **{name: F.col("added")[name] for name in field_names}
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and let Spark clean up its upstream shuffle files.

    The table survives executor loss. It also gives a downstream join a plain shuffle on this side,
    which adaptive query execution needs in order to split skewed partitions on the other side.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in STAGING_SPARK_CONF}
    try:
        for name, value in STAGING_SPARK_CONF.items():
            conf.set(name, value)
        return written(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def find_duplicate_keys(
    df: DataFrame, key: str, occurrences: Column, *extra_aggs: Column
) -> DataFrame:
    """Return keys that occur more than once, with the `occurrences` aggregate and any `extra_aggs`."""
    counts_df = df.groupBy(key).agg(occurrences.alias("occurrences"), *extra_aggs)
    return materialize(counts_df.filter("occurrences > 1"))


def repartition_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` without coalescing small partitions, for compute-intensive steps."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)
