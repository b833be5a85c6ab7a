"""A toxicity classifier using character n-grams scaled by naive Bayes log-count ratios.

This is the logistic regression variant of Wang and Manning, "Baselines and Bigrams" (2012). N-grams
are extracted within words, including word boundaries, and hashed. Each feature is the sublinear
term frequency, divided by roughly the square root of the text length and multiplied by the
log-count ratio. Only n-grams that are significantly more frequent in toxic text are selected, and
weights are non-negative, so benign wording cannot cancel out toxic content.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import batches, corpus, minhash
from tillroll.llm.batches import RecordBatches
from tillroll.llm.words import (
    CharacterMap,
    WordSplitter,
    code_points,
    iter_text_chunks,
    word_symbol,
)
from tillroll.session import get_parallelism

NGRAM_SIZES = range(3, 9)
BUCKET_BITS = 22
NUM_BUCKETS = 2**BUCKET_BITS
MIN_LOG_RATIO = 2.0

# G-test critical value at p = 0.01.
MIN_EVIDENCE = 6.6

# Length normalisation: counts are unscaled at the typical length, and the padding keeps short
# texts from dominating.
TYPICAL_CHARACTERS = 2000
PADDING_CHARACTERS = 500

L2_PENALTY = 0.01
GRADIENT_DESCENT_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the selected n-gram hash buckets, their log-count ratios and weights."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        examples_per_class: int = 5000,
        max_features: int = 2048,
    ) -> "ToxicityModel":
        """Train on the documents labelled 1 or 0 in `labels` (`doc_id`, `toxic`).

        Uses a deterministic sample of at most `examples_per_class` ids per class, with balanced
        class weights. Null labels and ids are skipped, an id with conflicting labels is treated as
        toxic, and texts are deduplicated. If either class has no examples, every text scores 0.5.
        """
        examples = _select_training_examples(docs, labels, examples_per_class)
        buckets, ratios = _select_ngram_features(examples, max_features)
        if not len(buckets):
            return cls(buckets, ratios, np.zeros(0), 0.0)
        schema = "toxic boolean, columns array<smallint>, values array<float>"
        table = batches.map_batches(
            examples, partial(_extract_feature_rows, buckets=buckets), schema
        ).toArrow()
        is_toxic, columns, values = (column.combine_chunks() for column in table)
        rows = batches.parent_indices(batches.value_lengths(columns))
        columns = columns.flatten().to_numpy()
        scaled_values = values.flatten().to_numpy() * ratios[columns]
        coefficients = _fit_logistic_regression(
            rows, columns, scaled_values, np.array(is_toxic), len(buckets)
        )
        return cls(buckets, ratios, coefficients[:-1], float(coefficients[-1]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1 for the full `text`. Null and empty texts score lowest."""

        def score_batches(text_batches: Iterator[pa.Array]) -> Iterator[list]:
            counter = NgramCounter(self.buckets)
            for texts in text_batches:
                rows, columns, values = counter.features(texts.to_pylist())
                contributions = values * self.ratios[columns] * self.weights[columns]
                yield [
                    _sigmoid(np.bincount(rows, contributions, len(texts)) + self.bias)
                ]

        scores = batches.map_column(
            corpus.sanitize_text(), score_batches, "score double"
        )
        return corpus.with_struct_fields(docs, scores)

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below `threshold`, with their columns unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("doc")))
        return corpus.unnest_docs(scored.filter(F.col("score") < threshold))


class NgramCounter:
    """Counts hashed character n-grams, optionally restricted to `buckets` (sorted ascending)."""

    def __init__(self, buckets: np.ndarray | None = None) -> None:
        self._symbols = CharacterMap(word_symbol)
        self._buckets = buckets
        self._wanted = np.zeros(NUM_BUCKETS, bool)
        self._wanted[slice(None) if buckets is None else buckets] = True

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash bucket and sublinear term frequency of each n-gram found."""
        offsets = batches.lengths_to_offsets([len(text) + 1 for text in texts])
        keys, counts = [], []
        for chunk_offset, chunk in iter_text_chunks("\n".join(texts)):
            positions, buckets = self._grams(chunk)
            rows = np.searchsorted(offsets, positions + chunk_offset, "right") - 1
            unique_keys, chunk_counts = np.unique(
                rows << BUCKET_BITS | buckets, return_counts=True
            )
            keys.append(unique_keys)
            counts.append(chunk_counts)
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(inverse, np.concatenate(counts))
        return unique_keys >> BUCKET_BITS, unique_keys % NUM_BUCKETS, 1 + np.log(totals)

    def features(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a length-normalised sparse matrix of texts by selected buckets, in COO format."""
        rows, buckets, counts = self.counts(texts)
        relative_lengths = (
            np.array([len(text) + PADDING_CHARACTERS for text in texts])
            / TYPICAL_CHARACTERS
        )
        return (
            rows,
            np.searchsorted(self._buckets, buckets),
            counts / np.sqrt(relative_lengths)[rows],
        )

    def _grams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the second character's position and the hash bucket for each selected n-gram."""
        symbols = self._symbols(code_points(f" {text} ".ljust(NGRAM_SIZES.stop)))
        is_word_char = symbols != 0
        hashes = np.ones(len(symbols) + 1, np.uint32)
        is_within_word = np.ones(len(symbols) - 1, bool)
        positions, buckets = [], []
        for size in range(1, NGRAM_SIZES.stop):
            hashes = ((hashes ^ (hashes >> 15))[:-1] + symbols[size - 1 :]) * np.uint32(
                0x9E3779B1
            )
            if size > 2:
                is_within_word = is_within_word[:-1] & is_word_char[size - 2 : -1]
            if size in NGRAM_SIZES:
                bucket_ids = hashes >> (32 - BUCKET_BITS)
                positions.append(
                    np.flatnonzero(self._wanted.take(bucket_ids) & is_within_word)
                )
                buckets.append(bucket_ids[positions[-1]])
        return np.concatenate(positions), np.concatenate(buckets)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    """Sample `text` and `toxic` examples, deduplicated per class by id and minimum shingle hash."""
    doc_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    doc_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    clean_sample, toxic_sample = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_class)
        for label in (False, True)
    )
    texts = (
        docs.select("doc_id", corpus.sanitize_text().alias("text"))
        .join(F.broadcast(clean_sample.union(toxic_sample)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )

    def compute_min_shingles(text_batches: Iterator[pa.Array]) -> Iterator[list]:
        splitter = WordSplitter()
        shingle_size = minhash.SimilarityConfig.shingle_words
        for batch in text_batches:
            shingle_sets = minhash.shingle_sets(
                splitter, batch.to_pylist(), shingle_size
            )
            yield [np.array([shingles[0] for shingles in shingle_sets]).view(np.int64)]

    min_shingle = batches.map_column(
        F.col("text"), compute_min_shingles, "shingle long"
    )
    texts_with_shingle = corpus.with_struct_fields(texts, min_shingle)
    deduplicated = texts_with_shingle.groupBy("shingle", "toxic").agg(
        F.min("text").alias("text")
    )
    return corpus.materialize(deduplicated).coalesce(get_parallelism(docs.sparkSession))


def _select_ngram_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top toxic buckets by G statistic, in bucket order, and their log-count ratios."""
    partial_counts = batches.map_batches(
        examples, _count_ngrams_by_class, "bucket long, clean double, toxic double"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    counts = corpus.materialize(partial_counts.groupBy("bucket").agg(*sum_exprs))
    total_clean, total_toxic = counts.agg(*sum_exprs).first()
    if not (total_clean and total_toxic):
        return np.zeros(0, np.int64), np.zeros(0)

    toxic_fraction = total_toxic / (total_clean + total_toxic)
    clean_count = F.col("clean")
    toxic_count = F.col("toxic")
    log_ratio = F.log(
        (toxic_count / toxic_fraction + 1) / (clean_count / (1 - toxic_fraction) + 1)
    )
    g_statistic = 2 * sum(
        count
        * F.log(
            F.greatest(count, F.lit(1.0))
            / ((clean_count + toxic_count) * expected_fraction)
        )
        for count, expected_fraction in (
            (toxic_count, toxic_fraction),
            (clean_count, 1 - toxic_fraction),
        )
    )
    significant = counts.filter(
        (log_ratio > MIN_LOG_RATIO) & (g_statistic > MIN_EVIDENCE)
    )
    top_features = significant.orderBy(F.round(g_statistic, 6).desc(), "bucket").limit(
        max_features
    )
    buckets, ratios = (
        top_features.select("bucket", log_ratio).toArrow().sort_by("bucket")
    )
    return buckets.to_numpy(), ratios.to_numpy()


def _count_ngrams_by_class(examples: RecordBatches) -> Iterator[list]:
    counter = NgramCounter()
    totals = np.zeros((NUM_BUCKETS, 2))
    for batch in batches.iter_slices(examples, "text"):
        rows, buckets, counts = counter.counts(batch["text"].to_pylist())
        np.add.at(totals.ravel(), 2 * buckets + np.array(batch["toxic"])[rows], counts)
    nonzero_buckets = np.flatnonzero(totals[:, 0] + totals[:, 1])
    yield [nonzero_buckets, totals[nonzero_buckets, 0], totals[nonzero_buckets, 1]]


def _extract_feature_rows(
    examples: RecordBatches, buckets: np.ndarray
) -> Iterator[list]:
    counter = NgramCounter(buckets)
    for batch in batches.iter_slices(examples, "text"):
        rows, *feature_arrays = counter.features(batch["text"].to_pylist())
        offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        yield [
            batch["toxic"],
            *(pa.ListArray.from_arrays(offsets, array) for array in feature_arrays),
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Fit by accelerated projected gradient descent. Return non-negative weights, then the bias."""
    num_examples = len(labels)
    rows, values = np.append(rows, np.arange(num_examples)), np.append(
        values, np.ones(num_examples)
    )
    columns = np.append(columns, np.full(num_examples, num_features))
    sample_weights = 0.5 / np.where(labels, labels.sum(), num_examples - labels.sum())
    l2_penalties = np.append(np.full(num_features, L2_PENALTY), 0)

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], num_examples)

    def compute_gradient(errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            columns, values * (sample_weights * errors)[rows], num_features + 1
        )

    # All values are non-negative, so the row sums of the Hessian's upper bound give safe step sizes.
    step_sizes = 1 / (
        compute_gradient(compute_logits(np.ones(num_features + 1))) / 4 + l2_penalties
    )
    weights = lookahead = np.zeros(num_features + 1)
    for step in range(GRADIENT_DESCENT_STEPS):
        updated = lookahead - step_sizes * (
            compute_gradient(_sigmoid(compute_logits(lookahead)) - labels)
            + l2_penalties * lookahead
        )
        updated[:-1] = np.maximum(updated[:-1], 0)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights
