"""Latent semantic analysis of TF-IDF passages using a distributed randomized SVD.

The passage-term matrix is never materialized. The first pass multiplies it by a sparse random matrix
to get a basis of its dominant row space, and the second finds the singular vectors within that basis
(Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011). Terms are hashed words, so
the amount of data collected to the driver is independent of corpus size.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillroll.llm import batches
from tillroll.llm.batches import RecordBatches
from tillroll.llm.corpus import ROW_KEY_COLUMNS
from tillroll.llm.hashing import mix64
from tillroll.llm.words import WordBatch, WordSplitter
from tillroll.session import run_concurrently

TERM_BITS = 15
NUM_TERMS = 2**TERM_BITS
STRIDE_WORDS = 16
PASSAGE_WORDS = 2 * STRIDE_WORDS
OVERSAMPLING = 8
SKETCH_ENTRIES = 2

# Total weight of the query passages relative to the total weight of the corpus passages.
QUERY_WEIGHT = 4


class PassageGrid(NamedTuple):
    """Word hashes in fixed-length, zero-padded chunks (`strips`), two adjacent chunks per passage.

    For each passage, `firsts` holds the index of its first chunk, `texts` the index of its source
    text and `starts` its word offset within that text.
    """

    strips: np.ndarray
    firsts: np.ndarray
    texts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: WordBatch) -> "PassageGrid":
        word_counts = words.counts
        passage_counts = np.where(
            word_counts > 0, np.maximum((word_counts - 1) // STRIDE_WORDS, 1), 0
        )
        offsets = batches.lengths_to_offsets(passage_counts + (word_counts > 0))
        padded_hashes = np.zeros(offsets[-1] * STRIDE_WORDS, np.uint32)
        padded_hashes[
            batches.expand_ranges(offsets[:-1] * STRIDE_WORDS, word_counts)
        ] = words.hashes.astype(np.uint32)
        texts = batches.parent_indices(passage_counts)
        passage_indices = batches.expand_ranges(0, passage_counts)
        chunks = padded_hashes.reshape(-1, STRIDE_WORDS)
        return cls(
            chunks,
            offsets[texts] + passage_indices,
            texts,
            passage_indices * STRIDE_WORDS,
        )

    def words(self, passage_indices: np.ndarray) -> np.ndarray:
        """Return one row of word hashes per selected passage."""
        first_chunks = self.firsts[passage_indices]
        return np.hstack([self.strips[first_chunks], self.strips[first_chunks + 1]])

    def terms(self) -> np.ndarray:
        """Return each chunk's terms, deduplicated so that a repeated word cannot dominate.

        Duplicates and padding map to term 0, which has zero weight.
        """
        return _deduplicate_row_terms(self.strips >> (32 - TERM_BITS))

    def vectors(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return the sum of the term vectors of each passage."""
        chunk_sums = np.zeros((len(self.strips), term_vectors.shape[1]), np.float32)
        buffer = np.empty_like(chunk_sums)
        for terms in self.terms().T:
            chunk_sums += term_vectors.take(terms, axis=0, out=buffer, mode="clip")
        return (chunk_sums[:-1] + chunk_sums[1:])[self.firsts]

    def directions(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return L2-normalized passage vectors, whose dot products are cosine similarities."""
        vectors = self.vectors(term_vectors)
        return (
            vectors / np.sqrt(np.vecdot(vectors, vectors) + np.float32(1e-20))[:, None]
        )


def _deduplicate_row_terms(terms: np.ndarray) -> np.ndarray:
    terms = np.sort(terms, axis=1)
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    return terms


def fit_term_vectors(corpus: DataFrame, queries: DataFrame, rank: int) -> np.ndarray:
    """Fit an IDF-weighted latent vector per term from two DataFrames of row keys and `text`.

    Passages from `queries` are upweighted so that the latent space distinguishes them regardless
    of corpus size. Components stronger than a single query passage, such as those capturing a
    language or boilerplate, are scaled down to that passage's magnitude.
    """
    spark = corpus.sparkSession
    input_dfs = (corpus, queries)
    width = rank + OVERSAMPLING

    def aggregate_inputs(
        partition_func: Callable, shape: tuple[int, int]
    ) -> list[np.ndarray]:
        jobs = (
            partial(batches.sum_over_partitions, df, partition_func, shape)
            for df in input_dfs
        )
        return run_concurrently(spark, *jobs)

    sketches = aggregate_inputs(
        partial(_compute_sketch, width=width), (NUM_TERMS, width + 1)
    )
    frequencies = sum(sketch[:, -1] for sketch in sketches)
    idf = np.log((frequencies[0] + PASSAGE_WORDS) / (frequencies + 1))
    idf[0] = 0
    weights = [
        weight / max(1, int(sketch[0, -1]))
        for weight, sketch in zip((1, QUERY_WEIGHT), sketches)
    ]
    combined_sketch = sum(
        sketch[:, :-1] * weight**0.5 for sketch, weight in zip(sketches, weights)
    )
    combined_sketch *= idf[:, None]
    norms, rotation = _principal_axes(combined_sketch.T @ combined_sketch)
    basis = combined_sketch @ (rotation / norms)
    basis *= idf[:, None]
    if not basis.size:
        return basis

    broadcast_basis = spark.sparkContext.broadcast(basis)
    gram_matrices = aggregate_inputs(
        partial(_compute_gram_matrix, basis=broadcast_basis), (len(norms), len(norms))
    )
    broadcast_basis.unpersist()
    singular_values, rotation = _principal_axes(np.tensordot(weights, gram_matrices, 1))
    query_frequencies = sketches[1][:, -1]
    query_norm = np.sqrt(
        weights[1] * (query_frequencies @ idf**2) / max(1, query_frequencies[0])
    )
    damped_rotation = rotation * np.minimum(1, query_norm / singular_values)
    return basis @ damped_rotation[:, :rank].astype(np.float32)


def _principal_axes(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute non-zero singular values (descending) and right singular vectors from a Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    nonzero_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[::-1]
    return np.sqrt(eigenvalues[nonzero_indices]), eigenvectors[:, nonzero_indices]


def _compute_sketch(texts: RecordBatches, width: int) -> np.ndarray:
    """Add each passage's term counts to a few random columns, with random signs.

    An extra column counts the passages containing each term, with the total passage count in row 0.
    """
    splitter = WordSplitter()
    sketch = np.zeros(NUM_TERMS * width, np.int32)
    frequencies = np.zeros(NUM_TERMS, np.int32)
    for batch in batches.iter_slices(texts, "text"):
        grid = PassageGrid.of(splitter(batch["text"].to_pylist()))
        chunk_terms = grid.terms()
        terms = np.hstack([chunk_terms[grid.firsts], chunk_terms[grid.firsts + 1]])
        frequencies[1:] += np.bincount(
            _deduplicate_row_terms(terms).ravel(), minlength=NUM_TERMS
        )[1:]
        frequencies[0] += len(terms)

        id_keys, text_keys = (
            batch[key].to_numpy().view(np.uint64) for key in ROW_KEY_COLUMNS
        )
        rng_state = (mix64(id_keys) + text_keys)[grid.texts] + grid.starts.view(
            np.uint64
        )
        row_offsets = terms.astype(np.intp) * width
        for _ in range(SKETCH_ENTRIES):
            rng_state = mix64(rng_state)
            columns = (rng_state % width).astype(np.intp)
            signs = 1 - 2 * (rng_state >> 63).astype(np.int32)
            np.add.at(
                sketch,
                (row_offsets + columns[:, None]).ravel(),
                np.repeat(signs, PASSAGE_WORDS),
            )
    return np.column_stack([sketch.reshape(NUM_TERMS, width), frequencies])


def _compute_gram_matrix(texts: RecordBatches, basis: Broadcast) -> np.ndarray:
    splitter = WordSplitter()
    gram = np.zeros((basis.value.shape[1],) * 2)
    for batch in batches.iter_slices(texts, "text"):
        vectors = PassageGrid.of(splitter(batch["text"].to_pylist())).vectors(
            basis.value
        )
        gram += vectors.T @ vectors
    return gram
