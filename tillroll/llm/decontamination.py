"""Detect verbatim and paraphrased benchmark contamination in a corpus.

Document and benchmark passages are compared by cosine similarity in a latent semantic space. Each
candidate is then verified with a word-level longest common subsequence (LCS) and an answer check.
Cosine similarity is unreliable for short items, which cover little of a passage, so those are also
looked up in an inverted index. Documents are searched map-side; only the matches are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import batches, corpus, latent, models
from tillroll.llm.batches import RecordBatches
from tillroll.llm.corpus import ROW_KEY_COLUMNS, ROW_KEY_SCHEMA
from tillroll.llm.latent import PASSAGE_WORDS, STRIDE_WORDS, PassageGrid
from tillroll.llm.words import WordBatch, WordSplitter

BLOCK_BYTES = 2**22
ITEM_OVERHEAD_BYTES = 100
ITEM_TAIL_WORDS = 5
QUERIES_PER_MATMUL = 512
CANDIDATES_PER_BATCH = 4096
HITS_PER_BATCH = 2**19
RARE_WORD_MATCHES = 4
LEAK_COLUMNS = ["item_id", "overlap", "has_answer", "cosine"]


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging a benchmark item as leaked.

    Overlap is the fraction of an item's words found in order in a window 1.5 times its length.
    An item is flagged if it, or one full passage of it, reaches `min_overlap`, or if it reaches
    `min_overlap_with_answer` and its answer appears nearby. At least `min_words` must always match.
    Items longer than a passage are only verified if they reach `min_cosine` in a latent space of
    `rank` dimensions.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_words: int = 8
    min_cosine: float = 0.35
    rank: int = 128


DEFAULT_LEAK_RULES = LeakRules()


@dataclass(frozen=True)
class ItemBlock:
    """A size-bounded block of benchmark items, tokenised and embedded for search."""

    ids: list[int | None]
    words: WordBatch
    answers: WordBatch
    grid: PassageGrid
    directions: np.ndarray

    def answer(self, item_idx: int) -> np.ndarray:
        answer_words = self.answers.of(item_idx)
        return (
            answer_words
            if answer_words.size
            else self.words.of(item_idx)[-ITEM_TAIL_WORDS:]
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_LEAK_RULES
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of (item_id, overlap, has_answer, cosine).

    `benchmark` has `item_id`, `text` and optionally `answer`. An item without an answer is treated
    as a completion task, with its last words as the answer. Case and punctuation are ignored.

    Null or empty texts on either side produce no matches, nor does an empty benchmark. Duplicate
    rows get the same result. Items that share an id are reported once, with their best match.
    """
    grouped_matches = find_leaks(docs, benchmark, rules).groupBy(
        *ROW_KEY_COLUMNS, "item_id"
    )
    leaks_by_doc = grouped_matches.agg(
        F.max(F.struct(*LEAK_COLUMNS)).alias("leak")
    ).groupBy(*ROW_KEY_COLUMNS)
    leaks_df = leaks_by_doc.agg(F.sort_array(F.collect_list("leak")).alias("leaks"))
    return corpus.unnest_docs(
        corpus.join_on_row_keys(docs, corpus.materialize(leaks_df)),
        contaminated=F.isnotnull("leaks"),
        leaks=F.coalesce("leaks", F.array()),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_LEAK_RULES
) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag."""
    leaks_df = corpus.materialize(
        find_leaks(docs, benchmark, rules).select(*ROW_KEY_COLUMNS).distinct()
    )
    return corpus.unnest_docs(corpus.join_on_row_keys(docs, leaks_df, "left_anti"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each leak's row keys and fields. Scans the corpus once per `block_bytes` of items."""
    texts = corpus.select_keyed_texts(docs)
    answer = (
        corpus.sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    )
    items_df = benchmark.select(
        *corpus.row_keys("item_id"),
        corpus.sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    items_df = corpus.materialize(items_df.distinct())
    term_vectors = latent.fit_term_vectors(texts, items_df, rules.rank)
    space = docs.sparkSession.sparkContext.broadcast(term_vectors)

    item_bytes = F.octet_length("text") + F.octet_length("answer") + ITEM_OVERHEAD_BYTES
    num_blocks = math.ceil(
        (items_df.agg(F.sum(item_bytes)).first()[0] or 1) / block_bytes
    )
    schema = f"{ROW_KEY_SCHEMA}, item_id long, overlap double, has_answer boolean, cosine double"
    leak_dfs = []
    for block_idx in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64(*items_df.columns), F.lit(num_blocks)) == block_idx
        )
        block = models.broadcast(
            docs.sparkSession, _build_item_block(block_df, term_vectors)
        )
        search = partial(_search_item_block, space=space, block=block, rules=rules)
        leak_dfs.append(batches.map_batches(texts, search, schema))
    return reduce(DataFrame.union, leak_dfs)


def _build_item_block(items_df: DataFrame, term_vectors: np.ndarray) -> ItemBlock:
    table = items_df.select(corpus.key_to_doc_id("id_key"), "text", "answer").toArrow()
    ids, texts, answers = (column.to_pylist() for column in table.columns)
    splitter = WordSplitter()
    words = splitter(texts)
    grid = PassageGrid.of(words)
    return ItemBlock(ids, words, splitter(answers), grid, grid.directions(term_vectors))


def _search_item_block(
    texts: RecordBatches, space: Broadcast, block: Broadcast, rules: LeakRules
) -> Iterator[list]:
    splitter, items = WordSplitter(), block.value
    for batch in batches.iter_slices(texts, "text"):
        words = splitter(batch["text"].to_pylist())
        grid = PassageGrid.of(words)
        best_matches: dict[tuple[int, int], tuple[float, bool, float]] = {}
        search_args = grid, grid.directions(space.value), items, rules
        for passage, query, cosine in chain(
            _find_candidates(*search_args), _find_short_item_candidates(*search_args)
        ):
            row, item_idx = grid.texts[passage], items.grid.texts[query]
            offset = items.grid.starts[query]
            match = _verify_candidate(
                words.of(row), grid.starts[passage], items, item_idx, offset, rules
            )
            if match:
                best_matches[row, item_idx] = max(
                    (*match, cosine), best_matches.get((row, item_idx), ())
                )
        if best_matches:
            keys = (
                batch.select(ROW_KEY_COLUMNS)
                .take([row for row, _ in best_matches])
                .columns
            )
            yield [
                *keys,
                [items.ids[idx] for _, idx in best_matches],
                *zip(*best_matches.values(), strict=True),
            ]


def _find_candidates(
    grid: PassageGrid, embeddings: np.ndarray, items: ItemBlock, rules: LeakRules
) -> Iterator[tuple[int, int, float]]:
    """Yield (document passage, item passage, cosine) for pairs passing the cosine and LCS filters."""
    # Relax the threshold: passages may be misaligned by a quarter, and edits unevenly distributed.
    min_lcs_ratio = 0.7 * rules.min_overlap_with_answer
    for query_start in range(0, len(items.directions), QUERIES_PER_MATMUL):
        cosines = (
            embeddings
            @ items.directions[query_start : query_start + QUERIES_PER_MATMUL].T
        )
        similar_pairs = np.flatnonzero(cosines >= rules.min_cosine)
        for start in range(0, len(similar_pairs), CANDIDATES_PER_BATCH):
            pairs = similar_pairs[start : start + CANDIDATES_PER_BATCH]
            passages = pairs // cosines.shape[1]
            queries = pairs % cosines.shape[1] + query_start
            query_words = items.grid.words(queries)
            match_lengths = lcs_lengths(query_words, grid.words(passages))
            is_candidate = match_lengths >= min_lcs_ratio * np.count_nonzero(
                query_words, axis=1
            )
            columns = (
                passages[is_candidate],
                queries[is_candidate],
                cosines.ravel()[pairs[is_candidate]],
            )
            yield from zip(*(column.tolist() for column in columns), strict=True)


def _find_short_item_candidates(
    grid: PassageGrid, embeddings: np.ndarray, items: ItemBlock, rules: LeakRules
) -> Iterator[tuple[int, int, float]]:
    """Yield candidates for single-passage items by word overlap, regardless of cosine similarity.

    Uses prefix filtering: a match missing at most m of the item's words must contain k of its
    m + k rarest words.
    """
    item_lengths = items.words.counts[items.grid.texts]
    queries = np.flatnonzero(
        (item_lengths >= rules.min_words) & (item_lengths <= PASSAGE_WORDS)
    )
    item_lengths = item_lengths[queries, None]
    word_keys = items.grid.words(queries).astype(np.uint64) << 32
    doc_bytes = grid.strips.tobytes()
    answers = (
        items.answer(item_idx).astype(np.uint32).tobytes()
        for item_idx in items.grid.texts[queries]
    )
    answer_threshold = min(rules.min_overlap, rules.min_overlap_with_answer)
    thresholds = np.where(
        [answer in doc_bytes for answer in answers], answer_threshold, rules.min_overlap
    )
    min_matches = np.maximum(
        np.ceil(thresholds[:, None] * item_lengths - 1e-9), rules.min_words
    )
    min_rare_matches = min(RARE_WORD_MATCHES, rules.min_words)

    doc_words = grid.strips.ravel().astype(np.uint64)
    index = np.sort(
        doc_words << 32 | np.arange(len(doc_words), dtype=np.uint64) // STRIDE_WORDS
    )
    starts = index.searchsorted(word_keys)
    counts = index.searchsorted(word_keys | 2**32 - 1) - starts
    is_word = np.arange(PASSAGE_WORDS) < item_lengths
    frequency_rank = np.where(is_word, counts, len(doc_words) + 1).argsort().argsort()
    counts *= is_word & (frequency_rank < item_lengths - min_matches + min_rare_matches)

    lookahead = math.ceil(1.5 * PASSAGE_WORDS / STRIDE_WORDS)
    for chunk in batches.chunk_by_size(counts.sum(axis=1), HITS_PER_BATCH):
        strips = index[
            batches.expand_ranges(starts[chunk].ravel(), counts[chunk].ravel())
        ].astype(np.uint32)
        rows, positions = np.divmod(
            batches.parent_indices(counts[chunk].ravel()), PASSAGE_WORDS
        )
        hits = np.sort((rows << 32 | strips) * PASSAGE_WORDS + positions)
        keys, positions = np.divmod(hits, PASSAGE_WORDS)
        run_starts = batches.find_run_starts(keys)
        keys = keys[run_starts]
        strip_masks = np.bitwise_or.reduceat(1 << positions, run_starts)
        window_masks = strip_masks.copy()
        for shift in range(1, lookahead + 1):
            window_masks[:-shift] |= strip_masks[shift:] * (
                keys[shift:] - keys[:-shift] <= lookahead
            )
        keys = keys[np.bitwise_count(window_masks) >= min_rare_matches]
        for start in range(0, len(keys), CANDIDATES_PER_BATCH):
            rows, strips = np.divmod(keys[start : start + CANDIDATES_PER_BATCH], 2**32)
            rows += chunk.start
            lookup_keys = word_keys[rows].T | np.maximum(strips - lookahead, 0).astype(
                np.uint64
            )
            is_nearby = (
                index.take(index.searchsorted(lookup_keys), mode="clip") - lookup_keys
                <= 2 * lookahead
            )
            is_candidate = (is_nearby.T & is_word[rows]).sum(axis=1) >= min_matches[
                rows, 0
            ]
            last_passages = grid.firsts.searchsorted(strips[is_candidate], "right") - 1
            for query, last_passage in zip(
                queries[rows[is_candidate]].tolist(),
                last_passages.tolist(),
                strict=True,
            ):
                for passage in range(max(0, last_passage - 1), last_passage + 1):
                    yield passage, query, float(
                        embeddings[passage] @ items.directions[query]
                    )


def _verify_candidate(
    doc_words: np.ndarray,
    start: int,
    items: ItemBlock,
    item_idx: int,
    offset: int,
    rules: LeakRules,
) -> tuple[float, bool] | None:
    """Return (overlap, has_answer) if the candidate is a leak, otherwise None.

    Searches the region where word `offset` of the item aligns with word `start` of the document.
    """
    item_words = items.words.of(item_idx)
    answer = items.answer(item_idx)
    margin = PASSAGE_WORDS + len(item_words) // 4
    region_start = start - offset - margin
    region = doc_words[
        max(0, region_start) : region_start + len(item_words) + len(answer) + 2 * margin
    ]
    item_lcs = _densest_window_lcs(item_words.tolist(), region.tolist())
    if item_lcs < rules.min_words:
        return None
    has_answer = answer.tobytes() in region.tobytes()
    threshold = rules.min_overlap_with_answer if has_answer else rules.min_overlap
    if item_lcs / len(item_words) < threshold:
        passage_lcs = _densest_window_lcs(
            item_words[offset : offset + PASSAGE_WORDS].tolist(), region.tolist()
        )
        if passage_lcs / PASSAGE_WORDS < rules.min_overlap:
            return None
    return item_lcs / len(item_words), has_answer


def _densest_window_lcs(query_words: list[int], region: list[int]) -> int:
    """Return the LCS length within the window of `region` that is densest in query words."""
    word_masks: dict[int, int] = {}
    for position, word in enumerate(query_words):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    masks = [word_masks.get(word, 0) for word in region]
    width = min(len(masks), len(query_words) * 3 // 2)
    # Weight consecutive matches much more heavily than isolated ones.
    scores = [
        bool(mask) + 8 * bool(prev_mask << 1 & mask)
        for prev_mask, mask in zip([0, *masks], masks)
    ]
    prefix_sums = batches.lengths_to_offsets(scores)
    start = int((prefix_sums[width:] - prefix_sums[:-width]).argmax())
    full_mask = (1 << len(query_words)) - 1
    return (
        ~_advance_lcs_state(masks[start : start + width], full_mask) & full_mask
    ).bit_count()


def lcs_lengths(query_words: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return the LCS length for each pair of corresponding rows, both padded to 32 words."""
    is_match = passages[:, :, None] == np.where(query_words, query_words, 1)[:, None, :]
    masks = np.packbits(is_match, bitorder="little").view("<u4").reshape(passages.shape)
    return np.bitwise_count(
        ~_advance_lcs_state(masks.T, np.full(len(masks), 2**32 - 1, np.uint32))
    )


def _advance_lcs_state[Bits: (int, np.ndarray)](
    masks: Iterable[Bits], state: Bits
) -> Bits:
    """Apply the bit-parallel LCS recurrence of Hyyrö (2004), clearing one `state` bit per LCS word.

    `masks` has one bitmask per text word, marking the query positions where that word occurs.
    """
    for mask in masks:
        matched = state & mask
        state = (state + matched) | (state - matched)
    return state
