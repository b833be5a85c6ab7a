"""Byte-level byte-pair encoding and decoding with a vocabulary in the `tokenizer.json` format."""

import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import batches, corpus, models
from tillroll.llm.words import CharacterMap, code_points

MAX_CACHED_WORDS = 400_000
TOKEN_ID_DTYPE = "<u4"
OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTION = re.compile("'(?:[stmd]|re|ve|ll)")
WORD_BOUNDARY = re.compile(r"(?<=\S)[ \n]")

# Letters and numbers added in Unicode 16, which Python only supports from version 3.14.
NEW_LETTERS = re.compile(
    "[\u1c89-\u1c8a\ua7cb-\ua7cd\ua7da-\ua7dc\U000105c0-\U000105f3\U00010d4a-\U00010d65"
    "\U00010d6f-\U00010d85\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e"
    "\U00011390-\U000113b5\U000113b7\U000113d1\U000113d3\U00011bc0-\U00011be0"
    "\U00013460-\U000143fa\U00016100-\U0001611d\U00016d40-\U00016d6c\U00018cff"
    "\U0001e5d0-\U0001e5ed\U0001e5f0]"
)
NEW_NUMBERS = re.compile(
    "[\U00010d40-\U00010d49\U000116d0-\U000116e3\U00011bf0-\U00011bf9\U00016130-\U00016139"
    "\U00016d70-\U00016d79\U0001ccf0-\U0001ccf9\U0001e5f1-\U0001e5fa]"
)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, merge rules and special tokens.

    `ranks[left][right]` is the merge rank of a token pair, and `merged[rank]` the resulting token.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged: list[int]
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a local tokenizer file, rejecting unsupported settings that affect the encoding."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        specials = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        char_to_byte = {
            character: byte for byte, character in enumerate(_byte_characters())
        }

        tokens = [b""] * (max([*vocab.values(), *specials.values()]) + 1)
        for text, token_id in (vocab | specials).items():
            tokens[token_id] = (
                text.encode()
                if text in specials
                else bytes(map(char_to_byte.get, text))
            )
        ranks: list[dict[int, int]] = [{} for _ in tokens]
        merged = []
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            ranks[vocab[left]][vocab[right]] = rank
            merged.append(vocab[left + right])
        return cls(
            tokens,
            [vocab[character] for character in char_to_byte],
            ranks,
            merged,
            specials,
        )

    def merge(self, word: bytes) -> list[int]:
        """Tokenize a word by repeatedly merging the lowest-ranked pair, leftmost first.

        Symbols form a doubly linked list, with candidate merges in a priority queue. An entry is
        skipped as stale if its position no longer holds the pair with that rank.
        """
        ranks = self.ranks
        symbols = [self.byte_ids[byte] for byte in word]
        queue = [
            (rank, pos)
            for pos, (left, right) in enumerate(pairwise(symbols))
            if (rank := ranks[left].get(right)) is not None
        ]
        heapify(queue)
        symbols.append(-1)
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(word)))
        while queue:
            rank, pos = heappop(queue)
            second_pos = next_pos[pos]
            if symbols[pos] < 0 or ranks[symbols[pos]].get(symbols[second_pos]) != rank:
                continue
            token = symbols[pos] = self.merged[rank]
            symbols[second_pos] = -1
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if left >= 0 and (rank := ranks[symbols[left]].get(token)) is not None:
                heappush(queue, (rank, left))
            if (rank := ranks[token].get(symbols[right])) is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol >= 0]


def _byte_characters() -> list[str]:
    """Return the byte-to-Unicode table. Space and unprintable bytes map to U+0100 and up."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = config.get("added_tokens", [])
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(key)
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only byte-level BPE without normaliser, prefixes or dropout is supported"
        )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category == "L" or NEW_LETTERS.match(character):
        return LETTER
    if category == "N" or NEW_NUMBERS.match(character):
        return NUMBER
    return SPACE if category == "Z" or character in "\t\n\v\f\r\x85" else OTHER


class Codec:
    """Batch BPE encoder and decoder that caches recently encoded words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        self._kinds = CharacterMap(_classify_character)
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and the offsets that delimit each text."""
        segments_by_text = [list(self._segments(text)) for text in texts]
        segments = [
            segment for text_segments in segments_by_text for segment in text_segments
        ]
        sizes = np.array([len(segment) for segment in segments])
        chunks = batches.chunk_by_size(sizes, 2 * batches.SLICE_BYTES)
        ids, counts = zip(
            *(self._encode_segments(segments[chunk]) for chunk in chunks), strict=True
        )
        text_offsets = batches.lengths_to_offsets(
            [len(text_segments) for text_segments in segments_by_text]
        )
        return (
            np.concatenate(ids),
            batches.lengths_to_offsets(np.concatenate(counts))[text_offsets],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids into texts, skipping unknown ids and replacing invalid UTF-8."""
        data, byte_offsets = batches.unpack_binary(
            self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        )
        texts = batches.pack_binary(data, byte_offsets[offsets]).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def _segments(self, text: str) -> Iterator[str]:
        """Yield special tokens and the text between them, splitting long text at word boundaries."""
        for part in self._special.split(text):
            start = 0
            while boundary := WORD_BOUNDARY.search(part, start + batches.SLICE_BYTES):
                yield part[start : boundary.start()]
                start = boundary.start()
            yield part[start:]

    def _encode_segments(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = "".join(segments)
        segment_offsets = batches.lengths_to_offsets(
            [len(segment) for segment in segments]
        )
        is_word_start = self._word_starts(text, segment_offsets)
        for index, segment in enumerate(segments):
            if segment in self._vocabulary.specials:
                is_word_start[
                    segment_offsets[index] + 1 : segment_offsets[index + 1]
                ] = False
        word_starts = np.flatnonzero(is_word_start)

        data = np.frombuffer(f"{text} ".encode(), np.uint8)
        char_byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        words = batches.pack_binary(
            data, char_byte_offsets[word_starts]
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._recent.get
        tokens = pa.array(
            [get_cached(word) or self._learn(word) for word in distinct_words],
            pa.binary(),
        )
        if len(self._recent) > MAX_CACHED_WORDS // 2:
            self._recent, self._older = {}, self._recent
        ids, offsets = batches.unpack_binary(tokens.take(words.indices), TOKEN_ID_DTYPE)
        return ids, np.diff(offsets[np.searchsorted(word_starts, segment_offsets)])

    def _word_starts(self, text: str, segment_offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask marking the start of each word and the end of the text.

        A word is a run of letters, digits, whitespace or other characters, or an English
        contraction. The last whitespace character before a word is split from its run and, if it
        is a space, attached to that word.
        """
        codepoints = code_points(text)
        char_classes = self._kinds(codepoints)
        is_boundary = np.zeros(len(text) + 1, bool)
        is_boundary[segment_offsets] = True
        is_word_start = is_boundary.copy()
        is_last_space = (
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_boundary[1:-1]
        )
        is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~(
            is_last_space & (codepoints[:-1] == ord(" "))
        )
        is_word_start[:-2] |= is_last_space
        for match in CONTRACTION.finditer(text):
            start, stop = match.span()
            if is_word_start[start] and not is_boundary[start + 1 : stop].any():
                is_word_start[start + 1], is_word_start[stop] = False, True
        return is_word_start

    def _learn(self, word: bytes) -> bytes:
        packed_ids = self._older.get(word)
        if packed_ids is None:
            special_id = self._vocabulary.specials.get(word.decode())
            ids = self._vocabulary.merge(word) if special_id is None else [special_id]
            packed_ids = pack(f"<{len(ids)}I", *ids)
        self._recent[word] = packed_ids
        return packed_ids


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize the full `text` column, adding `token_ids` and the token count `n_tokens`.

    The ids are an array or, if `packed`, little-endian uint32 bytes as in a training shard.
    With `round_trip`, they are also decoded into `decoded`. Special tokens are recognized in the
    text but never added. Null text is treated as empty, and each row is encoded independently.
    """
    broadcast_vocab = models.broadcast(docs_df.sparkSession, vocabulary)

    def encode_slices(slices: Iterator[pa.Array]) -> Iterator[list]:
        codec = Codec(broadcast_vocab.value)
        for texts in slices:
            ids, offsets = codec.encode(texts.to_pylist())
            if packed:
                columns = [batches.pack_binary(ids, offsets), np.diff(offsets)]
            else:
                columns = [
                    pa.ListArray.from_arrays(offsets, ids.view(np.int32)),
                    np.diff(offsets),
                ]
            yield [*columns, codec.decode(ids, offsets)] if round_trip else columns

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    if round_trip:
        schema += ", decoded string"
    return corpus.with_struct_fields(
        docs_df, batches.map_column(corpus.sanitize_text(), encode_slices, schema)
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode array or packed `token_ids` into a `decoded` column, skipping null and unknown ids."""
    broadcast_vocab = models.broadcast(encoded_df.sparkSession, vocabulary)

    def decode_slices(slices: Iterator[pa.Array]) -> Iterator[list]:
        codec = Codec(broadcast_vocab.value)
        for rows in slices:
            if pa.types.is_list(rows.type):
                ids = pc.list_flatten(rows).fill_null(-1).to_numpy().astype(np.uint64)
                yield [
                    codec.decode(
                        ids, batches.lengths_to_offsets(batches.value_lengths(rows))
                    )
                ]
            else:
                yield [
                    codec.decode(
                        *batches.unpack_binary(rows.fill_null(b""), TOKEN_ID_DTYPE)
                    )
                ]

    decoded_struct = batches.map_column(
        F.col("token_ids"), decode_slices, "decoded string"
    )
    return corpus.with_struct_fields(encoded_df, decoded_struct)
