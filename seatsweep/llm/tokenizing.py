"""Tokenize documents and split the token ids into chunks that fit a training window."""

from __future__ import annotations

import string
import struct
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from seatsweep.llm.batches import Columns, document_id, flat_map_texts
from seatsweep.llm.words import RaggedArray, WordSpans, sizes_to_offsets, concat_ranges

TOKEN_ID_DTYPE = np.dtype("<u4")
# Each task clears its word cache once it exceeds this size, to limit memory use.
MAX_REMEMBERED_WORDS = 250_000

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "")


def tokenize_pieces(
    docs_df: DataFrame, tokenizer_file: str, eos_id: int, window_size: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split into chunks of up to ``window_size``.

    Returns one row per chunk with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). Null or empty text yields
    only ``eos_id``. Special tokens that appear in the text are encoded as ordinary text. Duplicate
    rows and rows without an id are encoded normally, and other columns are ignored.
    ``tokenizer_file`` is a ``tokenizers`` definition. The tokenizer is broadcast, so executors do
    not need a copy of the file.
    """
    # Broadcast so each worker loads the tokenizer once; every load leaks megabytes of memory.
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_file)
    )
    encoder = CachingEncoder(lambda: broadcast_tokenizer.value)

    def tokenize_and_chunk(texts: pa.Array) -> tuple[np.ndarray, Columns]:
        encoded = encoder.encode(texts)
        ids = np.insert(encoded.values, encoded.bounds[1:], eos_id)
        token_counts = encoded.sizes + 1
        chunk_counts = -(-token_counts // window_size)
        row_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        starts = window_size * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        lengths = np.minimum(token_counts[row_indices] - starts, window_size)
        chunks = RaggedArray(ids, sizes_to_offsets(lengths)).to_binary()
        return row_indices, {
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[row_indices],
            "ids": chunks,
        }

    schema = "start long, length long, doc_tokens long, ids binary"
    return flat_map_texts(docs_df, tokenize_and_chunk, schema, document_id())


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word where possible, with identical output.

    Caching requires a tokenizer that drops whitespace and splits letters from punctuation, which
    is checked with a test string. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, load_tokenizer: Callable[[], Tokenizer]) -> None:
        self._load = load_tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids for each text."""
        if not self._spelling:
            return _deserialize_token_ids(
                [self._ids_of_text(text) for text in texts.to_pylist()]
            )
        if len(self._hashes) > MAX_REMEMBERED_WORDS:
            self._forget()
        words = WordSpans.between_spaces(texts)
        codes, hashes, word_indices = words.vocabulary()
        sort_order = np.argsort(hashes)
        cache_indices = np.empty(len(hashes), np.int64)
        cache_indices[sort_order] = self._entries_of(
            hashes[sort_order], words, word_indices[sort_order]
        )
        ids_per_word = self._ids.take(cache_indices).take(codes)
        return RaggedArray(ids_per_word.values, ids_per_word.bounds[words.bounds])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = self._load()
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """The normalized form of each Latin letter; empty if per-word caching is unsupported."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return {}

        def pre_tokenize(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]

        char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
        word = _LETTERS.translate(char_map)
        splits_on_words = pre_tokenize(f" {_LETTERS},\t\n {_LETTERS}.") == [
            word,
            ",",
            word,
            ".",
        ]
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            char_map
            if splits_on_words and all(token.special for token in added_tokens)
            else {}
        )

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._entries = np.zeros(0, np.int64)
        self._ids = _deserialize_token_ids([])
        self._fragments: dict[str, bytes] = {"": b""}

    def _entries_of(
        self, hashes: np.ndarray, words: WordSpans, word_indices: np.ndarray
    ) -> np.ndarray:
        """Return cache indices for the sorted word hashes, encoding any uncached words first."""
        positions = np.searchsorted(self._hashes, hashes)
        is_new = positions == np.searchsorted(self._hashes, hashes, "right")
        new_words = words.spelled(word_indices[is_new]).to_numpy(zero_copy_only=False)
        new_ids = _deserialize_token_ids(
            [self._ids_of_word(word) for word in new_words]
        )
        new_cache_indices = len(self._hashes) + np.arange(len(new_words))
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
        self._entries = np.insert(self._entries, positions[is_new], new_cache_indices)
        self._ids = RaggedArray(
            np.concatenate([self._ids.values, new_ids.values]),
            np.concatenate(
                [self._ids.bounds, self._ids.bounds[-1] + new_ids.bounds[1:]]
            ),
        )
        return self._entries[positions + np.cumsum(is_new) - is_new]

    def _ids_of_word(self, word: str) -> bytes:
        """Encode a word, calling the model directly in the common letters-then-punctuation case."""
        letters = word.rstrip(_PUNCTUATION)
        if letters.strip(_LETTERS):
            return self._ids_of_text(word)
        stem = letters.translate(self._spelling)
        punctuation = word[len(letters) :]
        cache = self._fragments
        if stem not in cache:
            cache[stem] = _serialize_token_ids(
                [token.id for token in self._tokenizer.model.tokenize(stem)]
            )
        if punctuation not in cache:
            cache[punctuation] = self._ids_of_text(punctuation)
        return cache[stem] + cache[punctuation]

    def _ids_of_text(self, text: str) -> bytes:
        return _serialize_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )


def _serialize_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _deserialize_token_ids(packed_ids: list[bytes]) -> RaggedArray:
    sizes = (
        np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
        // TOKEN_ID_DTYPE.itemsize
    )
    return RaggedArray(
        np.frombuffer(b"".join(packed_ids), TOKEN_ID_DTYPE), sizes_to_offsets(sizes)
    )
