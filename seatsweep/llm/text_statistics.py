"""Text statistics and derived features for the document quality models."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.llm.batches import Columns, document_id, flat_map_texts
from seatsweep.llm.words import (
    RaggedArray,
    WordSpans,
    byte_class,
    mix64,
    utf8_bytes,
    hash_word_windows,
)
from seatsweep.scratch import materialize

REPEAT_WINDOW = 3
STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 3-word windows that occur twice or more",
    "n_lines": "lines with a word",
    "n_echo_words": "words that equal the word before",
    "n_capitals": "letters A-Z",
    "n_exclamations": "exclamation and question marks",
}
_COUNTED_BYTES = {
    "n_symbols": byte_class("#*$%&|<>"),
    "n_capitals": byte_class(string.ascii_uppercase),
    "n_exclamations": byte_class("!?"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the `STATISTICS` of each row's full text (zero if null or empty).

    The result is materialized so that models can reuse it without rescanning the text.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return materialize(
        flat_map_texts(docs, _compute_batch_statistics, schema, document_id())
    )


def quality_features() -> dict[str, Column]:
    """Return the statistics as length-normalized rates.

    Denominators are smoothed with pseudocounts, so that one capital letter in a very short text
    does not make it an outlier.
    """
    words = F.col("n_words") + 5
    chars = F.col("word_chars") + 25
    return {
        "word_length": F.log(chars / words),
        "symbols": F.log1p(F.col("n_symbols") / words),
        "exclamations": F.log1p(F.col("n_exclamations") / words),
        "capitals": F.col("n_capitals") / chars,
        "repeated_lines": F.col("n_dup_lines") / (F.col("n_lines") + 2),
        "repeated_words": F.col("n_repeat_words") / words,
        "echoes": F.col("n_echo_words") / words,
    }


def _compute_batch_statistics(texts: pa.Array) -> tuple[np.ndarray, Columns]:
    text_bytes = RaggedArray(*utf8_bytes(texts))
    spans = WordSpans.between_spaces(texts)
    words = spans.hashes()
    rows = words.rows
    word_bytes = np.bincount(rows, spans.ends - spans.starts, len(texts)).astype(
        np.int64
    )
    continuation_bytes = text_bytes.where(text_bytes.values >> 6 == 0b10).sizes
    repeats_previous = np.zeros(len(rows), bool)
    repeats_previous[1:] = (words.values[1:] == words.values[:-1]) & (
        rows[1:] == rows[:-1]
    )
    lines = _encode_nonblank_lines(texts)
    return np.arange(len(texts)), {
        "n_words": words.sizes,
        "word_chars": word_bytes - continuation_bytes,
        "n_dup_lines": lines.sizes - lines.distinct().sizes,
        "n_repeat_words": words.where(_in_repeated_window(words)).sizes,
        "n_lines": lines.sizes,
        "n_echo_words": words.where(repeats_previous).sizes,
        **{
            name: text_bytes.where(byte_mask[text_bytes.values]).sizes
            for name, byte_mask in _COUNTED_BYTES.items()
        },
    }


def _encode_nonblank_lines(texts: pa.Array) -> RaggedArray:
    """Dictionary-encode each text's non-blank lines, so identical lines share an integer code."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    encoded = RaggedArray(
        lines.dictionary_encode().indices.to_numpy(), lines_per_text.offsets.to_numpy()
    )
    return encoded.where(
        pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    )


def _in_repeated_window(words: RaggedArray) -> np.ndarray:
    hashes, is_full_window = hash_word_windows(words, REPEAT_WINDOW)
    starts = np.flatnonzero(is_full_window)
    row_salted_hashes = hashes.values[starts] ^ mix64(
        words.rows[starts].view(np.uint64)
    )
    duplicate_starts = starts[
        pd.Series(row_salted_hashes).duplicated(keep=False).to_numpy()
    ]
    mask = np.zeros(len(words.values), bool)
    mask[duplicate_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
