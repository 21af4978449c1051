"""Test that sequence packing preserves every document's token IDs and adds little padding."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seatsweep.llm import queries, tokenizing
from seatsweep.llm.packing import assemble_sequences, pack_pieces
from seatsweep.llm.packing_plan import (
    enumerate_exact_packings,
    fit_repeat_counts,
    plan_sequences,
)
from tests.builders import make_df, sorted_values, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_generated_values,
    generated_folder,
    random_text,
    with_conflicting_columns,
)


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_encoder(name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    encoder = tokenizing.CachingEncoder(
        lambda: Tokenizer.from_file(str(tokenizer_file(name)))
    )
    encode = reference_encoder(name)
    fragments = [
        "The",
        "ÿßÉ",
        "'s",
        "'",
        "...",
        ",",
        " ",
        "\n",
        "\xa0",
        "\u0301",
        "Σ",
        "7",
        "J\u030c",
    ]
    fragment_strategy = st.sampled_from([*fragments, "<|endoftext|>"]) | st.characters(
        codec="utf-8"
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(fragment_strategy).map("".join)))
    def assert_matches_reference(texts):
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert [encoded[row].tolist() for row in range(len(texts))] == [
            *map(encode, texts)
        ]

    assert_matches_reference()


def test_enumerates_all_exact_packings_up_to_max_depth():
    combinations = (
        combination
        for depth in (1, 2, 3)
        for combination in combinations_with_replacement(range(20, 0, -1), depth)
    )
    assert sorted(enumerate_exact_packings(20, 3, 20)) == sorted(
        c for c in combinations if sum(c) == 20
    )


def test_least_squares_reproduces_perfectly_packable_histogram():
    packings = list(enumerate_exact_packings(32, 3, 32))
    packing_matrix = np.array(
        [np.bincount(packing, minlength=33) for packing in packings]
    )
    histogram = (
        np.random.default_rng(0).integers(0, 1000, len(packings)) @ packing_matrix
    )
    repeat_counts = fit_repeat_counts(packings, histogram)
    assert repeat_counts.min() >= 0
    assert (
        np.abs(repeat_counts @ packing_matrix - histogram).sum()
        < 0.005 * histogram.sum()
    )


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**11), min_size=1, max_size=24))
def test_plan_uses_each_piece_once_without_exceeding_window(counts):
    plan = plan_sequences(np.array([0, *counts]), depth=3)
    packed_counts = Counter()
    for packing, repeat_count in plan.items():
        assert sum(packing) <= len(counts)
        for length in packing:
            packed_counts[length] += repeat_count
    assert [packed_counts[length + 1] for length in range(len(counts))] == counts


@pytest.mark.parametrize("n_pieces", [10**4, 10**10])
@pytest.mark.parametrize("typical_length", [20, 70, 150])
def test_plan_has_high_packing_efficiency(n_pieces, typical_length):
    lengths = np.arange(1, 513)
    weights = np.exp(-(np.log(lengths / typical_length) ** 2)) / lengths
    histogram = np.append(0, np.rint(n_pieces * weights / weights.sum())).astype(
        np.int64
    )
    assert (
        histogram[1:] @ lengths
        > 0.99 * 512 * plan_sequences(histogram, depth=3).total()
    )


@pytest.mark.usefixtures("many_partitions")
def test_token_ids_round_trip_through_packed_sequences(spark):
    window = 600
    pad_id = 49407
    encode = reference_encoder()
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "a " * 599, "a " * 600, *["a tie"] * 200])
    )
    texts |= {
        doc_id: random_text(doc_id, doc_id % 170) for doc_id in range(1000, 1200)
    } | {None: "no id"}
    docs = with_conflicting_columns(documents(spark, texts), "start length ids")
    pieces = tokenizing.tokenize_pieces(docs, str(tokenizer_file()), 2, window)
    packed_df = pack_pieces(
        with_conflicting_columns(pieces, "units rank offset sequence_id"), window
    )
    sequences = assemble_sequences(packed_df, window, pad_id).collect()

    pieces_by_doc = defaultdict(dict)
    for _, n_tokens, token_bytes, placements in sequences:
        ids, position = np.frombuffer(token_bytes, "<u4").tolist(), 0
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else window) <= window
        for offset, length, doc_id, start in placements:
            assert offset == position and start not in pieces_by_doc[doc_id]
            pieces_by_doc[doc_id][start], position = (
                ids[position : position + length],
                position + length,
            )
        assert position == n_tokens and set(ids[position:]) <= {pad_id}
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    for doc_id, text in texts.items():
        assert [n for _, ids in sorted(pieces_by_doc[doc_id].items()) for n in ids] == [
            *encode(text),
            2,
        ]


def test_duplicate_rows_get_distinct_offsets_and_power_of_two_length_is_not_padded(
    spark,
):
    schema = "doc_id long, start long, length long, ids binary"
    packed_df = pack_pieces(make_df(spark, schema, [(1, 0, 2, b"abcdefgh")] * 2), 16)
    assert sorted_values(packed_df, "sequence_id offset") == [(0, 0), (0, 2)]
    assert values(assemble_sequences(packed_df, 16, 0), "ids") == [(b"abcdefgh" * 2,)]


def test_rejects_piece_longer_than_window(spark):
    pieces = make_df(
        spark, "doc_id long, start long, length long", [(1, 0, 17), (2, 0, None)]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces, 16)


def test_packs_generated_corpus(spark):
    texts = read_generated_values("documents", "doc_id", "text")
    encode = reference_encoder()
    pieces = queries.sequence_packing(spark, generated_folder()).toPandas()
    for doc_id, doc_pieces in pieces.groupby("doc_id"):
        ids = np.array([*encode(texts.pop(doc_id)), 2], "<u4")
        assert {len(ids)} == {doc_pieces.length.sum(), *doc_pieces.doc_tokens}
        for piece in doc_pieces.itertuples():
            assert piece.ids_crc32 == zlib.crc32(
                ids[piece.start : piece.start + piece.length]
            )
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert (
        not texts
        and sequence_lengths.max() <= 4096
        and sequence_lengths.mean() > 0.985 * 4096
    )
