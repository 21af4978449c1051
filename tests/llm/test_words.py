"""Test vectorized word splitting and shingling against a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seatsweep.llm import batches
from seatsweep.llm.words import WordSpans, hash_shingles
from tests.builders import make_df, sorted_values, values
from tests.llm import brute_force
from tests.llm.corpora import documents

texts = st.lists(
    st.text(st.sampled_from("ab\x00é😀 \n\v\x1c") | st.characters(codec="utf-8"))
)


@settings(deadline=None)
@given(texts)
def test_word_hashes_are_equal_iff_words_are_equal(batch):
    words = WordSpans.between_spaces(pa.array(["sliced off", *batch])[1:])
    expected = [brute_force.words(text) for text in batch]
    actual_words = words.spelled(np.arange(len(words.starts))).to_pylist()
    hashes = words.hashes()
    assert actual_words == sum(expected, [])
    assert hashes.sizes.tolist() == [len(doc_words) for doc_words in expected]
    assert (
        len(set(zip(actual_words, hashes.values)))
        == len(set(actual_words))
        == len(set(hashes.values))
    )


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=30)), st.integers(1, 5))
def test_hashed_shingle_overlap_matches_brute_force(batch, width):
    word_hashes = WordSpans.between_spaces(pa.array(batch, pa.string())).hashes()
    shingle_hashes = hash_shingles(word_hashes, width, short_as_one=True).distinct()
    expected = [brute_force.shingle_set(text, width) for text in batch]
    assert shingle_hashes.sizes.tolist() == [len(shingles) for shingles in expected]
    for row in range(1, len(batch)):
        assert len(np.intersect1d(shingle_hashes[row - 1], shingle_hashes[row])) == len(
            expected[row - 1] & expected[row]
        )


def test_splits_words_on_unicode_punctuation():
    words = WordSpans.without_punctuation(
        pa.array(["“Été”—c’est\u00a0l'an 2…«oui» 漢字、かな"])
    )
    actual_words = words.spelled(np.arange(len(words.starts))).to_pylist()
    assert actual_words == ["Été", "c", "est", "l", "an", "2", "oui", "漢字", "かな"]


def test_preserves_row_alignment_across_batch_slices(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    docs = documents(spark, {size: "x" * size for size in (0, 3, 25, 4, 5, 1, 11)})

    def compute_sizes(batch):
        return {"size": [len(text) for text in batch.to_pylist()]}

    with_sizes_df = batches.with_text_columns(docs, compute_sizes, "size long")
    flat_mapped_df = batches.flat_map_texts(
        docs,
        lambda batch: (range(len(batch)), compute_sizes(batch)),
        "size long",
        "doc_id",
    )
    expected = [(size, size) for size in (0, 1, 3, 4, 5, 11, 25)]
    assert (
        sorted_values(with_sizes_df, "doc_id size")
        == sorted_values(flat_mapped_df)
        == expected
    )


def test_invalid_utf8_is_passed_to_tasks_as_replacement_characters(spark):
    # Deliberately invalid UTF-8.
    docs = make_df(spark, "text binary", [(b"a\xe2",)])
    result = batches.with_text_columns(
        docs, lambda batch: {"seen": batch}, "seen string"
    )
    assert values(result, "seen") == [("a\ufffd",)]
