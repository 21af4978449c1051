"""Contamination detection must match a brute-force comparison of all document-item pairs."""

from random import Random

import pytest

from seatsweep.llm import queries
from seatsweep.llm.decontamination import (
    ContaminationRule,
    drop_contaminated_documents,
    find_contamination,
)
from tests.builders import make_df, sorted_values
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    read_generated_values,
    generated_folder,
    random_text,
    with_conflicting_columns,
)

COLUMNS = "doc_id item_id item_shingles shared_shingles"


def benchmark(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(percent=50, block_bytes=2500)]
)
def test_detects_edited_and_split_items_of_any_length(spark, rule):
    rng = Random(0)
    items = {
        n: random_text(n, size)
        for n, size in enumerate([5, 6, 9, 14, 20, 37, 70, 150, 600])
    }
    texts = dict(enumerate(EDGE_CASE_TEXTS))
    for doc_id in range(100, 400):
        passage = apply_random_edits(rng.choice(items), rng.randrange(4), rng).split()
        split_index = rng.choice([0, len(passage) // 2])
        filler = random_text(doc_id, rng.choice([0, 30, 3000]))
        texts[doc_id] = " ".join(
            [*passage[:split_index], filler, *passage[split_index:]]
        )
    texts[400] = f"{random_text(400, 200_000)} {items[0]}"
    expected = brute_force.leaks(texts, items, rule.percent)
    matches = find_contamination(
        documents(spark, texts), benchmark(spark, items.items()), rule
    )
    assert 50 < len(expected) < 280 and sorted_values(matches, COLUMNS) == expected


def test_matches_at_exact_threshold_ignoring_case_and_punctuation(spark):
    words = random_text(1, 14).split()
    texts = {1: ",\n“".join(words[:12]).upper(), 2: " ".join(words[:11])}
    matches = find_contamination(
        documents(spark, texts), benchmark(spark, [(7, " ".join(words))])
    )
    assert sorted_values(matches, f"{COLUMNS} containment") == [(1, 7, 10, 8, 0.8)]


def test_partial_match_requires_min_containment_and_min_shared_shingles(spark):
    short_item = random_text(1, 14).split()
    long_item = random_text(2, 54).split()
    texts = [
        " ".join(words)
        for words in (short_item[:12], short_item[:11], long_item[:19], long_item[:18])
    ]
    items = benchmark(spark, enumerate([" ".join(short_item), " ".join(long_item)]))
    rule = ContaminationRule(percent=30, min_shared=8)
    matches = find_contamination(documents(spark, enumerate(texts)), items, rule)
    assert sorted_values(matches, COLUMNS) == [(0, 0, 10, 8), (2, 1, 50, 15)]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    item = random_text(1, 9)
    rows = [
        (1, item),
        (1, item),
        (1, "clean"),
        (None, item),
        (None, None),
        (2, "too short"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "item_id text_hash containment"
    )
    items = benchmark(spark, [(None, item), (None, item), (3, None), (4, "too short")])
    items = with_conflicting_columns(items, "doc_id end")
    assert sorted_values(find_contamination(docs, items), "doc_id item_id") == [
        (None, None),
        (1, None),
        (1, None),
    ]
    clean_docs = drop_contaminated_documents(docs, items)
    assert clean_docs.columns == docs.columns
    assert sorted_values(clean_docs, "doc_id text") == [
        (None, None),
        (1, "clean"),
        (2, "too short"),
    ]


def test_empty_inputs_return_no_matches(spark):
    assert find_contamination(
        documents(spark, {}), benchmark(spark, [(1, random_text(1, 9))])
    ).isEmpty()
    assert find_contamination(
        documents(spark, {1: random_text(1, 9)}), benchmark(spark, [])
    ).isEmpty()


def test_matches_brute_force_on_generated_corpus(spark):
    texts = read_generated_values("documents", "doc_id", "text")
    items = read_generated_values("benchmark", "item_id", "text")
    matches = sorted_values(queries.benchmark_leaks(spark, generated_folder()), COLUMNS)
    assert matches and matches == brute_force.leaks(texts, items, 80)
