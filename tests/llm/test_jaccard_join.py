"""Test that the Jaccard join finds the same components as an all-pairs comparison."""

from random import Random

import pytest

from seatsweep.llm import jaccard_join
from seatsweep.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_components,
)
from tests.builders import sorted_values
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)

COLUMNS = "doc_id n_shingles component_id"


def near_duplicate_corpus():
    """Build near-duplicate clusters, edit chains and truncated copies on both sides of any threshold."""
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for seed, size in enumerate([12, 30, 60, 150, 400]):
        base = edited = random_text(seed, size)
        texts += [
            apply_random_edits(base, rng.randrange(1 + size // 30 + 1), rng)
            for _ in range(50)
        ]
        texts += [
            edited := apply_random_edits(edited, 1, rng)
            for _ in range(min(size - 2, 25))
        ]
        texts += [" ".join(base.split()[:-n_removed]) for n_removed in range(1, 12)]
    texts += [
        f"{random_text(50, 120)} {random_text(seed, seed % 40)}"
        for seed in range(100, 180)
    ]
    texts += [random_text(seed, 4 + seed % 30, vocabulary=2) for seed in range(120)]
    long_text = random_text(60, 30_000)
    texts += [
        long_text,
        apply_random_edits(long_text, 200, rng),
        apply_random_edits(long_text, 3000, rng),
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 90, group_members=6),
        SimilarityConfig(5, 80),
        SimilarityConfig(2, 50, 16),
    ],
)
def test_components_match_brute_force(spark, similarity):
    texts = near_duplicate_corpus()
    expected = brute_force.connected_components(
        texts, similarity.shingle_words, similarity.percent
    )
    components_df = similar_components(documents(spark, texts), similarity)
    assert sorted_values(components_df, COLUMNS) == expected


@pytest.mark.usefixtures("many_partitions")
def test_large_near_duplicate_cluster_expands_few_groups_without_broadcast(
    spark, monkeypatch
):
    def open_groups_spy(pairs, percent):
        pair_counts.append(pairs.count())
        return open_groups(pairs, percent)

    pair_counts = []
    open_groups = jaccard_join.open_groups
    rng = Random(0)
    monkeypatch.setattr(jaccard_join, "open_groups", open_groups_spy)
    monkeypatch.setattr("seatsweep.scratch.MAX_LOOKUP_BYTES", 0)
    texts = {
        doc_id: f"{apply_random_edits(random_text(1, 200), 2, rng)} v{doc_id}"
        for doc_id in range(3000)
    }
    # This truncated copy has no unique tokens, so it could be mistaken for the original.
    texts[-1] = " ".join(random_text(1, 200).split()[:175])
    components_df = similar_components(
        documents(spark, texts), SimilarityConfig(3, 90, group_members=10)
    )
    assert sorted_values(components_df.groupBy("component_id").count()) == [
        (-1, 1),
        (0, 3000),
    ]
    assert sum(pair_counts) < 100


def test_keeps_one_row_per_component(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    rows = [
        (5, text),
        (5, text),
        (9, f"{text} more"),
        (9, other_text),
        (None, text),
        (7, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "component_id text_hash node tokens count"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_values(deduplicated_df, "doc_id text") == [
        (None, text),
        (5, text),
        (7, None),
        (8, ""),
        (9, other_text),
    ]


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="percent=0"):
        SimilarityConfig(percent=0)
