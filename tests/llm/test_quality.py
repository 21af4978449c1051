"""Test rule statistics against brute-force counts, and both quality models on held-out labels."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatsweep.llm import queries
from seatsweep.llm.calibration import hash_sample
from seatsweep.llm.quality_ranking import (
    fit_bradley_terry,
    fit_ranker,
    preferences_from_labels,
    score_quality,
)
from seatsweep.llm.quality_rules import IsolationForest, apply_quality_rules
from seatsweep.llm.text_statistics import text_statistics
from tests.builders import make_df, sorted_values, values
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_generated_values,
    generated_folder,
    random_text,
    with_conflicting_columns,
)


def labels(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "doc_id long, quality int", rows), "text is_good cell mean"
    )


def add_symbol_noise(text):
    """Insert symbols before each space to create synthetic low-quality text."""
    return text.replace(" ", "### ")


def test_statistics_match_brute_force(spark):
    rng = Random(0)
    fragments = ["a", "b", "A", "é#", " ", " ", "\n", "\r\n", "<|>"]
    texts = [*EDGE_CASE_TEXTS, random_text(1, 100_000, vocabulary=50)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    statistics = text_statistics(documents(spark, dict(enumerate(texts))))
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words"
    assert sorted_values(statistics, columns) == [
        (doc_id, *brute_force.rule_statistics(text))
        for doc_id, text in enumerate(texts)
    ]


def test_hash_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        values(hash_sample(spark.range(0, 50_000, 1, n_partitions), 100))
        for n_partitions in (1, 9)
    )
    assert single_partition == multi_partition and len(single_partition) == 100


def test_isolation_forest_detects_outliers_including_in_constant_features():
    samples = np.column_stack(
        [np.random.default_rng(0).normal(size=(2000, 2)), np.zeros(2000)]
    )
    forest = IsolationForest(samples, trees=50, rows_per_tree=128)
    inlier, borderline, outlier, novelty = forest.anomaly(
        np.array([[0, 0, 0], [2, 0, 0], [6, 6, 0], [0, 0, 1]])
    )
    assert (
        inlier < 0.5
        and inlier < borderline < outlier
        and outlier > 0.7
        and novelty > inlier + 0.1
    )


def test_base_rule_boundaries_with_edge_case_rows_and_labels(spark):
    def make_repetitive_text(n_unique):
        return " ".join(["r"] * 30 + [f"word{n}" for n in range(n_unique)])

    rows = [(n, random_text(n, 80)) for n in range(100, 200)]
    rows += [
        (1, random_text(1, 49)),
        (2, random_text(2, 50)),
        (3, make_repetitive_text(30)),
        (4, make_repetitive_text(29)),
    ]
    rows += [
        (5, None),
        (6, add_symbol_noise(random_text(6, 80))),
        (7, add_symbol_noise(random_text(7, 80))),
    ]
    rows += [(None, random_text(8, 80))] * 2
    docs = with_conflicting_columns(
        documents(spark, rows), "n_words kept anomaly base_failed"
    )
    label_rows = [
        (100, 1),
        (100, 1),
        (101, None),
        (102, 0),
        (102, 1),
        (None, 0),
        (3, 0),
        (6, 0),
    ]
    result = apply_quality_rules(docs, labels(spark, label_rows))
    result = sorted_values(result, "doc_id base_failed kept")
    assert [row for row in result if row[1:] != (False, True)] == [
        (1, True, False),
        (3, False, False),
        (4, True, False),
        (5, True, False),
        (6, False, False),
        (7, False, False),
    ]
    assert len(result) == len(rows)


def test_default_threshold_keeps_prose_without_labels(spark):
    texts = {n: random_text(n, 80) for n in range(100)} | {
        100: add_symbol_noise(random_text(100, 80))
    }
    result = apply_quality_rules(documents(spark, texts), labels(spark, []))
    assert values(result.where("NOT kept"), "doc_id") == [(100,)]


def test_isolation_forest_agrees_with_held_out_labels(spark):
    folder = generated_folder("sf0.1")
    true_labels = read_generated_values("labels", "doc_id", "quality", "sf0.1")
    docs, labels_df = (
        queries.read_corpus_table(spark, folder, n) for n in ("documents", "labels")
    )
    result = apply_quality_rules(docs, labels_df.where(~queries.is_held_out()))
    result = result.where(queries.is_held_out() & ~F.col("base_failed")).toPandas()
    pass_rate = result.groupby(result.doc_id.map(true_labels)).kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.05


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    weights = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences), ridge=1
    )
    np.testing.assert_allclose(weights, true_weights, atol=0.06)


def test_quantile_threshold_rejects_lowest_scores_without_splitting_ties(spark):
    rows = [(n, random_text(1, 80) + " ###" * n) for n in range(16)]
    rows += [rows[15], (None, rows[15][1]), (20, None), (21, "")]
    statistics = text_statistics(
        with_conflicting_columns(documents(spark, rows), "score strength n_words")
    )
    pairs = [(n, n + 5) for n in range(11)] + [(None, 1), (1, 999), (20, 15), (3, 3)]
    weights = fit_ranker(statistics, make_df(spark, "winner long, loser long", pairs))
    scored = sorted_values(
        score_quality(statistics, weights, 0.25), "doc_id score predicted"
    )
    assert [doc_id for doc_id, _, predicted in scored if not predicted] == [
        None,
        13,
        14,
        15,
        15,
    ]
    assert all(
        0 < score < 1 and predicted == (score >= 0.5) for _, score, predicted in scored
    )
    assert scored[-1][1:] == scored[-2][1:]


def test_single_class_labels_produce_no_pairs_and_reject_nothing(spark):
    statistics = text_statistics(documents(spark, {1: "a", 2: "b"}))
    labels_df = labels(spark, [(1, 1)])
    weights = fit_ranker(statistics, preferences_from_labels(labels_df))
    assert not weights.any()
    assert values(score_quality(statistics, weights, labels_df), "predicted") == [
        (1,),
        (1,),
    ]


def test_ranker_predicts_held_out_labels_without_leakage(spark, tmp_path):
    folder = generated_folder()
    true_labels = read_generated_values("labels", "doc_id", "quality")
    scored = queries.quality_ranking(spark, folder).orderBy("doc_id").toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.3)).all()
    held_out = scored[scored.held_out & scored.doc_id.isin(true_labels)]
    assert (held_out.predicted == held_out.doc_id.map(true_labels)).mean() > 0.97

    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    flipped_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = queries.read_corpus_table(spark, folder, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    rescored = (
        queries.quality_ranking(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    )
    assert list(rescored.score) == pytest.approx(list(scored.score))
