"""Test the CRF against enumeration and finite differences, and its accuracy on held-out text."""

from itertools import pairwise, product

import numpy as np
import pytest

from seatsweep.llm import crf, queries
from seatsweep.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    language_spans,
)
from seatsweep.llm.words import RaggedArray
from tests.builders import make_df, sorted_values, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_generated_values,
    generated_folder,
    with_conflicting_columns,
)


def path_weights(potentials, factors):
    """Return the unnormalized weight of every label sequence for one chain."""
    return {
        path: np.prod(potentials[range(len(path)), path])
        * np.prod([factors[transition] for transition in pairwise(path)])
        for path in product(range(len(factors)), repeat=len(potentials))
    }


@pytest.mark.parametrize("lane_words", [1, 3, 128])
def test_forward_backward_matches_exact_marginals_across_lanes(monkeypatch, lane_words):
    monkeypatch.setattr(crf, "LANE_WORDS", lane_words)
    rng = np.random.default_rng(0)
    potentials = rng.random((13, 3))
    factors = rng.random((3, 3)) + 20 * np.eye(3)
    bounds = np.array([0, 8, 8, 9, 13])
    expected = np.zeros_like(potentials)
    for start, end in pairwise(np.unique(bounds)):
        for path, weight in path_weights(potentials[start:end], factors).items():
            expected[range(start, end), path] += weight
    forward, backward = crf.forward_backward(potentials, bounds, factors)
    actual = forward * potentials * backward
    np.testing.assert_allclose(
        actual.T / actual.sum(axis=1), expected.T / expected.sum(axis=1), 1e-4
    )


def test_likelihood_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(4, 2))
    transitions = rng.normal(size=(2, 2))
    features = RaggedArray(np.array([0, 1, 1, 2, 3, 3]), np.array([0, 2, 4, 6]))
    chains = RaggedArray(np.array([0, 1, 2, 0, 2]), np.array([0, 3, 5]))
    true_labels = np.array([0, 1, 1, 1, 0])

    def log_likelihood():
        potentials = np.exp(
            [weights[features[word]].sum(axis=0) for word in chains.values]
        )
        total = 0
        for start, end in pairwise(chains.bounds):
            paths = path_weights(potentials[start:end], np.exp(transitions))
            total += np.log(paths[tuple(true_labels[start:end])] / sum(paths.values()))
        return total

    gradients = crf.likelihood_gradients(
        chains, true_labels, features, weights, transitions
    )
    for parameters, gradient in zip((weights, transitions), gradients):
        for index in np.ndindex(parameters.shape):
            baseline = log_likelihood()
            parameters[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


@pytest.fixture(scope="module")
def corpus(spark):
    return queries.read_corpus_table(spark, generated_folder(), "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(corpus.where(~queries.is_held_out()))


@pytest.fixture(scope="module")
def unseen_words(corpus):
    """Return the purely alphabetic words from held-out documents, grouped by language."""
    words_by_lang = {}
    for lang, text in sorted_values(corpus.where(queries.is_held_out()), "lang text"):
        words_by_lang.setdefault(lang, []).extend(
            filter(str.isalpha, text.split()[20:-20])
        )
    return words_by_lang


def test_identifies_language_of_held_out_documents(spark):
    true_labels = read_generated_values("documents", "doc_id", "lang")
    result = queries.language_id(spark, generated_folder()).toPandas()
    held_out = result[result.held_out]
    assert len(result) == len(true_labels) and result.score.between(0, 1).all()
    assert (
        len(held_out) > 150
        and (held_out.lang_pred == held_out.doc_id.map(true_labels)).mean() > 0.98
    )


def test_identifies_language_per_word_in_code_switched_text(spark, model, unseen_words):
    labelled_words = [
        (lang, word)
        for start in range(0, 600, 12)
        for lang, words in unseen_words.items()
        for word in words[start : start + 12]
    ]
    text = " ".join(word for _, word in labelled_words)
    spans = language_spans(documents(spark, {1: None, 2: text, 3: "?"}), model)
    spans = sorted_values(spans, "first_word n_words lang span doc_id")
    predicted_labels = [
        lang for _, n_words, lang, _, _ in spans for _ in range(n_words)
    ]
    assert " ".join(span[3] for span in spans) == text and {
        span[4] for span in spans
    } == {2}
    assert (
        np.mean(
            [
                label == lang
                for label, (lang, _) in zip(
                    predicted_labels, labelled_words, strict=True
                )
            ]
        )
        > 0.95
    )


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(
    spark, model, unseen_words
):
    long_text = " ".join(unseen_words["de"] * 30)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    docs = with_conflicting_columns(documents(spark, rows), "lang lang_pred score")
    predictions = sorted_values(
        identify_languages(docs, model), "doc_id lang_pred score"
    )
    assert predictions[0] == predictions[1] == (None, "de", pytest.approx(1, abs=0.1))
    assert [row for row in predictions if row[1] == "und"] == [
        (n, "und", 0) for n in (0, 1, 2, 8)
    ]
    filtered_df = filter_by_language_score(docs, model, min_score=0)
    assert values(filtered_df, "score") == [("extra",)] * (len(rows) - 4)


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [
        ([(1, None, "en"), (2, "no label", None)], ("und", 0)),
        ([(None, "one language", "xx")], ("xx", 1)),
        ([(1, "?", "yy"), (2, "", "xx")], ("xx", 0.5)),
    ],
)
def test_fits_on_degenerate_training_data(spark, labelled, expected):
    model = fit_language_model(
        make_df(spark, "doc_id long, text string, lang string", labelled)
    )
    docs = documents(spark, {1: "some text", 2: "42"})
    assert values(identify_languages(docs, model), "lang_pred score") == [
        expected,
        ("und", 0),
    ]
    assert values(filter_by_language_score(docs, model), "doc_id") == [(1,)]
