"""A linear-chain conditional random field (CRF) for word-level language identification.

A word's emission score for a language is the sum of its feature weights. The features are its
prefixes, suffixes, character n-grams and entry in a lexicon of common words. Learned transition
weights model how likely the language is to change between adjacent words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatsweep.llm.words import (
    RaggedArray,
    WordSpans,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    utf8_bytes,
)

FEATURE_BITS = 16
AFFIX_BYTES = (1, 2, 3, 4)
NGRAM_BYTES = (2, 4)
# Sequences are split into chunks (lanes) of this many words, which are processed in lockstep.
LANE_WORDS = 128


@dataclass(frozen=True)
class LanguageCrf:
    """A trained CRF. Its size is determined by `FEATURE_BITS` and the number of languages."""

    languages: tuple[str, ...]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's language marginals given its full text, and whether it has a letter."""
        word_ids, _, examples = words.vocabulary()
        vocabulary = words.spelled(examples)
        letter_mask = has_letter(vocabulary)
        scores = _compute_emission_scores(
            _extract_features(vocabulary, self.lexicon), self.weights
        )
        potentials = _compute_potentials(scores * letter_mask[:, None])[word_ids]
        forward, backward = forward_backward(
            potentials, words.bounds, np.exp(self.transitions)
        )
        return _normalize_rows(forward * potentials * backward), letter_mask[word_ids]


def has_letter(texts: pa.Array) -> np.ndarray:
    """Return a boolean mask of the texts that contain a Unicode letter."""
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def fit_crf(texts: pa.Array, labels: list[str], num_steps: int = 40) -> LanguageCrf:
    """Maximize the likelihood of code-switched sequences synthesized from monolingual texts."""
    languages, text_labels = np.unique(np.array(labels, object), return_inverse=True)
    words = WordSpans.without_punctuation(pc.utf8_lower(texts))
    word_ids, hashes, examples = words.vocabulary()
    lexicon = np.sort(hashes[np.bincount(word_ids, minlength=len(hashes)) >= 3])
    weights = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
    transitions = np.zeros((len(languages),) * 2, np.float32)
    if len(word_ids):
        order = _code_switched_order(words.bounds)
        sequences = RaggedArray(
            word_ids[order], np.append(np.arange(0, len(order), LANE_WORDS), len(order))
        )
        targets = np.repeat(text_labels, np.diff(words.bounds))[order]
        features = _extract_features(words.spelled(examples), lexicon)
        optimizers = _Adam(weights, rate=0.05), _Adam(transitions, rate=0.1)
        for _ in range(num_steps):
            gradients = likelihood_gradients(
                sequences, targets, features, weights, transitions
            )
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.climb(gradient)
    return LanguageCrf(tuple(languages), lexicon, weights, transitions)


def likelihood_gradients(
    sequences: RaggedArray,
    targets: np.ndarray,
    features: RaggedArray,
    weights: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients for the feature and transition weights.

    Each gradient is the observed minus the expected counts over ``sequences`` of word ids.
    """
    potentials = _compute_potentials(_compute_emission_scores(features, weights))[
        sequences.values
    ]
    transition_factors = np.exp(transitions)
    forward, backward = forward_backward(
        potentials, sequences.bounds, transition_factors
    )
    observed = np.eye(len(transition_factors), dtype=weights.dtype)[targets]
    residuals = observed - _normalize_rows(forward * potentials * backward)
    word_gradients = sum_by(sequences.values, residuals, len(features.sizes))
    feature_gradients = sum_by(
        features.values, np.repeat(word_gradients, features.sizes, axis=0), len(weights)
    )

    next_indices = np.flatnonzero(np.diff(sequences.rows) == 0) + 1
    alpha = (forward * potentials)[next_indices - 1]
    beta = (potentials * backward)[next_indices]
    normalizers = np.einsum("ij,ij->i", alpha @ transition_factors, beta)
    expected = transition_factors * (alpha.T @ (beta / normalizers[:, None]))
    return (
        feature_gradients,
        observed[next_indices - 1].T @ observed[next_indices] - expected,
    )


def forward_backward(
    potentials: np.ndarray, offsets: np.ndarray, transition_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages for each word, excluding its own potential."""
    forward = _compute_forward_messages(potentials, offsets, transition_factors)
    backward = _compute_forward_messages(
        potentials[::-1], offsets[-1] - offsets[::-1], transition_factors.T
    )[::-1]
    return forward, backward


def sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum the rows of ``values`` by group."""
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T], axis=1
    )


def _compute_forward_messages(
    potentials: np.ndarray, offsets: np.ndarray, transition_factors: np.ndarray
) -> np.ndarray:
    """Run the forward recursion, vectorized across all lanes.

    Each lane starts from a uniform message and is recomputed whenever the message from the
    previous lane changes. This converges to the sequential result. The influence of earlier words
    decays quickly, so it takes two or three passes regardless of text length.
    """
    lane_counts = -(-np.diff(offsets) // LANE_WORDS)
    lane_indices = concat_ranges(np.zeros_like(lane_counts), lane_counts)
    starts = np.repeat(offsets[:-1], lane_counts) + LANE_WORDS * lane_indices
    sizes = np.minimum(np.repeat(offsets[1:], lane_counts) - starts, LANE_WORDS)
    incoming = np.ones((len(starts), len(transition_factors)), potentials.dtype)
    outgoing = incoming.copy()
    messages = np.empty(potentials.shape, potentials.dtype)
    continuation_lanes = np.flatnonzero(lane_indices)
    stale = np.arange(len(starts))
    while len(stale):
        stale = stale[np.argsort(-sizes[stale], kind="stable")]
        current = incoming[stale]
        stale_starts = starts[stale]
        for step, num_active in enumerate(
            np.searchsorted(-sizes[stale], -np.arange(sizes[stale[0]]))
        ):
            positions = stale_starts[:num_active] + step
            messages[positions] = current[:num_active]
            current[:num_active] = _normalize_rows(
                (current[:num_active] * potentials[positions]) @ transition_factors
            )
        outgoing[stale] = current
        is_converged = np.isclose(
            incoming[continuation_lanes],
            outgoing[continuation_lanes - 1],
            rtol=1e-5,
            atol=0,
        )
        stale = continuation_lanes[~is_converged.all(axis=1)]
        incoming[stale] = outgoing[stale - 1]
    return messages


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / (values @ np.ones((values.shape[1], 1), values.dtype))


def _compute_potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


def _compute_emission_scores(features: RaggedArray, weights: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights.take(features.values, axis=0), features.bounds[:-1])


def _extract_features(vocabulary: pa.Array, lexicon: np.ndarray) -> RaggedArray:
    """Extract hashed features from the UTF-8 bytes of each lowercased word."""
    data, offsets = utf8_bytes(pc.utf8_lower(vocabulary))
    starts = offsets[:-1]
    ends = offsets[1:]
    sizes = np.diff(offsets)
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    window_sizes = np.minimum(np.repeat(ends, sizes) - np.arange(len(data)), 4)
    byte_windows = np.ndarray(len(data), "<u4", padded, strides=(1,)) & (
        (1 << 8 * window_sizes) - 1
    )

    def take_first_bytes(values: np.ndarray, width: int) -> np.ndarray:
        return (values & ((1 << 8 * width) - 1)).view(np.uint64)

    word_hashes = (
        WordSpans(data, starts, ends, np.array([0, len(starts)])).hashes().values
    )
    word_features = [
        np.where(np.isin(word_hashes, lexicon), word_hashes, 0),
        *(take_first_bytes(byte_windows[starts], width) for width in AFFIX_BYTES),
        *(
            take_first_bytes(byte_windows[np.maximum(starts, ends - width)], width)
            for width in AFFIX_BYTES
        ),
    ]
    ngram_features = [take_first_bytes(byte_windows, width) for width in NGRAM_BYTES]
    buckets = [
        (mix64(keys + (feature_type << 32)) >> (64 - FEATURE_BITS)).view(np.int64)
        for feature_type, keys in enumerate(word_features + ngram_features)
    ]
    feature_offsets = sizes_to_offsets(len(word_features) + len(ngram_features) * sizes)
    values = np.empty(feature_offsets[-1], np.int64)
    is_word_feature = np.zeros(len(values), bool)
    is_word_feature[feature_offsets[:-1, None] + np.arange(len(word_features))] = True
    values[is_word_feature] = np.stack(buckets[: len(word_features)], axis=1).ravel()
    values[~is_word_feature] = np.stack(buckets[len(word_features) :], axis=1).ravel()
    return RaggedArray(values, feature_offsets)


def _code_switched_order(offsets: np.ndarray, mean_run_words: int = 16) -> np.ndarray:
    """Return a permutation of word indices that shuffles random-length runs across texts."""
    rng = np.random.default_rng(0)
    run_offsets = np.union1d(
        offsets, np.flatnonzero(rng.random(offsets[-1]) < 1 / mean_run_words)
    )
    run_order = rng.permutation(len(run_offsets) - 1)
    return concat_ranges(run_offsets[run_order], np.diff(run_offsets)[run_order])


class _Adam:
    """Adam optimizer for in-place gradient ascent on ``params``, with a standard normal prior."""

    def __init__(self, params: np.ndarray, rate: float) -> None:
        self._values = params
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def climb(self, gradient: np.ndarray) -> None:
        """Take one gradient ascent step, given the gradient of the log-likelihood."""
        gradient = gradient - self._values
        self._steps += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.05 * (gradient**2 - self._square)
        scale = np.sqrt(self._square / (1 - 0.95**self._steps)) + 1e-8
        self._values += self._rate * self._mean / (1 - 0.8**self._steps) / scale
