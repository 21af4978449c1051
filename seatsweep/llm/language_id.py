"""Document- and span-level language identification using a word-level `crf`.

The model is fitted on a bounded sample and sent to the tasks, which label every word of every
text. Inference does not require a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatsweep.llm.batches import (
    Columns,
    document_id,
    flat_map_texts,
    temp_column_name,
    sanitize_text,
    with_text_columns,
)
from seatsweep.llm.crf import LanguageCrf, fit_crf, has_letter, sum_by
from seatsweep.llm.words import WordSpans
from seatsweep.scratch import materialize_lookup

UNDETERMINED = "und"
# Low enough to keep a text that is evenly split between two languages.
MIN_SCORE = 0.4


def fit_language_model(
    labelled_docs: DataFrame, max_documents: int = 1600, excerpt_chars: int = 400
) -> LanguageCrf:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    Up to ``max_documents`` are sampled by hash from the whole table, stratified evenly by language.
    Each contributes an excerpt of ``excerpt_chars`` characters from a hash-derived offset.
    If there are no usable rows, the model has no languages.
    """
    lang = F.col("lang").cast("string")
    docs = labelled_docs.select(document_id(), lang, "text").where(lang.isNotNull())
    lang_counts = materialize_lookup(docs.groupBy("lang").count())
    quota = -(-max_documents // max(lang_counts.count(), 1))
    sample_hash = F.xxhash64("doc_id", "text")
    max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    start = F.pmod(sample_hash, max_offset + 1).cast("int") + 1
    excerpt = F.substring(sanitize_text(), start, excerpt_chars)
    lang_window = Window.partitionBy("lang").orderBy("draw", "text")
    sample = (
        docs.join(lang_counts, "lang")
        # Downsample each language to about twice its quota first to keep the window sort small.
        .where(
            (F.pmod(sample_hash, F.col("count")) < 2 * quota)
            & F.col("text").isNotNull()
        )
        .select("lang", sample_hash.alias("draw"), excerpt.alias("text"))
        .distinct()
        .withColumn("rank", F.row_number().over(lang_window))
        .orderBy("rank", "lang")
        .limit(max_documents)
        .collect()
    )
    texts = pa.array([row.text for row in sample], pa.string())
    return fit_crf(texts, [row.lang for row in sample])


def identify_languages(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    """Add ``lang_pred``, the dominant language, and ``score``, its expected fraction of words.

    Only ``text`` is read, and it is never truncated. Texts that are null or have no letters get
    ``und`` with score 0, as do all texts if the model has no languages. Ties resolve to the first
    language in sort order. All rows are kept, including duplicates, and empty input returns no
    rows. Existing columns with the output names are overwritten.
    """
    schema = "lang_pred string, score double"
    return with_text_columns(
        docs, lambda texts: _predict_languages(texts, model), schema
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageCrf, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows for which `identify_languages` predicts a language scoring at least ``min_score``.

    Rows are returned unchanged. A model with no languages cannot score texts, so every text
    containing a letter is kept.
    """
    flag_col = temp_column_name()

    def compute_keep_flag(texts: pa.Array) -> Columns:
        is_confident = (
            _predict_languages(texts, model)["score"] >= min_score
            if model.languages
            else True
        )
        return {flag_col: has_letter(texts) & is_confident}

    return (
        with_text_columns(docs, compute_keep_flag, f"{flag_col} boolean")
        .where(F.col(flag_col))
        .drop(flag_col)
    )


def language_spans(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    """Return one row per span of consecutive words with the same predicted language.

    Output columns are ``doc_id``, ``first_word`` (zero-based), ``n_words``, ``lang``, ``score``
    (mean word probability) and ``span`` (the span's text). Texts without words produce no rows.
    """
    if not model.languages:
        raise ValueError("The model knows no language")

    def extract_spans(texts: pa.Array) -> tuple[np.ndarray, Columns]:
        words = WordSpans.without_punctuation(texts)
        probabilities, _ = model.label(words)
        labels = probabilities.argmax(axis=1)
        boundaries = np.union1d(words.bounds, np.flatnonzero(np.diff(labels)) + 1)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        spans = WordSpans(
            words.data, words.starts[starts], words.ends[boundaries[1:] - 1], boundaries
        )
        return rows, {
            "first_word": starts - words.bounds[rows],
            "n_words": lengths,
            "lang": np.array(model.languages, object)[labels[starts]],
            "score": np.add.reduceat(probabilities.max(axis=1), starts, dtype=float)
            / lengths,
            "span": spans.spelled(np.arange(len(starts))),
        }

    schema = "first_word long, n_words long, lang string, score double, span string"
    return flat_map_texts(docs, extract_spans, schema, document_id())


def _predict_languages(texts: pa.Array, model: LanguageCrf) -> Columns:
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    words = WordSpans.without_punctuation(texts)
    probabilities, word_has_letter = model.label(words)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    lang_scores = (
        sum_by(rows, probabilities * word_has_letter[:, None], len(texts)) + 1e-9
    )
    text_has_letter = has_letter(texts)
    lang_codes = np.array([*model.languages, UNDETERMINED], object)
    return {
        "lang_pred": lang_codes[
            np.where(text_has_letter, lang_scores.argmax(axis=1), -1)
        ],
        "score": text_has_letter * lang_scores.max(axis=1) / lang_scores.sum(axis=1),
    }
