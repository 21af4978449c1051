"""Queries that run the corpus operators on a folder of tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatsweep.llm import warc
from seatsweep.llm.batches import sanitize_text
from seatsweep.llm.decontamination import find_contamination
from seatsweep.llm.html_text import extract_main_text
from seatsweep.llm.jaccard_join import SimilarityConfig, similar_components
from seatsweep.llm.language_id import fit_language_model, identify_languages
from seatsweep.llm.line_dedup import dedup_lines
from seatsweep.llm.packing import pack_pieces
from seatsweep.llm.quality_ranking import (
    fit_ranker,
    preferences_from_labels,
    score_quality,
)
from seatsweep.llm.quality_rules import apply_quality_rules
from seatsweep.llm.sharding import write_shards
from seatsweep.llm.text_statistics import text_statistics
from seatsweep.llm.tokenizing import tokenize_pieces
from seatsweep.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
WINDOW_TOKENS = 4096
QUALITY_PASS_MARK = 0.3
FOLDS = 5


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are always held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    return (F.zeroifnull(fold) == 0).alias("held_out")


def load_token_pieces(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit the context window.

    ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_pieces(docs, tokenizer_path, END_OF_DOCUMENT_ID, WINDOW_TOKENS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains 80% or more of the item."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("text_hash")


def warc_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, then read them back and resolve revisits."""
    path = scratch_folder(spark, "archives")
    captures = warc.build_page_captures(read_corpus_table(spark, folder, "pages"))
    warc.write_archives(warc.deduplicate(captures), path)
    return warc.resolve_revisits(warc.read_archives(spark, path, payloads=False))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = apply_quality_rules(docs, labels)
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "anomaly")


def hash_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to size-bounded shards and return their shard assignments."""
    path = scratch_folder(spark, "shards")
    shards = write_shards(read_corpus_table(spark, folder, "documents"), path)
    return shards.select(
        "doc_id", "n_bytes", "shard_id", "shard_depth", "shard_bytes", "oversized"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the holdout set from training."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = read_corpus_table(spark, folder, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to connected components at 90% Jaccard similarity of 3-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return similar_components(docs, SimilarityConfig(shingle_words=3, percent=90)).drop(
        "text_hash"
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each piece's position in the packed sequences and a checksum of its token ids."""
    pieces = load_token_pieces(read_corpus_table(spark, folder, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    piece_metadata = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(piece_metadata, WINDOW_TOKENS)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    deduped = dedup_lines(read_corpus_table(spark, folder, "documents"))
    digest = F.sha2(sanitize_text(), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)


def quality_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, excluding holdout labels from training."""
    statistics = text_statistics(read_corpus_table(spark, folder, "documents"))
    labels = read_corpus_table(spark, folder, "labels").where(~is_held_out())
    weights = fit_ranker(statistics, preferences_from_labels(labels))
    scored = score_quality(statistics, weights, labels, QUALITY_PASS_MARK)
    return scored.select("doc_id", is_held_out(), "score", "predicted")
