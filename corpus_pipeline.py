"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
directory, so losing an executor never triggers recomputation of an earlier stage. All stages except
the last preserve their input columns, and all accept an empty corpus. Texts are never truncated.
Duplicate rows are reduced to one copy in the third stage. Rows with a null ``doc_id`` are never
treated as duplicates, but are filtered and packed as usual.

Usage: ``spark-submit corpus_pipeline.py <folder of tables> <new output folder>``
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatsweep import build_session
from seatsweep.llm.decontamination import ContaminationRule, drop_contaminated_documents
from seatsweep.llm.jaccard_join import drop_near_duplicates
from seatsweep.llm.language_id import fit_language_model, filter_by_language_score
from seatsweep.llm.line_dedup import drop_repeated_lines
from seatsweep.llm.packing import pack_pieces
from seatsweep.llm.queries import (
    WINDOW_TOKENS,
    is_held_out,
    read_corpus_table,
    load_token_pieces,
)
from seatsweep.scratch import materialize_result

# Line dedup runs earlier and may remove lines from a quoted benchmark item, so partial matches must
# count too: 30% of the item's shingles, and at least 8 (the number in 12 consecutive words).
RESIDUAL_CONTAMINATION_RULE = ContaminationRule(percent=30, min_shared=8)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, have no letters, or are not clearly in a labelled language."""
    return filter_by_language_score(
        docs, fit_language_model(docs.where(~is_held_out()))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines seen in an earlier document, and drop documents left blank as a result."""
    return drop_repeated_lines(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing all or much of an item from ``sf_dir``'s ``benchmark`` table."""
    return drop_contaminated_documents(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), RESIDUAL_CONTAMINATION_RULE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum and its position."""
    return pack_pieces(load_token_pieces(docs), WINDOW_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_similar),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``.

    Each stage's intermediate files are deleted once the next stage has written its output.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
