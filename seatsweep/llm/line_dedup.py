"""Incremental line-level deduplication across batches of documents.

Previously seen lines are stored as LSM-style leveled runs: Parquet tables of 128-bit line hashes,
bucketed and sorted by hash. Each batch is reduced to its distinct hashes and anti-joined against
every run with a sort-merge join; the remaining hashes become a new run. Runs are never shuffled,
and compaction keeps the run count logarithmic in the number of batches. Document text is scanned
twice and never aggregated.
"""

from __future__ import annotations

import json
import uuid
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatsweep.functions.frames import union_by_name
from seatsweep.llm.batches import (
    Columns,
    document_id,
    flat_map_texts,
    join_to_documents,
    temp_column_name,
    text_hash,
    sanitize_text,
)
from seatsweep.scratch import materialize, materialize_lookup, scratch_folder
from seatsweep.sources.clustered import passing_table_name
from seatsweep.sources.folders import Folder

MIN_KEY_CHARS = 10
_RUN_SCHEMA = "line_hash binary, doc_id long"
_SETTINGS_FILE = "settings.json"


class LineIndex:
    """Persistent index mapping each line hash to the document that retains the line.

    Level 0 has one run per batch. Each higher level is a single run, into which the lower levels
    are compacted whenever they hold ``fan_out ** level`` batches. The bucket count (by default, the
    number of shuffle partitions) and ``fan_out`` are fixed when the folder is first used. Runs are
    published atomically and never deleted, so a failed batch can be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fan_out: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        self._spark = spark
        self._folder = Folder(spark, path)
        if _SETTINGS_FILE not in self._folder:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            settings = {"fan_out": fan_out, "buckets": buckets}
            self._folder.publish_text(_SETTINGS_FILE, json.dumps(settings))
        settings = json.loads(self._folder.read_text(_SETTINGS_FILE))
        self._fan_out = settings["fan_out"]
        self._buckets = settings["buckets"]

    def runs_before(self, batch_id: int) -> list[range]:
        """Return the runs covering all earlier batches, as ranges of batch ids, oldest first."""
        level_size = self._fan_out
        end = batch_id - batch_id % level_size
        runs = [range(i, i + 1) for i in range(end, batch_id)]
        while end:
            level_size *= self._fan_out
            start = end - end % level_size
            runs.insert(0, range(start, end))
            end = start
        return [run for run in runs if run]

    def unseen(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Return the line hashes absent from earlier batches, each with its minimum ``doc_id``."""
        hashes = lines.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
        for run in self.runs_before(batch_id):
            hashes = hashes.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        return hashes

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Index a batch and return its lines that first occurred in another document.

        Batch ids must be consecutive, starting at 0.
        """
        run = range(batch_id, batch_id + 1)
        if _format_run_name(run) not in self._folder:
            self._write(run, self.unseen(batch_id, lines))
        # Read without bucketing: joining on both hash and doc_id avoids skew from common lines.
        first_occurrences = self._spark.read.schema(_RUN_SCHEMA).parquet(
            f"{self._folder.path}/{_format_run_name(run)}"
        )
        return lines.join(first_occurrences, ["line_hash", "doc_id"], "left_anti")

    def _read(self, run: range) -> DataFrame:
        if _format_run_name(run) not in self._folder:
            self._compact(run)
        with passing_table_name(self._spark) as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION {{path}}",
                path=f"{self._folder.path}/{_format_run_name(run)}",
            )
            return self._spark.table(table)

    def _compact(self, run: range) -> None:
        if len(run) == 1:
            raise LookupError(
                f"Batch {run.start} has not been added to {self._folder.path}"
            )
        subruns = [
            subrun for subrun in self.runs_before(run[-1]) if subrun.start >= run.start
        ]
        self._write(
            run, union_by_name(self._read(subrun) for subrun in [*subruns, run[-1:]])
        )

    def _write(self, run: range, hashes: DataFrame) -> None:
        staging_dir = f"draft-{uuid.uuid4().hex}"
        writer = hashes.repartition(self._buckets, "line_hash").write
        with passing_table_name(self._spark) as table:
            writer.bucketBy(self._buckets, "line_hash").sortBy("line_hash").saveAsTable(
                table, format="parquet", path=f"{self._folder.path}/{staging_dir}"
            )
        self._folder.publish(staging_dir, _format_run_name(run))


def dedup_batch(
    docs: DataFrame, index: LineIndex, batch_id: int, min_key_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Apply `dedup_lines` incrementally to one batch. Earlier batches take precedence."""
    return _remove_lines(
        docs, index.add(batch_id, extract_line_hashes(docs, min_key_chars))
    )


def dedup_lines(
    docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS, batches: int = 4
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the lowest ``doc_id`` that contains it.

    Lines are split on ``\\n`` and compared by a normalized key, with ASCII whitespace trimmed and
    A-Z lowercased. Lines with keys shorter than ``min_key_chars`` code points are preserved, as are
    duplicates within the retaining document. The corpus is processed through a new index in
    ``batches`` id ranges; the batch count does not affect the result.

    Returns every row, with duplicate lines removed from ``text`` and with ``n_lines`` (the original
    count) and ``n_dropped`` added or replaced. Null or empty text counts as one empty line and is
    unchanged. Rows sharing a ``doc_id`` count as one document, and rows with a null id do not take
    part in deduplication. Texts and lines may have any length. Empty input returns no rows.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, scratch_folder(spark, "line-index"))
    lines = materialize(extract_line_hashes(docs, min_key_chars))
    percentiles = [i / batches for i in range(batches)]
    start_ids = (
        lines.agg(F.percentile_approx("doc_id", percentiles, 100)).first()[0] or []
    )
    boundaries = [None, *sorted(set(start_ids))[1:], None]
    duplicates = []
    for batch_id, (start, end) in enumerate(pairwise(boundaries)):
        batch_lines = lines if start is None else lines.where(F.col("doc_id") >= start)
        batch_lines = (
            batch_lines if end is None else batch_lines.where(F.col("doc_id") < end)
        )
        duplicates.append(index.add(batch_id, batch_lines))
    return _remove_lines(docs, union_by_name(duplicates))


def drop_repeated_lines(
    docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Apply `dedup_lines` and drop documents that become blank, preserving the input columns.

    If present, ``n_chars`` is recomputed for modified documents.
    """
    nested = docs.select("doc_id", "text", F.struct("*").alias("document"))
    is_changed = F.col("n_dropped") > 0
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_changed, length).otherwise(F.col("document.n_chars"))
        document = document.withField("n_chars", n_chars)
    # Filter with explode to prevent predicate pushdown, which would rebuild each text twice.
    doc_array = F.when(~is_changed | F.col("text").rlike(r"\S"), F.array(document))
    filtered = dedup_lines(nested, min_key_chars).select(
        F.explode(doc_array).alias("document")
    )
    return filtered.select("document.*")


def extract_line_hashes(
    docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Hash each line whose normalized key has at least ``min_key_chars`` code points.

    Returns ``doc_id``, ``text_hash``, ``line_no`` and ``line_hash``.
    """

    def hash_lines(texts: pa.Array) -> tuple[np.ndarray, Columns]:
        lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        key_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_key_chars)
        row_indices = lines.value_parent_indices().to_numpy()[key_indices]
        key_bytes = (
            keys.take(key_indices)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        return row_indices, {
            "line_no": key_indices - lines.offsets.to_numpy()[row_indices],
            "line_hash": [xxhash.xxh3_128_digest(key) for key in key_bytes],
        }

    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    schema = "line_no int, line_hash binary"
    return flat_map_texts(docs_with_id, hash_lines, schema, document_id(), text_hash())


def _format_run_name(run: range) -> str:
    return f"run-{run.start:08d}-{run[-1]:08d}"


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    lines_by_doc = duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line_no").alias("lines")
    )
    joined, match_col = join_to_documents(
        docs, materialize_lookup(lines_by_doc), "left"
    )
    lines_col = temp_column_name()
    lines = F.col(lines_col)
    drop_indices = F.col(match_col)["lines"]
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_indices)
    deduped_text = F.array_join(
        F.transform(keep_indices, lambda line_no: lines[line_no]), "\n"
    )
    columns = {
        "text": F.when(drop_indices.isNull(), F.col("text")).otherwise(deduped_text),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.zeroifnull(F.array_size(drop_indices)).cast("long"),
    }
    with_lines = joined.withColumn(lines_col, F.split(sanitize_text(), "\n"))
    return with_lines.withColumns(columns).drop(lines_col, match_col)
