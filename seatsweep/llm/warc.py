"""Read and write web archives (WARC) with payload deduplication.

A *capture* is one fetch of a page, stored as a row matching `CAPTURE_SCHEMA`. It is either a
``response``, which contains its payload, or a ``revisit``, which references a payload by digest.
Only headers are shuffled by digest, so a payload can have any number of duplicates. Payloads are
not shuffled if the revisits are small enough to broadcast. Otherwise they are shuffled once, with
the header as the join key, which distributes them evenly.

To deduplicate existing archives::

    write_archives(deduplicate(read_archives(spark, source)), target)
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatsweep.functions.frames import skew_join_aggregate
from seatsweep.llm.batches import (
    BATCH_BYTES,
    temp_column_name,
    configure_arrow_batch_size,
    sanitize_text,
)
from seatsweep.llm.warc_format import (
    build_capture_record,
    compress_record,
    build_warcinfo_record,
    read_captures,
    sha1_base32,
)
from seatsweep.scratch import materialize, materialize_lookup
from seatsweep.sources.folders import Folder

CAPTURE_SCHEMA = (
    "page_id long, url string, date string, record_type string, http_head binary, "
    "payload binary, payload_bytes long, payload_digest string"
)
_HEADER_COLUMNS = ("page_id", "date", "url", "record_type", "payload_digest")
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_page_captures(
    pages_df: DataFrame, fetched_at: datetime | None = None
) -> DataFrame:
    """Build a response capture for each row of ``page_id``, ``url`` and ``html``.

    ``fetched_at`` defaults to the current time. The payload is the full HTML encoded as UTF-8, or
    empty if the HTML is null. Null ids and URLs are preserved, and other columns are ignored.
    """

    @F.arrow_udf("string")
    def compute_digest(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [sha1_base32(payload.as_py()) for payload in payloads], pa.string()
        )

    configure_arrow_batch_size(pages_df.sparkSession)
    payload = sanitize_text("html").cast("binary")
    return pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.lit(_format_warc_date(fetched_at)).alias("date"),
        F.lit("response").alias("record_type"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
        F.length(payload).cast("long").alias("payload_bytes"),
        compute_digest(payload).alias("payload_digest"),
    )


def deduplicate(captures_df: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Keep one response per payload and convert the other captures to revisits of it.

    Keeps the response with the highest ``page_id``, breaking ties by latest date and then greatest
    URL, with nulls ranked lowest. Revisits get a null payload and an ``original`` struct with that
    response's page id, date and URL. Responses smaller than ``min_payload_bytes`` and revisits
    with no matching response are unchanged. Rows with the same page id, date, URL and payload are
    duplicates of a single capture and are handled identically.
    """
    header = F.struct(*_HEADER_COLUMNS)
    join_key = temp_column_name()
    revisits_df = _build_revisit_headers(captures_df, min_payload_bytes)
    revisits_df = materialize_lookup(
        revisits_df.select(header.alias(join_key), "original").distinct()
    )
    joined_df = captures_df.drop("original").join(
        revisits_df, header == F.col(join_key), "left"
    )
    is_revisit = F.col("original").isNotNull()
    return joined_df.drop(join_key).withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise(
                F.col("record_type")
            ),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    )


def write_archives(
    captures_df: DataFrame, path: str, records_per_file: int = 2000, gzip_level: int = 1
) -> None:
    """Write captures to the new folder ``path`` as ``.warc.gz`` files, one gzip member per record.

    Each file starts with its own ``warcinfo`` record, and all WARC headers are regenerated. A null
    URL is written as ``about:blank``; spaces and control characters in URLs are percent-encoded.
    Spark's built-in writer commits the files, so task retries do not create duplicates. Empty
    input produces a single empty file.
    """
    written_at = _format_warc_date(None)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), 256)
            for row in batch.slice(start, 256).to_pylist()
        )
        for index, capture in enumerate(rows):
            if index % records_per_file == 0:
                warcinfo_id = f"<{uuid.uuid4().urn}>"
                yield build_warcinfo_record(warcinfo_id, written_at)
            yield build_capture_record(capture, warcinfo_id)

    # The text writer preserves raw bytes but appends a line separator to each row. Every gzip
    # member ends in a zero byte, so strip it here and let the separator restore it.
    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"member": compress_record(record, gzip_level)[:-1]}
            for record in iter_records(batches)
        )
        return _iter_record_batches(
            rows, pa.schema({"member": pa.binary()}), sized_by="member"
        )

    original_col = (
        "original" if "original" in captures_df.columns else F.lit(None).cast("string")
    )
    columns = StructType.fromDDL(CAPTURE_SCHEMA).names
    (
        captures_df.select(*columns, original_col)
        .toDF(*columns, "original")
        .mapInArrow(compress_batches, "member binary")
        .select(F.col("member").cast("string"))
        .write.option("maxRecordsPerFile", records_per_file + 1)
        .text(path, compression="none", lineSep="\0")
    )
    folder = Folder(captures_df.sparkSession, path)
    for filename in folder.matching("part-*.txt"):
        folder.publish(filename, filename.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read captures from a folder's ``.warc`` and ``.warc.gz`` files, skipping other record types.

    Each task loads one compressed file at a time, and files must be under 2 GB. If ``payloads`` is
    false, the payload column is omitted but sizes and digests are still computed. A corrupt file
    fails the job.
    """
    fields = [
        field
        for field in StructType.fromDDL(CAPTURE_SCHEMA)
        if payloads or field.name != "payload"
    ]
    arrow_schema = to_arrow_schema(StructType(fields))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (
            content.as_py() for batch in batches for content in batch["content"]
        )
        captures = (
            capture for archive in archives for capture in read_captures(archive)
        )
        return _iter_record_batches(captures, arrow_schema, sized_by="payload")

    configure_arrow_batch_size(spark)
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files_df.select("content").mapInArrow(parse_archives, StructType(fields))


def resolve_revisits(captures_df: DataFrame) -> DataFrame:
    """Join each revisit's header to the response that contains its payload.

    Returns one row per capture with ``page_id``, the full payload's ``payload_bytes`` and
    ``payload_digest``, ``record_type``, ``refers_to`` (the response's page id) and ``url``.
    ``refers_to`` is null for responses. For revisits with no matching response, both ``refers_to``
    and ``payload_bytes`` are null.
    """
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    headers_df = materialize(captures_df.select(*columns, "url"))
    responses_df = headers_df.where(F.col("record_type") == "response")
    originals_df = responses_df.groupBy("payload_digest").agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits_df = headers_df.where(F.col("record_type") == "revisit").drop(
        "payload_bytes"
    )
    resolved_df = skew_join_aggregate(
        revisits_df, originals_df, "payload_digest", "left"
    )
    combined_df = resolved_df.unionByName(responses_df, allowMissingColumns=True)
    return combined_df.select(*columns, "refers_to", "url")


def _build_revisit_headers(captures_df: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Return the headers of captures with duplicate payloads, each with its ``original``."""
    headers_df = materialize(captures_df.select(*_HEADER_COLUMNS, "payload_bytes"))
    capture_key = F.struct("page_id", "date", "url")
    is_response = F.col("record_type") == "response"
    is_candidate = is_response & (F.col("payload_bytes") >= min_payload_bytes)
    originals_df = (
        headers_df.groupBy("payload_digest")
        .agg(
            F.max(F.when(is_candidate, capture_key)).alias("original"),
            F.count("*").alias("n"),
        )
        .where((F.col("n") > 1) & F.col("original").isNotNull())
    )
    is_original = is_response & (capture_key == F.col("original"))
    return skew_join_aggregate(headers_df, originals_df, "payload_digest").where(
        ~is_original
    )


def _format_warc_date(timestamp: datetime | None) -> str:
    return (
        (timestamp or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )


def _iter_record_batches(
    rows: Iterable[dict[str, Any]], schema: pa.Schema, sized_by: str
) -> Iterator[pa.RecordBatch]:
    """Yield batches of a few megabytes, estimating size from the binary column ``sized_by``."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += 512 + len(row[sized_by] or b"")
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)
