"""Apply vectorized functions to DataFrame text columns in Arrow batches of a few megabytes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

# Vectorized code uses tens of bytes of memory per byte of text, so batches are sliced to this size.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 * SLICE_BYTES
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already configures a limit.

    With Spark's default of 64 MB, every running task holds several times that amount off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def text_hash() -> Column:
    """Hash the text to distinguish documents with a duplicate or null ``doc_id``."""
    return F.xxhash64(sanitize_text()).alias("text_hash")


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_to_documents(
    docs: DataFrame, annotations: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join ``annotations`` to ``docs`` on ``doc_id`` and ``text_hash`` as a single struct column.

    Returns the joined DataFrame and the name of the struct column.
    """
    name = temp_column_name()
    annotation = F.col(name)
    join_condition = document_id().eqNullSafe(annotation["doc_id"]) & (
        text_hash() == annotation["text_hash"]
    )
    return (
        docs.join(annotations.select(F.struct("*").alias(name)), join_condition, how),
        name,
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on ``doc_id`` and ``text_hash``."""
    return join_to_documents(
        docs, exclusions.select("doc_id", "text_hash"), "left_anti"
    )[0]


def with_text_columns(
    df: DataFrame, func: Callable[[pa.Array], Columns], schema: str, text: str = "text"
) -> DataFrame:
    """Add the columns that ``func`` computes from the text, replacing any with the same names."""
    configure_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            _to_record_batch(func(texts[start:end]), arrow_schema)
            for start, end in _iter_row_ranges(texts)
        ]
        return pa.concat_arrays([chunk.to_struct_array() for chunk in chunks])

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a filter on its result.
    batch_udf = F.arrow_udf(process_batch, output_schema).asNondeterministic()
    name = temp_column_name()
    computed = df.withColumn(name, batch_udf(sanitize_text(text)))
    return computed.withColumns(
        {field: F.col(name)[field] for field in output_schema.names}
    ).drop(name)


def flat_map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], tuple[np.ndarray, Columns]],
    schema: str,
    *passthrough_columns: Column | str,
) -> DataFrame:
    """Map each document to zero or more rows: ``passthrough_columns``, then those of ``schema``.

    ``func`` takes an array of texts and returns the source text index of each output row, along
    with the output columns.
    """
    configure_arrow_batch_size(docs.sparkSession)
    source = docs.select(*passthrough_columns, sanitize_text())
    output_schema = StructType(
        source.schema.fields[:-1] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _iter_row_ranges(batch["text"]):
                source_indices, columns = func(batch["text"][start:end])
                source_indices = start + np.asarray(source_indices, np.int64)
                passthrough = {
                    name: batch[name].take(source_indices)
                    for name in batch.schema.names[:-1]
                }
                yield _to_record_batch({**passthrough, **columns}, arrow_schema)

    return source.mapInArrow(process_partition, output_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` and return a DataFrame of its output columns."""
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(func(batch), arrow_schema) for batch in batches
        ),
        schema,
    )


def _iter_row_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges of about `SLICE_BYTES` each, without splitting any text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    return pairwise([0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)])


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
