"""Lossless CSV I/O that round-trips nulls, empty strings, whitespace, quotes and line breaks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable (one task reads each), so cap the file size.
MAX_ROWS_PER_FILE = 5_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, path: str, folder_per: str | None = None) -> None:
    """Write CSV files to a new folder, optionally partitioned by the ``folder_per`` column.

    Nulls are written as unquoted empty fields, and empty strings as ``""``.
    """
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE)
    (writer.partitionBy(folder_per) if folder_per else writer).csv(path)


def read_csv(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    """Read files written by `write_csv`. Invalid headers or values fail when an action runs."""
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            mode="FAILFAST",
            enforceSchema=False,
            enableDateTimeParsingFallback=False,
            # Strings equal to nullValue are read as null, so use a sentinel absent from the data.
            nullValue=uuid.uuid4().hex,
        )
        .csv(paths)
    )
