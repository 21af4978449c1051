"""Tables bucketed by seat key, the equivalent of a database index on the usage log.

Events and seats are both bucketed by seat, so aggregations and joins on that key need no shuffle.
A *clustered* table is a copy that is also partitioned by bucket and sorted by seat, so a point
lookup reads only a few pages. A store's growing tables are only *bucketed*.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatsweep.schema import ID, SEAT_KEY

ROWS_PER_BUCKET = 50_000_000


def choose_bucket_count(events: DataFrame) -> int:
    """Return a bucket count that uses all cores and keeps each bucket at a manageable size."""
    spark = events.sparkSession
    target_buckets = max(
        spark.sparkContext.defaultParallelism, events.count() // ROWS_PER_BUCKET
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def write_clustered(
    df: DataFrame, table: str, path: str, num_buckets: int, date_col: str
) -> None:
    """Create a clustered table at ``path``, sorted by seat and then by ``date_col`` descending.

    Write tasks are range-partitioned on the sort order rather than assigned whole buckets, so a
    skewed seat is spread across several tasks. The first column of ``df`` must be unique.
    """
    layout_cols = {
        "bucket": _bucket(*map(F.col, SEAT_KEY), num_buckets),
        # Negate the date because bucketed tables only support ascending sort order.
        "age": -F.unix_date(date_col),
    }
    (
        df.withColumns(layout_cols)
        .repartitionByRange("bucket", *SEAT_KEY, "age", df.columns[0])
        .write.partitionBy("bucket")
        .bucketBy(num_buckets, *SEAT_KEY)
        .sortBy(*SEAT_KEY, "age")
        .saveAsTable(table, format="parquet", path=path)
    )


def read_clustered(spark: SparkSession, table: str) -> DataFrame:
    """Read a table written by `write_clustered`, dropping its layout columns."""
    return spark.table(table).drop("bucket", "age")


def look_up_seat(
    spark: SparkSession, table: str, subscription_id: int, user_id: int
) -> DataFrame:
    """Return the rows for one seat, scanning only its bucket's partition."""
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESC EXTENDED {table}").collect()
    }
    subscription = F.lit(subscription_id).cast(ID)
    user = F.lit(user_id).cast(ID)
    return (
        spark.table(table)
        .where(
            F.col("bucket") == _bucket(subscription, user, int(metadata["Num Buckets"]))
        )
        .where((F.col("subscription_id") == subscription) & (F.col("user_id") == user))
        .drop("bucket", "age")
    )


@contextmanager
def passing_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark tracks bucketing only in its catalog.

    The catalog entry is dropped on exit. Its files and any DataFrames read from it remain valid.
    """
    table = f"passing_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def write_bucketed(
    df: DataFrame, path: str, num_buckets: int, partition_cols: Sequence[str]
) -> None:
    """Write a new bucketed folder for `read_bucketed`. Adaptive execution splits skewed buckets."""
    bucket = _bucket(*map(F.col, SEAT_KEY), num_buckets)
    rebalanced = df.withColumn("bucket", bucket).hint(
        "rebalance", *partition_cols, "bucket"
    )
    writer = (
        rebalanced.drop("bucket")
        .write.bucketBy(num_buckets, *SEAT_KEY)
        .sortBy(*SEAT_KEY)
    )
    with passing_table_name(df.sparkSession) as table:
        writer.saveAsTable(
            table, format="parquet", partitionBy=partition_cols or None, path=path
        )


def read_bucketed(
    spark: SparkSession,
    schema: StructType,
    table_root: str,
    folders: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read folders written by `write_bucketed` so that Spark treats them as bucketed by seat.

    The folders are registered as partitions of one external table per ``table_root``, schema and
    bucket count.
    """
    table = (
        f"by_seat_{_short_hash(f'{table_root} {schema.simpleString()} {num_buckets}')}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}, folder STRING) USING parquet "
        f"PARTITIONED BY (folder) CLUSTERED BY ({', '.join(SEAT_KEY)}) INTO {num_buckets} BUCKETS "
        "LOCATION {home}",
        home=table_root,
    )
    paths = {f"f{_short_hash(folder)}": folder for folder in folders}
    partition_specs = " ".join(
        f"PARTITION (folder = '{name}') LOCATION {{{name}}}" for name in paths
    )
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}", **paths)
    return spark.table(table).where(F.col("folder").isin(*paths)).drop("folder")


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def _bucket(subscription_id: Column, user_id: Column, num_buckets: int) -> Column:
    # Matches Spark's bucket ID formula, so each partition holds exactly one bucket.
    return F.pmod(F.hash(subscription_id, user_id), F.lit(num_buckets))
