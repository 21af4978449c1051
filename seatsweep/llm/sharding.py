"""Partition a corpus into size-bounded shards with extendible hashing.

A shard contains all documents that share a hash prefix. The corpus starts as one bucket, and a
bucket is split on the next hash bit only while it exceeds the size limit. When documents are
added, only overflowing shards are split.

The directory is a table keyed by hash prefix at the minimum shard depth, and each entry lists the
few shards under that prefix. No shard spans two entries, so a single shuffle both joins documents
to their entry and co-locates each shard's rows, regardless of directory size. The directory is
built and queried entirely with DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import skew_join_aggregate, union_by_name
from seatsweep.llm.batches import document_id, temp_column_name
from seatsweep.scratch import materialize, materialize_lookup

SHARD_BYTES = 16 << 20
# Leaves room in a signed long for the shard id's leading sentinel bit.
HASH_BITS = 62
# Approximate maximum text size per write task, unless a single directory entry is larger.
TASK_BYTES = 128 << 20
# Extra bits examined per pass, beyond what uniform buckets would need, to allow for skew.
_EXTRA_PREFIX_BITS = 4


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add each document's UTF-8 text size (``n_bytes``) and shard assignment.

    ``shard_id`` is a sentinel 1 bit followed by the ``shard_depth`` bits of the hash prefix, so
    shard ``n`` splits into ``2n`` and ``2n + 1``. ``shard_bytes`` is at most ``max_bytes`` unless
    the shard is ``oversized``: it cannot be split because it holds a single document or rows that
    share one ``doc_id``. Identical texts with different ids are distributed evenly. Rows with a
    null id are hashed by text, and null text counts as zero bytes. Existing columns with the same
    names are replaced. Empty input produces no shards.
    """
    return _ShardDirectory(docs, max_bytes).look_up(docs)


def repartition_by_shard(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Apply `assign_shards` and co-locate each shard in one partition, shuffling text only once."""
    directory = _ShardDirectory(docs, max_bytes)
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, -(-directory.total_bytes // TASK_BYTES))
    return directory.look_up(
        docs.repartition(n_partitions, _hash_prefix(_shard_hash(), directory.depth))
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard under the new folder ``path`` and read the result back."""
    sharded = repartition_by_shard(docs, max_bytes)
    sharded.write.partitionBy("shard_id").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


class _ShardDirectory:
    """Lookup table of a corpus's shards, keyed by the first ``depth`` bits of their prefixes."""

    def __init__(self, docs: DataFrame, max_bytes: int) -> None:
        if max_bytes < 1:
            raise ValueError("max_bytes must be positive")
        self._max_bytes = max_bytes
        sizes = materialize(
            docs.select(_shard_hash().alias("hash"), _text_size_bytes().alias("bytes"))
        )
        self.total_bytes: int = sizes.agg(F.zeroifnull(F.sum("bytes"))).first()[0]
        shards = _find_shards(sizes, self.total_bytes, max_bytes)
        self.depth: int = shards.agg(F.zeroifnull(F.min("shard.depth"))).first()[0]
        ancestor = _shift_right(
            F.col("shard.bucket"), F.col("shard.depth") - self.depth
        )
        by_prefix = shards.groupBy((ancestor - (1 << self.depth)).alias("prefix"))
        self._entries = materialize_lookup(
            by_prefix.agg(F.collect_set("shard").alias("shards"))
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Join documents to the directory and add the columns described in `assign_shards`."""
        entry_col = temp_column_name()
        shard_col = temp_column_name()
        entries = self._entries.select(F.struct("*").alias(entry_col))
        hash_with_sentinel = _shard_hash() + (1 << HASH_BITS)

        def matches_prefix(shard: Column) -> Column:
            return (
                _shift_right(hash_with_sentinel, HASH_BITS - shard["depth"])
                == shard["bucket"]
            )

        shard = F.col(shard_col)
        columns = {
            "n_bytes": _text_size_bytes(),
            "shard_id": shard["bucket"],
            "shard_depth": shard["depth"],
            "shard_bytes": shard["bytes"],
            "oversized": shard["bytes"] > self._max_bytes,
        }
        return (
            docs.join(
                entries,
                _hash_prefix(_shard_hash(), self.depth) == F.col(entry_col)["prefix"],
                "left",
            )
            .withColumn(
                shard_col, F.filter(F.col(entry_col)["shards"], matches_prefix)[0]
            )
            .withColumns(columns)
            .drop(entry_col, shard_col)
        )


def _text_size_bytes() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("long")


def _shard_hash() -> Column:
    key = F.xxhash64(document_id(), F.when(F.col("doc_id").isNull(), F.col("text")))
    return F.shiftrightunsigned(key, 64 - HASH_BITS)


def _hash_prefix(hash_value: Column, depth: int) -> Column:
    return F.shiftright(hash_value, HASH_BITS - depth)


def _shift_right(value: Column, n_bits: Column) -> Column:
    return F.call_function("shiftright", value, n_bits)


def _find_shards(sizes: DataFrame, total_bytes: int, max_bytes: int) -> DataFrame:
    """Return every ``shard``, possibly with duplicates. Later passes read only overflowing slots."""
    shard_dfs = []
    depth = 0
    max_slot_bytes = total_bytes
    while max_slot_bytes is not None:
        slot_depth = min(
            HASH_BITS,
            depth + (max_slot_bytes // max_bytes).bit_length() + _EXTRA_PREFIX_BITS,
        )
        sizes = sizes.withColumn("slot", _hash_prefix(F.col("hash"), slot_depth))
        slots = materialize(_split_buckets(sizes, depth, slot_depth, max_bytes))
        shard_dfs.append(slots.select("shard").dropna())
        overflowing = slots.where(F.col("shard").isNull())
        max_slot_bytes = overflowing.agg(F.max("slot_bytes")).first()[0]
        sizes = sizes.join(overflowing, "slot", "left_semi")
        depth = slot_depth
    return union_by_name(shard_dfs)


def _split_buckets(
    sizes: DataFrame, depth: int, slot_depth: int, max_bytes: int
) -> DataFrame:
    """Assign each slot to its shallowest bucket, starting at ``depth``, that needs no split."""
    slots = sizes.groupBy("slot").agg(
        F.sum("bytes").alias("slot_bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    slot_with_sentinel = F.col("slot") + (1 << slot_depth)
    ancestors = slots.withColumn(
        "depth", F.explode(F.sequence(F.lit(depth), F.lit(slot_depth)))
    ).withColumn(
        "bucket", _shift_right(slot_with_sentinel, slot_depth - F.col("depth"))
    )
    candidate_buckets = (
        ancestors.groupBy("bucket")
        .agg(
            F.sum("slot_bytes").alias("bytes"),
            (F.min("low") == F.max("high")).alias("one_key"),
        )
        .where((F.col("bytes") <= max_bytes) | F.col("one_key"))
    )
    shard = F.when(F.col("bytes").isNotNull(), F.struct("depth", "bucket", "bytes"))
    return (
        skew_join_aggregate(ancestors, candidate_buckets, "bucket", "left")
        .groupBy("slot", "slot_bytes")
        .agg(F.min(shard).alias("shard"))
    )
