"""Test sharding against a reference implementation that splits buckets one hash bit at a time."""

import re

import pytest
from pyspark.sql import functions as F

from seatsweep.llm.sharding import assign_shards, repartition_by_shard, write_shards
from tests.builders import sorted_values, values
from tests.comparison import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def split(entries, max_bytes, shard_id=1):
    """Return (doc_id, shard_id, shard_bytes) for each (doc_id, 64-bit hash, size) entry."""
    total_bytes = sum(size for _, _, size in entries)
    if total_bytes <= max_bytes or len(entries) == 1:
        return [(doc_id, shard_id, total_bytes) for doc_id, _, _ in entries]
    shift = 64 - shard_id.bit_length()
    buckets = (
        [entry for entry in entries if entry[1] >> shift & 1 == bit] for bit in (0, 1)
    )
    return [
        row
        for bit, bucket in enumerate(buckets)
        for row in split(bucket, max_bytes, 2 * shard_id + bit)
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("limit", [900, 30_000, 10**9])
def test_splits_only_oversized_buckets(spark, limit):
    texts = [
        *EDGE_CASE_TEXTS,
        *["a copy"] * 1000,
        *("é" * (n % 90) for n in range(2000)),
    ]
    docs = documents(spark, dict(enumerate(texts)))
    size = F.zeroifnull(F.octet_length("text"))
    entries = values(docs.select("doc_id", F.xxhash64("doc_id"), size))
    assigned_df = assign_shards(docs, limit)
    rows = sorted_values(
        assigned_df, "doc_id shard_id shard_bytes shard_depth n_bytes oversized"
    )
    assert [row[:3] for row in rows] == sorted(split(entries, limit))
    for _, shard_id, shard_bytes, depth, n_bytes, oversized in rows:
        assert depth == shard_id.bit_length() - 1
        assert shard_bytes == n_bytes > limit if oversized else shard_bytes <= limit
    assert not re.search(
        "Python|Pandas|MapInArrow|NestedLoop", get_physical_plan(assigned_df)
    )


@pytest.mark.usefixtures("many_partitions")
def test_shuffles_text_once_when_shard_directory_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("seatsweep.scratch.MAX_LOOKUP_BYTES", 0)
    monkeypatch.setattr("seatsweep.llm.sharding.TASK_BYTES", 5000)
    repartitioned_df = repartition_by_shard(
        documents(spark, {n: "x" * 50 for n in range(2000)}), 1000
    )
    plan = get_physical_plan(repartitioned_df)
    assert "Broadcast" not in plan
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plan)) == 1
    rows = repartitioned_df.select(
        "shard_id", F.spark_partition_id().alias("task")
    ).toPandas()
    assert len(rows) == 2000 and rows.task.nunique() > 15
    assert (rows.groupby("shard_id").task.nunique() == 1).all()


def test_writes_one_file_per_shard_with_nulls_duplicates_and_conflicting_columns(
    spark, tmp_path
):
    rows = [(None, "aaaaaa"), (None, "bbbbbb"), (None, None)]
    rows += [(1, "again")] * 3 + [(2, "ten bytes.")]
    docs = with_conflicting_columns(
        documents(spark, rows), "hash slot shard bytes shard_id n_bytes"
    )
    written_df = write_shards(docs, str(tmp_path / "shards"), max_bytes=10)
    assert sorted_values(written_df, "doc_id text slot") == sorted_values(
        docs, "doc_id text slot"
    )
    assert values(written_df.where("oversized"), "doc_id shard_bytes") == [(1, 15)] * 3
    shard_dirs = list(tmp_path.glob("shards/shard_id=*"))
    assert len(shard_dirs) >= 4 and all(
        len(list(shard_dir.glob("*.parquet"))) == 1 for shard_dir in shard_dirs
    )
