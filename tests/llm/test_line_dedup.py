"""Test line deduplication against a single pass in ID order, and its index across batches and restarts."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seatsweep.llm.line_dedup import (
    LineIndex,
    dedup_batch,
    dedup_lines,
    drop_repeated_lines,
    extract_line_hashes,
)
from tests.builders import sorted_values
from tests.comparison import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_each_long_line_only_in_its_first_document(spark, batches):
    rng = Random(0)
    line_pool = [
        "nine char",
        "ten chars.",
        " TEN chars.\r",
        "é" * 9,
        "é" * 10,
        "É" * 10,
        "",
    ]
    line_pool += ["\xa0" * 10, *(f"line number {n}" for n in range(150))]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(line_pool, k=6)) for _ in range(100)),
    ]
    texts += ["\n".join(f"one of very many lines, {n}" for n in range(50_000))] * 2
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected_lines = brute_force.kept_lines(texts)
    result = dedup_lines(documents(spark, texts), batches=batches)
    for doc_id, text, n_lines, n_dropped in sorted_values(result):
        original = texts.pop(doc_id)
        assert text == (original and "\n".join(expected_lines[doc_id]))
        assert (
            n_lines
            == (original or "").count("\n") + 1
            == len(expected_lines[doc_id]) + n_dropped
        )
    assert not texts


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    line = "a shared line"
    rows = [
        (None, line),
        (1, line),
        (1, line),
        (2, f"{line}\nown"),
        (2, f"mine\n{line}"),
    ]
    docs = documents(spark, [*rows, (3, f"{line}\n "), (4, None)])
    docs = with_conflicting_columns(docs, "n_lines n_dropped lines document text_hash")
    deduplicated_df = drop_repeated_lines(docs.withColumn("n_chars", F.length("text")))
    assert deduplicated_df.columns == [*docs.columns, "n_chars"]
    assert sorted_values(deduplicated_df, "doc_id text n_chars n_dropped") == [
        (None, line, 13, "extra"),
        (1, line, 13, "extra"),
        (1, line, 13, "extra"),
        (2, "mine", 4, "extra"),
        (2, "own", 3, "extra"),
        (4, None, None, "extra"),
    ]


def test_index_covers_all_earlier_batches_with_few_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), fan_out=3)
    assert index.runs_before(17) == [
        range(9),
        range(9, 15),
        range(15, 16),
        range(16, 17),
    ]
    for batch in range(243):
        runs = index.runs_before(batch)
        assert [batch_id for run in runs for batch_id in run] == list(
            range(batch)
        ) and len(runs) <= 6


def test_index_is_compacted_reopened_and_joined_without_shuffle(spark, tmp_path):
    def process_batch(batch):
        text = "\n".join(f"first seen in {n}" for n in range(batch + 1))
        index = LineIndex(spark, str(tmp_path), fan_out=2, buckets=4)
        return sorted_values(
            dedup_batch(documents(spark, {-batch: text}), index, batch), "text"
        )

    for batch in (0, 1, 2, 2, 3, 4):
        assert process_batch(batch) == [(f"first seen in {batch}",)]
    files = list(tmp_path.glob("run-00000000-00000003/*.parquet"))
    buckets = [pq.read_table(file)["line_hash"].to_pylist() for file in files]
    assert sum(map(len, buckets)) == 4 and all(
        hashes == sorted(hashes) for hashes in buckets
    )

    index = LineIndex(spark, str(tmp_path))
    lines = extract_line_hashes(documents(spark, {9: "any"}))
    plan = get_physical_plan(index.unseen(5, lines))
    assert plan.count(") SortMergeJoin") == 2 and plan.count(") Exchange") <= 1
    assert not [
        table for table in spark.catalog.listTables() if "passing" in table.name
    ]
    with pytest.raises(LookupError, match="Batch 5"):
        index.add(6, lines)
