"""Test the named corpus queries against their SQL definitions, on empty tables, and as a pipeline."""

import re

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from seatsweep.llm import definitions, queries
from seatsweep.scratch import materialize
from seatsweep.session import map_concurrently
from tests.builders import make_df, sorted_values, values
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    read_generated_values,
    generated_folder,
    random_text,
    with_conflicting_columns,
)

TABLES = ["documents", "pages", "benchmark", "labels"]
QUERIES = [
    corpus_pipeline.run,
    queries.benchmark_leaks,
    queries.warc_revisits,
    queries.quality_rules,
    queries.hash_shards,
    queries.language_id,
    queries.html_main_text,
    queries.jaccard_join,
    queries.sequence_packing,
    queries.line_dedup,
    queries.quality_ranking,
]


@pytest.mark.parametrize(
    ("query", "name"),
    [(queries.line_dedup, "kept_lines"), (queries.jaccard_join, "similar_components")],
)
def test_query_matches_sql_definition(spark, query, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{generated_folder()}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(definitions.load_sql_definition(name))
        result = query(spark, generated_folder())
        assert result.columns == expected.columns
        assert sorted_values(result) == sorted(expected.fetchall())


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{generated_folder()}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    results = map_concurrently(
        spark, lambda query: query(spark, str(tmp_path)), QUERIES
    )
    for result in results.values():
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
        )
        assert result.collect() == []


def test_each_pipeline_stage_removes_expected_injected_rows(spark, tmp_path):
    folder = generated_folder()
    benchmark_text = " ".join(
        read_generated_values("benchmark", "item_id", "text")[2].split()
    )
    corpus = pq.read_table(f"{folder}/documents.parquet")
    english_text = " ".join(
        row["text"] for row in corpus.to_pylist() if row["lang"] == "en"
    )
    words = [word for word in english_text.split() if word.isalpha()]
    rng = np.random.default_rng(0)
    # Build synthetic lines from the corpus vocabulary.
    a, b, c, d = (
        " ".join(words[n] for n in rng.integers(len(words), size=150)) for _ in "abcd"
    )
    injected_texts = [
        None,
        "12 345",
        a,
        a.upper(),
        f"{b}\n{a}",
        c,
        f"{c} and more",
        f"{d} {benchmark_text}",
    ]
    rows = [{"doc_id": -20 + n, "text": text} for n, text in enumerate(injected_texts)]
    augmented_corpus = pa.concat_tables(
        [corpus, pa.Table.from_pylist(rows, corpus.schema)]
    )
    pq.write_table(augmented_corpus, tmp_path / "documents.parquet")

    docs = queries.read_corpus_table(spark, str(tmp_path), "documents")
    texts, schema, removed_by_stage = dict(values(docs, "doc_id text")), docs.schema, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        previous_texts, texts = texts, dict(values(docs, "doc_id text"))
        assert docs.schema == schema and len(texts) > 0.9 * len(previous_texts)
        removed_by_stage.append(
            sorted(
                doc_id + 20
                for doc_id in previous_texts.keys() - texts.keys()
                if doc_id < 0
            )
        )
    assert removed_by_stage == [[0, 1], [3], [6], [7]]
    assert [texts[doc_id] for doc_id in sorted(texts) if doc_id < 0] == [a, b, c]

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).toPandas()
    assert set(pieces.doc_id) == texts.keys()
    assert (pieces.ids.map(len) == 4 * pieces.length).all()


def test_stages_handle_edge_case_rows_and_preserve_conflicting_columns(spark):
    long_text = random_text(1, 150_000)
    duplicate_text = random_text(2, 60)
    null_id_text = random_text(3, 60)
    rows = [
        (1, long_text, "en"),
        *[(2, duplicate_text, None)] * 2,
        *[(None, null_id_text, "en")] * 2,
    ]
    rows += [(3, None, "en"), (4, "", "en")]
    docs = make_df(spark, "doc_id long, text string, lang string", rows)
    docs = with_conflicting_columns(
        docs, "score count n_dropped document text_hash node length ids a.b"
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, generated_folder()))
        assert docs.columns == columns
    assert sorted_values(docs, "doc_id text") == [
        *[(None, null_id_text)] * 2,
        (1, long_text),
        (2, duplicate_text),
    ]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, generated_folder()).toPandas()
    assert pieces.length.sum() == pieces.doc_tokens[pieces.start == 0].sum() > 150_000
