"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  words",
    "two words\n",
    "ÄÖ É İ ß 😀 no\u00a0break\u2003here\x1cstill \x00 J\u030c",
    "漢字、かな。“quoted” — «text»",
    "12 345 6.78 !!",
    "same same same same same same same",
    "x" * 70_000,
]


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"e{rng.randrange(10**9)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [words[index], new_word]]
        )
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Mapping[int, str | None] | Iterable[tuple[int | None, str | None]],
) -> DataFrame:
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return make_df(spark, "doc_id long, text string", rows).coalesce(2)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("extra") for name in names.split()})


def generated_folder(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_generated_values(
    table_name: str, key_col: str, value_col: str, scale: str = "sf0.01"
) -> dict:
    table = pq.read_table(f"{generated_folder(scale)}/{table_name}.parquet")
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))
