"""Batch equivalents of a database's insert-time id generation, defaults and constraint checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import (
    bit_mask,
    first_matching_label,
    mark_matches,
    union_by_name,
)
from seatsweep.functions.ordering import with_row_number
from seatsweep.functions.text import parse_as
from seatsweep.schema import EVENTS, LOAD_TIME, STORED_TABLES, TEXT, Field, Table
from seatsweep.scratch import materialize
from seatsweep.session import map_concurrently

MISSING = "MISSING"
TOO_LONG = "TOO_LONG"
BAD_VALUE = "BAD_VALUE"
DUPLICATE = "DUPLICATE"
ORPHAN = "ORPHAN"


def get_max_id(stored: DataFrame, id_column: str) -> int:
    """Return the maximum id, or 0 if the table is empty."""
    return stored.agg(F.zeroifnull(F.max(id_column))).first()[0]


def assign_keys(
    rows: DataFrame, id_column: str, order_by: Sequence[Column | str], after: int
) -> DataFrame:
    """Assign consecutive ids from ``after + 1``, where ``after`` is the table's `get_max_id`.

    ``order_by`` must break all ties so that the ids don't depend on input order or partitioning.
    """
    return with_row_number(rows, id_column, order_by, start=after + 1)


def default_text(field: Field, loaded_at: datetime) -> Column:
    """Return a field's default value as text, or null if it has no default."""
    if field.default == LOAD_TIME:
        return F.lit(f"{loaded_at.astimezone(timezone.utc):%Y-%m-%d %H:%M:%S}")
    return F.lit(field.default).cast(TEXT)


def apply_defaults(rows: DataFrame, table: Table, loaded_at: datetime) -> DataFrame:
    """Add any table columns missing from ``rows`` with their defaults. Explicit nulls are kept."""
    missing_fields = [field for field in table.fields if field.name not in rows.columns]
    return rows.withColumns(
        {
            field.name: parse_as(default_text(field, loaded_at), field.dtype)
            for field in missing_fields
        }
    )


def violated_constraint(field: Field, value: Column, is_text: bool) -> Column:
    """Return the constraint that a value violates, or null. Set ``is_text`` for unparsed values."""
    rules = {MISSING: value.isNull() & F.lit(field.required)}
    if field.max_length is not None:
        rules[TOO_LONG] = F.length(value) > field.max_length
    elif is_text:
        rules[BAD_VALUE] = value.isNotNull() & parse_as(value, field.dtype).isNull()
    return first_matching_label(rules)


def column_violations(violations: Mapping[str, Column]) -> Column:
    """Build an array of (``column_name``, ``rule``) from non-null `violated_constraint` results."""
    results = F.arrays_zip(
        F.lit(list(violations)).alias("column_name"),
        F.array(*violations.values()).alias("rule"),
    )
    return F.filter(results, lambda result: result["rule"].isNotNull())


def validate_rows(
    rows: DataFrame,
    parents: Mapping[str, DataFrame],
    rejection_rules: Mapping[str, Column],
) -> DataFrame:
    """Add the first matching rejection ``reason`` to each raw row, or null if the row is valid.

    ``parents`` maps each foreign key column to its parent table; for example, an unmatched
    ``user_id`` yields UNKNOWN_USER. The ``rejection_rules``, keyed by label, are checked next.
    """
    marked, foreign_key_rules = rows, {}
    for column, parent in parents.items():
        marked = mark_matches(marked, parent, [column], f"known_{column}")
        foreign_key_rules[f"UNKNOWN_{column.removesuffix('_id').upper()}"] = ~F.col(
            f"known_{column}"
        )
    return marked.select(
        *rows.columns,
        first_matching_label({**foreign_key_rules, **rejection_rules}).alias("reason"),
    )


def check_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing, too long and malformed values by table, column and rule.

    Columns not yet cast to their declared type are validated as text.
    """

    def check_table(name: str, rows: DataFrame) -> DataFrame:
        violations = _violations_by_column(rows, STORED_TABLES[name])
        invalid_rows = rows.where(F.coalesce(*violations.values()).isNotNull())
        return invalid_rows.select(
            F.lit(name).alias("table_name"), F.inline(column_violations(violations))
        )

    return (
        union_by_name(check_table(name, rows) for name, rows in tables.items())
        .groupBy("table_name", "column_name", "rule")
        .agg(F.count("*").alias("n_rows"))
    )


def enforce_column_constraints(rows: DataFrame, table: Table) -> DataFrame:
    """Return ``rows`` with a lazy assertion that fails the job on any `check_columns` violation."""
    violations = _violations_by_column(rows, table)
    error_message = F.coalesce(
        *(
            F.concat(F.lit(f"{table.name}.{name} is "), rule)
            for name, rule in violations.items()
        )
    )
    return rows.where(F.assert_true(error_message.isNull(), error_message).isNull())


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate primary and unique key values, ignoring keys that contain a null."""

    def find_duplicates(name: str, key: list[str]) -> DataFrame:
        candidates = tables[name].dropna(subset=key)
        if name == EVENTS.name:
            candidates = _filter_duplicate_id_blocks(candidates, EVENTS.primary_key)
        return (
            candidates.groupBy(key)
            .agg(F.count("*").alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(key)).alias("key_name"),
                F.concat_ws(",", *key).alias("key_value"),
                "n_rows",
            )
        )

    return union_by_name(
        find_duplicates(name, key)
        for name in tables
        for key in STORED_TABLES[name].keys
    )


def check_foreign_keys(
    tables: Mapping[str, DataFrame], parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return foreign key values missing from their parent table, with a row count for each.

    ``parents`` defaults to ``tables``. Each table is scanned once for all its foreign keys and
    aggregated by id before the join, so frequently referenced ids don't cause skew.
    """
    parents = parents or tables
    join_keys = ["column_name", "missing_id"]

    def find_orphans(name: str, fields: list[Field]) -> DataFrame:
        parent_ids = union_by_name(
            parents[field.parent].select(F.lit(field.name), field.name).toDF(*join_keys)
            for field in fields
        )
        return (
            tables[name]
            .unpivot([], [field.name for field in fields], *join_keys)
            .dropna()
            .groupBy(join_keys)
            .agg(F.count("*").alias("n_rows"))
            .join(parent_ids, join_keys, "left_anti")
            .select(F.lit(name).alias("table_name"), *join_keys, "n_rows")
        )

    foreign_keys = {name: STORED_TABLES[name].foreign_keys for name in tables}
    return union_by_name(
        find_orphans(name, fields) for name, fields in foreign_keys.items() if fields
    )


def find_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return all column, uniqueness and foreign key violations in the six tables, if any."""
    spark = next(iter(tables.values())).sparkSession
    checks = (check_columns, check_unique, check_foreign_keys)
    results = map_concurrently(spark, lambda check: materialize(check(tables)), checks)
    duplicates = results[check_unique].withColumns(
        {
            "column_name": F.col("key_name"),
            "rule": F.lit(DUPLICATE),
            "value": F.col("key_value"),
        }
    )
    orphans = results[check_foreign_keys].withColumns(
        {"rule": F.lit(ORPHAN), "value": F.col("missing_id").cast(TEXT)}
    )
    return union_by_name([results[check_columns], duplicates, orphans]).select(
        "table_name", "column_name", "rule", "value", "n_rows"
    )


def _violations_by_column(rows: DataFrame, table: Table) -> dict[str, Column]:
    def check_field(field: Field) -> Column:
        value = F.col(field.name)
        is_text = rows.schema[field.name].dataType != field.dtype
        return violated_constraint(
            field, value.cast(TEXT) if is_text else value, is_text
        )

    return {field.name: check_field(field) for field in table.fields}


def _filter_duplicate_id_blocks(rows: DataFrame, id_column: str) -> DataFrame:
    """Keep only rows in blocks of 64 ids that contain a duplicate id.

    Event ids are mostly consecutive, so only a count and a bit mask per block are shuffled.
    """
    blocks = rows.withColumn("block", F.shiftright(id_column, 6))
    has_duplicates = F.count("*") > F.bit_count(
        bit_mask(F.col(id_column).bitwiseAND(63))
    )
    duplicate_blocks = (
        blocks.groupBy("block").agg(has_duplicates.alias("repeated")).where("repeated")
    )
    return blocks.join(materialize(duplicate_blocks), "block", "left_semi")
