"""Parse and validate raw import batches, which hold JSON payloads for any of the six tables.

Each raw row has a ``target_table``, that table's ids in columns of the same name, and all other
values as text in ``payload``. All tables are processed in a single scan of the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import first_matching_label, mark_matches, union_by_name
from seatsweep.functions.text import json_fields, parse_as
from seatsweep.operators.integrity import (
    DUPLICATE,
    ORPHAN,
    column_violations,
    violated_constraint,
    default_text,
)
from seatsweep.schema import TABLE_LOAD_STAGES, ID, STORED_TABLES, Field, Table
from seatsweep.scratch import materialize
from seatsweep.session import map_concurrently

MALFORMED = "MALFORMED"
BAD_COLUMN = "BAD_COLUMN"
LOADED = "LOADED"


def apply_column_defaults(batch: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return the final text value and a ``defaulted`` flag per raw row and column with a default."""

    def resolve_defaults(table: Table) -> Column:
        return F.array(
            *(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    _raw_value(field, loaded_at).alias("final_value"),
                    (~_has_field(field)).alias("defaulted"),
                )
                for field in table.fields
                if field.default
            )
        )

    tables = [
        t for t in STORED_TABLES.values() if any(field.default for field in t.fields)
    ]
    relevant_rows = batch.where(
        F.col("target_table").isin([table.name for table in tables])
    )
    return _parse_payload(relevant_rows).select(
        "row_id", "target_table", F.inline(_dispatch_by_table(resolve_defaults, tables))
    )


def find_column_errors(batch: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return one row per missing, too long or wrongly typed value in the well-formed raw rows."""
    return _parse_payload(batch).select(
        "row_id", "target_table", F.inline(_column_violations(loaded_at))
    )


def with_incoming_ids(
    stored: Mapping[str, DataFrame], batch: DataFrame
) -> dict[str, DataFrame]:
    """Union each stored table's id columns with those of all its incoming raw rows."""

    def union_ids(table: Table) -> DataFrame:
        id_columns = [field.name for field in table.fields if field.dtype == ID]
        return union_by_name(
            [
                stored[table.name].select(id_columns),
                batch.where(_targets_table(table)).select(id_columns),
            ]
        )

    return {name: union_ids(STORED_TABLES[name]) for name in stored}


def with_incoming_keys(
    stored: Mapping[str, DataFrame], batch: DataFrame
) -> dict[str, DataFrame]:
    """Union each stored table's key columns with those of its well-formed incoming raw rows."""
    key_fields = {
        name: [table[column] for key in table.keys for column in key]
        for name, table in STORED_TABLES.items()
    }
    values = {
        field.name: (
            F.col(field.name) if field.dtype == ID else F.col("fields")[field.name]
        )
        for fields in key_fields.values()
        for field in fields
    }
    incoming = materialize(
        _parse_payload(batch).select(
            F.when(F.col("fields").isNotNull(), F.col("target_table")).alias(
                "target_table"
            ),
            *(value.alias(name) for name, value in values.items()),
        )
    )

    def union_keys(table: Table) -> DataFrame:
        key_columns = [field.name for field in key_fields[table.name]]
        return union_by_name(
            [stored[table.name], incoming.where(_targets_table(table))]
        ).select(key_columns)

    return {name: union_keys(STORED_TABLES[name]) for name in stored}


def validate_batch(
    batch: DataFrame, stored: Mapping[str, DataFrame], loaded_at: datetime
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Determine which raw rows can be loaded into the stored tables.

    Returns the accepted rows per table, typed and with defaults applied, and the ``outcome`` of
    every ``row_id``. Parent tables are validated before their children, so rejections cascade:
    rows that reference a rejected row are orphans.
    """
    typed_rows = materialize(_cast_and_validate(batch, loaded_at))
    valid_rows = typed_rows.where(F.col("outcome").isNull())
    outcomes = [typed_rows.dropna(subset=["outcome"])]
    accepted: dict[str, DataFrame] = {}

    def validate_table(table: Table) -> DataFrame:
        rows = valid_rows.where(_targets_table(table)).select(
            "row_id", "target_table", *table.columns
        )
        parents = {
            field.name: union_by_name([stored[field.parent], accepted[field.parent]])
            for field in table.foreign_keys
        }
        return materialize(_with_load_outcome(rows, table, stored[table.name], parents))

    for stage in TABLE_LOAD_STAGES:
        for table, validated in map_concurrently(
            batch.sparkSession, validate_table, stage
        ).items():
            accepted[table.name] = validated.where(F.col("outcome") == LOADED).select(
                table.columns
            )
            outcomes.append(validated)
    return accepted, union_by_name(
        rows.select("row_id", "target_table", "outcome") for rows in outcomes
    )


def _cast_and_validate(batch: DataFrame, loaded_at: datetime) -> DataFrame:
    """Cast all tables' columns and set ``outcome`` on rows that fail row-level validation."""
    fields = {
        field.name: field for table in STORED_TABLES.values() for field in table.fields
    }
    violations = F.col("faults")
    outcome = first_matching_label(
        {MALFORMED: violations.isNull(), BAD_COLUMN: F.size(violations) > 0}
    )
    values = {
        name: parse_as(_raw_value(field, loaded_at), field.dtype)
        for name, field in fields.items()
        if field.dtype != ID
    }
    return (
        _parse_payload(batch)
        .withColumns({"faults": _column_violations(loaded_at), **values})
        .withColumn("outcome", outcome)
        .drop("payload", "fields", "faults")
    )


def _with_load_outcome(
    rows: DataFrame, table: Table, stored: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the load ``outcome`` to one table's valid rows. Only the first row per key can load."""
    marked = rows
    has_parents = F.lit(True)
    is_unique = F.lit(True)
    for column, parent in parents.items():
        marked = mark_matches(marked, parent, [column], f"known_{column}")
        has_parents &= F.col(f"known_{column}")
    candidates = marked.where(has_parents)
    for index, key in enumerate(table.keys):
        existing_keys = stored.select(key).join(
            rows.select(key).distinct(), key, "left_semi"
        )
        first_per_new_key = (
            union_by_name([candidates.select(*key, "row_id"), existing_keys])
            .groupBy(key)
            .agg(
                F.min("row_id").alias("row_id"),
                F.bool_and(F.isnotnull("row_id")).alias("free"),
            )
            .where("free")
        )
        marked = mark_matches(marked, first_per_new_key, ["row_id"], f"owns_{index}")
        is_unique &= F.col(f"owns_{index}")
    outcome = F.when(~has_parents, ORPHAN).when(~is_unique, DUPLICATE).otherwise(LOADED)
    return marked.select(*rows.columns, outcome.alias("outcome"))


def _parse_payload(batch: DataFrame) -> DataFrame:
    return batch.withColumn("fields", json_fields(F.col("payload")))


def _targets_table(table: Table) -> Column:
    return F.col("target_table") == table.name


def _has_field(field: Field) -> Column:
    return F.map_contains_key("fields", field.name)


def _raw_value(field: Field, loaded_at: datetime) -> Column:
    """Return a field's id column or payload text. Defaults apply only to omitted fields."""
    if field.dtype == ID:
        return F.col(field.name)
    payload_value = F.col("fields")[field.name]
    if field.default is None:
        return payload_value
    return F.when(_has_field(field), payload_value).otherwise(
        default_text(field, loaded_at)
    )


def _column_violations(loaded_at: datetime) -> Column:
    @cache
    def check_field(field: Field) -> Column:
        return violated_constraint(
            field, _raw_value(field, loaded_at), is_text=field.dtype != ID
        )

    def check_table(table: Table) -> Column:
        return column_violations(
            {field.name: check_field(field) for field in table.fields}
        )

    return _dispatch_by_table(check_table, STORED_TABLES.values())


def _dispatch_by_table(
    build_expr: Callable[[Table], Column], tables: Iterable[Table]
) -> Column:
    """Select the expression for a row's target table; null for an unknown table or bad payload."""
    cases = (F.when(_targets_table(table), build_expr(table)) for table in tables)
    return F.when(F.col("fields").isNotNull(), F.coalesce(*cases))
