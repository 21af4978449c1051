"""Schemas and constraints for the six stored tables, and schemas for their raw inputs.

Parquet does not enforce constraints, so they are declared here as metadata. The integrity checks,
the loaders and the database writer are all driven by the same declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampType()
COST = DecimalType(10, 2)
MONEY = DecimalType(20, 2)

SEAT_KEY = ["subscription_id", "user_id"]
TEAM_TOOL_KEY = ["team_id", "tool_id"]

# Sentinel for columns that default to the load timestamp.
LOAD_TIME = "<load time>"


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is a string; ``parent`` is a foreign key's target table."""

    name: str
    dtype: DataType
    max_length: int | None = None
    required: bool = True
    default: str | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A stored table. The first field is the primary key; ``unique`` is an optional unique key."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def primary_key(self) -> str:
        return self.fields[0].name

    @property
    def keys(self) -> list[list[str]]:
        """The primary key and any unique key, each as a list of columns."""
        return [list(key) for key in ((self.primary_key,), self.unique) if key]

    @property
    def foreign_keys(self) -> list[Field]:
        """The foreign key fields. Each has the same name as its parent table's primary key."""
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        return _struct(**{field.name: field.dtype for field in self.fields})


def _struct(**types: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


TEAMS = Table(
    "teams",
    (
        Field("team_id", ID),
        Field("team_name", TEXT, 100),
        Field("created_at", TIME, required=False, default=LOAD_TIME),
    ),
)
USERS = Table(
    "users",
    (
        Field("user_id", ID),
        Field("team_id", ID, parent="teams"),
        Field("full_name", TEXT, 150),
        Field("email", TEXT, 150),
        Field("created_at", TIME, required=False, default=LOAD_TIME),
    ),
    unique=("email",),
)
TOOLS = Table(
    "tools",
    (
        Field("tool_id", ID),
        Field("tool_name", TEXT, 150),
        Field("vendor", TEXT, 150, required=False),
        Field("category", TEXT, 80),
    ),
    unique=("tool_name",),
)
SUBSCRIPTIONS = Table(
    "subscriptions",
    (
        Field("subscription_id", ID),
        Field("team_id", ID, parent="teams"),
        Field("tool_id", ID, parent="tools"),
        Field("plan_name", TEXT, 100, required=False),
        Field("monthly_cost", COST),
        Field("seats_purchased", INT, default="1"),
        Field("start_date", DATE),
        Field("status", TEXT, 20, default="ACTIVE"),
    ),
    unique=("team_id", "tool_id"),
)
SEATS = Table(
    "subscription_seats",
    (
        Field("seat_id", ID),
        Field("subscription_id", ID, parent="subscriptions"),
        Field("user_id", ID, parent="users"),
        Field("assigned_at", DATE),
    ),
    unique=("subscription_id", "user_id"),
)
EVENTS = Table(
    "usage_events",
    (
        Field("event_id", ID),
        Field("subscription_id", ID, parent="subscriptions"),
        Field("user_id", ID, parent="users"),
        Field("event_date", DATE),
        Field("event_type", TEXT, 20, default="LOGIN"),
    ),
)

# Stored tables in dependency order: foreign keys only reference tables in earlier stages.
TABLE_LOAD_STAGES = ((TEAMS, TOOLS), (USERS, SUBSCRIPTIONS), (SEATS, EVENTS))
STORED_TABLES = {table.name: table for stage in TABLE_LOAD_STAGES for table in stage}

RAW_SCHEMAS = {
    "usage_feed": _struct(
        ping_id=ID,
        subscription_id=ID,
        user_id=ID,
        event_date=TEXT,
        event_type=TEXT,
        received_at=TIME,
    ),
    "seat_changes": _struct(
        change_id=ID, subscription_id=ID, user_id=ID, change_type=TEXT, changed_at=TIME
    ),
    "subscription_changes": _struct(
        change_id=ID,
        team_id=ID,
        tool_id=ID,
        plan_name=TEXT,
        monthly_cost=COST,
        seats_purchased=INT,
        status=TEXT,
        changed_at=TIME,
    ),
    "import_rows": _struct(
        row_id=ID,
        target_table=TEXT,
        team_id=ID,
        user_id=ID,
        tool_id=ID,
        subscription_id=ID,
        seat_id=ID,
        event_id=ID,
        payload=TEXT,
    ),
    "team_roster": _struct(team_name=TEXT, member_no=INT),
    "tool_picks": _struct(pick_id=ID, team_name=TEXT, tool_name=TEXT, seat_price=COST),
}

SCHEMAS = {name: table.schema for name, table in STORED_TABLES.items()} | RAW_SCHEMAS
