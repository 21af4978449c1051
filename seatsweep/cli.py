"""Command-line interface. Each subcommand is a function whose signature defines its arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from seatsweep.operators import report_lines
from seatsweep.operators.onboarding import Terms
from seatsweep.operators.provisioning import backdated_start
from seatsweep.operators.seat_log import REMOVE, has_change_type
from seatsweep.plans import audit as audits
from seatsweep.plans import (
    intake,
    loading,
    nightly,
    seats,
    subscriptions,
    transfers,
    usage,
)
from seatsweep.policy import DEFAULT_IDLE_DAYS, IdleRule, utc_now
from seatsweep.queries import named_queries
from seatsweep.session import build_session
from seatsweep.sources.jdbc import Database
from seatsweep.sources.store import (
    MissingTableError,
    StaleStoreError,
    Store,
    open_tables,
)
from seatsweep.sources.tables import FileTables, Tables
from seatsweep.streaming import change_logs, feed, idleness

PASSWORD_ENV_VAR = "SEATSWEEP_DB_PASSWORD"

STREAM_JOBS = {
    job.table: job
    for job in (
        feed.UsageIngest,
        feed.DailyToolUsage,
        feed.UnseatedUsage,
        feed.FeedHealth,
        idleness.SeatLastUsed,
        idleness.IdleWaste,
        idleness.IdleAlerts,
        change_logs.LastSeatFlags,
        change_logs.SeatActivation,
        change_logs.SpendSummary,
    )
}

_ARGUMENTS = {
    "store": {"help": "folder of the store"},
    "source": {"help": "folder of <table>.parquet inputs, or another store"},
    "folder": {"help": "folder of the files"},
    "batch_name": {
        "help": "a name for this input; the same name is never applied twice"
    },
    "checks": {
        "choices": [checks.value for checks in loading.Checks],
        "help": "on a first load",
    },
    "output": {"help": "new folder to write the result to"},
    "from_status": {"help": "reset only this status"},
    "month": {"type": date.fromisoformat, "help": "rebuild only the month of this day"},
    "buckets": {
        "type": int,
        "help": "keep seats and events in this many buckets by seat",
    },
    "first_night": {
        "type": date.fromisoformat,
        "help": "where a first run begins; default: as-of",
    },
    "table": {"help": "name of a table in the store"},
    "job": {"choices": STREAM_JOBS, "help": "the table to keep current"},
    "every": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "name": {"choices": named_queries(), "metavar": "name", "help": "see list-queries"},
    "url": {"help": "JDBC address"},
    "user": {"help": f"database user; the password is read from {PASSWORD_ENV_VAR}"},
}
_HANDLED_ERRORS = (
    MissingTableError,
    StaleStoreError,
    loading.IntegrityError,
    transfers.MigrationError,
)
_COMMANDS: list[Callable[..., None]] = []


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a subcommand. Parameters with a default become options."""
    _COMMANDS.append(function)
    return function


@command
def audit(
    store: Store,
    rule: IdleRule,
    source: Tables | None = None,
    checks: str = "refuse",
    output: str | None = None,
) -> None:
    """Load the store if empty, build reports, flag subscriptions, and optionally export as text."""
    audits.run_audit(store, rule, source, loading.Checks(checks)).show(vertical=True)
    if output:
        summary = store.read(audits.SPEND_SUMMARY)
        flagged = store.read(audits.FLAGGED_REPORT)
        reports = {
            "idle": report_lines.idle_lines(store.read(audits.IDLE_REPORT)),
            "overlaps": report_lines.overlap_lines(store.read(audits.OVERLAP_REPORT)),
            "flagged": report_lines.flagged_lines(summary, flagged),
        }
        for name, lines in reports.items():
            report_lines.export_report(lines, f"{output}/{name}")


@command
def audit_database(source: Tables, url: str, user: str, rule: IdleRule) -> None:
    """Flag subscriptions in a relational database using seats and events read from files."""
    transfers.audit_database(
        _build_database_client(source.spark, url, user), source, rule
    ).show()


@command
def migrate(store: Store, url: str, user: str, folder: str, rule: IdleRule) -> None:
    """Load an empty store from a relational database, verify it, and write reports on both."""
    database = _build_database_client(store.spark, url, user)
    transfers.migrate_from_database(database, store, rule, folder).show(vertical=True)


@command
def nights(
    store: Store, source: Tables, rule: IdleRule, first_night: date | None = None
) -> None:
    """Run pending nightly batches: apply source change logs and pings, then flag subscriptions."""
    results = nightly.run_nights(store, source, rule, first_night or rule.as_of)
    results.orderBy("night", ascending=False).show()


@command
def flag(store: Store, rule: IdleRule) -> None:
    """Flag active subscriptions for review when at least half their seats are idle."""
    print(f"{subscriptions.flag_idle_subscriptions(store, rule).changed} flagged")


@command
def reflag(store: Store, rule: IdleRule) -> None:
    """Clear all review flags and recompute them from current usage."""
    subscriptions.reset_and_reflag(store, rule).groupBy("outcome").count().show()


@command
def reset(store: Store, from_status: str | None = None) -> None:
    """Reset subscriptions to active status."""
    print(f"{subscriptions.reset_status(store, from_status).changed} reset")


@command
def reclaim(store: Store, rule: IdleRule) -> None:
    """Delete the idle seats of active subscriptions."""
    print(f"{seats.reclaim_idle_seats(store, rule).count()} seats reclaimed")


@command
def load(
    store: Store, source: Tables, checks: str = "refuse", buckets: int | None = None
) -> None:
    """Create and load the store unless it already has teams; optionally bucket it by seat."""
    if buckets:
        loading.arrange_by_seat(store, buckets)
    loading.load_if_empty(store, source, loading.Checks(checks))


@command
def truncate(store: Store) -> None:
    """Truncate the six core tables so that the next load starts from scratch."""
    loading.truncate_tables(store)


@command
def import_rows(store: Store, source: Tables, batch_name: str) -> None:
    """Append the source's import_rows, quarantining rows that fail validation."""
    outcomes = intake.load_import_batch(
        store, source.read("import_rows"), batch_name, utc_now()
    )
    outcomes.groupBy("outcome").count().show()


@command
def onboard(store: Store, source: Tables, batch_name: str) -> None:
    """Onboard the teams in the source's team_roster with their tool_picks."""
    now = utc_now()
    roster = source.read("team_roster")
    picks = source.read("tool_picks")
    terms = Terms(created_at=now, start_date=backdated_start(now.date()))
    print(
        f"{intake.onboard_teams(store, roster, picks, batch_name, terms).count()} subscriptions"
    )


@command
def remove_seats(store: Store, source: Tables) -> None:
    """Apply the seat removals in the source's seat_changes, ignoring assignments."""
    seats.remove_seats(
        store, source.read("seat_changes").where(has_change_type(REMOVE))
    )


@command
def add_seats(store: Store, source: Tables) -> None:
    """Add the assignments in the source's seat_changes, atomically per subscription."""
    results = seats.append_seat_batches(store, source.read("seat_changes"))
    results.groupBy("accepted").count().show()


@command
def apply_seat_changes(store: Store, source: Tables, batch_name: str) -> None:
    """Replay the source's seat_changes in order."""
    seats.apply_seat_changes(store, source.read("seat_changes"), batch_name)


@command
def merge_subscriptions(store: Store, source: Tables) -> None:
    """Upsert the source's subscription_changes: inserts, updates and cancellations."""
    merged = subscriptions.merge_subscription_changes(
        store, source.read("subscription_changes")
    )
    merged.groupBy("outcome").count().show()


@command
def ingest(store: Store, folder: str) -> None:
    """Append pings from new received_day=<date> CSV partitions to the usage log."""
    usage.ingest_usage_files(store, folder).orderBy(
        "received_day", ascending=False
    ).show()


@command
def summarise_usage(store: Store, month: date | None = None) -> None:
    """Aggregate the usage log by seat and month and store the result."""
    usage.compact_usage_log(store, month)


@command
def compact(store: Store, table: str) -> None:
    """Compact a table that has accumulated many small folders."""
    store.compact(table)


@command
def unused_folders(store: Store) -> None:
    """List unreferenced store folders left by older versions or interrupted jobs."""
    for folder in store.unused_folders():
        print(folder)


@command
def dump(source: Tables, folder: str) -> None:
    """Export the six core tables as CSV."""
    transfers.write_text_dump(source, folder)


@command
def restore(store: Store, folder: str) -> None:
    """Overwrite the six core tables from a CSV dump."""
    transfers.restore_text_dump(store, folder)


@command
def stream(
    job: str, store: Store, folder: str, rule: IdleRule, every: str | None = None
) -> None:
    """Run a streaming job that updates a table from new Parquet files in <folder>/<input>."""
    STREAM_JOBS[job](store, rule).start(folder, every).awaitTermination()


@command
def query(
    name: str, source: FileTables, rule: IdleRule, output: str | None = None
) -> None:
    """Run a named query without modifying its input, and write or preview the result."""
    function = named_queries()[name]
    options = {"rule": rule} if "rule" in inspect.signature(function).parameters else {}
    result = function(source.spark, source.root, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


@command
def list_queries() -> None:
    """List the named queries and their descriptions."""
    for name, function in named_queries().items():
        print(f"{name}: {function.__doc__}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("seatsweep").setLevel(logging.INFO)
    if "as_of" in arguments:
        arguments["rule"] = IdleRule(arguments.pop("as_of"), arguments.pop("idle_days"))
    for name, factory in (("store", Store), ("source", open_tables)):
        if arguments.get(name):
            spark = SparkSession.getActiveSession() or build_session()
            arguments[name] = factory(spark, arguments[name])
    try:
        arguments.pop("run")(**arguments)
    except _HANDLED_ERRORS as error:
        raise SystemExit(str(error)) from error


def _build_database_client(spark: SparkSession, url: str, user: str) -> Database:
    return Database(spark, url, user, os.environ.get(PASSWORD_ENV_VAR, ""))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "seatsweep", description="Audit software subscriptions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _COMMANDS:
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=function)
        for parameter in inspect.signature(function).parameters.values():
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "rule":
        parser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=utc_now().date(),
            help="default: today",
        )
        parser.add_argument(
            "--idle-days",
            type=int,
            default=DEFAULT_IDLE_DAYS,
            help="default: %(default)s",
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **_ARGUMENTS[parameter.name])
    else:
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            option, default=parameter.default, **_ARGUMENTS[parameter.name]
        )
