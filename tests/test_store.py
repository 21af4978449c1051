"""Store commits must be atomic and never modify existing files."""

from pathlib import Path
from shutil import copytree, ignore_patterns
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from seatsweep import scratch
from seatsweep.session import map_concurrently
from seatsweep.sources.folders import Folder
from seatsweep.sources.store import (
    Append,
    Replace,
    StaleStoreError,
    Store,
    Upsert,
    open_tables,
)
from tests.builders import make_df, sorted_values
from tests.comparison import get_physical_plan


def test_reopened_store_has_latest_tables_and_marks(spark, store):
    for number in range(5):
        store.commit(
            {"numbers": Append(spark.range(number, number + 1))}, marks={"last": number}
        )
    store.compact("numbers", newest=3)
    reopened = open_tables(spark, store.root)
    assert len(reopened.files("numbers").folders) == 3
    assert sorted_values(reopened.read("numbers")) == [(0,), (1,), (2,), (3,), (4,)]
    assert (reopened.mark("last"), reopened.version) == (4, store.version)


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    failing_df = store.seats.withColumn(
        "user_id", F.raise_error("disk full").cast("bigint")
    )
    changes = {
        "teams": Replace(store.teams.limit(0)),
        "subscription_seats": Replace(failing_df),
    }
    with pytest.raises(SparkRuntimeException, match="disk full"):
        store.commit(changes)
    reopened = Store(spark, store.root)
    assert (reopened.teams.count(), reopened.seats.count()) == (2, 16)


def test_commit_does_not_affect_existing_readers_or_source(edge, store):
    snapshot_df = store.seats
    store.commit({"subscription_seats": Replace(store.seats.where("user_id = 1"))})
    assert (store.seats.count(), snapshot_df.count(), edge.seats.count()) == (4, 16, 16)


def test_concurrent_writers_conflict_only_on_same_table_or_mark(spark, store):
    other_writer = Store(spark, store.root)
    store.commit({"teams": Replace(store.teams.limit(1))}, marks={"winner": "first"})
    with pytest.raises(StaleStoreError):
        other_writer.commit({"teams": Append(other_writer.teams)})
    with pytest.raises(StaleStoreError):
        other_writer.commit({}, marks={"winner": "second"})
    other_writer.commit({"users": Replace(other_writer.users.limit(2))})
    reopened = Store(spark, store.root)
    assert (reopened.teams.count(), reopened.users.count()) == (1, 2)
    assert reopened.mark("winner") == "first"


def test_store_can_be_copied_without_unused_folders(spark, tmp_path):
    store = Store(spark, str(tmp_path / "here"))
    store.commit({"numbers": Replace(spark.range(9))})
    store.stage("abandoned", spark.range(9))
    store.commit(
        {"numbers": Replace(store.stage("numbers", spark.range(2), folder_per="id"))}
    )
    unused = [Path(folder).name for folder in store.unused_folders()]
    copytree(tmp_path / "here", tmp_path / "there", ignore=ignore_patterns(*unused))
    numbers = Store(spark, str(tmp_path / "there")).read("numbers")
    assert len(unused) == 2 and sorted_values(numbers) == [(0,), (1,)]
    assert all("/there/" in file for file in numbers.inputFiles())


def test_append_rejects_schema_mismatch(store):
    with pytest.raises(ValueError, match="teams holds"):
        store.commit({"teams": Append(store.teams.withColumn("team_id", F.lit("one")))})


def test_unknown_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="invoices"):
        store.read("invoices")


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, store):
    def upsert(*rows):
        notes = make_df(spark, "key int, note string, _deleted boolean", rows)
        store.commit({"notes": Upsert(notes, ["key"])})

    initial_df = make_df(
        spark, "key int, note string", [(1, "a"), (1, "b"), (2, "c"), (3, "d")]
    )
    store.commit({"notes": Replace(initial_df)})
    upsert((1, "x", False), (2, None, True), (4, "y", None), (4, "z", None))
    upsert((1, "again", False))
    expected = [(1, "again"), (3, "d"), (4, "y"), (4, "z")]
    assert sorted_values(Store(spark, store.root).read("notes")) == expected
    assert (
        sorted_values(store.read("notes", only=make_df(spark, "key int", [(1,)])))
        == expected[:1]
    )
    store.compact("notes")
    assert sorted_values(store.read("notes")) == expected
    assert len(store.files("notes").folders) == 1


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_intermediates_use_checkpoint_dir_and_short_lived_ones_are_deleted(spark):
    retained = get_input_folder(scratch.materialize(spark.range(3)))
    with scratch.short_lived_intermediates():
        temp_dfs = map_concurrently(
            spark, lambda n: scratch.materialize(spark.range(n)), [1, 2]
        )
        temp_folders = [get_input_folder(df) for df in temp_dfs.values()]
        assert all(folder.exists() for folder in temp_folders)
    assert not any(folder.exists() for folder in temp_folders)
    assert retained.exists() and retained.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_store_is_marked_for_deletion_on_exit(spark, store):
    parent_folder = Folder(spark, store.root.rpartition("/")[0])
    assert parent_folder.file_system.cancelDeleteOnExit(parent_folder.location)


def test_materialized_result_is_readable_after_intermediates_are_deleted(spark):
    def build_result():
        intermediate_df = scratch.materialize(spark.range(3))
        folders.append(get_input_folder(intermediate_df))
        return intermediate_df.where("id > 0")

    folders = []
    assert sorted_values(scratch.materialize_result(build_result)) == [(1,), (2,)]
    assert not folders[0].exists()


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("n_rows", [3, 4])
def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch, n_rows):
    monkeypatch.setattr(scratch, "MAX_LOOKUP_ROWS", 3)
    joined = spark.range(9).join(scratch.materialize_lookup(spark.range(n_rows)), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == (
        n_rows == 3
    ) and joined.count() == n_rows


def test_cluster_session_requires_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session)
