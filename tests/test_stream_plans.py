"""A small micro-batch must not trigger a shuffle of the large tables it is joined with."""

import pytest

from seatsweep.policy import SNAPSHOT_RULE as RULE
from seatsweep.sources.store import working_copy
from seatsweep.streaming import change_logs, feed, idleness
from tests.builders import write_rows

ROWS = 20_000
SEAT = {"subscription_id": 7, "user_id": 7}
ONE_ROW = {
    "usage_events": {**SEAT, "event_date": "2024-01-01"},
    "usage_feed": {**SEAT, "user_id": 8, "event_date": "2024-07-01"},
    "seat_changes": {**SEAT, "change_type": "REMOVE"},
}


@pytest.fixture(scope="module")
def wide(make_tables):
    seats = [{"subscription_id": n, "user_id": n} for n in range(1, ROWS + 1)]
    return make_tables(
        users=[{}] * ROWS, subscriptions=[{}] * ROWS, subscription_seats=seats
    )


def shuffled_bytes(spark):
    """Return the total shuffle bytes written by the session's tasks so far."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.mark.parametrize(
    "job_type",
    [
        idleness.SeatLastUsed,
        idleness.IdleAlerts,
        feed.UnseatedUsage,
        feed.UsageIngest,
        change_logs.LastSeatFlags,
    ],
)
def test_single_row_batch_shuffles_under_one_byte_per_stored_row(
    wide, configure, tmp_path, job_type
):
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    (input_name,) = job_type.inputs
    write_rows(tmp_path / input_name / "row.parquet", input_name, [ONE_ROW[input_name]])
    job = job_type(working_copy(wide), RULE)
    bytes_before = shuffled_bytes(wide.spark)
    job.start(str(tmp_path)).awaitTermination()
    assert shuffled_bytes(wide.spark) - bytes_before < ROWS
    assert job.result().where("subscription_id = 7").count() == 1


def test_plain_join_shuffles_over_one_byte_per_stored_row(wide, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    bytes_before = shuffled_bytes(wide.spark)
    wide.seats.limit(1).join(wide.users, "user_id", "left_semi").collect()
    assert shuffled_bytes(wide.spark) - bytes_before > ROWS
