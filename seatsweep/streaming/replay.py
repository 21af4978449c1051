"""Replay recorded input through a streaming job, for backfills or testing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.policy import IdleRule
from seatsweep.scratch import scratch_folder
from seatsweep.session import map_concurrently
from seatsweep.sources.folders import Folder
from seatsweep.sources.store import Store, working_copy
from seatsweep.sources.tables import FileTables
from seatsweep.streaming.base import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay(
    job_type: type[StreamJob],
    tables: FileTables,
    rule: IdleRule | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> StreamJob:
    """Run the job over all of its input in batches, using a working copy of the tables.

    The job stops after each batch and a new instance resumes from the persisted state, as it
    would on a schedule. Returns the last job instance.
    """
    spark = tables.spark
    root = working_copy(tables).root
    landing = Folder(spark, scratch_folder(spark, "landing"))
    batches = {
        (name, batch_index): df
        for name in job_type.inputs
        for batch_index, df in enumerate(
            split_by_arrival(tables.read(name), num_batches)
        )
    }

    def stage_batch(batch_key: tuple[str, int]) -> None:
        name, batch_index = batch_key
        batches[batch_key].write.parquet(f"{landing.path}/{name}/_{batch_index}")

    map_concurrently(spark, stage_batch, batches)
    for batch_index in range(num_batches):
        for name in job_type.inputs:
            landing.publish(f"{name}/_{batch_index}", f"{name}/{batch_index}")
        job = job_type(Store(spark, root), rule)
        job.start(landing.path).awaitTermination()
    return job


def split_by_arrival(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into equal ranges of the first column, an increasing ID assigned by producers."""
    id_col = F.col(df.columns[0])
    min_id, max_id = df.agg(
        F.zeroifnull(F.min(id_col)), F.zeroifnull(F.max(id_col))
    ).first()
    bounds = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        df.where(id_col.between(start, end - 1))
        for start, end in zip(bounds, bounds[1:])
    ]
