"""Pack tokenized pieces into training sequences to reduce padding.

Spark computes a histogram of piece lengths, `packing_plan` converts it into packing strategies,
and Spark assigns the n-th piece of each length to the n-th slot for that length. Pieces are never
split further, so a document that fits the context window stays intact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatsweep.functions.ordering import sort_within_groups, group_row_number
from seatsweep.llm.batches import temp_column_name
from seatsweep.llm.packing_plan import PackingStrategy, plan_sequences
from seatsweep.llm.tokenizing import TOKEN_ID_DTYPE
from seatsweep.scratch import materialize

# Round lengths up into at most this many classes to bound the size of the broadcast packing plan.
LENGTH_CLASSES = 512
_SLOT_COLUMNS = ("units", "first_rank", "end_rank", "per_sequence", "first_sequence")


def pack_pieces(pieces: DataFrame, max_length: int, depth: int = 3) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and hold at most ``max_length`` tokens, contiguous from offset 0.
    ``depth`` is the maximum number of pieces in a least-squares strategy. Within a length class,
    slots are assigned in ``doc_id`` and ``start`` order, nulls first; duplicate rows get separate
    slots. Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are
    preserved. Empty input returns no rows. Raises `ValueError` if any length is outside 1 to
    ``max_length``.
    """
    id_col = temp_column_name()
    pieces = pieces.drop("sequence_id", "offset")
    pieces = materialize(pieces.withColumn(id_col, F.monotonically_increasing_id()))
    n_classes = min(max_length, LENGTH_CLASSES)
    length_class = F.when(
        F.col("length").between(1, max_length),
        F.ceil(F.col("length") * n_classes / max_length),
    )
    binned = pieces.select(
        id_col, "doc_id", "start", "length", F.zeroifnull(length_class).alias("units")
    )

    histogram = np.zeros(n_classes + 1, np.int64)
    for size, count in binned.groupBy("units").count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces are not 1 to {max_length} tokens long")
    slot_rows = np.array(list(_iter_slots(plan_sequences(histogram, depth))), np.int64)
    columns = slot_rows.reshape(-1, len(_SLOT_COLUMNS)).T.copy()
    slots = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, columns)))
    )

    ranked = (
        sort_within_groups(binned, ["doc_id", "start", id_col], ["units"])
        .scan(rank=group_row_number())
        .rows
    )
    slot_index = F.col("rank") - 1 - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("units"), "rank")
    assignments = (
        ranked.join(F.broadcast(slots), "units")
        .where(
            (F.col("rank") > F.col("first_rank")) & (F.col("rank") <= F.col("end_rank"))
        )
        .withColumn("sequence_id", sequence_id)
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
        .select(id_col, "sequence_id", "offset")
    )
    return pieces.join(assignments, id_col).drop(id_col)


def assemble_sequences(packed: DataFrame, max_length: int, pad_id: int) -> DataFrame:
    """Return ``n_tokens``, padded ``ids`` and ordered ``pieces`` for each ``sequence_id``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    n_bytes = (
        padded_length(F.col("n_tokens"), max_length) * TOKEN_ID_DTYPE.itemsize
    ).cast("int")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            token_ids, n_bytes, F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def padded_length(n_tokens: Column, max_length: int) -> Column:
    """Return ``n_tokens`` if it is a power of two, otherwise ``max_length``."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(max_length)


def _iter_slots(plan: Counter[PackingStrategy]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks for each strategy and length, as `_SLOT_COLUMNS` rows."""
    assigned: Counter[int] = Counter()
    first_sequence = 0
    for strategy, repeats in sorted(plan.items(), reverse=True):
        for units, count in Counter(strategy).items():
            yield units, assigned[units], assigned[
                units
            ] + count * repeats, count, first_sequence
            assigned[units] += count * repeats
        first_sequence += repeats
