"""Build token-group matrix rows and compare groups by Jaccard similarity.

A group contains a bounded number of similar token sets. Its row stores the union of their tokens
and encodes each member as indices into that union. Tokens are sorted by ascending frequency.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.llm.batches import Columns, map_batches
from seatsweep.llm.words import RaggedArray, sizes_to_offsets, concat_ranges

GROUP_KEY = ("cluster", "part")
GROUP_CONTENT_COLUMNS = ("nodes", "sizes", "token_union", "positions")
_MATRIX_ROW_SCHEMA = (
    "cluster long, part long, nodes array<long>, sizes array<int>, token_union array<long>, "
    "positions array<int>, token array<long>, reach array<long>, smallest array<long>"
)
# Number of tokens compared per block, which limits the size of the dense matrices.
_BLOCK_COLUMNS = 8192


def build_matrix(members_df: DataFrame, percent: int) -> DataFrame:
    """Aggregate rows of ``node`` and sorted ``tokens`` into one row per `GROUP_KEY`.

    Each row has `GROUP_CONTENT_COLUMNS` plus prefix-filter index entries for candidate lookup.
    ``token`` lists the prefix tokens, which could be the first token a member shares with a
    similar set. For each one, ``reach`` is the maximum size of such a set, and ``smallest`` is the
    size of the smallest member with that token in its prefix.
    """

    def build_rows(batch: pa.RecordBatch) -> Columns:
        columns = defaultdict(list, {name: batch[name] for name in GROUP_KEY})
        for group in batch["members"]:
            nodes, tokens = group.values.flatten()
            token_sets = RaggedArray(
                tokens.flatten().to_numpy(),
                sizes_to_offsets(tokens.value_lengths().to_numpy()),
            )
            for name, value in {
                "nodes": nodes.to_numpy(),
                **_build_matrix_row(token_sets, percent),
            }.items():
                columns[name].append(value)
        return columns

    members_agg = F.collect_list(F.struct("node", "tokens")).alias("members")
    return map_batches(
        members_df.groupBy(*GROUP_KEY).agg(members_agg), build_rows, _MATRIX_ROW_SCHEMA
    )


def open_groups(pairs: DataFrame, percent: int) -> DataFrame:
    """Return edges ``a``-``b`` connecting all similar members of groups ``left`` and ``right``.

    Both columns are structs of `GROUP_CONTENT_COLUMNS`. If ``right`` is null, ``left`` is compared
    with itself. Each pair produces fewer edges than it has members. ``cluster_a`` and
    ``cluster_b`` are passed through.
    """

    def build_edges(batch: pa.RecordBatch) -> Columns:
        edges = []
        for row_index, (left, right) in enumerate(zip(batch["left"], batch["right"])):
            left_group = _TokenGroup.of(left)
            right_group = _TokenGroup.of(right) if right.is_valid else left_group
            for root, *other_nodes in _find_connected_members(
                left_group, right_group, percent
            ):
                edges.extend((row_index, root, node) for node in other_nodes)
        row_indices, a, b = np.array(edges, np.int64).reshape(-1, 3).T.copy()
        passthrough_columns = {
            name: batch[name].take(row_indices) for name in ("cluster_a", "cluster_b")
        }
        return {**passthrough_columns, "a": a, "b": b}

    return map_batches(
        pairs, build_edges, "cluster_a long, cluster_b long, a long, b long"
    )


def _build_matrix_row(token_sets: RaggedArray, percent: int) -> dict[str, np.ndarray]:
    union, positions = np.unique(token_sets.values, return_inverse=True)
    prefix_sizes = token_sets.sizes * (100 - percent) // 100 + 1
    prefix_indices = concat_ranges(token_sets.bounds[:-1], prefix_sizes)
    sizes = np.repeat(token_sets.sizes, prefix_sizes)
    # Positional filter: the overlap cannot exceed the suffix starting at the first shared token.
    max_overlap = np.repeat(token_sets.bounds[1:], prefix_sizes) - prefix_indices
    tokens, token_indices = np.unique(
        token_sets.values[prefix_indices], return_inverse=True
    )
    max_match_sizes = np.zeros(len(tokens), np.int64)
    min_member_sizes = np.full(len(tokens), sizes.max())
    np.maximum.at(
        max_match_sizes, token_indices, max_overlap * (100 + percent) // percent - sizes
    )
    np.minimum.at(min_member_sizes, token_indices, sizes)
    return {
        "sizes": token_sets.sizes.astype(np.int32),
        "token_union": union,
        "positions": positions.astype(np.int32),
        "token": tokens,
        "reach": max_match_sizes,
        "smallest": min_member_sizes,
    }


@dataclass(frozen=True)
class _TokenGroup:
    nodes: np.ndarray
    union: np.ndarray
    members: RaggedArray

    @classmethod
    def of(cls, row: pa.StructScalar) -> _TokenGroup:
        nodes, sizes, union, positions = (
            row[name].values.to_numpy() for name in GROUP_CONTENT_COLUMNS
        )
        return cls(nodes, union, RaggedArray(positions, sizes_to_offsets(sizes)))

    def qualifying(
        self, shared_tokens: np.ndarray, percent: int
    ) -> tuple[np.ndarray, RaggedArray]:
        """Return members with enough overlap, and their tokens as indices into ``shared_tokens``.

        A member's overlap with a union is an upper bound on its overlap with any set in that union.
        """
        shared_indices = np.full(len(self.union), -1)
        shared_indices[np.searchsorted(self.union, shared_tokens)] = np.arange(
            len(shared_tokens)
        )
        member_tokens = RaggedArray(
            shared_indices[self.members.values], self.members.bounds
        )
        member_tokens = member_tokens.where(member_tokens.values >= 0)
        candidates = np.flatnonzero(
            100 * member_tokens.sizes >= percent * self.members.sizes
        )
        return candidates, member_tokens.take(candidates)


def _find_connected_members(
    left: _TokenGroup, right: _TokenGroup, percent: int
) -> Iterator[list[int]]:
    if left is right:
        shared_tokens = left.union[np.bincount(left.members.values) > 1]
    else:
        shared_tokens = np.intersect1d(left.union, right.union, assume_unique=True)
    left_indices, left_tokens = left.qualifying(shared_tokens, percent)
    if not len(left_indices):
        return
    right_indices, right_tokens = right.qualifying(shared_tokens, percent)
    overlap = np.zeros((len(left_indices), len(right_indices)), np.int64)
    for start in range(0, len(shared_tokens), _BLOCK_COLUMNS):
        end = min(start + _BLOCK_COLUMNS, len(shared_tokens))
        block = (
            _to_dense_block(left_tokens, start, end)
            @ _to_dense_block(right_tokens, start, end).T
        )
        overlap += block.astype(np.int64)
    union_sizes = (
        left.members.sizes[left_indices, None]
        + right.members.sizes[right_indices]
        - overlap
    )
    for left_mask, right_mask in _find_bipartite_components(
        100 * overlap >= percent * union_sizes
    ):
        yield np.union1d(
            left.nodes[left_indices[left_mask]], right.nodes[right_indices[right_mask]]
        ).tolist()


def _to_dense_block(member_tokens: RaggedArray, start: int, end: int) -> np.ndarray:
    block_tokens = member_tokens.where(
        (member_tokens.values >= start) & (member_tokens.values < end)
    )
    block = np.zeros((len(member_tokens.sizes), end - start), np.float32)
    block[block_tokens.rows, block_tokens.values - start] = 1
    return block


def _find_bipartite_components(
    adjacency: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        column_mask = adjacency[unvisited.argmax()]
        previous_count = 0
        while column_mask.sum() > previous_count:
            previous_count = column_mask.sum()
            row_mask = adjacency[:, column_mask].any(axis=1)
            column_mask = adjacency[row_mask].any(axis=0)
        unvisited &= ~row_mask
        yield row_mask, column_mask
