"""Exact Jaccard self-join on word shingles using a token-group matrix.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. A token unique to one node cannot contribute to any overlap. Counting these tokens in a slice of
   the matrix's columns bounds a node's overlap with all groups at once, which prunes most nodes.
3. The remaining nodes are partitioned by MinHash into groups of similar sets, and each group's
   token union is stored (`token_groups`).
4. Groups form a candidate pair if their rarest tokens overlap. A member's overlap with the other
   group's union bounds its similarity to all members of that group, so only qualifying members
   are compared.

No step introduces false negatives. Large clusters of near duplicates are split into groups of
bounded size, and groups already known to be connected are never compared. Shingles are compared
as hashes of at least 58 bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatsweep.functions.frames import (
    salted_block_join,
    skew_join_aggregate,
    union_by_name,
)
from seatsweep.graphs.clusters import with_connected_components
from seatsweep.llm.batches import (
    Columns,
    document_id,
    flat_map_texts,
    join_to_documents,
    text_hash,
    exclude_documents,
)
from seatsweep.llm.token_groups import (
    GROUP_CONTENT_COLUMNS,
    GROUP_KEY,
    build_matrix,
    open_groups,
)
from seatsweep.llm.words import WordSpans, hash_shingles
from seatsweep.scratch import materialize, materialize_lookup, materialize_result

# Percentage points by which the step 2 slice exceeds the share of tokens a similar set may lack.
_SLICE_MARGIN = 15
# A ranked token consists of its frequency level followed by this many bits of its hash.
_HASH_BITS = 58
# Keep trying new hubs while the last round linked this fraction of nodes in oversized families.
_MIN_HUB_YIELD = 0.1
_FINGERPRINT_COLUMNS = ["set_key", "set_check"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when the Jaccard similarity of their word shingle sets reaches ``percent``.

    Groups are limited to roughly ``group_members`` sets or ``group_tokens`` tokens. These limits
    bound task memory and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    group_members: int = 512
    group_tokens: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(f"Not a usable similarity: {self}")


def similar_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``text_hash`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component of similar
    documents. Words are split on ASCII whitespace, and A-Z is lowercased. Texts are never
    truncated, and a text shorter than a shingle counts as one shingle. Rows with null text, no
    words or a null id match nothing; those with a null id have no component. Rows that share an id
    are each compared by their own text. Other columns are ignored, and empty input returns no rows.
    """
    return materialize_result(lambda: _find_duplicate_components(docs, similarity))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate similar documents, keeping the row with the smallest ``doc_id`` per component.

    If that row is duplicated, one copy is kept. All columns and all rows with a null id are kept.
    """
    components = similar_components(docs, similarity)
    is_canonical = F.col("doc_id") == F.col("component_id")
    row_counts = components.groupBy(
        "doc_id", "text_hash", is_canonical.alias("is_first")
    ).count()
    is_duplicate = ~F.col("is_first") | (F.col("is_first") & (F.col("count") > 1))
    duplicate_keys = materialize_lookup(row_counts.where(is_duplicate))
    unique_docs = exclude_documents(docs, duplicate_keys)
    repeated_canonical_keys = duplicate_keys.where("is_first")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    canonical_copies, _ = join_to_documents(docs, repeated_canonical_keys, "left_semi")
    return unique_docs.union(canonical_copies.dropDuplicates(["doc_id", "text"]))


def _find_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    fingerprints = _build_shingle_sets(docs, similarity, 0, document_id(), text_hash())
    fingerprints = materialize(fingerprints.drop("tokens"))
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    nodes = materialize(
        fingerprints.where(is_matchable)
        .groupBy(*_FINGERPRINT_COLUMNS, "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    shingle_sets = _build_frequency_ordered_sets(
        docs, _find_candidate_nodes(docs, nodes, similarity), similarity
    )
    components = with_connected_components(
        nodes.drop("n_shingles"),
        "node",
        _build_similarity_edges(shingle_sets, similarity),
    )
    components = materialize(components)
    min_doc_ids = components.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    canonical_ids = skew_join_aggregate(components, min_doc_ids, "component").select(
        *_FINGERPRINT_COLUMNS, "first_id"
    )
    component_id = F.when(is_matchable, F.col("first_id")).otherwise(F.col("doc_id"))
    return fingerprints.join(canonical_ids, _FINGERPRINT_COLUMNS, "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), "text_hash"
    )


def _build_shingle_sets(
    docs: DataFrame,
    similarity: SimilarityConfig,
    slice_percent: int,
    *passthrough_cols: Column | str,
) -> DataFrame:
    """Compute each shingle set's size, 128-bit fingerprint and ``tokens`` in a hash range slice."""

    def shingle_batch(texts: pa.Array) -> tuple[np.ndarray, Columns]:
        word_hashes = WordSpans.between_spaces(pc.ascii_lower(texts)).hashes()
        shingle_sets = hash_shingles(
            word_hashes, similarity.shingle_words, short_as_one=True
        ).distinct()
        digests = b"".join(
            xxhash.xxh3_128_digest(shingle_sets[row]) for row in range(len(texts))
        )
        keys, checksums = np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()
        in_slice = (shingle_sets.values >> 32) < (slice_percent << 32) // 100
        return np.arange(len(texts)), {
            "n_shingles": shingle_sets.sizes,
            "set_key": keys,
            "set_check": checksums,
            "tokens": shingle_sets.where(in_slice).to_arrow(),
        }

    schema = "n_shingles long, set_key long, set_check long, tokens array<long>"
    return flat_map_texts(docs, shingle_batch, schema, *passthrough_cols)


def _find_candidate_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that have too few unique tokens to rule out a match."""
    max_missing_percent = 100 - similarity.percent
    unique_token_counts = (
        _build_shingle_sets(docs, similarity, max_missing_percent + _SLICE_MARGIN)
        .select("set_key", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last_holder"))
        .where(F.col("set_key") == F.col("last_holder"))
        .groupBy("set_key")
        .agg(F.count("*").alias("n_own"))
    )
    # Counts are keyed on half the fingerprint, so nodes with colliding keys cannot be pruned.
    is_unique_key = F.count("*").over(Window.partitionBy("set_key")) == 1
    is_pruned = is_unique_key & (
        100 * F.zeroifnull("n_own") > max_missing_percent * F.col("n_shingles")
    )
    flagged_nodes = nodes.join(unique_token_counts, "set_key", "left").withColumn(
        "is_settled", is_pruned
    )
    return flagged_nodes.where(~F.col("is_settled"))


def _build_frequency_ordered_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build each node's full token set, sorted from rare to common, and assign its ``family``.

    The family is the MinHash of the tokens at the set's median frequency level. Edits produce rarer
    tokens and boilerplate more common ones, so neither splits a family of near duplicates.
    """
    node_lookup = materialize_lookup(
        nodes.select("doc_id", "node", F.col("set_check").alias("wanted"))
    )
    texts = docs.select(document_id(), "text").join(node_lookup, "doc_id")
    shingle_sets = _build_shingle_sets(texts, similarity, 100, "node", "wanted")
    shingle_sets = shingle_sets.where(F.col("set_check") == F.col("wanted")).select(
        "node", "tokens"
    )
    shingle_sets = materialize(shingle_sets.dropDuplicates(["node"]))
    node_tokens = shingle_sets.select("node", F.explode("tokens").alias("token"))
    frequency_levels = (
        node_tokens.groupBy("token")
        .agg(F.floor(F.log2(F.count("*")) / 2).alias("level"))
        .where(F.col("level") > 0)
    )
    level_bits = F.shiftleft(F.zeroifnull("level"), _HASH_BITS)
    ranked_token = level_bits + F.shiftrightunsigned("token", 64 - _HASH_BITS)
    tokens = F.col("tokens")
    median_token = tokens[F.shiftright(F.size(tokens), 1)]
    median_level_tokens = F.filter(
        tokens, lambda token: F.shiftright(token, _HASH_BITS) == F.col("level")
    )
    return materialize(
        skew_join_aggregate(node_tokens, frequency_levels, "token", "left")
        .select("node", ranked_token.alias("token"))
        .repartition("node")
        .groupBy("node")
        .agg(F.sort_array(F.array_distinct(F.collect_list("token"))).alias("tokens"))
        .withColumn("level", F.shiftright(median_token, _HASH_BITS))
        .withColumn("typical", median_level_tokens)
        .select(
            "node",
            "tokens",
            F.col("typical")[0].alias("family"),
            F.size(tokens).alias("n_tokens"),
            (F.size(tokens) - 2 * F.size("typical")).alias("oddness"),
        )
    )


def _build_similarity_edges(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connected components as the full similarity graph."""
    hub_edges = _link_nodes_to_hubs(shingle_sets, similarity)
    matrix = materialize(
        build_matrix(
            _assign_groups(shingle_sets, hub_edges, similarity), similarity.percent
        )
    )
    self_pairs = matrix.where(
        ~_is_hub_cluster("cluster") & (F.size("nodes") > 1)
    ).select(
        F.col("cluster").alias("cluster_a"),
        F.col("cluster").alias("cluster_b"),
        F.struct(*GROUP_CONTENT_COLUMNS).alias("left"),
        F.when(F.lit(False), F.struct(*GROUP_CONTENT_COLUMNS)).alias("right"),
    )
    edge_dfs = [
        open_groups(self_pairs, similarity.percent),
        *_find_cross_group_edges(matrix, similarity.percent),
    ]
    return union_by_name(
        [hub_edges.toDF("a", "b"), *(edges.select("a", "b") for edges in edge_dfs)]
    )


def _required_group_count(similarity: SimilarityConfig) -> Column:
    groups_by_members = F.count("*") / similarity.group_members
    return F.ceil(
        F.greatest(groups_by_members, F.sum("n_tokens") / similarity.group_tokens)
    )


def _link_nodes_to_hubs(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return similar (``node``, ``hub``) pairs within families too large for one group.

    A family's first hub has the most median-frequency tokens and the fewest others, so it is
    usually the original text. Further hubs are sampled at random from the unlinked members until
    the match rate falls below ``_MIN_HUB_YIELD``.
    """
    overlap = F.size(F.array_intersect("tokens", "hub_tokens")).cast("long")
    total_size = F.col("n_tokens").cast("long") + F.size("hub_tokens")
    is_similar = (100 + similarity.percent) * overlap >= similarity.percent * total_size
    edge_dfs = [shingle_sets.select("node", F.col("node").alias("hub")).limit(0)]
    for attempt in count():
        rank = F.xxhash64("node", F.lit(attempt)) if attempt else "oddness"
        hubs = materialize_lookup(
            shingle_sets.groupBy("family")
            .agg(
                F.min(F.struct(rank, "node"))["node"],
                F.count("*"),
                _required_group_count(similarity),
            )
            .toDF("family", "node", "members", "parts")
            .where((F.col("parts") > 1) & (F.col("members") > 1))
        )
        member_count = hubs.agg(F.sum("members")).first()[0]
        if not member_count:
            break
        hub_sets = shingle_sets.join(hubs.select("node"), "node").select(
            "family", F.col("node").alias("hub"), F.col("tokens").alias("hub_tokens")
        )
        members = shingle_sets.join(materialize_lookup(hub_sets), "family")
        edge_dfs.append(materialize(members.where(is_similar).select("node", "hub")))
        shingle_sets = shingle_sets.join(edge_dfs[-1], "node", "left_anti")
        if attempt and edge_dfs[-1].count() < _MIN_HUB_YIELD * member_count:
            break
    return union_by_name(edge_dfs)


def _assign_groups(
    shingle_sets: DataFrame, hub_edges: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each set to a group, identified by a ``cluster`` and a size-bounded ``part`` of it.

    A cluster is either all nodes linked to one hub, with a negative id, or the rest of a family.
    """
    cluster = F.coalesce(F.bitwise_not("hub"), "family")
    members = shingle_sets.join(hub_edges, "node", "left").withColumn(
        "cluster", cluster
    )
    part_counts = members.groupBy("cluster").agg(
        _required_group_count(similarity).alias("parts")
    )
    large_clusters = materialize_lookup(part_counts.where(F.col("parts") > 1))
    part_id = F.when(
        ~F.col("node").eqNullSafe(F.col("hub")), F.pmod(F.xxhash64("node"), "parts")
    )
    return members.join(large_clusters, "cluster", "left").withColumn(
        "part", F.zeroifnull(part_id)
    )


def _is_hub_cluster(cluster_col: str) -> Column:
    return F.col(cluster_col) < 0


def _find_cross_group_edges(matrix: DataFrame, percent: int) -> list[DataFrame]:
    """Find edges between different groups by pairing clusters first, then their parts."""
    zipped = F.arrays_zip("token", "reach", "smallest")
    group_tokens = matrix.select(*GROUP_KEY, F.inline(zipped))
    cluster_tokens = materialize(
        group_tokens.groupBy("token", "cluster")
        .agg(F.max("reach"), F.min("smallest"), F.count("*"))
        .toDF("token", "cluster", "reach", "smallest", "parts")
    )
    a, b = F.col("cluster_a"), F.col("cluster_b")
    size_filter = F.expr("reach_a >= smallest_b AND reach_b >= smallest_a")
    needs_self_join = (a == b) & ~_is_hub_cluster("cluster_a") & (F.col("parts_a") > 1)
    cluster_cols = ["cluster_a", "cluster_b"]
    cluster_pairs = materialize(
        salted_block_join(
            _suffix_columns(cluster_tokens, "a"),
            _suffix_columns(cluster_tokens, "b"),
            "token",
        )
        .where(((a < b) | needs_self_join) & size_filter)
        .select("token", *cluster_cols)
    )

    # One edge is enough to merge two hub clusters, and the hubs' own groups likely contain it.
    hub_cluster_pairs = cluster_pairs.where(
        _is_hub_cluster("cluster_a") & _is_hub_cluster("cluster_b")
    )
    first_parts = {"part_a": F.lit(0).cast("long"), "part_b": F.lit(0).cast("long")}
    edge_dfs = []
    if not hub_cluster_pairs.isEmpty():
        hub_group_pairs = (
            hub_cluster_pairs.select(cluster_cols).distinct().withColumns(first_parts)
        )
        edge_dfs.append(materialize(_open(hub_group_pairs, matrix, percent)))
        cluster_pairs = skew_join_aggregate(
            cluster_pairs,
            edge_dfs[0].select(cluster_cols).distinct(),
            cluster_cols,
            "anti",
        )

    group_pairs = (
        cluster_pairs.join(_suffix_columns(group_tokens, "a"), ["token", "cluster_a"])
        .join(_suffix_columns(group_tokens, "b"), ["token", "cluster_b"])
        .where(((a < b) | (F.col("part_a") < F.col("part_b"))) & size_filter)
        .select(*cluster_cols, *first_parts)
        .distinct()
    )
    return [*edge_dfs, _open(materialize(group_pairs), matrix, percent)]


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(
        *(name if name == "token" else f"{name}_{suffix}" for name in df.columns)
    )


def _open(pairs: DataFrame, matrix: DataFrame, percent: int) -> DataFrame:
    """Join each pair to its groups and compare their members. Unpaired groups are not shuffled."""
    join_keys = {side: [f"{name}_{side}" for name in GROUP_KEY] for side in "ab"}
    paired_keys = union_by_name(
        pairs.select(key).toDF(*GROUP_KEY) for key in join_keys.values()
    ).distinct()
    groups = matrix.join(materialize_lookup(paired_keys), list(GROUP_KEY), "left_semi")
    groups = groups.select(*GROUP_KEY, F.struct(*GROUP_CONTENT_COLUMNS))
    with_left = pairs.join(groups.toDF(*join_keys["a"], "left"), join_keys["a"])
    return open_groups(
        with_left.join(groups.toDF(*join_keys["b"], "right"), join_keys["b"]), percent
    )
