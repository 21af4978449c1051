"""Named queries that run the graph analyses on a directory of tables or a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatsweep.graphs import clusters, switches
from seatsweep.graphs.similar_teams import similar_teams
from seatsweep.sources.store import open_tables


def team_sharing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of teams to review together, since cutting one's seats affects the others."""
    return clusters.team_sharing_clusters(open_tables(spark, data_dir))


def tool_switch_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tools by user switches from competing tools to find candidates for standardization."""
    tables = open_tables(spark, data_dir)
    switch_counts = switches.tool_switches(
        tables.events, tables.subscriptions, tables.tools
    )
    return switches.rank_tools(switch_counts, tables.tools)


def approx_similar_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of teams with similar tool stacks as candidates for joint purchasing."""
    return similar_teams(open_tables(spark, data_dir).subscriptions)
