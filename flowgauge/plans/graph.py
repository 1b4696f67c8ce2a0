"""Plans that analyse the host communication graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgauge.graph import communities, components, cores, pagerank, reach
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.sources.tables import read_records, read_table


def peer_swarms(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Group hosts into peer-to-peer swarms using connected components."""
    return components.peer_swarms(read_records(spark, data_dir), site)


def host_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts by their importance as destinations using PageRank."""
    return pagerank.host_pagerank(read_records(spark, data_dir))


def host_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's k-core number. Scanners have many peers but a low core number."""
    return cores.host_core_numbers(read_records(spark, data_dir))


def host_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected hosts as a basis for network segmentation."""
    return communities.host_communities(read_records(spark, data_dir))


def lateral_movement_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which hosts an intruder could have reached from incident hosts, and when."""
    tickets = read_table(spark, data_dir, "incidents")
    return reach.lateral_movement_reach(tickets, read_records(spark, data_dir))
