"""Plans for approximate aggregation and sampling of the decoded records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgauge.operators import sketches
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.sources.tables import read_records
from flowgauge.storage import write_table


def approx_distinct_peers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write a compact sketch per host and day, then estimate distinct destinations from them."""
    daily_sketches = sketches.build_daily_peer_sketches(
        read_records(spark, data_dir), site
    )
    return sketches.estimate_peers(
        write_table(daily_sketches, output, partition_by=["flow_date"])
    )


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of flow size, packet count and duration per protocol."""
    return sketches.estimate_flow_quantiles(read_records(spark, data_dir))


def approx_heavy_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter host pairs by flow count without counting every pair."""
    return sketches.find_heavy_hitter_conversations(read_records(spark, data_dir))


def size_weighted_flow_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample flows weighted by size, retaining all large flows and keeping byte totals unbiased."""
    return sketches.sample_flows_by_size(read_records(spark, data_dir))
