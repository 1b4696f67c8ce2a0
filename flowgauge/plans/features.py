"""Plans for the full feature vector and for individual feature groups.

Each group is a projection of the full vector; Spark prunes the unused aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowgauge import schemas
from flowgauge.functions.addresses import address_scope
from flowgauge.operators import features
from flowgauge.schemas import RECEIVED, SENT
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.sinks.split_text import export_lines
from flowgauge.sources.tables import read_features, read_flows
from flowgauge.storage import new_work_dir


def host_minute_features(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute the 32 traffic features per file, host and minute from raw logs (the main job)."""
    return features.host_minute_features(read_flows(spark, data_dir, site))


def host_minute_groups(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count the flows aggregated into each feature row."""
    flow_count = (col(SENT.flows) + col(RECEIVED.flows)).alias("flow_count")
    return host_minute_features(spark, data_dir, site).select(
        *schemas.FEATURE_KEY, flow_count
    )


def host_scope(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Label each feature row with its host's scope, inner or outer."""
    scope = address_scope("keyIp", site).alias("scope")
    return host_minute_features(spark, data_dir, site).select(
        *schemas.FEATURE_KEY, scope
    )


def traffic_volume(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the total packets and bytes sent and received."""
    total_cols = (SENT.packets, SENT.bytes, RECEIVED.packets, RECEIVED.bytes)
    return _select_features(spark, data_dir, site, *total_cols)


def flow_size_range(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the minimum and maximum flow size in bytes."""
    size_cols = (SENT.min_size, SENT.max_size, RECEIVED.min_size, RECEIVED.max_size)
    return _select_features(spark, data_dir, site, *size_cols)


def flow_size_mean(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the mean bytes per flow, truncated to an integer."""
    return _select_features(spark, data_dir, site, SENT.mean_size, RECEIVED.mean_size)


def flow_size_std(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the standard deviation of flow size around the integer-truncated mean."""
    return _select_features(
        spark, data_dir, site, SENT.size_deviation, RECEIVED.size_deviation
    )


def flow_size_histogram(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count the flows in each of four disjoint size buckets."""
    return _select_features(
        spark, data_dir, site, *SENT.size_buckets, *RECEIVED.size_buckets
    )


def duration_stats(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the total and mean flow duration in seconds."""
    duration_cols = (
        SENT.total_seconds,
        SENT.mean_seconds,
        RECEIVED.total_seconds,
        RECEIVED.mean_seconds,
    )
    return _select_features(spark, data_dir, site, *duration_cols)


def duration_classes(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count long flows (over one second) and short flows (all others)."""
    count_cols = (
        SENT.long_flows,
        SENT.short_flows,
        RECEIVED.long_flows,
        RECEIVED.short_flows,
    )
    return _select_features(spark, data_dir, site, *count_cols)


def byte_rate(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return bytes per second averaged over the minute, as an integer."""
    return _select_features(spark, data_dir, site, SENT.byte_rate, RECEIVED.byte_rate)


def flow_counts(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count the flows sent and received."""
    return _select_features(spark, data_dir, site, SENT.flows, RECEIVED.flows)


def feature_csv_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Export the stored features as 34-field CSV, split by scope, and return the lines."""
    lines = features.format_feature_lines(read_features(spark, data_dir), site)
    export_lines(lines, output or new_work_dir(spark, "feature-lines"))
    return lines


def _select_features(
    spark: SparkSession, data_dir: str, site: Site, *names: str
) -> DataFrame:
    return host_minute_features(spark, data_dir, site).select(
        *schemas.FEATURE_KEY, *names
    )
