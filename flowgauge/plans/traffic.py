"""Plans for host, network and site-wide traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgauge.operators import (
    connections,
    features,
    host_series,
    networks,
    peers,
    traffic,
)
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.sources.tables import read_flows, read_records, read_table


def merged_host_minute_features(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute the 32 features from decoded records across files, to include late-arriving flows."""
    return features.compute_merged_host_minute_features(
        read_records(spark, data_dir), site
    )


def distinct_peer_counts(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute fan-out and fan-in per host and minute from distinct peers and ports, not flows."""
    return peers.distinct_peer_counts(read_records(spark, data_dir), site)


def daily_peer_churn(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count new, retained and dropped destinations per monitored host and day."""
    return peers.daily_peer_churn(read_records(spark, data_dir), site)


def packet_length_features(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute per-packet length statistics, as opposed to the standard per-flow features."""
    return host_series.packet_length_features(read_records(spark, data_dir), site)


def prorated_minute_traffic(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute bytes per monitored host and minute, prorating flows over the minutes they span."""
    return host_series.compute_prorated_minute_traffic(
        read_records(spark, data_dir), site
    )


def rolling_host_features(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute rolling 5- and 60-minute flow, byte and destination counts for each host-minute."""
    return host_series.compute_rolling_host_features(
        read_records(spark, data_dir), site
    )


def smoothed_host_baseline(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute an exponentially weighted moving average of each monitored host's send rate."""
    return host_series.smoothed_host_baseline(read_records(spark, data_dir), site)


def peak_concurrent_flows(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute each monitored host's peak number of concurrent flows and when it occurred."""
    return connections.compute_peak_concurrent_flows(
        read_records(spark, data_dir), site
    )


def two_way_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bidirectional connections from requests, replies and segments of long transfers."""
    return connections.two_way_connections(read_records(spark, data_dir))


def top_talkers(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find each hour's top ten inner and outer hosts by bytes from the raw logs."""
    return traffic.top_talkers(read_flows(spark, data_dir, site), site)


def border_traffic_series(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Aggregate inbound, outbound and internal traffic per collector and five-minute window."""
    text_flows = read_flows(spark, data_dir, site)
    decoded_flows = read_records(spark, data_dir)
    return traffic.border_traffic_series(
        {"text": text_flows, "decoded": decoded_flows}, site
    )


def traffic_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of addresses and ports per five-minute window."""
    return traffic.traffic_entropy(read_records(spark, data_dir))


def service_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by day, protocol and service port, with subtotals."""
    return traffic.service_traffic_rollup(read_records(spark, data_dir))


def subnet_peak_rates(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute daily p95 and peak rates per monitored subnet for capacity planning and billing."""
    return traffic.subnet_peak_rates(read_records(spark, data_dir), site)


def cidr_scoped_traffic(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Identify monitored hosts by CIDR block and by substring match, and report discrepancies."""
    cidr_blocks = read_table(spark, data_dir, "networks")
    return networks.cidr_scoped_traffic(
        read_records(spark, data_dir), cidr_blocks, site
    )


def network_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic between each pair of networks, using longest-prefix matching."""
    cidr_blocks = read_table(spark, data_dir, "networks")
    return networks.network_traffic_matrix(read_records(spark, data_dir), cidr_blocks)


def heavy_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter hosts and prefixes, excluding traffic of descendants already reported."""
    return networks.heavy_prefixes(read_records(spark, data_dir))
