"""Threat detection and investigation plans for security analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgauge.operators import detection, incidents, peers, services, triage
from flowgauge.operators.connections import two_way_connections
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.sources.tables import read_records, read_table
from flowgauge.storage import write_table


def scan_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that scan many hosts on one port, or many ports on one host."""
    return detection.detect_scans(read_records(spark, data_dir))


def flood_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect floods of small flows from many concurrent sources, with their victim and duration."""
    return detection.detect_floods(read_records(spark, data_dir))


def beaconing_pairs(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Detect monitored hosts that contact a service at regular intervals, as in C2 beaconing."""
    return detection.detect_beaconing(read_records(spark, data_dir), site)


def volume_spikes(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Detect minutes in which a monitored host sends far more than its baseline."""
    return detection.detect_volume_spikes(read_records(spark, data_dir), site)


def lopsided_uploads(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Detect monitored hosts that send far more to an external host than they receive from it."""
    return detection.detect_asymmetric_uploads(read_records(spark, data_dir), site)


def incident_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the peers that each ticket's host communicated with during the incident."""
    tickets = read_table(spark, data_dir, "incidents")
    return incidents.summarise_incident_contacts(tickets, read_records(spark, data_dir))


def similar_hosts(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find monitored hosts that share uncommon destinations, which may indicate a botnet or team."""
    return peers.similar_hosts(read_records(spark, data_dir), site)


def frequent_port_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of well-known services that hosts frequently use together."""
    return services.frequent_port_sets(read_records(spark, data_dir))


def alert_triage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write the detector alerts, merge them into cases, and match the cases to incident tickets."""
    alerts = write_table(
        triage.generate_alerts(read_records(spark, data_dir), site), output
    )
    tickets = read_table(spark, data_dir, "incidents")
    return triage.match_tickets(triage.merge_into_cases(alerts), tickets)


def service_inventory(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """List the services observed on monitored hosts and whether they respond to external clients."""
    connections = two_way_connections(read_records(spark, data_dir))
    return services.service_inventory(
        connections, read_table(spark, data_dir, "host_roles"), site
    )
