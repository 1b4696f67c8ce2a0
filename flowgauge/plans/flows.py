"""Plans that parse raw logs into typed flows and expose intermediate feature extraction steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgauge.functions import clock
from flowgauge.operators import features, parsing
from flowgauge.schemas import FEATURE_KEY
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.sources.tables import read_flows, read_lines
from flowgauge.storage import write_table


def parsed_flows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write the parsed flows. With ``strict``, fail on a malformed line and report it."""
    return write_table(read_flows(spark, data_dir, site, strict), output)


def rejected_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Quarantine the monitored lines that cannot be parsed, with their rejection reasons.

    With ``strict``, any rejected line fails the job after the write. The error reports the line
    and its file.
    """
    quarantined = write_table(
        parsing.rejected_lines(read_lines(spark, data_dir), site), output
    )
    if strict:
        parsing.filter_valid_lines(quarantined, strict=True).count()
    return quarantined


def flow_endpoints(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the source and destination address and port of each flow."""
    flows = read_flows(spark, data_dir, site)
    return flows.select("filename", "src_ip", "src_port", "dst_ip", "dst_port")


def oriented_flows(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the inner host, outer host and direction of each flow."""
    return parsing.orient_flows(read_flows(spark, data_dir, site), site)


def flow_end_minute(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Assign each flow to the minute in which it ends."""
    end_minute = clock.minute_label(clock.flow_end()).alias("tstamp")
    return read_flows(spark, data_dir, site).select(
        "filename", "start_ts", "duration_ms", end_minute
    )


def host_flows(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the flows aggregated into each feature row, for drill-down."""
    return features.get_host_flow_details(read_flows(spark, data_dir, site), site)


def flow_direction(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Flag each flow as sent or received for each of its two hosts."""
    return host_flows(spark, data_dir, site).select(
        *FEATURE_KEY, "peer_ip", "is_forward"
    )
