"""Parse raw log lines into typed flows.

A flow line has date, time, duration in seconds, protocol, source, an optional arrow, destination,
packets, bytes and optionally a flow count, padded with spaces::

    2024-02-28 21:00:15.118   0.154 TCP  10.202.113.1:47402 ->  198.51.100.9:443   5  1.5 M   1

All transformations here are row-level built-in expressions, so they need no shuffle and work on
both batch and streaming DataFrames.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat_ws,
    format_string,
    get,
    isnotnull,
    isnull,
    size,
    when,
)

from flowgauge import schemas
from flowgauge.functions import clock, tokens
from flowgauge.functions.addresses import is_monitored
from flowgauge.functions.filenames import is_log_name
from flowgauge.functions.rows import pushdown_barrier, if_else
from flowgauge.settings import DEFAULT_SITE, Site

FIELDS = (
    "date",
    "time",
    "duration",
    "protocol",
    "src",
    "dst",
    "packets",
    "bytes",
    "flows",
)


def filter_monitored_lines(lines: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the flow log lines that mention a monitored network, including malformed ones.

    This cheap filter runs before parsing and also removes header and summary lines.
    """
    return lines.filter(is_log_name() & is_monitored("value", site))


def validate_lines(lines: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add each line's typed fields and ``reason``, its first validation error or null if valid.

    The raw field values remain available as ``packets_text``, ``bytes_text`` and so on.
    """
    raw_cols = {name: col(f"{name}_text") for name in FIELDS}
    typed_cols = {
        "start_ts": clock.parse_timestamp(
            concat_ws(" ", raw_cols["date"], raw_cols["time"])
        ),
        "duration_ms": tokens.parse_milliseconds(raw_cols["duration"]),
        "protocol": raw_cols["protocol"],
        "src_ip": tokens.endpoint_address(raw_cols["src"]),
        "src_port": tokens.endpoint_port(raw_cols["src"]),
        "dst_ip": tokens.endpoint_address(raw_cols["dst"]),
        "dst_port": tokens.endpoint_port(raw_cols["dst"]),
        "packets": tokens.parse_count(raw_cols["packets"], site.units),
        "bytes": tokens.parse_count(raw_cols["bytes"], site.units),
        "flows": tokens.parse_count(raw_cols["flows"], site.units),
    }
    return (
        lines.withColumn("words", tokens.split_words(col("value")))
        .withColumn("tokens", tokens.normalize_tokens(col("words"), site.units))
        .withColumns(
            {f"{name}_text": get("tokens", i) for i, name in enumerate(FIELDS)}
        )
        .withColumns(typed_cols)
        .withColumn("reason", pushdown_barrier(_first_validation_error()))
        .drop("words", "tokens")
    )


def _first_validation_error() -> Column:
    endpoint_cols = ("src_ip", "src_port", "dst_ip", "dst_port")
    rules = [
        ("token_count", size("tokens").between(len(FIELDS) - 1, len(FIELDS))),
        ("start", isnotnull("start_ts")),
        ("duration", clock.flow_end() <= clock.datetime_to_micros(datetime.max)),
        *(("endpoint", col(name) != "") for name in endpoint_cols),
        ("count", isnotnull("packets") & isnotnull("bytes")),
    ]
    return coalesce(
        *(when(is_valid, None).otherwise(reason) for reason, is_valid in rules)
    )


def filter_valid_lines(validated_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the lines that passed validation. With ``strict``, an invalid line fails the job."""
    is_valid = isnull("reason")
    if strict:
        message = format_string(
            "malformed line (%s) in %s: %s", "reason", "filename", "value"
        )
        is_valid = isnull(assert_true(is_valid, message))
    return validated_lines.filter(is_valid)


def filter_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, each with its rejection reason."""
    return validated_lines.filter(isnotnull("reason")).select(*schemas.REJECTS)


def parse_flows(
    lines: DataFrame, site: Site = DEFAULT_SITE, strict: bool = False
) -> DataFrame:
    """Parse each valid monitored line into a typed flow, without deduplicating."""
    validated_df = validate_lines(filter_monitored_lines(lines, site), site)
    return filter_valid_lines(validated_df, strict).select(*schemas.FLOWS)


def rejected_lines(lines: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the monitored lines that :func:`parse_flows` rejects."""
    return filter_rejected_lines(
        validate_lines(filter_monitored_lines(lines, site), site)
    )


def orient_flows(flows: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Map source and destination to inner and outer endpoints. The source is inner if monitored."""
    is_outbound = is_monitored("src_ip", site)
    return flows.select(
        "filename",
        "start_ts",
        "protocol",
        if_else(is_outbound, "src_ip", "dst_ip").alias("inner_ip"),
        if_else(is_outbound, "src_port", "dst_port").alias("inner_port"),
        if_else(is_outbound, "dst_ip", "src_ip").alias("outer_ip"),
        if_else(is_outbound, "dst_port", "src_port").alias("outer_port"),
        is_outbound.alias("outbound"),
        "packets",
        "bytes",
    )
