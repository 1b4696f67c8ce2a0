"""Interval operations on flows: peak concurrency and sessionization into connections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    nullif,
    struct,
    xxhash64,
)

from flowgauge.functions import clock
from flowgauge.functions.addresses import is_monitored, has_monitored_endpoint
from flowgauge.functions.numbers import narrow, wide_total
from flowgauge.functions.rows import explode_records, if_else, record
from flowgauge.settings import DEFAULT_SITE, Site

# Direction-independent key for a pair of endpoints. The hash comes first because Spark's sorter
# compares an eight-byte key prefix, and IP addresses often share their leading bytes.
ENDPOINT_PAIR = {
    "pair_hash": "bigint",
    **dict.fromkeys(("low_ip", "low_port", "high_ip", "high_port"), "string"),
}


def with_endpoint_pair(flows: DataFrame) -> DataFrame:
    """Add the ``ENDPOINT_PAIR`` columns and ``from_low``, true if the low endpoint is the source."""
    from_low = record(ip="src_ip", port="src_port") <= record(
        ip="dst_ip", port="dst_port"
    )
    endpoint_columns = {
        "low_ip": if_else("from_low", "src_ip", "dst_ip"),
        "low_port": if_else("from_low", "src_port", "dst_port"),
        "high_ip": if_else("from_low", "dst_ip", "src_ip"),
        "high_port": if_else("from_low", "dst_port", "src_port"),
    }
    keyed_flows = flows.withColumn("from_low", from_low).withColumns(endpoint_columns)
    return keyed_flows.withColumn("pair_hash", xxhash64(*endpoint_columns))


def assign_run_ids(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Sessionize intervals by key, adding a ``run`` ID.

    The ID increments when an interval starts more than ``max_gap`` after all earlier ones end.
    ``intervals`` must have ``start`` and ``end`` in microseconds. Each key is sorted in one task,
    so callers pre-aggregate by time bucket to limit a key's rows to the number of buckets.
    """
    key_window = Window.partitionBy(*keys).orderBy("start")
    max_previous_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens_run", col("start") > max_previous_end + max_gap)
        .withColumn("run", count_if("opens_run").over(key_window))
        .drop("opens_run")
    )


def compute_peak_concurrent_flows(
    records: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute each monitored host's peak concurrent flow count and when it was first reached.

    A flow is open during the half-open interval [start, end). A sweep line over start and end
    events runs within each minute, then a running sum across minutes adds the flows already open
    at the start of each minute. Events are pre-aggregated by timestamp, so window partitions are
    bounded by the number of distinct timestamps rather than the number of flows.
    """
    events = explode_records(
        record(instant=clock.timestamp_to_micros("start_ts"), change=1),
        record(instant=clock.flow_end(), change=-1),
    )
    deltas = (
        records.filter(has_monitored_endpoint(site) & (col("duration_ms") > 0))
        .select("record_id", "start_ts", "duration_ms", "src_ip", "dst_ip")
        .distinct()
        .withColumn("host_ip", explode(array("src_ip", nullif("dst_ip", "src_ip"))))
        .filter(is_monitored("host_ip", site))
        .select("host_ip", events)
        .groupBy("host_ip", "instant")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("opened")
        )
        .withColumn("minute", clock.floor_to_window("instant", clock.MINUTE))
    )
    minute_window = Window.partitionBy("host_ip", "minute").orderBy("instant")
    first_peak_time = min_by("instant", struct(-col("level"), "instant"))
    minute_stats = (
        deltas.withColumn("level", F.sum("change").over(minute_window))
        .groupBy("host_ip", "minute")
        .agg(
            F.sum("change").alias("change"),
            F.sum("opened").alias("opened"),
            F.max("level").alias("level"),
            first_peak_time.alias("instant"),
        )
    )
    host_window = Window.partitionBy("host_ip").orderBy("minute")
    open_at_minute_start = F.sum("change").over(host_window) - col("change")
    return (
        minute_stats.withColumn("level", col("level") + open_at_minute_start)
        .groupBy("host_ip")
        .agg(
            F.sum("opened").alias("flow_count"),
            F.max("level").alias("peak_flows"),
            clock.micros_to_timestamp(first_peak_time).alias("peak_at"),
        )
    )


def two_way_connections(records: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Sessionize requests, replies and segments of long transfers into bidirectional connections.

    Flows with the same protocol and endpoint pair share a connection until one starts more than
    ``max_gap_seconds`` after all earlier ones have ended. The source of the first flow is the
    client.

    Flows that start in the same ``max_gap_seconds`` time bucket always share a connection, so
    they are pre-aggregated and only the buckets need sorting.
    """
    max_gap = max_gap_seconds * clock.SECOND
    from_low = col("from_low")
    start = clock.timestamp_to_micros("start_ts")
    end = start + greatest("duration_ms", lit(0)) * clock.MILLISECOND
    keys = [*ENDPOINT_PAIR, "protocol"]
    flows = (
        with_endpoint_pair(records)
        .select(
            *keys,
            from_low,
            "record_id",
            start.alias("start"),
            end.alias("end"),
            "bytes",
        )
        .distinct()
    )
    aggregates = {
        "low_flows": count_if(from_low),
        "low_bytes": wide_total("bytes", from_low),
        "high_flows": count_if(~from_low),
        "high_bytes": wide_total("bytes", ~from_low),
    }
    buckets = flows.groupBy(
        *keys, clock.floor_to_window("start", max(max_gap, 1)).alias("slot")
    ).agg(
        F.min(struct("start", "record_id", from_low)).alias("first"),
        F.max("end").alias("end"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )

    def build_role_columns(*fields: str) -> list[Column]:
        return [
            if_else(from_low, f"{side}_{field}", f"{other_side}_{field}").alias(
                f"{role}_{field}"
            )
            for role, side, other_side in (
                ("client", "low", "high"),
                ("server", "high", "low"),
            )
            for field in fields
        ]

    return (
        assign_run_ids(buckets.withColumn("start", col("first.start")), keys, max_gap)
        .groupBy(*keys, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            min_by("first.record_id", "start").alias("record_id"),
            min_by("first.from_low", "start").alias("from_low"),
            *(narrow(F.sum(name)).alias(name) for name in aggregates),
        )
        .select(
            "record_id",
            "protocol",
            *build_role_columns("ip", "port"),
            clock.micros_to_timestamp("start").alias("start_ts"),
            clock.micros_to_timestamp("end").alias("end_ts"),
            *build_role_columns("flows", "bytes"),
        )
    )
