"""Per-minute time series for monitored hosts, computed from decoded records.

Flows are aggregated by minute before any window function runs, so even the busiest host
contributes at most 1,440 rows per day to a window partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from flowgauge.functions import clock
from flowgauge.functions.addresses import is_monitored
from flowgauge.functions.numbers import (
    div,
    adjacent_differences,
    narrow,
    total,
    weighted_stddev,
    wide_total,
    zero_below,
)
from flowgauge.functions.rows import (
    explode_endpoints,
    direction_name,
    explode_records,
    record,
)
from flowgauge.operators.features import SIZE_LIMITS
from flowgauge.settings import DEFAULT_SITE, Site

# A reported flow duration of more than a day indicates a clock error.
MAX_SPREAD_MS = 86_400_000

# At this weight, even a 64-bit byte count is lost to rounding when added to one byte in a double.
_NEGLIGIBLE_WEIGHT = 1e-40


def compute_sent_bytes_per_minute(
    records: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Sum ``sent_bytes`` as a wide decimal per monitored ``host_ip`` and flow end ``minute``.

    Minutes with no bytes sent are omitted.
    """
    return (
        records.filter(is_monitored("src_ip", site) & (col("bytes") > 0))
        .groupBy(
            col("src_ip").alias("host_ip"),
            clock.flow_end_window(clock.MINUTE).alias("minute"),
        )
        .agg(wide_total("bytes").alias("sent_bytes"))
    )


def packet_length_features(records: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute packet length statistics per monitored host, flow end minute and direction.

    The standard features measure bytes per flow. Here each packet is assumed to have its flow's
    mean packet length, so flows are weighted by packet count.
    """
    length = col("length")
    total_packets = wide_total("packets")
    truncated_length = div("bytes", "packets")
    weight = col("packets").cast("double")
    cumulative_counts = (
        wide_total("packets", truncated_length < limit) for limit in SIZE_LIMITS
    )
    bucket_counts = map(
        narrow, adjacent_differences([*cumulative_counts, total_packets])
    )
    bucket_names = [
        *(f"under_{limit}" for limit in SIZE_LIMITS),
        f"from_{SIZE_LIMITS[-1]}",
    ]
    return (
        records.filter((col("packets") > 0) & (col("bytes") >= 0))
        .select(
            "*", (col("bytes") / col("packets")).alias("length"), explode_endpoints()
        )
        .filter(is_monitored("host_ip", site))
        .groupBy(
            "host_ip",
            clock.micros_to_timestamp(clock.flow_end_window(clock.MINUTE)).alias(
                "minute_start"
            ),
            direction_name().alias("direction"),
        )
        .agg(
            narrow(total_packets).alias("packets"),
            (total_packets.cast("double") / 60).alias("packets_per_second"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            (F.sum(col("bytes").cast("double")) / total_packets).alias("mean_length"),
            zero_below(weighted_stddev(length, weight), 0.001).alias("std_length"),
            *(
                count.alias(name)
                for name, count in zip(bucket_names, bucket_counts, strict=True)
            ),
        )
    )


def compute_prorated_minute_traffic(
    records: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute bytes per monitored host and minute, prorating each flow evenly over its duration.

    A flow with an implausible duration is attributed entirely to its end minute. Flows that cover
    the same minutes are pre-aggregated to avoid exploding each long flow separately.
    """
    is_prorated = col("duration_ms").between(1, MAX_SPREAD_MS)
    start, end, first_minute, last_minute = (
        col(name) for name in ("start", "end", "first", "last")
    )
    rate = col("bytes") / (end - start)
    interval_totals = (
        records.filter(col("bytes") > 0)
        .select(
            when(is_prorated, clock.timestamp_to_micros("start_ts"))
            .otherwise(clock.flow_end())
            .alias("start"),
            (clock.flow_end() + when(is_prorated, 0).otherwise(1)).alias("end"),
            "bytes",
            explode_endpoints(),
        )
        .filter(is_monitored("host_ip", site))
        .withColumn("first", clock.floor_to_window(start, clock.MINUTE))
        .withColumn("last", clock.floor_to_window(end - 1, clock.MINUTE))
        .groupBy("host_ip", "sent", "first", "last")
        .agg(
            F.sum(col("bytes").cast("double")).alias("in_only"),
            F.sum(rate * (first_minute + clock.MINUTE - start)).alias("in_first"),
            F.sum(rate * clock.MINUTE).alias("in_between"),
            F.sum(rate * (end - last_minute)).alias("in_last"),
        )
    )
    prorated_bytes = (
        when(first_minute == last_minute, col("in_only"))
        .when(col("minute") == first_minute, col("in_first"))
        .when(col("minute") == last_minute, col("in_last"))
        .otherwise(col("in_between"))
    )
    return (
        interval_totals.withColumn(
            "minute", explode(sequence(first_minute, last_minute, lit(clock.MINUTE)))
        )
        .groupBy("host_ip", clock.micros_to_timestamp("minute").alias("minute_start"))
        .agg(
            total(prorated_bytes, col("sent")).alias("sent_bytes"),
            total(prorated_bytes, ~col("sent")).alias("received_bytes"),
        )
    )


def compute_rolling_host_features(
    records: DataFrame, site: Site = DEFAULT_SITE, window_sizes: Sequence[int] = (5, 60)
) -> DataFrame:
    """Compute rolling counts of each host's sent flows, bytes and exact distinct destinations.

    Returns one row per monitored host and active minute, with ``flows_W``, ``bytes_W`` and
    ``peers_W`` for each window size W in minutes, and ``idle_minutes`` since the previous row.

    To avoid collecting sets of peers, each contact emits a +1 event in its own minute and a -1
    event when it leaves the window or is superseded by the next contact with that peer. The
    distinct count is the running sum of these deltas.
    """
    contacts = (
        records.filter(is_monitored("src_ip", site))
        .groupBy(
            col("src_ip").alias("host_ip"),
            "dst_ip",
            div(clock.flow_end_window(clock.MINUTE), clock.MINUTE).alias("minute"),
        )
        .agg(F.count("*").alias("flows"), wide_total("bytes").alias("bytes"))
    )
    minute = col("minute")
    next_contact = lead(minute).over(
        Window.partitionBy("host_ip", "dst_ip").orderBy(minute)
    )
    delta_columns = {size: f"step_{size}" for size in window_sizes}
    entry_event = record(
        minute=minute,
        flows="flows",
        bytes="bytes",
        **dict.fromkeys(delta_columns.values(), 1),
    )
    expiry_events = (
        record(
            minute=least(minute + size, col("next_contact")),
            flows=0,
            bytes=0,
            **(dict.fromkeys(delta_columns.values(), 0) | {delta_columns[size]: -1}),
        )
        for size in window_sizes
    )
    timeline = (
        contacts.withColumn("next_contact", next_contact)
        .select("host_ip", explode_records(entry_event, *expiry_events))
        .groupBy("host_ip", "minute")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("flows", "bytes", *delta_columns.values())
            )
        )
    )

    host_window = Window.partitionBy("host_ip").orderBy(minute)
    rolling_columns = []
    for size in window_sizes:
        rolling_window = host_window.rangeBetween(1 - size, Window.currentRow)
        rolling_columns += [
            F.sum("flows").over(rolling_window).alias(f"flows_{size}"),
            narrow(F.sum("bytes").over(rolling_window)).alias(f"bytes_{size}"),
            col(f"peers_{size}"),
        ]
    return (
        timeline.withColumns(
            {
                f"peers_{w}": F.sum(delta_columns[w]).over(host_window)
                for w in window_sizes
            }
        )
        .filter(col("flows") > 0)
        .select(
            "host_ip",
            clock.micros_to_timestamp(minute * clock.MINUTE).alias("minute_start"),
            *rolling_columns,
            (minute - lag(minute).over(host_window) - 1).alias("idle_minutes"),
        )
    )


def smoothed_host_baseline(
    records: DataFrame, site: Site = DEFAULT_SITE, smoothing: float = 0.1
) -> DataFrame:
    """Compute an exponentially weighted moving average of each monitored host's bytes per minute.

    The baseline is updated with factor ``smoothing`` every minute, with idle minutes counting as
    zero bytes. Only minutes in which the host sent data are returned.

    The recurrence unrolls to a running sum of bytes / decay^t, multiplied by decay^t. To keep
    those powers within the range of a double, time is partitioned into blocks long enough for
    their earliest values to decay below double precision. Each block therefore depends only on
    its own minutes and those of the previous block.
    """
    if not 0 < smoothing < 1:
        raise ValueError("smoothing must lie strictly between 0 and 1")
    decay = 1 - smoothing
    block_width = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay)) * clock.MINUTE
    block_start = clock.floor_to_window("minute", block_width)
    weight = F.pow(lit(decay), div(col("minute") - col("block"), clock.MINUTE))
    block_window = Window.partitionBy("host_ip", "block").orderBy("minute")
    baseline = smoothing * weight * F.sum(col("sent_bytes") / weight).over(block_window)
    return (
        compute_sent_bytes_per_minute(records, site)
        .withColumn("block", explode(array(block_start, block_start + block_width)))
        .withColumn("baseline", baseline)
        .filter(col("minute") >= col("block"))
        .select(
            "host_ip",
            clock.micros_to_timestamp("minute").alias("minute_start"),
            narrow("sent_bytes").alias("sent_bytes"),
            "baseline",
        )
    )
