"""Rules that detect scans, floods, beaconing, volume spikes and uploads in decoded records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    shiftright,
    size,
    sort_array,
    transform,
    when,
)

from flowgauge.functions import clock
from flowgauge.functions.addresses import is_monitored
from flowgauge.functions.numbers import div, narrow, total, wide_total
from flowgauge.functions.rows import (
    explode_endpoints,
    pushdown_barrier,
    explode_records,
    record,
)
from flowgauge.operators.host_series import compute_sent_bytes_per_minute
from flowgauge.operators.skew import salted_join
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.storage import checkpoint

# A TCP flow with at most this many packets never got beyond the handshake.
MAX_PROBE_PACKETS = 3


def is_probe() -> Column:
    """Return whether a flow is a TCP connection attempt with no payload."""
    return (col("protocol") == "TCP") & col("packets").between(1, MAX_PROBE_PACKETS)


def detect_scans(records: DataFrame, min_targets: int = 20) -> DataFrame:
    """Detect sources that probe at least ``min_targets`` targets in a five-minute tumbling window.

    A ``sweep`` probes one port on many hosts; a ``port_scan`` probes many ports on one host.
    """
    scan_candidates = explode_records(
        record(kind=lit("sweep"), target="dst_port"),
        record(kind=lit("port_scan"), target="dst_ip"),
    )
    window_start = clock.micros_to_timestamp(clock.flow_end_window(clock.FIVE_MINUTES))
    return (
        records.filter(is_probe() & isnotnull("dst_port"))
        .groupBy(window_start.alias("window_start"), "src_ip", "dst_ip", "dst_port")
        .agg(count("*").alias("probes"))
        .select("window_start", "src_ip", scan_candidates, "probes")
        .groupBy("window_start", "src_ip", "kind", "target")
        .agg(count("*").alias("spread"), F.sum("probes").alias("probes"))
        .filter(col("spread") >= min_targets)
    )


def detect_floods(records: DataFrame, min_sources: int = 15) -> DataFrame:
    """Detect runs of consecutive minutes in which at least ``min_sources`` sources probe a host.

    Flood victims are heavily skewed join keys, so the join of sources to episodes is salted.
    """
    join_keys = ["victim_ip", "minute"]
    probes_by_source = (
        records.filter(is_probe())
        .groupBy(
            col("dst_ip").alias("victim_ip"),
            clock.flow_end_window(clock.MINUTE).alias("minute"),
            "src_ip",
        )
        .agg(count("*").alias("probes"), wide_total("bytes").alias("bytes"))
    )
    # Gaps and islands: minute index minus row number is constant across consecutive minutes.
    row_number = F.row_number().over(Window.partitionBy("victim_ip").orderBy("minute"))
    flood_minutes = checkpoint(
        probes_by_source.groupBy(*join_keys)
        .agg(count("*").alias("minute_sources"))
        .filter(col("minute_sources") >= min_sources)
        .withColumn("episode", div("minute", clock.MINUTE) - row_number)
    )
    return (
        salted_join(
            probes_by_source, flood_minutes, join_keys, ["src_ip"], "minute_sources"
        )
        .groupBy("victim_ip", "episode")
        .agg(
            clock.micros_to_timestamp(F.min("minute")).alias("first_minute"),
            clock.micros_to_timestamp(F.max("minute")).alias("last_minute"),
            F.sum("probes").alias("probes"),
            count_distinct("src_ip").alias("sources"),
            F.max("minute_sources").alias("peak_sources"),
            narrow(F.sum("bytes")).alias("bytes"),
        )
        .drop("episode")
    )


def detect_beaconing(
    records: DataFrame,
    site: Site = DEFAULT_SITE,
    min_contacts: int = 10,
    jitter_percent: int = 10,
    steady_percent: int = 80,
) -> DataFrame:
    """Detect monitored hosts that contact the same address and port at regular intervals.

    The period is the median gap between contacts (the lower median for an even count). At least
    ``steady_percent`` of the gaps must be within ``jitter_percent`` of the period.

    The median is computed from a histogram of the gaps, which stays small regardless of the
    contact count: k distinct gaps require a time range of at least k^2 / 2 clock ticks.
    """
    keys = ["src_ip", "dst_ip", "dst_port"]
    contacts = (
        records.filter(is_monitored("src_ip", site) & isnotnull("dst_port"))
        .select(*keys, clock.timestamp_to_micros("start_ts").alias("time"))
        .distinct()
    )
    gap = col("gap")
    gap_count = col("gaps")
    period = col("period")
    gap_window = Window.partitionBy(*keys).orderBy(gap)
    full_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_steady = F.abs(gap - period) <= div(period * jitter_percent, 100)
    return (
        _build_gap_histogram(contacts, keys)
        .withColumns(
            {
                "so_far": F.sum(gap_count).over(gap_window),
                "all": F.sum(gap_count).over(full_window),
            }
        )
        .filter(col("all") + 1 >= min_contacts)
        .withColumn(
            "period",
            F.min(when(2 * col("so_far") >= col("all"), gap)).over(full_window),
        )
        .groupBy(*keys)
        .agg(
            (F.sum(gap_count) + 1).alias("contacts"),
            total(gap_count, is_steady).alias("steady_gaps"),
            (F.min(period) / clock.SECOND).alias("period_s"),
            clock.micros_to_timestamp(F.min("first")).alias("first_ts"),
            clock.micros_to_timestamp(F.max("last")).alias("last_ts"),
        )
        .filter(col("steady_gaps") * 100 >= (col("contacts") - 1) * steady_percent)
    )


def _build_gap_histogram(contacts: DataFrame, keys: list[str]) -> DataFrame:
    """Build a histogram of inter-arrival gaps per key, with the time range of each gap value.

    Gaps within a minute are computed per minute, and gaps between minutes from each minute's first
    and last timestamps. This avoids sorting all contacts of a hot key in a single task.
    """
    contacts = contacts.withColumn(
        "minute", clock.floor_to_window("time", clock.MINUTE)
    )
    minute_window = Window.partitionBy(*keys, "minute").orderBy("time")
    key_window = Window.partitionBy(*keys).orderBy("minute")
    intra_minute_gaps = contacts.select(
        *keys, lag("time").over(minute_window).alias("previous"), "time"
    )
    inter_minute_gaps = (
        contacts.groupBy(*keys, "minute")
        .agg(F.min("time").alias("time"), F.max("time").alias("last"))
        .select(*keys, lag("last").over(key_window).alias("previous"), "time")
    )
    return (
        intra_minute_gaps.unionByName(inter_minute_gaps)
        .filter(isnotnull("previous"))
        .groupBy(*keys, (col("time") - col("previous")).alias("gap"))
        .agg(
            count("*").alias("gaps"),
            F.min("previous").alias("first"),
            F.max("time").alias("last"),
        )
    )


def detect_volume_spikes(
    records: DataFrame,
    site: Site = DEFAULT_SITE,
    history_minutes: int = 30,
    min_history: int = 10,
    threshold: int = 10,
) -> DataFrame:
    """Detect spikes in a monitored host's sent bytes relative to its previous active minutes.

    A minute must exceed the rolling median by more than ``threshold`` median absolute deviations
    (MAD). Unlike the mean, the median and MAD are robust to earlier spikes.
    """
    history_window = (
        Window.partitionBy("host_ip")
        .orderBy("minute")
        .rowsBetween(-history_minutes, -1)
    )
    median = col("median_bytes")
    excess = col("sent_bytes") - median
    deviations = transform("history", lambda value: F.abs(value - median))
    return (
        compute_sent_bytes_per_minute(records, site)
        .withColumn("history", collect_list("sent_bytes").over(history_window))
        .filter(size("history") >= min_history)
        .withColumn("median_bytes", pushdown_barrier(_lower_median(col("history"))))
        .filter(excess > threshold)
        .withColumn("deviations", deviations)
        .withColumn("mad_bytes", pushdown_barrier(_lower_median(col("deviations"))))
        .filter(excess > threshold * greatest("mad_bytes", lit(1)))
        .select(
            "host_ip",
            clock.micros_to_timestamp("minute").alias("minute_start"),
            *(
                narrow(name).alias(name)
                for name in ("sent_bytes", "median_bytes", "mad_bytes")
            ),
        )
    )


def _lower_median(values: Column) -> Column:
    return get(sort_array(values), shiftright(size(values) - 1, 1))


def detect_asymmetric_uploads(
    records: DataFrame,
    site: Site = DEFAULT_SITE,
    min_bytes: int = 10_000_000,
    min_ratio: int = 10,
) -> DataFrame:
    """Detect days with upload-heavy traffic from a monitored host to an external host.

    Sent bytes must be at least ``min_bytes`` and at least ``min_ratio`` times the received bytes.
    ``inner_senders`` counts the monitored hosts that ever sent to that external host; a low count
    makes the upload more suspicious.
    """
    is_sent = col("sent")
    perimeter_flows = (
        records.select(
            clock.micros_to_date(clock.flow_end()).alias("flow_date"),
            "bytes",
            explode_endpoints(),
        )
        .withColumnsRenamed({"host_ip": "inner_ip", "peer_ip": "outer_ip"})
        .filter(is_monitored("inner_ip", site) & ~is_monitored("outer_ip", site))
    )
    uploads = (
        perimeter_flows.groupBy("inner_ip", "outer_ip", "flow_date")
        .agg(
            wide_total("bytes", is_sent).alias("sent_bytes"),
            wide_total("bytes", ~is_sent).alias("received_bytes"),
        )
        .filter(col("sent_bytes") >= min_bytes)
        .filter(col("sent_bytes") >= min_ratio * col("received_bytes"))
        .withColumns({name: narrow(name) for name in ("sent_bytes", "received_bytes")})
    )
    sender_counts = (
        records.filter(is_monitored("src_ip", site) & ~is_monitored("dst_ip", site))
        .groupBy(col("dst_ip").alias("outer_ip"))
        .agg(count_distinct("src_ip").alias("inner_senders"))
    )
    joined = salted_join(
        uploads, sender_counts, ["outer_ip"], ["inner_ip"], "inner_senders"
    )
    return joined.select(*uploads.columns, "inner_senders")
