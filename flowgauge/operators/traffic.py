"""Site-wide traffic reports. Totals that overflow 64 bits are null; other values are unaffected."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    min_by,
    sort_array,
    struct,
    try_divide,
    upper,
    when,
)

from flowgauge import schemas
from flowgauge.functions import clock
from flowgauge.functions.addresses import (
    is_monitored,
    parse_port,
    address_scope,
    subnet,
)
from flowgauge.functions.numbers import narrow, wide_total
from flowgauge.functions.rows import (
    explode_endpoints,
    direction_name,
    explode_records,
    record,
)
from flowgauge.operators.features import explode_flows_by_host
from flowgauge.operators.skew import top_n_per_group
from flowgauge.settings import DEFAULT_SITE, Site

UNKNOWN_PROTOCOL = "UNKNOWN"

# Grouping columns for each level of the service rollup.
GRAINS = {
    "port": ("flow_date", "protocol", "service_port"),
    "protocol": ("flow_date", "protocol"),
    "day": ("flow_date",),
    "all": (),
}

WINDOW_SECONDS = clock.FIVE_MINUTES // clock.SECOND
WINDOWS_PER_DAY = clock.DAY // clock.FIVE_MINUTES


def top_talkers(
    flows: DataFrame, site: Site = DEFAULT_SITE, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` hosts by bytes per hour and scope, with their share of the group total.

    Each group's total is ranked as an extra row that sorts first, so the flows are scanned once
    and each task emits at most ``top_n`` + 1 rows per hour and scope (inner or outer).
    """
    is_forward = col("is_forward")
    host_totals = (
        explode_flows_by_host(flows)
        .groupBy(clock.floor_to_window("minute", clock.HOUR).alias("hour"), "keyIp")
        .agg(
            wide_total("bytes", is_forward).alias("sent_bytes"),
            wide_total("bytes", ~is_forward).alias("received_bytes"),
            count("*").alias("flow_count"),
        )
        .withColumn("scope", address_scope("keyIp", site))
    )
    group_cols = ["hour", "scope"]
    metric_cols = ["sent_bytes", "received_bytes", "flow_count"]
    with_totals = host_totals.groupingSets(
        [[*group_cols, "keyIp"], group_cols], *group_cols, "keyIp"
    ).agg(*(F.sum(name).alias(name) for name in metric_cols))
    total_bytes = col("sent_bytes") + col("received_bytes")
    group_bytes = F.max(total_bytes).over(Window.partitionBy(*group_cols))
    sort_order = [total_bytes.desc(), asc_nulls_first("keyIp")]
    return (
        top_n_per_group(with_totals, group_cols, sort_order, top_n + 1)
        .withColumn("share", try_divide(total_bytes.cast("double"), group_bytes))
        .filter(isnotnull("keyIp"))
        .select(
            clock.hour_label(clock.minute_label("hour")).alias("hour_label"),
            "scope",
            (col("place") - 1).alias("place"),
            "keyIp",
            *(narrow(name).alias(name) for name in metric_cols),
            "share",
        )
    )


def border_traffic_series(
    flows_by_collector: Mapping[str, DataFrame], site: Site = DEFAULT_SITE
) -> DataFrame:
    """Aggregate inbound, outbound and internal traffic per collector and five-minute window."""
    flows = reduce(
        DataFrame.unionByName,
        (
            df.select(lit(name).alias("collector"), *schemas.FLOWS)
            for name, df in flows_by_collector.items()
        ),
    )
    direction = (
        when(is_monitored("peer_ip", site), "internal")
        .when(col("sent"), "outbound")
        .otherwise("inbound")
    )
    # An internal flow yields a row for both endpoints; use the sender's to avoid double counting.
    is_counted = col("sent") | (col("direction") == "inbound")
    group_cols = ["collector", "window_start", "direction"]
    return (
        flows.withColumn(
            "window_start",
            clock.micros_to_timestamp(clock.flow_end_window(clock.FIVE_MINUTES)),
        )
        .select("*", explode_endpoints())
        .filter(is_monitored("host_ip", site))
        .withColumn("direction", direction)
        .groupBy(*group_cols)
        .agg(
            count_if(is_counted).alias("flow_count"),
            narrow(wide_total("packets", is_counted)).alias("packets"),
            narrow(wide_total("bytes", is_counted)).alias("bytes"),
            (wide_total("bytes", is_counted) * 8.0 / WINDOW_SECONDS).alias(
                "bits_per_second"
            ),
            count_distinct("host_ip").alias("inner_hosts"),
        )
    )


def traffic_entropy(records: DataFrame) -> DataFrame:
    """Compute the Shannon entropy, in bits, of addresses and ports per five-minute window.

    Sudden shifts can indicate an attack. For counts c that sum to n, the entropy is
    log2(n) - sum(c * log2(c)) / n, which avoids joining the window total back to the counts.
    """
    fields = ("src_ip", "dst_ip", "src_port", "dst_port")
    flow_count = F.sum("count")
    distinct_count = count("*")
    entropy = log2(flow_count) - F.sum(col("count") * log2("count")) / flow_count
    return (
        records.withColumn("window", clock.flow_end_window(clock.FIVE_MINUTES))
        .select(
            "window",
            explode_records(*(record(field=lit(name), value=name) for name in fields)),
        )
        .filter(isnotnull("value"))
        .groupBy("window", "field", "value")
        .count()
        .groupBy(clock.micros_to_timestamp("window").alias("window_start"), "field")
        .agg(
            flow_count.alias("flow_count"),
            distinct_count.alias("distinct_values"),
            least(greatest(entropy, lit(0.0)), log2(distinct_count)).alias("entropy"),
        )
    )


def service_traffic_rollup(records: DataFrame) -> DataFrame:
    """Roll up traffic by day, protocol and service port; ``grain`` identifies the subtotal level.

    The service port is the lower of a flow's two ports, or -1 unless both are numeric.
    """
    src_port = col("src_number")
    dst_port = col("dst_number")
    service_port = when(src_port <= dst_port, src_port).when(
        dst_port < src_port, dst_port
    )
    dimensions = {
        "flow_date": clock.micros_to_date(clock.flow_end()),
        "protocol": coalesce(upper("protocol"), lit(UNKNOWN_PROTOCOL)),
        "service_port": service_port.otherwise(-1),
    }
    rollup_keys = (
        record(
            grain=lit(grain),
            **{c: when(lit(c in group_cols), col(c)) for c in dimensions},
        )
        for grain, group_cols in GRAINS.items()
    )
    # Ensures that empty input still yields a grand total of zeros, without affecting any aggregate.
    placeholder_row = records.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("grain")
    )
    return (
        records.withColumn("src_number", parse_port("src_port"))
        .withColumn("dst_number", parse_port("dst_port"))
        .withColumns(dimensions)
        .select(explode_records(*rollup_keys), "src_ip", "packets", "bytes")
        .unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy("grain", *dimensions)
        .agg(
            count("src_ip").alias("flow_count"),
            narrow(wide_total("packets")).alias("packets"),
            narrow(wide_total("bytes")).alias("bytes"),
            count_distinct("src_ip").alias("sources"),
        )
    )


def subnet_peak_rates(records: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute mean, p95 and peak five-minute bit rates per monitored subnet, day and direction.

    The percentile is indexed in descending order, so idle windows count as 0 without being
    materialised.
    """
    windows_above_p95 = WINDOWS_PER_DAY - math.ceil(WINDOWS_PER_DAY * 0.95)
    bytes_desc = sort_array(collect_list("bytes"), asc=False)
    window_bytes = {
        "mean_bps": F.sum("bytes").cast("double") / WINDOWS_PER_DAY,
        "p95_bps": coalesce(get(bytes_desc, windows_above_p95), lit(0)),
        "peak_bps": F.max("bytes"),
    }
    earliest_peak = min_by("window", struct(-col("bytes"), "window"))
    return (
        records.filter(col("bytes") > 0)
        .select(
            clock.flow_end_window(clock.FIVE_MINUTES).alias("window"),
            "bytes",
            explode_endpoints(),
        )
        .filter(is_monitored("host_ip", site))
        .groupBy(subnet("host_ip").alias("subnet"), "window", "sent")
        .agg(wide_total("bytes").alias("bytes"))
        .groupBy(
            "subnet",
            clock.micros_to_date("window").alias("flow_date"),
            direction_name().alias("direction"),
        )
        .agg(
            *(
                (value * 8.0 / WINDOW_SECONDS).alias(name)
                for name, value in window_bytes.items()
            ),
            clock.micros_to_timestamp(earliest_peak).alias("peak_start"),
        )
    )
