"""Reshape stored per-minute features for long-term retention and time-series analysis.

The stored table has no primary key and some files were loaded twice, so identical rows are
deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from flowgauge import schemas
from flowgauge.functions import clock
from flowgauge.functions.addresses import is_monitored
from flowgauge.functions.numbers import narrow, wide_total
from flowgauge.functions.rows import pushdown_barrier
from flowgauge.schemas import RECEIVED, SENT, DirectionColumns
from flowgauge.settings import DEFAULT_SITE, Site


def compute_hourly_rollup(features: DataFrame) -> DataFrame:
    """Roll up the features that can be re-aggregated exactly, by host and hour across files."""
    aggregates = _rollup_aggregates(SENT) | _rollup_aggregates(RECEIVED)
    return (
        features.distinct()
        .groupBy("keyIp", clock.hour_label("tstamp").alias("hour_label"))
        .agg(
            count_distinct("tstamp").alias("active_minutes"),
            *(
                aggregates[name].alias(name)
                for name in schemas.FEATURES
                if name in aggregates
            ),
        )
    )


def _rollup_aggregates(cols: DirectionColumns) -> dict[str, Column]:
    def null_if_idle(column: str) -> Column:
        """Return null for minutes with no flows, whose min and max are only placeholders."""
        return when(col(cols.flows) > 0, col(column))

    flow_count = F.sum(cols.flows)
    total_bytes = wide_total(cols.bytes)
    mean = narrow((total_bytes - total_bytes % flow_count) / flow_count)
    return {
        cols.flows: flow_count,
        cols.packets: narrow(wide_total(cols.packets)),
        cols.bytes: narrow(total_bytes),
        cols.total_seconds: F.sum(cols.total_seconds),
        cols.min_size: coalesce(F.min(null_if_idle(cols.min_size)), lit(0)),
        cols.max_size: coalesce(F.max(null_if_idle(cols.max_size)), lit(0)),
        cols.mean_size: when(flow_count > 0, mean).otherwise(0),
    }


def dense_host_series(features: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build zero-filled 60-minute byte and flow count arrays per monitored host and active hour."""
    measures = {
        "sent_bytes": col(SENT.bytes),
        "received_bytes": col(RECEIVED.bytes),
        "flow_counts": col(SENT.flows) + col(RECEIVED.flows),
    }

    def build_series(measure: str) -> Column:
        minutes = sequence(col("hour"), col("hour") + clock.HOUR - 1, lit(clock.MINUTE))
        minute_sums = transform(
            minutes, lambda minute: try_element_at("active", minute)
        )
        return transform(
            minute_sums, lambda sums: when(sums.isNull(), 0).otherwise(sums[measure])
        )

    sums = struct(
        *(narrow(wide_total(expr)).alias(name) for name, expr in measures.items())
    )
    per_minute = (
        features.filter(is_monitored("keyIp", site))
        .distinct()
        .groupBy("keyIp", "tstamp")
        .agg(sums.alias("sums"))
        .withColumn("minute", pushdown_barrier(clock.parse_minute_label("tstamp")))
        .filter(isnotnull("minute"))
    )
    return (
        per_minute.groupBy(
            "keyIp", clock.floor_to_window("minute", clock.HOUR).alias("hour")
        )
        .agg(map_from_entries(collect_list(struct("minute", "sums"))).alias("active"))
        .select(
            col("keyIp").alias("host_ip"),
            clock.micros_to_timestamp("hour").alias("hour_start"),
            *(build_series(measure).alias(measure) for measure in measures),
        )
    )
