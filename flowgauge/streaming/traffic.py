"""Streaming traffic totals. Rows are partially aggregated per task before reaching the state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from flowgauge import schemas
from flowgauge.functions import clock
from flowgauge.functions.addresses import is_monitored
from flowgauge.functions.numbers import WIDE_DECIMAL_TYPE, narrow, wide_total
from flowgauge.operators.features import (
    feature_aggregates,
    explode_flows_by_host,
    filter_measurable_flows,
)
from flowgauge.operators.traffic import UNKNOWN_PROTOCOL, WINDOW_SECONDS
from flowgauge.sinks.upsert_table import UpsertTable
from flowgauge.storage import cached
from flowgauge.streaming.runner import (
    LiveJob,
    is_new_group,
    to_wall_clock,
    with_event_time,
)

LIVE_FEATURES = (
    "fPackets",
    "fBytes",
    "bPackets",
    "bBytes",
    "maxFpktLen",
    "maxBpktLn",
    "InnerOneToMulty",
    "OutOneToMulty",
)

_VOLUME_COLUMNS = {
    "flow_count": "bigint",
    "packets": WIDE_DECIMAL_TYPE,
    "bytes": WIDE_DECIMAL_TYPE,
}


class LiveHostMinutes(LiveJob):
    """Aggregate features per host and minute, merging late flows into the existing row."""

    @property
    def table(self) -> UpsertTable:
        key_schema = {"keyIp": "string", "minute_start": "timestamp_ntz"}
        schema = key_schema | dict.fromkeys(LIVE_FEATURES, "bigint")
        return self._table("host_minutes", schema, key_schema, "minute_start")

    def updates(self, records: DataFrame) -> DataFrame:
        agg_exprs = feature_aggregates()
        return (
            with_event_time(
                explode_flows_by_host(filter_measurable_flows(records, self.site)),
                col("minute"),
            )
            .groupBy("keyIp", "event_time")
            .agg(*(agg_exprs[name].alias(name) for name in LIVE_FEATURES))
            .withColumn("minute_start", to_wall_clock("event_time"))
        )

    def read(self) -> DataFrame:
        label = clock.minute_label(clock.timestamp_to_micros("minute_start"))
        return self.table.read().select("keyIp", label.alias("tstamp"), *LIVE_FEATURES)


class LiveHostRates(LiveJob):
    """Aggregate traffic sent by each monitored host over five-minute windows that slide every minute."""

    @property
    def table(self) -> UpsertTable:
        key_schema = {"host_ip": "string", "window_start": "timestamp_ntz"}
        return self._table(
            "host_rates", key_schema | _VOLUME_COLUMNS, key_schema, "window_start"
        )

    def updates(self, records: DataFrame) -> DataFrame:
        outbound_flows = records.filter(is_monitored("src_ip", self.site))
        window = F.window("event_time", f"{WINDOW_SECONDS} seconds", "1 minute")
        return (
            with_event_time(outbound_flows, clock.flow_end())
            .groupBy(col("src_ip").alias("host_ip"), window)
            .agg(
                count("*").alias("flow_count"),
                wide_total("packets").alias("packets"),
                wide_total("bytes").alias("bytes"),
            )
            .select(
                "host_ip",
                to_wall_clock("window.start").alias("window_start"),
                *_VOLUME_COLUMNS,
            )
        )

    def read(self) -> DataFrame:
        rate = col("bytes").cast("double") / WINDOW_SECONDS
        return _narrow_volume_columns(
            self.table.read().withColumn("bytes_per_second", rate)
        )


class LiveDistinctTraffic(LiveJob):
    """Aggregate traffic per hour and protocol, deduplicating resent flows."""

    @property
    def table(self) -> UpsertTable:
        key_schema = {"hour_start": "timestamp_ntz", "protocol": "string"}
        return self._table(
            "hourly_traffic", key_schema | _VOLUME_COLUMNS, key_schema, "hour_start"
        )

    def updates(self, records: DataFrame) -> DataFrame:
        """Deduplicate the stream, emitting only the first occurrence of each flow.

        ``dropDuplicates`` would shuffle every duplicate of a flow to a single task, whereas an
        aggregation combines duplicates map-side.
        """
        return (
            with_event_time(records, clock.flow_end_window(clock.HOUR))
            .groupBy("event_time", *schemas.FLOW_IDENTITY)
            .agg(is_new_group().alias("is_new"))
            .filter("is_new")
            .select(
                to_wall_clock("event_time").alias("hour_start"),
                coalesce("protocol", lit(UNKNOWN_PROTOCOL)).alias("protocol"),
                lit(1).alias("flow_count"),
                "packets",
                "bytes",
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        table = self.table

        def sum_volumes(df: DataFrame) -> DataFrame:
            return df.groupBy(*table.key).agg(
                *(wide_total(name).alias(name) for name in _VOLUME_COLUMNS)
            )

        with cached(sum_volumes(batch)) as batch_totals:
            stored_totals = table.read_before(batch_id, batch_totals.select(*table.key))
            table.upsert(sum_volumes(batch_totals.unionByName(stored_totals)), batch_id)

    def read(self) -> DataFrame:
        return _narrow_volume_columns(self.table.read())


def _narrow_volume_columns(volumes: DataFrame) -> DataFrame:
    return volumes.withColumns({name: narrow(name) for name in _VOLUME_COLUMNS})
