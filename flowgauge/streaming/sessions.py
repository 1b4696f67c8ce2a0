"""Streaming sessionization of flows from monitored hosts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, struct

from flowgauge.functions import clock
from flowgauge.functions.addresses import is_monitored
from flowgauge.functions.numbers import WIDE_DECIMAL_TYPE, narrow, wide_total
from flowgauge.operators.connections import assign_run_ids
from flowgauge.sinks.upsert_table import UpsertTable
from flowgauge.storage import cached
from flowgauge.streaming.runner import LiveJob

_HOST_HOUR_KEY = {"host_ip": "string", "hour_start": "timestamp_ntz"}
_SPANS_TYPE = f"array<struct<start: bigint, end: bigint, flow_count: bigint, bytes: {WIDE_DECIMAL_TYPE}>>"


@dataclass(frozen=True)
class LiveHostSessions(LiveJob):
    """Sessionize flows by host, splitting where flow starts are more than ``max_gap_seconds`` apart.

    Spark's session windows emit a session only after the watermark has finalized it. This job also
    exposes open sessions and allows a late flow to merge two sessions. The table stores activity
    spans per host and hour, so each flow updates a single row regardless of session length. Spans
    are merged across hours at read time.
    """

    max_gap_seconds: int = 300

    @property
    def table(self) -> UpsertTable:
        return self._table(
            "sessions",
            {**_HOST_HOUR_KEY, "spans": _SPANS_TYPE},
            _HOST_HOUR_KEY,
            "hour_start",
        )

    def updates(self, records: DataFrame) -> DataFrame:
        start = clock.timestamp_to_micros("start_ts")
        return records.filter(is_monitored("src_ip", self.site)).select(
            col("src_ip").alias("host_ip"),
            clock.micros_to_timestamp(clock.floor_to_window(start, clock.HOUR)).alias(
                "hour_start"
            ),
            start.alias("start"),
            start.alias("end"),
            lit(1).alias("flow_count"),
            "bytes",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        key_cols = list(_HOST_HOUR_KEY)
        # Flows in the same time slot always share a session, so hot hosts are pre-aggregated before the shuffle.
        slot = clock.floor_to_window(
            "start", max(self.max_gap_seconds * clock.SECOND, 1)
        )
        with cached(
            _merge_spans(batch.withColumn("run", slot), key_cols)
        ) as batch_spans:
            stored = self.table.read_before(batch_id, batch_spans.select(*key_cols))
            spans = self._join_up(
                batch_spans.unionByName(stored.select(*key_cols, inline("spans"))),
                key_cols,
            )
            spans_agg = collect_list(struct(*spans.drop(*key_cols).columns)).alias(
                "spans"
            )
            self.table.upsert(spans.groupBy(*key_cols).agg(spans_agg), batch_id)

    def read(self) -> DataFrame:
        spans = self.table.read().select("host_ip", inline("spans"))
        return self._join_up(spans, ["host_ip"]).select(
            "host_ip",
            clock.micros_to_timestamp("start").alias("first_ts"),
            clock.micros_to_timestamp("end").alias("last_ts"),
            "flow_count",
            narrow("bytes").alias("bytes"),
        )

    def _join_up(self, spans: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        return _merge_spans(
            assign_run_ids(spans, key_cols, self.max_gap_seconds * clock.SECOND),
            key_cols,
        )


def _merge_spans(spans: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge spans into a single span per key and ``run``."""
    return (
        spans.groupBy(*key_cols, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("flow_count").alias("flow_count"),
            wide_total("bytes").alias("bytes"),
        )
        .drop("run")
    )
