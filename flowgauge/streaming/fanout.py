"""Streaming fan-out alerts for source IPs that contact many hosts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    sort_array,
    struct,
    zeroifnull,
)

from flowgauge.functions import clock
from flowgauge.operators.skew import top_n_per_group
from flowgauge.sinks.upsert_table import UpsertTable
from flowgauge.storage import cached
from flowgauge.streaming.runner import (
    LiveJob,
    is_new_group,
    to_wall_clock,
    with_event_time,
)

_SOURCE_HOUR_KEY = {"src_ip": "string", "hour_start": "timestamp_ntz"}


@dataclass(frozen=True)
class LiveFanoutAlerts(LiveJob):
    """Emits one alert per source IP and hour with at least ``min_peers`` distinct destinations.

    ``alert_ts`` is when the threshold was reached; late data can move it earlier. State is keyed by
    source, hour and destination, which spreads a scanner's peers across tasks to avoid skew. For
    each source and hour, the table stores only the peer count and the earliest ``min_peers`` peers.
    """

    min_peers: int = 30

    @property
    def table(self) -> UpsertTable:
        contacts_type = "array<struct<first_ts: timestamp_ntz, dst_ip: string>>"
        schema = {**_SOURCE_HOUR_KEY, "peers": "bigint", "earliest": contacts_type}
        return self._table("fanout", schema, _SOURCE_HOUR_KEY, "hour_start")

    def updates(self, records_df: DataFrame) -> DataFrame:
        """Track the earliest timestamp per source, hour and destination, and flag new groups."""
        return (
            with_event_time(
                records_df,
                clock.floor_to_window(
                    clock.timestamp_to_micros("start_ts"), clock.HOUR
                ),
            )
            .groupBy("src_ip", "event_time", "dst_ip")
            .agg(F.min("start_ts").alias("first_ts"), is_new_group().alias("is_new"))
            .withColumn("hour_start", to_wall_clock("event_time"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = list(_SOURCE_HOUR_KEY)
        contact_cols = ["first_ts", "dst_ip"]
        with cached(batch_df):
            existing_df = self.table.read_before(
                batch_id, batch_df.select(*key_cols).distinct()
            )
            new_peer_counts_df = batch_df.groupBy(*key_cols).agg(
                count_if("is_new").alias("gained")
            )
            batch_contacts_df = (
                top_n_per_group(batch_df, key_cols, contact_cols, self.min_peers)
                .groupBy(*key_cols)
                .agg(collect_list(struct(*contact_cols)).alias("arrived"))
            )
            combined_contacts = coalesce(concat("arrived", "earliest"), "arrived")
            deduplicated_contacts = F.filter(
                "contacts",
                lambda contact, i: array_position("met", contact["dst_ip"]) == i + 1,
            )
            merged_df = (
                batch_contacts_df.join(new_peer_counts_df, key_cols)
                .join(existing_df, key_cols, "left")
                .withColumn("peers", zeroifnull("peers") + col("gained"))
                .withColumn("contacts", sort_array(combined_contacts))
                .withColumn("met", col("contacts.dst_ip"))
                .withColumn(
                    "earliest", F.slice(deduplicated_contacts, 1, self.min_peers)
                )
            )
            self.table.upsert(merged_df, batch_id)

    def read(self) -> DataFrame:
        alert_ts = get("earliest", self.min_peers - 1)["first_ts"]
        alerts_df = self.table.read(where=col("peers") >= self.min_peers)
        return alerts_df.select(*_SOURCE_HOUR_KEY, alert_ts.alias("alert_ts"), "peers")
