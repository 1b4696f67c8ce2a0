"""Streaming detection of TCP flows with no matching reverse flow."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    when,
    zeroifnull,
)

from flowgauge.functions import clock
from flowgauge.operators import skew
from flowgauge.operators.connections import ENDPOINT_PAIR, with_endpoint_pair
from flowgauge.sinks.upsert_table import UpsertTable
from flowgauge.storage import cached, checkpoint_with_metrics
from flowgauge.streaming.runner import LiveJob

_TCP_FLOW_SCHEMA = {
    "record_id": "bigint",
    "start_ts": "timestamp_ntz",
    **dict.fromkeys(("src_ip", "src_port", "dst_ip", "dst_port"), "string"),
}

_SLOT_KEY = (*ENDPOINT_PAIR, "slot_start")

# Compact form of the slot key, used to look up stored rows.
_SLOT_LOOKUP_KEY = {"pair_hash": "bigint", "slot_start": "timestamp_ntz"}

# First and last start time per direction, in microseconds, plus the range of record IDs.
_SLOT_SUMMARY_SCHEMA = {
    **ENDPOINT_PAIR,
    "slot_start": "timestamp_ntz",
    **dict.fromkeys(("low_first", "low_last", "high_first", "high_last"), "bigint"),
    **dict.fromkeys(("min_id", "max_id", "rows"), "bigint"),
}


@dataclass(frozen=True)
class LiveUnansweredFlows(LiveJob):
    """Find TCP flows with no other record in the reverse direction within ``max_delay_seconds``.

    A stream-stream join would pair every flow of a busy connection with every reply. Instead, flows
    are bucketed into time slots of ``max_delay_seconds``, keeping only the first and last start time
    per connection, slot and direction. Any reply in a flow's own slot is within the delay, and in
    adjacent slots only the nearest start time needs checking, so each flow takes a single lookup.
    """

    max_delay_seconds: int = 5

    @property
    def slots(self) -> UpsertTable:
        """State table with one summary row per connection and time slot."""
        return self._table("slots", _SLOT_SUMMARY_SCHEMA, _SLOT_KEY, "slot_start")

    @property
    def table(self) -> UpsertTable:
        key_schema = {**_SLOT_LOOKUP_KEY, **_TCP_FLOW_SCHEMA}
        return self._table(
            "flows", {**key_schema, "answered": "boolean"}, key_schema, "slot_start"
        )

    def updates(self, records: DataFrame) -> DataFrame:
        has_ports = isnotnull("src_port") & isnotnull("dst_port")
        return records.filter((col("protocol") == "TCP") & has_ports).select(
            *_TCP_FLOW_SCHEMA
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Insert new unanswered flows and mark pending flows that now have a reply as answered.

        Only the batch's slots and their adjacent slots can affect the result, so no others are read.
        The batch is read once, and the hour partitions of those slots are computed once for both tables.
        """
        start = clock.timestamp_to_micros("start_ts")
        delay = self.max_delay_seconds * clock.SECOND
        slot_starts = (
            clock.micros_to_timestamp(
                clock.timestamp_to_micros("slot_start") + n * delay
            )
            for n in (-1, 0, 1)
        )
        with cached(batch), cached(
            _summarise_slots(self._in_slots(batch))
        ) as batch_slots:
            lookup_keys = batch_slots.select(
                "pair_hash", explode(array(*slot_starts)).alias("slot_start")
            )
            hours = self.slots.rows_by_hour(lookup_keys)
            slots, max_slot_rows = checkpoint_with_metrics(
                _merge_slot_summaries(
                    self.slots.read_before(batch_id, lookup_keys, hours), batch_slots
                ),
                zeroifnull(F.max("rows")),
            )
            self.slots.upsert(slots.filter("changed"), batch_id, hours)

            # Pending flows can only exist in slots written by an earlier batch.
            stored_keys = slots.filter("was_stored").select(*_SLOT_LOOKUP_KEY)
            pending_flows = self.table.read_before(batch_id, stored_keys, hours).filter(
                ~col("answered")
            )
            # The table deduplicates on read. Deduplicating here is only worth a shuffle for hot
            # slots, because salting cannot distribute duplicates of the same record.
            new_flows = (
                batch.distinct() if max_slot_rows > skew.ROWS_PER_SHARD else batch
            )
            flows = self._in_slots(
                new_flows.withColumn("was_waiting", lit(False)).unionByName(
                    pending_flows.select(
                        *_TCP_FLOW_SCHEMA, lit(True).alias("was_waiting")
                    )
                )
            )
            joined = skew.salted_join(
                flows,
                _find_unanswered_slots(slots),
                _SLOT_KEY,
                ["record_id"],
                "rows",
                "left",
                max_slot_rows,
            )
            prev_reply = col("reply_before")
            next_reply = col("reply_after")
            has_adjacent_reply = coalesce(
                (prev_reply >= start - delay) | (next_reply <= start + delay),
                lit(False),
            )
            has_same_slot_reply = isnull("rows")
            flagged = joined.withColumn(
                "answered", has_same_slot_reply | has_adjacent_reply
            )
            changes = flagged.filter(col("answered") == col("was_waiting"))
            self.table.upsert(changes, batch_id, hours)

    def read(self) -> DataFrame:
        return self.table.read().filter(~col("answered")).select(*_TCP_FLOW_SCHEMA)

    def _in_slots(self, flows: DataFrame) -> DataFrame:
        slot = clock.floor_to_window(
            clock.timestamp_to_micros("start_ts"), self.max_delay_seconds * clock.SECOND
        )
        return with_endpoint_pair(flows).withColumn(
            "slot_start", clock.micros_to_timestamp(slot)
        )


def _summarise_slots(flows: DataFrame) -> DataFrame:
    start = clock.timestamp_to_micros("start_ts")
    from_low = col("from_low")
    return flows.groupBy(*_SLOT_KEY).agg(
        F.min(when(from_low, start)).alias("low_first"),
        F.max(when(from_low, start)).alias("low_last"),
        F.min(when(~from_low, start)).alias("high_first"),
        F.max(when(~from_low, start)).alias("high_last"),
        F.min("record_id").alias("min_id"),
        F.max("record_id").alias("max_id"),
        count("*").alias("rows"),
    )


def _merge_slot_summaries(stored_slots: DataFrame, batch_slots: DataFrame) -> DataFrame:
    """Merge stored and incoming slot summaries, adding the ``was_stored`` and ``changed`` flags."""
    return (
        stored_slots.withColumn("changed", lit(False))
        .unionByName(batch_slots.withColumn("changed", lit(True)))
        .groupBy(*_SLOT_KEY)
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("low_first", "high_first", "min_id")
            ),
            *(
                F.max(name).alias(name)
                for name in ("low_last", "high_last", "max_id", "changed")
            ),
            F.sum("rows").alias("rows"),
            bool_or(~col("changed")).alias("was_stored"),
        )
    )


def _find_unanswered_slots(slots: DataFrame) -> DataFrame:
    """Return slots that contain no reply, with the nearest reply times from the previous and next slots.

    When the source and destination endpoints are the same, any other record counts as a reply.
    """
    is_self_connection = (col("low_ip") == col("high_ip")) & (
        col("low_port") == col("high_port")
    )
    replies_from_low = is_self_connection | isnull("low_first")
    slot_window = Window.partitionBy(*ENDPOINT_PAIR).orderBy("slot_start")

    def get_reply_time(boundary: str, offset: int) -> Column:
        low, high = (
            lead(f"{side}_{boundary}", offset).over(slot_window)
            for side in ("low", "high")
        )
        return when(replies_from_low, low).otherwise(high)

    is_unanswered = when(is_self_connection, col("min_id") == col("max_id")).otherwise(
        isnull("low_first") | isnull("high_first")
    )
    return (
        slots.withColumns(
            {
                "reply_before": get_reply_time("last", -1),
                "reply_after": get_reply_time("first", 1),
            }
        )
        .filter(is_unanswered)
        .select(*_SLOT_KEY, "reply_before", "reply_after", "rows")
    )
