"""Join flows to analysts' incident tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, min_by, struct

from flowgauge.functions import clock
from flowgauge.functions.numbers import narrow, wide_total
from flowgauge.functions.rows import explode_endpoints
from flowgauge.operators.skew import broadcast_if_small, salted_join
from flowgauge.storage import write_table

_BUCKET_KEY = ["host_ip", "start_hour", "end_hour"]


def summarise_incident_contacts(incidents: DataFrame, records: DataFrame) -> DataFrame:
    """Summarise the flows, bytes and peers of each ticket's host during the incident.

    A flow is included if it overlaps the ticket's time range; an open ticket has no end time.
    ``top_peer`` is the peer with the most bytes.

    Joining on the host alone would pair all of a busy host's tickets with all its flows in one
    task. Instead, flows are bucketed by host, start hour and end hour, and tickets are joined to
    buckets first. Fully covered buckets use pre-aggregated totals per peer; individual flows are
    checked only for partially covered buckets.
    """
    tickets = broadcast_if_small(
        incidents.select(
            "incident_id",
            "host_ip",
            clock.timestamp_to_micros("begin_ts").alias("opened"),
            clock.timestamp_to_micros("end_ts").alias("closed"),
        )
    )
    flows = write_table(_get_ticketed_host_flows(records, tickets))
    ticket_buckets = (
        flows.groupBy(*_BUCKET_KEY)
        .agg(
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
            F.min("end").alias("first_end"),
            F.max("end").alias("last_end"),
        )
        .join(tickets, "host_ip")
        .filter(_overlaps_ticket("first_start", "last_end"))
        .withColumn("whole", _overlaps_ticket("last_start", "first_end"))
    )
    contacts = _union_bucket_totals_and_flows(flows)
    summaries = (
        salted_join(
            contacts, ticket_buckets, [*_BUCKET_KEY, "whole"], ["peer_ip", "record_id"]
        )
        .filter(col("whole") | _overlaps_ticket("start", "end"))
        .groupBy("incident_id", "peer_ip")
        .agg(
            F.sum("flow_count").alias("flow_count"), wide_total("bytes").alias("bytes")
        )
        .groupBy("incident_id")
        .agg(
            F.sum("flow_count").alias("flow_count"),
            narrow(F.sum("bytes")).alias("bytes"),
            count("*").alias("peers"),
            min_by("peer_ip", struct(-col("bytes"), "peer_ip")).alias("top_peer"),
        )
    )
    return (
        incidents.select("incident_id").join(summaries, "incident_id", "left").fillna(0)
    )


def _get_ticketed_host_flows(records: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return flows of ticketed hosts, deduplicating repeated records and exploded self-flows."""
    start = clock.timestamp_to_micros("start_ts").alias("start")
    end = clock.flow_end().alias("end")
    return (
        records.select("record_id", start, end, "bytes", explode_endpoints())
        .drop("sent")
        .join(tickets, "host_ip", "left_semi")
        .distinct()
        .withColumn("start_hour", clock.floor_to_window("start", clock.HOUR))
        .withColumn("end_hour", clock.floor_to_window("end", clock.HOUR))
    )


def _union_bucket_totals_and_flows(flows: DataFrame) -> DataFrame:
    """Union individual flows with their totals per bucket and peer, which are flagged ``whole``."""
    bucket_totals = (
        flows.groupBy(*_BUCKET_KEY, "peer_ip")
        .agg(count("*").alias("flow_count"), wide_total("bytes").alias("bytes"))
        .withColumn("whole", lit(True))
    )
    individual_flows = flows.withColumns({"flow_count": lit(1), "whole": lit(False)})
    return individual_flows.unionByName(bucket_totals, allowMissingColumns=True)


def _overlaps_ticket(start_column: str, end_column: str) -> Column:
    starts_by_close = isnull("closed") | (col(start_column) <= col("closed"))
    return (col(end_column) >= col("opened")) & starts_by_close
