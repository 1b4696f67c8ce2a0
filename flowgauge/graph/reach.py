"""Temporal reachability for lateral movement from the hosts named in incident tickets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
)

from flowgauge.graph.adjacency import adjacency
from flowgauge.operators.detection import MAX_PROBE_PACKETS
from flowgauge.storage import checkpoint_with_metrics

# SSH, SMB and RDP.
REMOTE_ACCESS_PORTS = ("22", "445", "3389")


def lateral_movement_reach(
    incidents: DataFrame, records: DataFrame, ports: Sequence[str] = REMOTE_ACCESS_PORTS
) -> DataFrame:
    """Compute the earliest time each host could have been reached, over paths of any length.

    A host named in a ticket is reached when its first incident begins. Any remote-access session a
    host opens once reached also reaches the destination, at the session's start time. Each iteration
    expands only the frontier: hosts whose earliest time improved in the previous iteration.
    """
    edges, edge_count = checkpoint_with_metrics(
        records.filter(
            (col("protocol") == "TCP")
            & col("dst_port").isin(list(ports))
            & (col("packets") > MAX_PROBE_PACKETS)
        )
        .select(col("src_ip").alias("src"), col("dst_ip").alias("dst"), "start_ts")
        .distinct(),
        count("*"),
    )
    reached = (
        incidents.filter(isnotnull("host_ip"))
        .groupBy(col("host_ip").alias("node"))
        .agg(F.min("begin_ts").alias("reached_at"))
        .withColumns({"is_origin": lit(True), "improved": lit(True)})
    )
    current_ts = F.min("reached_at")
    candidate_ts = F.min("start_ts")
    improved_count = 1
    with adjacency(edges, heaviest=edge_count) as graph:
        while improved_count:
            updated = (
                graph.send(reached.filter("improved").select("node", "reached_at"))
                .filter(col("reached_at") <= col("start_ts"))
                .select(col("dst").alias("node"), "start_ts")
                .unionByName(reached, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    least(current_ts, candidate_ts).alias("reached_at"),
                    coalesce(bool_or("is_origin"), lit(False)).alias("is_origin"),
                    (current_ts.isNull() | (candidate_ts < current_ts)).alias(
                        "improved"
                    ),
                )
            )
            reached, improved_count = checkpoint_with_metrics(
                updated, count_if("improved")
            )
    return reached.select(col("node").alias("host_ip"), "reached_at", "is_origin")
