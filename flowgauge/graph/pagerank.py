"""PageRank on the directed host communication graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from flowgauge.functions.numbers import total
from flowgauge.functions.rows import explode_records, record
from flowgauge.graph.adjacency import adjacency
from flowgauge.storage import checkpoint, checkpoint_with_metrics


def host_pagerank(
    records: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` and degrees of each host with an edge. Scores sum to 1.

    Edges are deduplicated and unweighted, and self-loops are dropped. The score of sinks (hosts with
    no outgoing edges) is redistributed uniformly. Its total is collected while each iteration is
    checkpointed, so it needs no extra pass.
    """
    edges = checkpoint(
        records.filter(col("src_ip") != col("dst_ip"))
        .select(col("src_ip").alias("src"), col("dst_ip").alias("dst"))
        .distinct()
    )
    endpoints = explode_records(
        record(node="src", in_degree=0, out_degree=1),
        record(node="dst", in_degree=1, out_degree=0),
    )
    degree_aggs = [F.sum(name).alias(name) for name in ("in_degree", "out_degree")]
    is_sink = col("out_degree") == 0
    nodes, host_count, sink_count, max_out_degree = checkpoint_with_metrics(
        edges.select(endpoints).groupBy("node").agg(*degree_aggs),
        count("*"),
        count_if(is_sink),
        zeroifnull(F.max("out_degree")),
    )
    host_count = max(host_count, 1)
    nodes = nodes.withColumn("score", lit(1 / host_count))
    sink_mass = sink_count / host_count
    contribution = (col("score") / col("out_degree")).alias("share")
    with adjacency(edges, max_out_degree) as graph:
        for _ in range(iterations):
            base_score = (1 - damping + damping * sink_mass) / host_count
            updated = (
                graph.send(nodes.filter(~is_sink).select("node", contribution))
                .select(col("dst").alias("node"), "share")
                .unionByName(nodes, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    (base_score + damping * total("share")).alias("score"), *degree_aggs
                )
            )
            nodes, sink_mass = checkpoint_with_metrics(updated, total("score", is_sink))
    return nodes.select(
        col("node").alias("host_ip"), "score", "in_degree", "out_degree"
    )
