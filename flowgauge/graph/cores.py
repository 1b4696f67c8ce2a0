"""K-core decomposition of the host graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from flowgauge.graph.adjacency import (
    Adjacency,
    adjacency,
    to_bidirectional_edges,
    undirected_links,
)
from flowgauge.operators.skew import salted_join
from flowgauge.storage import checkpoint, checkpoint_with_metrics


def host_core_numbers(records: DataFrame) -> DataFrame:
    """Compute the ``degree`` and exact ``core_number`` of each linked host.

    The core number is the largest k such that the host belongs to a subgraph of minimum degree k.
    Estimates start at the degree and are lowered to the h-index of the neighbours' estimates until
    convergence (Montresor, De Pellegrini and Miorandi, 2013).

    An estimate cannot drop below the value a neighbour's just dropped to, so hosts at or below the
    lowest updated estimate are final and leave the active set. Once most hosts are final, their
    edges are pruned too, so the long tail of iterations runs only on the remaining core.
    """
    edges = to_bidirectional_edges(checkpoint(undirected_links(records)))
    core = col("core_number")
    degrees = edges.groupBy(col("src").alias("node")).agg(count("*").alias("degree"))
    active, min_estimate, active_count = checkpoint_with_metrics(
        degrees.withColumn("core_number", col("degree")), F.min(core), count("*")
    )
    min_updated_estimate = F.min(when(core < col("before"), core))
    finalized: list[DataFrame] = []
    lower_bound = 0
    while min_estimate is not None:
        with adjacency(edges, heaviest=active_count) as graph:
            prune_threshold = active_count // 4
            while min_estimate is not None and active_count > prune_threshold:
                if min_estimate > lower_bound:
                    lower_bound = min_estimate
                    finalized.append(active.filter(core <= lower_bound))
                    active = active.filter(core > lower_bound)
                refined, min_estimate, active_count = checkpoint_with_metrics(
                    _refine_core_estimates(graph, active, lower_bound),
                    min_updated_estimate,
                    count("*"),
                )
                active = refined.drop("before")
            if min_estimate is not None:
                edges = checkpoint(
                    _induced_edges(graph, active.select("node"), active_count)
                )
    hosts = reduce(DataFrame.unionByName, finalized, active)
    return hosts.select(col("node").alias("host_ip"), "degree", "core_number")


def _induced_edges(graph: Adjacency, nodes: DataFrame, node_count: int) -> DataFrame:
    out_edges = graph.send(nodes).withColumnRenamed("node", "src")
    return salted_join(
        out_edges, nodes.toDF("dst"), ["dst"], ["src"], heaviest=node_count
    )


def _refine_core_estimates(
    graph: Adjacency, active: DataFrame, lower_bound: int
) -> DataFrame:
    """Run one h-index iteration, pre-aggregating by estimate to keep a hub's window small."""
    messages = graph.send(active.select("node", "core_number")).select(
        col("dst").alias("node"), "core_number", lit(1).alias("neighbours")
    )
    cumulative_count = F.sum("neighbours").over(
        Window.partitionBy("node").orderBy(desc("core_number"))
    )
    return (
        messages.unionByName(
            active.withColumn("neighbours", lit(0)), allowMissingColumns=True
        )
        .groupBy("node", "core_number")
        .agg(F.sum("neighbours").alias("neighbours"), F.max("degree").alias("degree"))
        .withColumn("supported", least("core_number", cumulative_count))
        .groupBy("node")
        .agg(
            F.max("degree").alias("degree"),
            greatest(F.max("supported"), lit(lower_bound)).alias("core_number"),
            F.max(when(isnotnull("degree"), col("core_number"))).alias("before"),
        )
        .filter(isnotnull("degree"))
    )
