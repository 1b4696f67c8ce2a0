"""Adjacency lists that are partitioned once, so iterations shuffle only per-node values."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from flowgauge.functions.rows import explode_records, record
from flowgauge.operators import skew
from flowgauge.storage import cached, checkpoint


def undirected_links(records: DataFrame) -> DataFrame:
    """Return the distinct host pairs that share a flow, with ``src < dst`` and no self-loops."""
    endpoint_cols = ("src_ip", "dst_ip")
    return (
        records.filter(col("src_ip") != col("dst_ip"))
        .select(
            least(*endpoint_cols).alias("src"), greatest(*endpoint_cols).alias("dst")
        )
        .distinct()
    )


def to_bidirectional_edges(links: DataFrame) -> DataFrame:
    """Expand each undirected link into two directed edges, one per direction."""
    directions = explode_records(
        record(src="src", dst="dst"), record(src="dst", dst="src")
    )
    return links.select(directions, *links.drop("src", "dst").columns)


@dataclass(frozen=True)
class Adjacency:
    """Bounded-length lists of each node's outgoing edges. A hub's edges are split into shards."""

    lists: DataFrame
    hubs: DataFrame | None

    def send(self, nodes: DataFrame) -> DataFrame:
        """Return one row per outgoing edge of each ``node``, with both node and edge columns."""
        if self.hubs is None:
            keyed_nodes, join_keys = nodes, ["node"]
        else:
            shards = explode(sequence(lit(0), coalesce("last_shard", lit(0))))
            keyed_nodes = nodes.join(self.hubs, "node", "left").withColumn(
                "shard", shards
            )
            join_keys = ["node", "shard"]
        joined = keyed_nodes.hint("merge").join(self.lists, join_keys)
        return joined.select(*nodes.columns, inline("edges"))


@contextmanager
def adjacency(edges: DataFrame, heaviest: int) -> Iterator[Adjacency]:
    """Build and cache adjacency lists from ``edges`` (``src``, ``dst`` and any other columns).

    The lists are cached partitioned and sorted by their join key, so they are never shuffled
    again. ``heaviest`` is an upper bound on any node's out-degree. If it is high enough for hubs
    to exist, a list of at most ``MAX_HOT_KEYS`` hubs is broadcast.
    """
    edge_cols = edges.drop("src").columns
    edges = edges.withColumnRenamed("src", "node")
    hubs, join_keys = None, ["node"]
    if heaviest > skew.ROWS_PER_SHARD:
        hubs = broadcast(checkpoint(skew.find_hot_keys(edges, ["node"])))
        join_keys = ["node", "shard"]
        shard = pmod(xxhash64(*edge_cols), coalesce("last_shard", lit(0)) + 1)
        edges = edges.join(hubs, "node", "left").withColumn("shard", shard)
    grouped = checkpoint(
        edges.groupBy(*join_keys).agg(collect_list(struct(*edge_cols)).alias("edges"))
    )
    num_partitions = max(grouped.rdd.getNumPartitions(), 2)
    with cached(
        grouped.repartition(num_partitions, *join_keys).sortWithinPartitions(*join_keys)
    ) as lists:
        yield Adjacency(lists, hubs)
