"""Louvain community detection on the host communication graph."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flowgauge.functions.numbers import total
from flowgauge.functions.rows import if_else
from flowgauge.graph.adjacency import (
    Adjacency,
    adjacency,
    to_bidirectional_edges,
    undirected_links,
)
from flowgauge.graph.blocks import settle_in_blocks
from flowgauge.graph.contraction import (
    Merge,
    contract_links,
    resolve_final_leaders,
    join_hosts_to_groups,
    aggregate_groups,
    materialize_links,
)
from flowgauge.graph.sweeps import MOVE_FRACTION
from flowgauge.operators.skew import salted_join
from flowgauge.storage import write_table_with_metrics


class _Level(NamedTuple):
    """One Louvain level. Each node is a community whose ``volume`` is its hosts' total degree."""

    nodes: DataFrame
    node_count: int
    links: DataFrame

    @classmethod
    def of(cls, members: DataFrame, links: DataFrame) -> _Level:
        """Build a level with one node per distinct ``leader`` in ``members``."""
        nodes = members.groupBy(col("leader").alias("node")).agg(
            F.sum("volume").alias("volume")
        )
        return cls(*write_table_with_metrics(nodes, F.count("*")), links)


class _MoveCandidates(NamedTuple):
    """Each node's current ``leader``, its ``best`` candidate, and the move's modularity ``gain``.

    ``keenest`` is the node with the highest gain.
    """

    nodes: DataFrame
    modularity: float
    best_gain: float
    keenest: str | None


def host_communities(records: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Assign each linked host to a ``community``, as a basis for network segmentation.

    A community is identified by its lowest address. ``internal_share`` is the fraction of its
    members' links that stay inside the community.

    Implements the Louvain method (Blondel et al., 2008) with parallel moves. Nodes move to the
    neighbouring community with the highest modularity gain until no gain exceeds the numerical
    ``tolerance``. Each community is then contracted to one node, and the process repeats until no
    node moves. Modularity penalizes large communities, so a gateway linked to every host does not
    collapse the graph into one community as it would under label propagation.
    """
    links, link_count = materialize_links(
        undirected_links(records).withColumn("weight", lit(1))
    )
    all_volume = 2 * max(link_count, 1)
    volumes = to_bidirectional_edges(links).select(
        col("src").alias("leader"), lit(1).alias("volume")
    )
    level = _Level.of(volumes, links)
    merges: list[Merge] = []
    while True:
        merges.append(
            Merge(_move_nodes(level, all_volume, tolerance), level.node_count)
        )
        prev_level = level
        level = _Level.of(
            merges[-1].leaders, contract_links(level.links, merges[-1])[0]
        )
        if level.node_count == prev_level.node_count:
            return _summarize_communities(resolve_final_leaders(merges), level)


def _summarize_communities(members: DataFrame, level: _Level) -> DataFrame:
    cut_weights = (
        to_bidirectional_edges(level.links)
        .groupBy(col("src").alias("node"))
        .sum("weight")
    )
    internal_shares = level.nodes.join(
        cut_weights.toDF("node", "leaving"), "node", "left"
    ).select(
        col("node").alias("leader"),
        (1 - zeroifnull("leaving") / col("volume")).alias("internal_share"),
    )
    return join_hosts_to_groups(
        members, aggregate_groups(members, "community").join(internal_shares, "leader")
    )


def _move_nodes(level: _Level, all_volume: int, tolerance: float) -> DataFrame:
    """Run the local moving phase to convergence and return each node's community ``leader``.

    Nodes are first optimized block by block. A hub's edges do not fit in a single block, so if
    there are hubs, sweeps over the whole graph complete the phase.

    Parallel moves can reduce modularity overall. Such a sweep is rolled back and retried with fewer
    nodes. The highest-gain node always moves, and moving it alone always improves modularity, which
    guarantees termination.
    """
    heaviest = level.node_count
    members, hubs = settle_in_blocks(
        level.nodes, heaviest, level.links, all_volume, tolerance
    )
    if not hubs:
        return members
    dst_nodes = level.nodes.withColumnRenamed("node", "dst")
    edges = salted_join(
        to_bidirectional_edges(level.links),
        dst_nodes,
        ["dst"],
        ["src"],
        heaviest=heaviest,
    )
    with adjacency(edges, heaviest) as graph:
        current = _evaluate_moves(
            graph, _join_community_stats(members, heaviest), all_volume
        )
        move_fraction, seeds = MOVE_FRACTION, count()
        while current.best_gain > tolerance:
            random_value = pmod(xxhash64(lit(next(seeds)), "node"), lit(2**53)) / 2**53
            should_move = (random_value < move_fraction) | (
                col("node") == current.keenest
            )
            members = current.nodes.select(
                "node", "volume", if_else(should_move, "best", "leader").alias("leader")
            )
            proposed = _evaluate_moves(
                graph, _join_community_stats(members, heaviest), all_volume
            )
            if proposed.modularity > current.modularity + tolerance / 2:
                current, move_fraction = proposed, min(2 * move_fraction, MOVE_FRACTION)
            else:
                move_fraction /= 2
    return current.nodes.select("node", "volume", "leader")


def _join_community_stats(members: DataFrame, heaviest: int) -> DataFrame:
    communities = members.groupBy("leader").agg(F.sum("volume").alias("leader_volume"))
    return salted_join(members, communities, ["leader"], ["node"], heaviest=heaviest)


def _evaluate_moves(
    graph: Adjacency, members: DataFrame, all_volume: int
) -> _MoveCandidates:
    """Score each node's current community against its neighbours' communities."""
    messages = graph.send(members.drop("volume")).select(
        col("dst").alias("node"), "volume", "leader", "leader_volume", "weight"
    )
    is_current = bool_or(isnull("weight"))
    others_volume = col("leader_volume") - when(is_current, col("volume")).otherwise(0)
    fit = (total("weight") - col("volume") / all_volume * others_volume) / all_volume
    current = F.max(when(col("is_own"), struct("fit", "leader")))
    best = F.max(struct("fit", "is_own", "leader"))
    nodes = (
        messages.unionByName(members, allowMissingColumns=True)
        .groupBy("node", "volume", "leader", "leader_volume")
        .agg(fit.alias("fit"), is_current.alias("is_own"))
        .groupBy("node", "volume")
        .agg(
            current["leader"].alias("leader"),
            current["fit"].alias("fit"),
            best["leader"].alias("best"),
            (2 * (best["fit"] - current["fit"])).alias("gain"),
        )
    )
    # The sum of ``fit`` equals the modularity, up to a term that is constant within a level.
    metrics = (
        total("fit"),
        zeroifnull(F.max("gain")),
        F.max(struct("gain", "node"))["node"],
    )
    return _MoveCandidates(*write_table_with_metrics(nodes, *metrics))
