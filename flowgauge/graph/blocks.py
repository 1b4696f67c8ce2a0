"""Louvain local moving on a graph partitioned into blocks of bounded size, one per task.

A large graph needs hundreds of sweeps, most of which move few nodes. Each block therefore sweeps
to local convergence within a round, and edges are reshuffled only after many nodes have moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowgauge.functions.numbers import total
from flowgauge.functions.rows import explode_records, if_else, record
from flowgauge.graph.sweeps import (
    MOVE_FRACTION,
    REPORT_SCHEMA,
    Block,
    BlockUpdates,
    serialize_block,
)
from flowgauge.operators import skew
from flowgauge.storage import (
    scratch_space,
    new_work_dir,
    write_table,
    write_table_with_metrics,
)

# Target number of edges per task. A node whose degree may exceed this is treated as a hub.
EDGES_PER_BLOCK = 500_000


def settle_in_blocks(
    nodes: DataFrame,
    node_count: int,
    links: DataFrame,
    total_volume: int,
    tolerance: float,
) -> tuple[DataFrame, int]:
    """Return each ``node`` with its ``volume`` and community (``leader``), plus the hub count.

    On return, no non-hub node can gain more than ``tolerance`` by moving. A hub's edges are spread
    across all blocks, so other nodes can join its community, but the hub itself never moves.
    """
    spark = nodes.sparkSession
    output_path = new_work_dir(spark, "table")
    with scratch_space(spark):
        # Assign ids in name order so that tie-breaking does not depend on partitioning.
        nodes_with_ids = nodes.orderBy("node").withColumn(
            "id", monotonically_increasing_id()
        )
        nodes, max_degree, hub_count = write_table_with_metrics(
            nodes_with_ids.withColumn("most_links", least("volume", lit(node_count))),
            zeroifnull(F.max("most_links")),
            count_if(_is_hub()),
        )
        links, link_count = write_table_with_metrics(
            _encode_link_ids(links, nodes, max_degree), F.count("*")
        )
        block_count = max(math.ceil((2 * link_count + node_count) / EDGES_PER_BLOCK), 1)
        graph = _BlockGraph(
            links, node_count, max_degree, block_count, total_volume, tolerance
        )
        members = graph.settle(nodes.withColumn("leader", col("id")))
        leader_names = nodes.select("id", "node").toDF("leader", "name")
        joined = skew.salted_join(
            members, leader_names, ["leader"], ["id"], heaviest=node_count
        )
        assignments = joined.select("node", "volume", col("name").alias("leader"))
        return write_table(assignments, output_path), hub_count


def _is_hub() -> Column:
    return col("most_links") > EDGES_PER_BLOCK


def _encode_link_ids(links: DataFrame, nodes: DataFrame, max_degree: int) -> DataFrame:
    """Replace link endpoints with node ids. ``leaf`` is the id of a degree-1 host endpoint, if any."""
    joined = _join_endpoints(
        links, nodes.select("node", "id", "most_links"), max_degree
    )
    leaf_ids = (
        when(col(f"{e}_most_links") == 1, col(f"{e}_id")) for e in ("src", "dst")
    )
    encoded = joined.select("src_id", "dst_id", "weight", coalesce(*leaf_ids))
    return encoded.toDF("src", "dst", "weight", "leaf")


def _join_endpoints(links: DataFrame, nodes: DataFrame, max_degree: int) -> DataFrame:
    """Join ``nodes`` to both endpoints of each link, using its first column as the join key."""
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        node_attrs = nodes.toDF(
            endpoint, *(f"{endpoint}_{name}" for name in nodes.columns[1:])
        )
        degree_col = f"{endpoint}_most_links"
        links = skew.salted_join(
            links, node_attrs, [endpoint], [opposite], degree_col, heaviest=max_degree
        )
    return links


def _apply_moves(members: DataFrame, moves: DataFrame) -> DataFrame:
    """Update ``leader`` in ``members`` for each ``id`` in ``moves``."""
    joined = members.join(moves.select("id", col("leader").alias("new")), "id", "left")
    return joined.withColumn("leader", coalesce("new", "leader")).drop("new")


class _BlockLayout(NamedTuple):
    """A snapshot of ``members``, the ``blocks`` built from it, and later updates (``news``)."""

    members: DataFrame
    blocks: DataFrame
    news: BlockUpdates = BlockUpdates()

    def members_now(self) -> DataFrame:
        """Return the members with pending community updates applied."""
        leaders = self.news.leaders
        if leaders.empty:
            return self.members
        moves = pa.table({"id": leaders.index.to_numpy(), "leader": leaders.to_numpy()})
        return _apply_moves(
            self.members, self.members.sparkSession.createDataFrame(moves)
        )


class _SweepResult(NamedTuple):
    """The ``moves`` proposed by the blocks, with metrics measured before applying them."""

    moves: DataFrame
    move_count: int
    modularity: float
    best_gain: float
    keenest: int | None


@dataclass(frozen=True)
class _BlockGraph:
    links: DataFrame
    node_count: int
    most_links: int
    block_count: int
    all_volume: int
    tolerance: float

    def settle(self, members: DataFrame) -> DataFrame:
        """Run rounds until no node in any block gains from a move.

        Concurrent moves in different blocks can reduce modularity overall. Such a round is rolled
        back and retried with fewer nodes. The highest-gain node (``keenest``) is always included,
        and moving it alone is guaranteed to improve modularity.
        """
        if self.block_count == 1:
            return _apply_moves(
                members, self._take_turn(self._lay_out(members), None, 0, None).moves
            )
        # A leaf always belongs in its neighbour's community; starting it there co-locates the two.
        neighbour = if_else(col("leaf") == col("src"), "dst", "src")
        leaves = self.links.where(isnotnull("leaf")).select("leaf", neighbour)
        layout = self._lay_out(
            write_table(_apply_moves(members, leaves.toDF("id", "leader")))
        )
        move_fraction, round_ids = MOVE_FRACTION, count()
        current = self._take_turn(layout, move_fraction, next(round_ids), None)
        while current.best_gain > self.tolerance:
            next_layout = self._after(layout, current)
            next_fraction = min(2 * move_fraction, MOVE_FRACTION)
            candidate = self._take_turn(
                next_layout, next_fraction, next(round_ids), current.keenest
            )
            improved = candidate.modularity > current.modularity + self.tolerance / 2
            if improved or not current.move_count:
                layout = next_layout
                current = candidate
                move_fraction = next_fraction
            else:
                move_fraction /= 2
                current = self._take_turn(
                    layout, move_fraction, next(round_ids), current.keenest
                )
        return write_table(layout.members_now())

    def _after(self, layout: _BlockLayout, result: _SweepResult) -> _BlockLayout:
        """Queue a round's moves for broadcast, or repartition the blocks if too many are pending."""
        pending_count = len(layout.news.leaders) + result.move_count
        if pending_count > min(self.node_count / 3, skew.MAX_BROADCAST_ROWS):
            return self._lay_out(
                write_table(_apply_moves(layout.members_now(), result.moves))
            )
        return layout._replace(
            news=layout.news.after(result.moves.toArrow().to_pandas())
        )

    def _lay_out(self, members: DataFrame) -> _BlockLayout:
        """Partition each node's edges into its block, annotated with the destination's community."""

        def build_edge(src: str, dst: str) -> Column:
            block = coalesce(f"{src}_home", f"{dst}_home", lit(0))
            dst_community = {
                name: f"{dst}_{name}" for name in ("leader", "leader_volume")
            }
            return record(
                block=block, src=src, dst=dst, weight="weight", **dst_community
            )

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if edge_batches := list(batches):
                yield pa.record_batch(
                    {"packed": [serialize_block(pa.Table.from_batches(edge_batches))]}
                )
                edge_batches.clear()
                pa.default_memory_pool().release_unused()

        assigned = self._place(members)
        node_attrs = assigned.select(
            "id", "most_links", "home", "leader", "leader_volume"
        )
        edges = _join_endpoints(self.links, node_attrs, self.most_links).select(
            explode_records(build_edge("src", "dst"), build_edge("dst", "src"))
        )
        # Hubs are replicated to every block, but their volume is counted only in the first.
        first_block = zeroifnull("home")
        block_ids = sequence(first_block, coalesce("home", lit(self.block_count - 1)))
        self_loops = assigned.withColumn("block", explode(block_ids)).select(
            "block",
            col("id").alias("src"),
            col("id").alias("dst"),
            lit(0).alias("weight"),
            "leader",
            "leader_volume",
            when(col("block") == first_block, col("volume"))
            .otherwise(0)
            .alias("volume"),
            when(~_is_hub(), col("node")).alias("node"),
        )
        all_edges = edges.unionByName(self_loops, allowMissingColumns=True)
        partitioned = all_edges.repartitionById(self.block_count, "block").drop("block")
        return _BlockLayout(
            members,
            write_table(partitioned.mapInArrow(serialize_partition, "packed binary")),
        )

    def _place(self, members: DataFrame) -> DataFrame:
        """Add ``leader_volume`` and the assigned block (``home``), co-locating small communities."""
        communities = members.groupBy("leader").agg(
            F.sum("volume").alias("leader_volume"), F.min(xxhash64("node")).alias("tag")
        )
        is_small = col("leader_volume") <= EDGES_PER_BLOCK / 4
        partition_key = when(is_small, col("tag")).otherwise(xxhash64("node"))
        block_id = when(~_is_hub(), pmod(F.hash(partition_key), lit(self.block_count)))
        joined = skew.salted_join(
            members, communities, ["leader"], ["id"], heaviest=self.node_count
        )
        return write_table(joined.withColumn("home", block_id).drop("tag"))

    def _take_turn(
        self,
        layout: _BlockLayout,
        move_fraction: float | None,
        round_id: int,
        best_node_id: int | None,
    ) -> _SweepResult:
        updates_bc = layout.blocks.sparkSession.sparkContext.broadcast(
            tuple(layout.news)
        )
        total_volume = self.all_volume
        sweep_args = (self.tolerance, move_fraction, round_id, best_node_id)

        def sweep_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for serialized_block in batch["packed"]:
                    buffer = serialized_block.as_buffer()
                    yield from Block(
                        buffer, BlockUpdates(*updates_bc.value), total_volume
                    ).settle(*sweep_args)

        try:
            reports, *metrics = write_table_with_metrics(
                layout.blocks.mapInArrow(
                    sweep_partition, from_arrow_schema(REPORT_SCHEMA)
                ),
                F.count("leader"),
                total("fit"),
                zeroifnull(F.max("gain")),
                F.max(struct("gain", "id"))["id"],
            )
        finally:
            updates_bc.destroy()
        return _SweepResult(
            reports.where(isnotnull("leader")).drop("fit", "gain"), *metrics
        )
