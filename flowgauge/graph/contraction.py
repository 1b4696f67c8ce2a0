"""Graph contraction: merge nodes, then map the merged nodes back to the original hosts.

``links`` is a table of ``src``, ``dst`` and ``weight`` with one row per node pair.

Each step is materialized as a table rather than checkpointed. A checkpoint inherits its plan's size
estimate, and joins multiply estimates, which stalls the optimizer after a dozen or so steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from flowgauge.functions.numbers import total
from flowgauge.operators.skew import salted_join
from flowgauge.storage import checkpoint, write_table_with_metrics


class Merge(NamedTuple):
    """A ``node`` to ``leader`` mapping, with an upper bound on any node's degree and group size."""

    leaders: DataFrame
    heaviest: int


def materialize_links(links: DataFrame) -> tuple[DataFrame, int]:
    """Write the links to a table and return it with the total link weight."""
    return write_table_with_metrics(links, total("weight"))


def contract_links(links: DataFrame, merge: Merge) -> tuple[DataFrame, int]:
    """Aggregate the links between distinct leaders and return them with their total weight."""
    for join_key, other_endpoint in (("src", "dst"), ("dst", "src")):
        leaders = merge.leaders.select("node", "leader").toDF(
            join_key, f"{join_key}_leader"
        )
        links = salted_join(
            links, leaders, [join_key], [other_endpoint], heaviest=merge.heaviest
        )
    leader_cols = ("src_leader", "dst_leader")
    return materialize_links(
        links.filter(col("src_leader") != col("dst_leader"))
        .groupBy(least(*leader_cols).alias("src"), greatest(*leader_cols).alias("dst"))
        .agg(F.sum("weight").alias("weight"))
    )


def resolve_final_leaders(merges: Sequence[Merge]) -> DataFrame:
    """Map each node of the first merge to its final ``leader`` after all later merges.

    Merges are processed in reverse order so that the smallest tables are joined first.
    """
    resolved = merges[-1].leaders.select("node", "leader")
    for leaders, heaviest in reversed(merges[:-1]):
        final_leaders = resolved.toDF("leader", "final")
        joined = salted_join(
            leaders, final_leaders, ["leader"], ["node"], how="left", heaviest=heaviest
        )
        resolved = joined.select("node", coalesce("final", "leader").alias("leader"))
    return checkpoint(resolved)


def aggregate_groups(members: DataFrame, name: str, *aggregates: Column) -> DataFrame:
    """Return each ``leader`` group's lowest address as ``name``, its size and ``aggregates``."""
    size = count("*").alias(f"{name}_size")
    return members.groupBy("leader").agg(F.min("node").alias(name), size, *aggregates)


def join_hosts_to_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each member, as ``host_ip``, to its group. Salted, as one group may hold most hosts."""
    hosts = members.withColumnRenamed("node", "host_ip")
    return salted_join(hosts, groups, ["leader"], ["host_ip"]).drop("leader")
