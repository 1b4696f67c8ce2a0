"""Connected components of the host graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    when,
    xxhash64,
    zeroifnull,
)

from flowgauge.functions.addresses import LAST_WELL_KNOWN_PORT, is_monitored, parse_port
from flowgauge.graph.adjacency import to_bidirectional_edges, undirected_links
from flowgauge.graph.contraction import (
    Merge,
    contract_links,
    resolve_final_leaders,
    join_hosts_to_groups,
    aggregate_groups,
    materialize_links,
)
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.storage import write_table_with_metrics


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with a ``leader`` that uniquely identifies its component.

    Implements randomised contraction (Bögeholz, Brand and Todor, 2020): each node picks the
    lowest-hashing node among itself and its neighbours as leader, and nodes with the same leader
    merge. Each iteration is expected to remove at least a quarter of the nodes, so even a path graph
    converges quickly, and each iteration runs on a smaller graph.
    """
    links, remaining_weight = materialize_links(links.withColumn("weight", lit(1)))
    merges: list[Merge] = []
    while remaining_weight or not merges:
        leaders = _assign_min_hash_leaders(links, seed=len(merges))
        merges.append(
            Merge(*write_table_with_metrics(leaders, zeroifnull(F.max("degree"))))
        )
        links, remaining_weight = contract_links(links, merges[-1])
    return resolve_final_leaders(merges)


def _assign_min_hash_leaders(links: DataFrame, seed: int) -> DataFrame:
    src_hash = xxhash64(lit(seed), "src")
    dst_hash = xxhash64(lit(seed), "dst")
    leader = when(F.min(dst_hash) < src_hash, min_by("dst", dst_hash)).otherwise(
        col("src")
    )
    return (
        to_bidirectional_edges(links)
        .groupBy("src")
        .agg(leader.alias("leader"), count("*").alias("degree"))
        .withColumnRenamed("src", "node")
    )


def peer_swarms(records: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Find peer-to-peer swarms: connected components of the UDP flows between high ports."""
    is_high_port_udp = (
        (col("protocol") == "UDP")
        & (parse_port("src_port") > LAST_WELL_KNOWN_PORT)
        & (parse_port("dst_port") > LAST_WELL_KNOWN_PORT)
    )
    members = connected_components(undirected_links(records.filter(is_high_port_udp)))
    monitored_count = count_if(is_monitored("node", site)).alias("monitored_members")
    return join_hosts_to_groups(
        members, aggregate_groups(members, "swarm", monitored_count)
    )
