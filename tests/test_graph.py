"""Tests for graph algorithms using brute-force references and pathological topologies."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from flowgauge.graph import communities
from flowgauge.graph.adjacency import undirected_links
from flowgauge.graph.communities import host_communities
from flowgauge.graph.components import connected_components
from flowgauge.graph.contraction import materialize_links
from flowgauge.graph.cores import host_core_numbers
from flowgauge.graph.pagerank import host_pagerank
from flowgauge.graph.reach import lateral_movement_reach
from tests.building import NOON, flow, make_records_df, table
from tests.comparing import to_sorted_rows


def graph(spark, edges):
    return make_records_df(spark, (flow(source, target) for source, target in edges))


def reference_core_numbers(edges) -> dict[str, tuple[int, int]]:
    """Return each host's degree and core number by repeatedly removing the minimum-degree host."""
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    degrees = {host: len(adjacent) for host, adjacent in neighbours.items()}
    result, core_number = {}, 0
    while neighbours:
        host = min(neighbours, key=lambda h: len(neighbours[h]))
        core_number = max(core_number, len(neighbours[host]))
        result[host] = (degrees[host], core_number)
        for neighbour in neighbours.pop(host):
            neighbours[neighbour].remove(host)
    return result


def test_connected_components_separates_chains_and_star(spark):
    chains = [
        [f"{prefix}{n}" for n in range(size)] for prefix, size in (("a", 300), ("b", 2))
    ]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges += [("c", f"c{n}") for n in range(50)] + [("d", "d")]
    components = defaultdict(list)
    for node, component_id in to_sorted_rows(
        connected_components(undirected_links(graph(spark, edges)))
    ):
        components[component_id].append(node[0])
    assert sorted("".join(members) for members in components.values()) == [
        "a" * 300,
        "bb",
        "c" * 51,
    ]


def test_core_numbers_match_reference_implementation(spark, tiny_shards):
    rng = random.Random(3)
    edges = [(f"h{rng.randrange(40)}", f"h{rng.randrange(40)}") for _ in range(90)]
    edges += [("scanner", f"target{n}") for n in range(30)] + [("scanner", "h1")]
    edges += [
        *combinations("uvwxyz", 2),
        *pairwise(["u", "t1", "t2", "t3", "t4"]),
        ("v", "u"),
    ]
    actual = {
        host: tuple(rest)
        for host, *rest in to_sorted_rows(host_core_numbers(graph(spark, edges)))
    }
    assert actual == reference_core_numbers(edges)
    assert (actual["scanner"], actual["v"]) == ((31, 1), (5, 5))


def test_communities_recover_planted_partition_despite_gateway(spark, tiny_shards):
    rng = random.Random(5)
    groups = [[f"{prefix}{n}" for n in range(12)] for prefix in "abcde"]
    edges = [
        edge
        for group in groups
        for edge in combinations(group, 2)
        if rng.random() < 0.7
    ]
    edges += [("gateway", host) for group in groups for host in group] + [("x", "y")]
    rows = to_sorted_rows(host_communities(graph(spark, edges)))
    labels = {host: label for host, label, *_ in rows}
    assert [{labels[host] for host in group} for group in groups] == [
        {g[0]} for g in groups
    ]
    assert labels["x"] == labels["y"] == "x"
    assert all(size == Counter(labels.values())[label] for _, label, size, _ in rows)
    for _, label, _, internal_share in rows:
        endpoints = [
            b for edge in edges for a, b in (edge, edge[::-1]) if labels[a] == label
        ]
        assert internal_share == pytest.approx(
            sum(labels[b] == label for b in endpoints) / len(endpoints)
        )


def test_modularity_is_locally_optimal_at_every_level(spark, monkeypatch):
    rng = random.Random(11)
    hosts = [f"h{n:02}" for n in range(60)]
    candidate_edges = combinations(hosts, 2)
    edges = [
        (a, b) for a, b in candidate_edges if rng.random() < 0.02 + 0.3 * (a[1] == b[1])
    ]
    original_move_nodes = communities._move_nodes
    level_dfs = []

    def spy_move_nodes(*args):
        level_dfs.append(original_move_nodes(*args))
        return level_dfs[-1]

    def compute_modularity(host_labels):
        volumes = Counter(host_labels[host] for edge in edges for host in edge)
        internal_share = sum(host_labels[a] == host_labels[b] for a, b in edges) / len(
            edges
        )
        return internal_share - sum(
            (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
        )

    monkeypatch.setattr(communities, "_move_nodes", spy_move_nodes)
    final_labels = {
        host: label
        for host, label, *_ in to_sorted_rows(host_communities(graph(spark, edges)))
    }
    host_to_node = {host: host for host in final_labels}
    for level_df in level_dfs:
        labels = dict(to_sorted_rows(level_df.select("node", "leader")))
        level_modularity = compute_modularity(
            {host: labels[node] for host, node in host_to_node.items()}
        )
        for moved_node, target_label in product(labels, set(labels.values())):
            new_labels = labels | {moved_node: target_label}
            new_modularity = compute_modularity(
                {host: new_labels[node] for host, node in host_to_node.items()}
            )
            assert new_modularity < level_modularity + 1e-9
        host_to_node = {host: labels[node] for host, node in host_to_node.items()}
    assert all(node == label for node, label in labels.items())
    assert compute_modularity(final_labels) == pytest.approx(level_modularity)


def make_weak_community_edges(num_hosts: int) -> list[tuple[str, str]]:
    """Generate edges for ten weakly defined communities that take many sweeps to converge."""
    rng = random.Random(2)
    candidate_edges = combinations([f"h{n:03}" for n in range(num_hosts)], 2)
    return [
        (a, b)
        for a, b in candidate_edges
        if num_hosts * rng.random() < 2 + 15 * (a[-1] == b[-1])
    ]


def run_first_community_level(spark, edges) -> dict[str, str]:
    """Return each host's community label after the first local-moving phase converges."""
    degrees = Counter(host for edge in edges for host in edge)
    nodes_df = spark.createDataFrame(
        pa.table({"node": [*degrees], "volume": [*degrees.values()]})
    )
    links, _ = materialize_links(
        undirected_links(graph(spark, edges)).withColumn("weight", lit(1))
    )
    level = communities._Level(nodes_df, len(degrees), links)
    return dict(
        to_sorted_rows(
            communities._move_nodes(level, 2 * len(edges), 1e-9).drop("volume")
        )
    )


def test_slow_convergence_triggers_few_spark_jobs(spark):
    def get_next_job_id() -> int:
        sc = spark.sparkContext
        sc.setJobGroup("marker", "find the next job id")
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        return max(sc.statusTracker().getJobIdsForGroup("marker"))

    start_job_id = get_next_job_id()
    run_first_community_level(spark, make_weak_community_edges(400))
    assert 0 < get_next_job_id() - start_job_id < 50


def test_single_block_sweeps_match_global_sweeps(spark, monkeypatch):
    def assign_singleton_communities(nodes_df, node_count, *_):
        return nodes_df.withColumn("leader", col("node")), node_count

    edges = make_weak_community_edges(80)
    single_block_labels = run_first_community_level(spark, edges)
    monkeypatch.setattr(communities, "settle_in_blocks", assign_singleton_communities)
    assert single_block_labels == run_first_community_level(spark, edges)


@pytest.mark.parametrize("hubs", [[], ["gateway", "resolver"]])
def test_modularity_is_locally_optimal_with_multiple_blocks(spark, monkeypatch, hubs):
    monkeypatch.setattr("flowgauge.graph.blocks.EDGES_PER_BLOCK", 50)
    edges = [
        *make_weak_community_edges(60),
        ("x", "y"),
        *product(hubs, (f"h{n:03}" for n in range(5, 65))),
    ]
    labels = run_first_community_level(spark, edges)

    def compute_modularity(host_labels):
        volumes = Counter(host_labels[host] for edge in edges for host in edge)
        internal_share = sum(host_labels[a] == host_labels[b] for a, b in edges) / len(
            edges
        )
        return internal_share - sum(
            (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
        )

    assert set(labels) == {host for edge in edges for host in edge}
    moves = product(labels, set(labels.values()))
    assert (
        max(
            compute_modularity(labels | {host: target_label})
            for host, target_label in moves
        )
        < compute_modularity(labels) + 1e-9
    )


def test_pagerank_iteration_redistributes_dangling_node_score(spark):
    ranks_df = host_pagerank(
        graph(spark, [("a", "b"), ("a", "b"), ("b", "b")]), iterations=1
    )
    assert to_sorted_rows(ranks_df) == [
        ("a", pytest.approx(0.2875), 0, 1),
        ("b", pytest.approx(0.7125), 1, 0),
    ]


def test_lateral_movement_follows_only_time_ordered_paths(spark):
    hops = [
        ("a", "b", 0),
        ("b", "c", 10),
        ("c", "early", 5),
        ("a", "d", 50),
        ("c", "d", 20),
    ]
    hops += [("d", "e", 30), ("a", "before", -1)]
    sessions_df = make_records_df(spark, (flow(*hop, dst_port="22") for hop in hops))
    incidents_df = table(
        spark, "incidents", [{"incident_id": 1, "host_ip": "a", "begin_ts": NOON}]
    )
    rows = to_sorted_rows(lateral_movement_reach(incidents_df, sessions_df))
    arrival_seconds = {
        host: (arrival_ts - NOON).total_seconds() for host, arrival_ts, _ in rows
    }
    assert arrival_seconds == {"a": 0, "b": 0, "c": 10, "d": 20, "e": 30}
