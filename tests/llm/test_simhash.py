"""Tests for SimHash, the pigeonring filter and near-duplicate grouping against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from flowgauge.llm import plans
from flowgauge.llm.pigeonring import Ring
from flowgauge.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_doc_id,
    generate_prose,
    table,
    split_words,
)


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(n_nodes, edges):
    """Return the smallest node ID in each node's connected component."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in list(components[dst]):
                components[member] = components[src]
    return [min(component) for component in components]


def brute_force_close_pairs(fingerprints, max_distance=2):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    ).tolist()


def assert_matches_brute_force(rows, texts):
    expected = [reference_simhash(text) for text in texts]
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in expected
    ]
    component_ids = reference_connected_components(
        len(texts), brute_force_close_pairs(expected)
    )
    assert [row["component_id"] for row in rows] == component_ids


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_close_pair_shares_a_bucket_and_passes_chain_filter(distance):
    ring = Ring(distance)
    flip_masks = (
        sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)
    )
    differences = np.fromiter(flip_masks, np.uint64)
    assert ring.has_chain(differences).all()
    assert (
        (differences[:, None] & np.array(ring.bucket_masks(), np.uint64) == 0)
        .any(axis=1)
        .all()
    )


def test_chain_filter_prunes_false_positive_in_same_bucket():
    assert not Ring(2).has_chain(np.array([0b11 | 0b11 << 32], np.uint64))[0]


def test_splits_oversized_bucket_without_losing_pairs():
    fingerprints = np.array(random.Random(0).sample(range(1 << 15), 3000), np.uint64)
    pairs = np.hstack(
        list(Ring(2).close_pairs(fingerprints, np.arange(len(fingerprints)) == 0))
    )
    assert np.unique(np.sort(pairs.T), axis=0).tolist() == brute_force_close_pairs(
        fingerprints
    )


def test_link_fingerprints_yields_same_components_as_brute_force(spark):
    rng = random.Random(1)
    varying_bits = [*rng.sample(range(8, 63), 10), *range(8), 63]
    fingerprints = list(
        {
            sum(1 << bit for bit in varying_bits if rng.random() < 0.5)
            for _ in range(3000)
        }
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed})), 2
    ).collect()
    component_ids = reference_connected_components(
        len(fingerprints), [map(signed.index, edge) for edge in edges]
    )
    assert component_ids == reference_connected_components(
        len(fingerprints), brute_force_close_pairs(fingerprints)
    )
    assert 1 < len(set(component_ids)) < len(fingerprints)


def test_groups_edge_case_long_and_heavily_duplicated_texts(spark, tiny_shards):
    base_text = generate_prose(0, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 400_000),
        base_text.upper(),
        *[base_text] * 30,
    ]
    texts += [f"{base_text} {generate_prose(i, i)}" for i in range(40)]
    assert_matches_brute_force(
        collect_by_doc_id(near_duplicate_groups(make_documents_df(spark, texts))), texts
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third = (generate_prose(seed, 80) for seed in range(3))
    rows = [(4, first, "b"), (4, first, "a"), (9, first, "a"), (None, first, "a")]
    rows += [(None, second, "a")] * 2 + [(9, third, "a"), (2, None, "a"), (3, "", "a")]
    deduplicated_df = drop_near_duplicates(
        table(spark, DOCUMENTS_SCHEMA.append(pa.field("id", pa.string())), rows)
    )
    expected = [(2, None, "a"), (4, first, "a"), (9, third, "a"), (None, second, "a")]
    assert [
        tuple(row.values()) for row in collect_by_doc_id(deduplicated_df)
    ] == expected


def test_near_duplicates_plan_matches_brute_force_on_corpus(spark, site_tables):
    texts = [
        row["text"]
        for row in collect_by_doc_id(plans.read_table(spark, site_tables, "documents"))
    ]
    assert_matches_brute_force(
        collect_by_doc_id(plans.near_duplicates(spark, site_tables)), texts
    )
