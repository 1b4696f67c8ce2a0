"""Tests for unsupervised models against NumPy reference computations on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from flowgauge import schemas
from flowgauge.models import anomalies
from flowgauge.models.clusters import behaviour_clusters
from flowgauge.models.neighbours import NeighbourSearch, host_profiles
from flowgauge.models.vectors import FEATURE_NAMES, fit_scaling, select_training_rows
from flowgauge.operators.features import host_minute_features
from tests.building import feature_row, table
from tests.comparing import to_sorted_rows

ROWS, HOSTS = 400, 150


@pytest.fixture(scope="module")
def values() -> np.ndarray:
    """Generate a feature matrix with four noisy clusters, one outlier and a constant feature."""
    rng = np.random.default_rng(2)
    log_values = rng.uniform(2, 9, (4, 32))[rng.integers(4, size=ROWS)]
    log_values += rng.normal(0, 0.3, log_values.shape)
    log_values[0] = rng.uniform(0, 14, 32)
    log_values[:, 5] = 3
    return np.floor(np.exp(log_values))


@pytest.fixture(scope="module")
def stored(spark, values):
    """Build feature rows numbered in ``tstamp``, plus duplicate and invalid rows to be ignored."""
    rows = [
        feature_row(
            keyIp=f"h{n % HOSTS}", tstamp=f"{n:03}", **dict(zip(schemas.FEATURES, row))
        )
        for n, row in enumerate(values.astype(int).tolist())
    ]
    invalid_rows = [feature_row(bPackets=-1), feature_row(Favgduration=math.nan)]
    return table(spark, "stored_features", rows + rows[:30] + invalid_rows).repartition(
        3
    )


def standardise(rows: np.ndarray, training_rows: np.ndarray) -> np.ndarray:
    log_values = np.log1p(training_rows)
    stddev = np.where(np.ptp(log_values, axis=0) > 0, log_values.std(axis=0), np.inf)
    return (np.log1p(rows) - log_values.mean(axis=0)) / stddev


def test_moments_merge_across_partitions(stored, values):
    moments = fit_scaling(select_training_rows(stored).repartition(5))
    assert moments.count == ROWS
    assert moments.mean == pytest.approx(np.log1p(values).mean(axis=0))
    assert moments.covariance == pytest.approx(np.cov(np.log1p(values).T, bias=True))
    assert moments.inverse_deviation[5] == 0


def test_principal_components_match_svd(stored, values):
    _, singular_values, axes = np.linalg.svd(
        standardise(values, values), full_matrices=False
    )
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_rows(anomalies.principal_components(stored))
    }
    assert len(actual) == 160
    for component, axis in enumerate(axes[:5]):
        variance_ratio = singular_values[component] ** 2 / (singular_values**2).sum()
        for name, loading in zip(
            FEATURE_NAMES, axis * np.sign(max(axis, key=abs)), strict=True
        ):
            assert actual[component + 1, name] == pytest.approx(
                (loading, variance_ratio), abs=1e-8
            )


def test_anomaly_scores_match_squared_reconstruction_error(stored, values):
    vectors = standardise(values, values)
    components = np.linalg.svd(vectors, full_matrices=False)[2][:3]
    expected = np.square(vectors - vectors @ components.T @ components).sum(axis=1)
    rows = to_sorted_rows(
        anomalies.anomaly_scores(stored).select("tstamp", "is_anomaly", "score")
    )
    assert [score for *_, score in rows] == pytest.approx(expected)
    assert [is_anomaly for _, is_anomaly, _ in rows] == list(
        expected > expected.mean() + 3 * expected.std()
    )
    assert rows[0][1]


def test_rows_are_assigned_to_nearest_centroid(stored, values):
    vectors = standardise(values, values)
    rows = to_sorted_rows(
        behaviour_clusters(stored).select("tstamp", "cluster", "distance")
    )
    _, labels, distances = map(np.array, zip(*rows, strict=True))
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(8)])
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(ROWS), labels], abs=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() > 0.95
    assert np.square(distances).sum() < 0.2 * np.square(vectors).sum()


def test_constant_features_produce_no_components_or_anomalies(spark):
    constant_df = table(
        spark, "stored_features", (feature_row(keyIp=host, fBytes=7) for host in "abc")
    )
    assert anomalies.principal_components(constant_df).isEmpty()
    assert {
        row[3:] for row in to_sorted_rows(anomalies.anomaly_scores(constant_df))
    } == {(0.0, False)}
    assert {row[3:] for row in to_sorted_rows(behaviour_clusters(constant_df))} == {
        (0, 0.0)
    }
    neighbours = to_sorted_rows(
        NeighbourSearch().run(host_profiles(constant_df)).filter("host_ip = 'b'")
    )
    assert neighbours == [("b", 1, "a", 0.0), ("b", 2, "c", 0.0)]


def test_host_profile_is_mean_feature_vector(stored, values):
    profiles = dict(to_sorted_rows(host_profiles(stored)))
    assert len(profiles) == HOSTS
    assert profiles["h3"] == pytest.approx(
        standardise(values, values)[3::HOSTS].mean(axis=0)
    )


@pytest.mark.parametrize("slack", [0, 0.25, 0.5])
def test_neighbour_distances_are_within_tolerance_of_brute_force(spark, values, slack):
    points = standardise(values, values)
    points[::3] = points[3]
    profiles = pa.table(
        {"host_ip": [f"{n:03}" for n in range(ROWS)], "vector": points.tolist()}
    )
    search = NeighbourSearch(slack=slack, cell_size=12, tile_size=20)
    rows = to_sorted_rows(search.run(spark.createDataFrame(profiles)))
    hosts, _, neighbours, actual_distances = zip(*rows, strict=True)
    hosts = np.array(hosts, int)
    neighbours = np.array(neighbours, int)
    actual_distances = np.array(actual_distances)

    distance_matrix = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        [np.inf] * ROWS
    )
    assert len(set(zip(hosts, neighbours, strict=True))) == len(hosts) == 5 * ROWS
    assert actual_distances == pytest.approx(distance_matrix[hosts, neighbours])
    assert np.all(
        actual_distances <= np.sort(distance_matrix)[:, :5].ravel() * (1 + slack) + 1e-9
    )


def test_additional_trees_bring_nearly_all_hosts_within_tolerance(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 3)) @ rng.normal(size=(3, 32))
    points[::3] = points[3]
    host_ids = [f"{n:04}" for n in range(len(points))]
    profiles_df = spark.createDataFrame(
        pa.table({"host_ip": host_ids, "vector": points.tolist()})
    )
    search = NeighbourSearch(
        proven=False, cell_size=120, pivots_per_cell=8, tile_size=200
    )
    hosts, _, neighbours, actual_distances = map(
        np.array, zip(*to_sorted_rows(search.run(profiles_df)), strict=True)
    )

    distance_matrix = np.stack(
        [np.linalg.norm(points - point, axis=1) for point in points]
    )
    assert actual_distances == pytest.approx(
        distance_matrix[hosts.astype(int), neighbours.astype(int)]
    )
    assert (
        len(set(zip(hosts, neighbours, strict=True)))
        == 5 * len(points)
        == sum(hosts != neighbours)
    )
    assert (
        np.mean(actual_distances[4::5] <= 1.5 * np.sort(distance_matrix)[:, 5] + 1e-9)
        > 0.98
    )


def test_empty_training_set_produces_null_scores(stored):
    scores_df = anomalies.score_against_baseline(
        select_training_rows(stored), fit_scaling(stored.limit(0))
    )
    assert {row[3:] for row in to_sorted_rows(scores_df)} == {(None, None)}
