"""K-nearest-neighbour search over host behaviour profiles.

A few hosts are sampled as pivots, and every host is assigned to the cell of its nearest pivot.
Oversized cells are split recursively, so a host is compared only with the pivots on its path and
then with the hosts in its leaf cell. Neighbours separated by a cell boundary are found by building
more trees with different pivots. All work is done in tiles of bounded size, one matrix product
per tile.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from flowgauge.functions.numbers import div, zero_below
from flowgauge.models.vectors import (
    NUM_FEATURES,
    fit_scaling,
    standardised_features,
    select_training_rows,
)
from flowgauge.operators.skew import broadcast_if_small, top_n_per_group
from flowgauge.storage import checkpoint, checkpoint_with_metrics, write_table

# Distances below this threshold are floating-point noise.
_EPSILON = 1e-6

_MATCHES_SCHEMA = "host_ip string, other_ip string, distance double"
_PROBES_SCHEMA = (
    "host_ip string, vector array<double>, copy int, radius double, cell bigint"
)


def host_profiles(features: DataFrame) -> DataFrame:
    """Compute the mean standardised feature ``vector`` for each ``host_ip``."""
    training_df = write_table(select_training_rows(features))
    means = map(avg, standardised_features(fit_scaling(training_df)))
    return training_df.groupBy(col("keyIp").alias("host_ip")).agg(
        array(*means).alias("vector")
    )


class _PivotTree(NamedTuple):
    """The root cell ID, the pivots at each level, and each host's leaf cell assignment."""

    root: int
    levels: list[DataFrame]
    placed: DataFrame


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds each profile's ``neighbours`` nearest neighbours, within relative tolerance ``slack``.

    If ``proven``, each host also probes every cell whose boundary is within its search radius. No
    reported distance then exceeds the true one by more than the tolerance, and a tolerance of 0
    gives an exact search. However, when profiles have high intrinsic dimensionality, the cost per
    host grows with the number of hosts.

    Otherwise trees are added until the fraction of hosts that a new tree improves by more than the
    tolerance is at most ``settled_share``. The cost per host then stays constant, but results for
    a few hosts may exceed the tolerance.

    The size parameters affect speed and memory; ``cell_size`` must exceed ``neighbours``.
    """

    neighbours: int = 5
    slack: float = 0.5
    proven: bool = True
    settled_share: float = 0.02
    cell_size: int = 1000
    pivots_per_cell: int = 64
    tile_size: int = 2000

    def run(self, profiles: DataFrame) -> DataFrame:
        """Return ``host_ip``, ``place`` (rank), ``other_ip`` and exact Euclidean ``distance``."""
        profiles, host_count = checkpoint_with_metrics(profiles, count("*"))
        # Only a few copies of a duplicate profile are needed as candidates, but all are queried.
        candidates = top_n_per_group(
            profiles, ["vector"], ["host_ip"], self.neighbours + 1
        )
        duplicate_ranks = candidates.select("host_ip", col("place").alias("copy"))
        hosts = write_table(profiles.join(duplicate_ranks, "host_ip", "left"))

        tree = self._grow(hosts, root=0)
        top_k = write_table(self._best(self._search(tree.placed, tree)))
        improved_count = 0 if self.proven or not tree.levels else host_count
        while improved_count > self.settled_share * host_count:
            tree = self._grow(hosts, tree.root + 1)
            previous_radii = self._with_radius(hosts, top_k)
            top_k = write_table(self._best(top_k, self._search(tree.placed, tree)))
            is_improved = col("distance") < col("radius")
            improved_count = (
                self._last(top_k)
                .join(previous_radii, "host_ip")
                .filter(is_improved)
                .count()
            )

        # Unless ``proven`` is set, only hosts with too few neighbours probe additional cells.
        needs_probing = col("radius") > 0 if self.proven else col("radius") == math.inf
        pending_queries = checkpoint(
            self._with_radius(hosts, top_k).filter(needs_probing)
        )
        if not pending_queries.isEmpty():
            top_k = self._best(
                top_k, self._search(self._walk(pending_queries, tree), tree)
            )
        distance = zero_below(col("distance"), _EPSILON).alias("distance")
        return top_k.select("host_ip", "place", "other_ip", distance)

    def _grow(self, hosts: DataFrame, root: int) -> _PivotTree:
        """Build a tree by splitting cells until none has more than ``cell_size`` candidates."""
        hosts = hosts.withColumns(
            {"radius": lit(0.0), "cell": lit(root).cast("bigint")}
        )
        levels, leaf_dfs = [], []
        while True:
            cell_sizes = hosts.groupBy("cell").agg(count("copy").alias("size"))
            oversized_cells = checkpoint(
                cell_sizes.filter(col("size") > self.cell_size)
            )
            if oversized_cells.isEmpty():
                return _PivotTree(
                    root, levels, reduce(DataFrame.unionByName, leaf_dfs, hosts)
                )
            hosts_with_size = hosts.join(
                broadcast_if_small(oversized_cells), "cell", "left"
            )
            leaf_dfs.append(hosts_with_size.filter(isnull("size")).drop("size"))
            hosts_to_route = hosts_with_size.filter(isnotnull("size"))
            eligible_pivots = hosts_to_route.filter("copy = 1").withColumn(
                "child", xxhash64("cell", "host_ip")
            )
            pivots = top_n_per_group(
                eligible_pivots, ["cell"], ["child"], self.pivots_per_cell
            )
            within_limit = col("place") <= 3 * col("size") / self.cell_size
            levels.append(
                checkpoint(
                    pivots.filter(within_limit).select("cell", "child", "vector")
                )
            )
            hosts = write_table(
                self._meet(
                    hosts_to_route.drop("size"),
                    levels[-1],
                    _make_router(),
                    _PROBES_SCHEMA,
                )
            )

    def _walk(self, hosts: DataFrame, tree: _PivotTree) -> DataFrame:
        """Traverse the tree, returning one row per host and cell within its ``radius``."""
        probes = [hosts.withColumn("cell", lit(tree.root).cast("bigint"))]
        for pivots in tree.levels:
            probes.append(
                write_table(
                    self._meet(probes[-1], pivots, _make_router(), _PROBES_SCHEMA)
                )
            )
        return reduce(DataFrame.unionByName, probes)

    def _search(self, queries: DataFrame, tree: _PivotTree) -> DataFrame:
        candidates = tree.placed.filter(isnotnull("copy"))
        matches = self._meet(
            queries, candidates, _make_matcher(self.neighbours + 1), _MATCHES_SCHEMA
        )
        return matches.filter(col("host_ip") != col("other_ip"))

    def _meet(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        compare: _CellComparator,
        schema: str,
    ) -> DataFrame:
        """Compare each cell's queries with its small candidate set, one query tile at a time."""
        tile_bounds = queries.groupBy("cell").agg(
            div(count("*"), self.tile_size).alias("last_tile")
        )
        hot_cells = broadcast_if_small(tile_bounds.filter(col("last_tile") > 0))
        last_tile = zeroifnull("last_tile")
        salted_queries = queries.join(hot_cells, "cell", "left").withColumns(
            {"tile": pmod(F.hash("host_ip"), last_tile + 1), "visits": lit(True)}
        )
        replicated_candidates = candidates.join(hot_cells, "cell", "left").withColumns(
            {"tile": explode(sequence(lit(0), last_tile)), "visits": lit(False)}
        )

        def process_tile(tile: pa.Table) -> pa.Table:
            vectors = (
                tile["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, NUM_FEATURES)
            )
            is_query = tile["visits"].to_numpy()
            # Centre on a candidate so small differences are not lost to rounding in large products.
            vectors = vectors - vectors[np.argmin(is_query)]
            query_rows = tile.filter(is_query)
            candidate_rows = tile.filter(~is_query)
            return compare(
                query_rows, vectors[is_query], candidate_rows, vectors[~is_query]
            )

        tiles = salted_queries.unionByName(
            replicated_candidates, allowMissingColumns=True
        ).groupBy("cell", "tile")
        return tiles.applyInArrow(process_tile, schema)

    def _best(self, *match_dfs: DataFrame) -> DataFrame:
        pair_keys = ["host_ip", "other_ip"]
        matches = reduce(
            DataFrame.union, (df.select(*pair_keys, "distance") for df in match_dfs)
        )
        deduplicated_df = matches.groupBy(*pair_keys).agg(
            F.min("distance").alias("distance")
        )
        return top_n_per_group(
            deduplicated_df, ["host_ip"], ["distance", "other_ip"], self.neighbours
        )

    def _last(self, top_k: DataFrame) -> DataFrame:
        return top_k.filter(col("place") == self.neighbours).select(
            "host_ip", "distance"
        )

    def _with_radius(self, hosts: DataFrame, top_k: DataFrame) -> DataFrame:
        """Add the ``radius`` within which a match improves the result by more than ``slack``."""
        radius = coalesce(col("distance") / (1 + self.slack), lit(math.inf))
        hosts_with_distance = hosts.join(self._last(top_k), "host_ip", "left")
        return hosts_with_distance.withColumn("radius", radius).drop("distance")


# Called per tile with (queries, query vectors, candidates, candidate vectors).
_CellComparator = Callable[[pa.Table, np.ndarray, pa.Table, np.ndarray], pa.Table]


def _make_router() -> _CellComparator:
    """Build a comparator routing each query to its nearest pivot's cell and all within its radius.

    The hyperplane bisecting the nearest pivot and another pivot is at distance
    (d^2 - d_nearest^2) / (2 * distance between the pivots) from the query. This is a lower bound
    on the distance to any member of the other cell.
    """

    def route(
        queries: pa.Table,
        query_vectors: np.ndarray,
        pivots: pa.Table,
        pivot_vectors: np.ndarray,
    ) -> pa.Table:
        relative_sq_dist = (
            np.square(pivot_vectors).sum(axis=1) - 2 * query_vectors @ pivot_vectors.T
        )
        probe_mask = np.zeros(relative_sq_dist.shape, bool)
        if len(pivots):
            nearest_idx = relative_sq_dist.argmin(axis=1)
            pivot_dist = np.linalg.norm(pivot_vectors[:, None] - pivot_vectors, axis=2)[
                nearest_idx
            ]
            relative_sq_dist -= relative_sq_dist.min(axis=1, keepdims=True)
            probe_mask = (
                relative_sq_dist
                < 2
                * np.maximum(pivot_dist, _EPSILON)
                * queries["radius"].to_numpy()[:, None]
            )
            probe_mask[np.arange(len(queries)), nearest_idx] = True
        query_idx, pivot_idx = np.nonzero(probe_mask)
        probes = queries.select(["host_ip", "vector", "copy", "radius"]).take(query_idx)
        return probes.append_column("cell", pivots["child"].take(pivot_idx))

    return route


def _make_matcher(k: int) -> _CellComparator:
    """Build a comparator that finds the ``k`` nearest candidates for each query."""

    def match(
        queries: pa.Table,
        query_vectors: np.ndarray,
        candidates: pa.Table,
        candidate_vectors: np.ndarray,
    ) -> pa.Table:
        # Squared distance minus the query's squared norm, which is constant within each row.
        relative_sq_dist = (
            np.square(candidate_vectors).sum(axis=1)
            - 2 * query_vectors @ candidate_vectors.T
        )
        match_count = min(k, len(candidates))
        nearest_idx = np.argpartition(relative_sq_dist, match_count - 1, axis=1)[
            :, :match_count
        ].ravel()
        query_idx = np.repeat(np.arange(len(queries)), match_count)
        return pa.table(
            {
                "host_ip": queries["host_ip"].take(query_idx),
                "other_ip": candidates["host_ip"].take(nearest_idx),
                "distance": np.linalg.norm(
                    query_vectors[query_idx] - candidate_vectors[nearest_idx], axis=1
                ),
            }
        )

    return match
