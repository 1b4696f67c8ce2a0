"""Executor-side Louvain sweeps over the local nodes of a single graph block."""

from __future__ import annotations

import pickle
import sys
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from xxhash import xxh64_intdigest

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Move only a fraction of the nodes per sweep, or neighbours could swap communities indefinitely.
MOVE_FRACTION = 0.8

# One row per move, with both communities' volumes before the block's sweeps. A summary row holds the
# block's total ``fit`` and the ``id`` and ``gain`` of its highest-gain node, all before any move.
_MOVE_COLUMNS = ("id", "volume", "former", "former_volume", "leader", "leader_volume")
REPORT_SCHEMA = pa.schema(
    dict.fromkeys(_MOVE_COLUMNS, pa.int64())
    | dict.fromkeys(("fit", "gain"), pa.float64())
)


class BlockUpdates(NamedTuple):
    """Leaders and volumes changed since the blocks were serialized, each indexed by sorted id."""

    leaders: pd.Series = pd.Series(dtype="int64")
    volumes: pd.Series = pd.Series(dtype="int64")

    def after(self, moves: pd.DataFrame) -> BlockUpdates:
        """Return these updates with the reported ``moves`` applied."""
        by_target = moves.groupby("leader")
        by_source = moves.groupby("former")
        base_volumes = _upsert(
            by_target["leader_volume"].first(), by_source["former_volume"].first()
        )
        volume_terms = pd.concat(
            [base_volumes, by_target["volume"].sum(), -by_source["volume"].sum()]
        )
        return BlockUpdates(
            _upsert(self.leaders, moves.set_index("id")["leader"]),
            _upsert(self.volumes, volume_terms.groupby(level=0).sum()),
        )


def _upsert(existing: pd.Series, updates: pd.Series) -> pd.Series:
    return pd.concat(
        [existing[~existing.index.isin(updates.index)], updates]
    ).sort_index(kind="stable")


def _apply_updates(values: np.ndarray, ids: np.ndarray, news: pd.Series) -> np.ndarray:
    if news.empty:
        return values
    updated_ids = news.index.to_numpy()
    positions = np.searchsorted(updated_ids[:-1], ids)
    return np.where(updated_ids[positions] == ids, news.to_numpy()[positions], values)


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def serialize_block(edges: pa.Table) -> bytes:
    """Serialize a block's edges as compressed CSR arrays, with local nodes first, sorted by id.

    Each edge has the ``leader`` and ``leader_volume`` of its ``dst``. Each ``src`` has a zero-weight
    self-loop, which carries its ``volume`` and, if it is movable, its name as ``node``.
    """
    row_order = np.argsort(edges["src"].to_numpy())
    src, dst, weight = (
        edges[name].to_numpy()[row_order] for name in ("src", "dst", "weight")
    )
    ids, dst_idx = np.unique(dst, return_inverse=True)
    local_idx = dst_idx[src == dst]
    loop_rows = row_order[src == dst]
    row_by_node = np.empty_like(ids)
    row_by_node[dst_idx] = row_order
    node_order = np.concatenate([local_idx, np.delete(np.arange(len(ids)), local_idx)])
    arrays = {
        "starts": np.append(_run_starts(src), len(src)),
        "dst": np.argsort(node_order).astype(np.int32)[dst_idx],
        "weight": weight.astype(np.min_scalar_type(weight.max())),
        "volume": edges["volume"].take(loop_rows).to_numpy(),
        "node": edges["node"].take(loop_rows).cast(pa.binary()).combine_chunks(),
        "id": ids[node_order],
        **{
            name: edges[name].to_numpy()[row_by_node[node_order]]
            for name in ("leader", "leader_volume")
        },
    }
    sink = pa.BufferOutputStream()
    with pa.output_stream(sink, compression="zstd") as stream:
        stream.write(pickle.dumps(arrays))
    return sink.getvalue().to_pybytes()


class Block:
    """A deserialized block with updates applied. Neighbours in other blocks are held fixed."""

    def __init__(
        self, content: pa.Buffer, news: BlockUpdates, total_volume: int
    ) -> None:
        arrays = pickle.load(pa.input_stream(content, compression="zstd"))
        self.ids = arrays["id"]
        self.names = arrays["node"]
        self.volume = arrays["volume"]
        self.starts = arrays["starts"]
        self.dst = arrays["dst"]
        self.weight = arrays["weight"].astype(np.int64)
        self.all_volume = total_volume
        leaders = _apply_updates(arrays["leader"], self.ids, news.leaders)
        self.leaders, self.community = np.unique(leaders, return_inverse=True)
        volumes = np.empty_like(self.leaders)
        volumes[self.community] = arrays["leader_volume"]
        self.volumes = _apply_updates(volumes, self.leaders, news.volumes)
        self.own = np.arange(len(self.volume))

    def settle(
        self,
        tolerance: float,
        fraction: float | None,
        iteration: int,
        top_node_id: int | None,
    ) -> list[pa.RecordBatch]:
        """Sweep until no eligible node gains more than ``tolerance``; return moves and a summary.

        With multiple blocks, only ``top_node_id`` (the highest-gain node) and the nodes in a
        ``fraction`` of the communities, resampled each ``iteration``, are eligible to move. A
        ``fraction`` of ``None`` means this is the only block, so all nodes are eligible.
        """
        initial = self.community[self.own]
        volumes = self.volumes
        best, gain, fit = self._weigh(self.own)
        eligible = None
        if fraction is not None:
            eligible = (
                np.random.default_rng([iteration, len(self.own)]).random(len(volumes))[
                    initial
                ]
                < fraction
            )
            movable = self.names.is_valid().to_numpy(zero_copy_only=False)
            eligible = movable & (eligible | (self.ids[self.own] == top_node_id))
            gain = gain * movable
        self._sweep(best, gain, eligible, tolerance)
        moved = np.flatnonzero(self.community[self.own] != initial)
        columns = [self.ids[moved], self.volume[moved]]
        for community in (initial[moved], self.community[moved]):
            columns += [self.leaders[community], volumes[community]]
        summary = {"id": self.ids[gain.argmax()], "fit": fit.sum(), "gain": gain.max()}
        return [
            pa.record_batch(
                columns + 2 * [pa.nulls(len(moved), pa.float64())], schema=REPORT_SCHEMA
            ),
            pa.RecordBatch.from_pylist([summary], REPORT_SCHEMA),
        ]

    def _sweep(
        self,
        best: np.ndarray,
        gain: np.ndarray,
        eligible: np.ndarray | None,
        tolerance: float,
    ) -> None:
        """Move nodes until convergence, retrying with fewer nodes if a sweep lowers modularity.

        With multiple blocks, only candidates and neighbours of moved nodes are rescored; the next
        iteration rescores every node.
        """
        nodes, move_fraction, seeds, min_gain = self.own, MOVE_FRACTION, count(), 0
        if eligible is not None:
            gain, min_gain = gain * eligible, tolerance
        while gain.max() > tolerance:
            candidates, targets, gains = (
                values[gain > min_gain] for values in (nodes, best, gain)
            )
            should_move = self._draw(candidates, next(seeds)) < move_fraction
            should_move[np.flatnonzero(gains == gains.max())[-1]] = True
            if not self._move(
                candidates[should_move], targets[should_move], tolerance / 2
            ):
                move_fraction /= 2
                continue
            move_fraction = min(2 * move_fraction, MOVE_FRACTION)
            if eligible is not None:
                affected = np.zeros(len(self.ids), bool)
                affected[candidates] = affected[
                    self.dst[self._edges(candidates[should_move])[1]]
                ] = True
                nodes = np.flatnonzero(affected[: len(eligible)] & eligible)
            best, gain, _ = self._weigh(nodes)

    def _draw(self, nodes: np.ndarray, seed: int) -> np.ndarray:
        """Return pseudorandom values in [0, 1), consistent with Spark's ``xxhash64(seed, node)``."""
        seed = xxh64_intdigest(seed.to_bytes(4, "little"), 42)
        names = self.names.take(nodes).to_numpy(zero_copy_only=False)
        return np.array([xxh64_intdigest(name, seed) % 2**53 for name in names]) / 2**53

    def _edges(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each outgoing edge's source position in ``nodes`` and its index in the block."""
        counts = self.starts[nodes + 1] - self.starts[nodes]
        positions = np.repeat(np.arange(len(nodes)), counts)
        return positions, (self.starts[nodes + 1] - counts.cumsum())[
            positions
        ] + np.arange(len(positions))

    def _weigh(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best community, the modularity gain of moving, and its current fit."""
        positions, edges = self._edges(nodes)
        dst_community = self.community[self.dst[edges]]
        pair_keys = positions * len(self.volumes) + dst_community
        order = np.argsort(pair_keys, kind="stable")
        offsets = _run_starts(pair_keys[order])
        weight = np.add.reduceat(self.weight[edges[order]], offsets)
        positions = positions[offsets]
        dst_community = dst_community[order[offsets]]
        volume = self.volume[nodes][positions]
        is_current = dst_community == self.community[nodes][positions]
        others_volume = self.volumes[dst_community] - is_current * volume
        fit = (weight - volume / self.all_volume * others_volume) / self.all_volume
        offsets = _run_starts(positions)
        best_fit = np.maximum.reduceat(fit, offsets)
        best = np.maximum.reduceat(
            np.where(fit == best_fit[positions], dst_community, -1), offsets
        )
        return best, 2 * (best_fit - fit[is_current]), fit[is_current]

    def _move(self, nodes: np.ndarray, targets: np.ndarray, min_gain: float) -> bool:
        """Apply the moves and return True only if their net modularity gain exceeds ``min_gain``."""
        community = self.community.copy()
        volumes = self.volumes.copy()
        sources = self.community[nodes]
        volume = self.volume[nodes]
        community[nodes] = targets
        np.subtract.at(volumes, sources, volume)
        np.add.at(volumes, targets, volume)
        positions, edges = self._edges(nodes)
        before = self.community[self.dst[edges]]
        after = community[self.dst[edges]]
        # A link between two moving nodes is visited from both endpoints; double all other links.
        weight = self.weight[edges] * np.where(before == after, 2, 1)
        internal_delta = (
            weight[after == targets[positions]].sum()
            - weight[before == sources[positions]].sum()
        )
        volume_diff = sum(
            state[targets] - state[sources] for state in (self.volumes, volumes)
        )
        if (
            internal_delta - (volume / self.all_volume * volume_diff).sum()
        ) / self.all_volume <= min_gain:
            return False
        self.community, self.volumes = community, volumes
        return True
