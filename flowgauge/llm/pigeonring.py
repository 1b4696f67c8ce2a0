"""Hamming distance search over 64-bit fingerprints, using the pigeonring principle.

The bits are split into a ring of ``m`` segments. If two values differ in at most ``d`` bits, some
segment starts a chain in which the first ``l`` segments differ in at most ``l * d / m`` bits, for
every ``l`` (Qin and Xiao, 2018). Most segments in such a chain are equal, so they serve as bucket
keys. Candidate pairs in a bucket must pass the chain filter before their distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from flowgauge.llm.words import change_mask

ALL_BITS = 2**64 - 1

# Larger buckets are split recursively, using a ring over the bits that vary within the bucket.
_SMALL_BUCKET_SIZE = 128


@dataclass(frozen=True)
class Ring:
    """A ring of ``2 * max_distance + 2`` segments over the set bits of ``bits``.

    Each chain covers all but one segment. A distance of 2 gives 15 bucket keys of at least 42 bits.
    """

    max_distance: int
    bits: int = ALL_BITS

    def segments(self) -> list[int]:
        """Return the bitmask of each segment."""
        num_segments = 2 * self.max_distance + 2
        bits = [1 << position for position in range(64) if self.bits >> position & 1]
        bounds = [len(bits) * i // num_segments for i in range(num_segments + 1)]
        return [sum(bits[start:end]) for start, end in zip(bounds, bounds[1:])]

    def budgets(self) -> list[int]:
        """Return the maximum Hamming distance allowed for each chain prefix, starting at length 1."""
        num_segments = len(self.segments())
        return [
            length * self.max_distance // num_segments
            for length in range(1, num_segments)
        ]

    def bucket_masks(self) -> list[int]:
        """Return bucket key masks. Pairs that pass the chain filter are equal under at least one."""
        segments = self.segments()
        budgets = self.budgets()
        mismatch_sets: list[tuple[int, ...]] = [()]
        for offset, budget in enumerate(budgets):
            mismatch_sets += [
                (*mismatches, offset)
                for mismatches in mismatch_sets
                if len(mismatches) < budget
            ]
        masks = {
            sum(
                segments[(start + offset) % len(segments)]
                for offset in range(len(budgets))
                if offset not in mismatches
            )
            for start in range(len(segments))
            for mismatches in mismatch_sets
            if len(mismatches) == budgets[-1]
        }
        return sorted(masks)

    def has_chain(self, xors: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the pairwise XORs that have a chain within every prefix budget."""
        bit_counts = np.bitwise_count(
            xors[:, None] & np.array(self.segments(), np.uint64)
        )
        budgets = np.array(self.budgets())
        is_viable = np.zeros(len(xors), bool)
        for start in range(bit_counts.shape[1]):
            chain = np.roll(bit_counts, -start, axis=1)[:, : len(budgets)]
            is_viable |= (chain.cumsum(axis=1, dtype=np.uint8) <= budgets).all(axis=1)
        return is_viable

    def close_pairs(
        self, values: np.ndarray, is_bucket_start: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield index pairs of same-bucket values within ``max_distance``, as ``(2, n)`` arrays.

        ``is_bucket_start`` marks each bucket's first value. Values within a bucket must be distinct.
        """
        starts = np.flatnonzero(is_bucket_start)
        ends = np.append(starts[1:], len(values))
        # Splitting makes progress only if every segment gets a bit, which this threshold guarantees.
        is_large = ends - starts > max(_SMALL_BUCKET_SIZE, 2 ** len(self.segments()))
        for start, end in zip(starts[is_large], ends[is_large], strict=True):
            yield from (start + pairs for pairs in self._divide(values[start:end]))

        limits = np.repeat(np.where(is_large, 0, ends), ends - starts)
        indices, offset = np.arange(len(values)), 1
        while len(indices := indices[indices + offset < limits[indices]]):
            xors = values[indices] ^ values[indices + offset]
            is_candidate = self.has_chain(xors)
            matches = indices[is_candidate][
                np.bitwise_count(xors[is_candidate]) <= self.max_distance
            ]
            yield np.stack([matches, matches + offset])
            offset += 1

    def _divide(self, values: np.ndarray) -> Iterator[np.ndarray]:
        subring = replace(self, bits=int(np.bitwise_or.reduce(values ^ values[0])))
        for mask in subring.bucket_masks():
            keys = values & np.uint64(mask)
            order = np.argsort(keys)
            pair_batches = subring.close_pairs(values[order], change_mask(keys[order]))
            yield from (order[pairs] for pairs in pair_batches)
