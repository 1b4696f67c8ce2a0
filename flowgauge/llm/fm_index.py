"""A word-level FM-index over one shard, for batched phrase search within a task."""

from __future__ import annotations

import numpy as np

from flowgauge.llm.words import change_mask, offsets

# Suffix array sampling interval, in text positions. Unsampled suffixes are located by following
# the LF mapping back to a sampled one.
SAMPLE_RATE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence that ends in a unique 0 sentinel.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_len = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys <<= symbol_bits
        keys[: size - shift] |= symbols[shift:]
    suffixes = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = tied = np.arange(size)
    while len(slots):
        sort_order = np.argsort(keys)
        suffixes[slots] = tied = tied[sort_order]
        is_group_start = change_mask(keys[sort_order])
        ranks[tied] = np.maximum.accumulate(slots * is_group_start)
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, tied = slots[still_tied], tied[still_tied]
        keys = ranks[tied] * size + ranks[tied + prefix_len]
        prefix_len *= 2
    return suffixes


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, in the matrix layout of Claude and Navarro (2012).

    Each level stores all left children before all right children, so no pointers are needed.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        max_symbol = int(symbols.max())
        self._levels = []
        for level in range(max(max_symbol.bit_length(), 1)):
            is_right = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        leaf_offsets = np.flatnonzero(change_mask(symbols))
        self._leaf_starts = np.zeros(max_symbol + 1, np.int64)
        self._leaf_starts[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Every symbol must be in the tree."""
        for level, bits in enumerate(self._levels):
            positions = _child_positions(bits, positions, symbols & (1 << level) != 0)
        return positions - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bits in enumerate(self._levels):
            is_right = bits.at(positions)
            symbols |= is_right.astype(np.int64) << level
            positions = _child_positions(bits, positions, is_right)
        return symbols, positions - self._leaf_starts[symbols]


def _child_positions(
    bits: RankBitVector, positions: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    ones = bits.rank(positions)
    return np.where(is_right, bits.zeros + ones, positions - ones)


class FMIndex:
    """An FM-index over positive symbols: a Burrows-Wheeler transform and a sampled suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._smaller = offsets(np.bincount(text))
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a backward search for the non-empty phrases ``symbols[start:start + length]``.

        Symbols absent from the text must be negative. Returns the indices of the matched phrases
        and, for each, the first and end (exclusive) row of its suffix array range.
        """
        unknown_counts = offsets(symbols < 0)
        is_candidate = unknown_counts[starts] == unknown_counts[starts + lengths]
        rows = np.stack(
            [np.zeros(len(starts), np.int64), self._smaller[-1] * is_candidate]
        )
        active = np.flatnonzero(is_candidate)
        match_len = 0
        while len(active):
            match_len += 1
            next_symbols = symbols[starts[active] + lengths[active] - match_len]
            rows[:, active] = self._smaller[next_symbols] + self._transform.rank(
                next_symbols, rows[:, active]
            )
            active = active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > match_len)
            ]
        matched = np.flatnonzero(rows[0] < rows[1])
        return matched, rows[0, matched], rows[1, matched]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.read(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._smaller[symbols] + ranks
            steps = steps + 1
        return positions
