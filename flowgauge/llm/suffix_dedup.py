"""Passage-level deduplication with a sparse suffix array.

1. **Sample.** In every window of ``min_words`` words, keep the minimiser: the suffix whose first
   ``seed_words`` words have the lowest hash. The choice depends only on the window's content, so
   all copies of a passage select the same suffix. With the defaults, one suffix in 18 is sampled.
2. **Sort** the sampled suffixes, first by seed alone. The sort is range-partitioned, so a hot seed
   shared by a third of the corpus is spread over many tasks. Only suffixes with the same seed as a
   neighbour fetch their flanks (the surrounding words) from their documents. Each block of them is
   then sorted further by the words after the seed.
3. **Compare neighbours and extend** each match to the left and to the right, word by word. If it
   reaches ``min_words``, the later occurrence is a repeat.

Two copies can be separated by a suffix with a different left flank, or by a block boundary. Windows
that the neighbour comparison leaves undecided are therefore compared with each other, which makes
the result exact. Words are compared and ordered by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    isnull,
    struct,
    xxhash64,
)

from flowgauge.functions.rows import pushdown_barrier
from flowgauge.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, Corpus
from flowgauge.llm.words import (
    SPANS_TYPE,
    Words,
    as_list,
    change_mask,
    chunk_slices,
    remove_marked_words,
    to_struct_array,
)
from flowgauge.storage import write_table

_SORT_COLUMNS = ("seed", *KEY_COLUMNS, "position")
_SIDES = ("before", "after")
_SUFFIXES_SCHEMA = f"seed bigint, {KEY_SCHEMA}, position int"
_REPEATS_SCHEMA = (
    f"{KEY_SCHEMA}, first_word int, end_word int, seed bigint, passage bigint"
)
_RESULT_SCHEMA = f"text string, n_words bigint, n_removed bigint, removed {SPANS_TYPE}"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS = np.uint64(0xFFFFFFFF)

# The sorted suffix array is processed in blocks of at most this many suffixes.
BLOCK_SUFFIXES = 10_000


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, seed_words: int = 16
) -> DataFrame:
    """Remove every passage of ``min_words`` or more words that has already occurred.

    The first occurrence is kept, whether it is in an earlier document or earlier in the same one;
    a periodic text is reduced to one period. Words are split on ASCII whitespace, whose kind and
    amount are ignored. ``text`` is replaced, and these columns are added:

    - ``n_words`` and ``n_removed``: the original word count and the number of words removed.
    - ``removed``: the removed spans, as word and code point offsets into the original text.

    Every row is returned. Null, empty and short texts are unchanged; long texts are not truncated.
    See :mod:`flowgauge.llm.corpus` for ids, ties, duplicate rows, extra columns and empty input.
    ``seed_words`` affects only performance. If the input has just ``doc_id`` and ``text``, texts
    are shuffled once.
    """
    if not 0 < seed_words < min_words:
        raise ValueError("seed_words must be positive and less than min_words")
    suffix_array = _SparseSuffixArray(min_words, seed_words, BLOCK_SUFFIXES)
    corpus = Corpus.of(documents)
    keyed_df = corpus.keyed()
    texts = keyed_df.select("doc_id", "text", *KEY_COLUMNS)
    if corpus.has_hot_id():
        # Duplicate rows produce identical sort keys, which range partitioning cannot split.
        texts = write_table(texts.distinct())

    suffixes = write_table(texts.mapInArrow(suffix_array.sample, _SUFFIXES_SCHEMA))
    matched = (
        suffixes.repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
        .mapInArrow(
            suffix_array.match_neighbours, f"{KEY_SCHEMA}, position int, block bigint"
        )
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list(struct("position", "block")).alias("matched"))
    )
    extended_matches = (
        texts.join(matched, list(KEY_COLUMNS))
        .dropDuplicates(list(KEY_COLUMNS))
        .mapInArrow(
            suffix_array.fetch_flanks,
            f"{_SUFFIXES_SCHEMA}, block bigint, before binary, after binary",
        )
        .groupBy("block")
        .applyInArrow(lambda block: suffix_array.extend(block), _REPEATS_SCHEMA)
    )
    repeats = (
        _resolve_cross_block_repeats(extended_matches)
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list(struct("first_word", "end_word")).alias("repeats"))
    )
    removal_result = pushdown_barrier(
        arrow_udf(_remove_repeats, _RESULT_SCHEMA)("text", "repeats")
    )
    return corpus.finish(
        keyed_df.join(repeats, list(KEY_COLUMNS), "left").withColumn(
            "cut", removal_result
        ),
        **{name: f"cut.{name}" for name in ("text", "n_words", "n_removed", "removed")},
    )


def _resolve_cross_block_repeats(extended_matches: DataFrame) -> DataFrame:
    """Keep confirmed repeats (null ``passage``) and all but the first occurrence of each passage.

    A block emits each passage at most once, so even the most common passage has few rows here.
    """
    passage_key = coalesce("passage", xxhash64(*KEY_COLUMNS, "first_word"))
    rank = F.rank().over(
        Window.partitionBy("seed", passage_key).orderBy(*KEY_COLUMNS, "first_word")
    )
    return extended_matches.withColumn("place", rank).filter(
        isnull("passage") | (col("place") > 1)
    )


class _Minimisers(NamedTuple):
    """Start positions and seeds of the sampled suffixes, and the word ranges of their windows."""

    positions: np.ndarray
    seeds: np.ndarray
    first_words: np.ndarray
    end_words: np.ndarray


@dataclass(frozen=True)
class _SparseSuffixArray:
    """The steps of the algorithm that run on the executors."""

    min_words: int
    seed_words: int
    block_suffixes: int

    @property
    def reach(self) -> int:
        """The total number of words, left plus right, needed to extend a seed to ``min_words``."""
        return self.min_words - self.seed_words

    def sample(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the suffixes that start at each document's minimisers."""
        for documents in _chunk_batches(batches):
            words = Words.of(documents["text"])
            minimisers = self._minimisers(words, words.hashes())
            yield pa.record_batch(
                _suffix_columns(
                    documents, words, minimisers.positions, minimisers.seeds
                )
            )

    def match_neighbours(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the sorted suffixes that share a neighbour's seed.

        The first and last suffix of a block are always kept, as they may match in another block.
        """
        for batch in batches:
            for start in range(0, len(batch), self.block_suffixes):
                block = _deduplicate_suffixes(batch.slice(start, self.block_suffixes))
                is_new_seed = change_mask(block["seed"].to_numpy())
                is_singleton = is_new_seed & np.roll(is_new_seed, -1)
                is_singleton[[0, -1]] = False
                block_id = (
                    xxhash.xxh3_64_intdigest(repr(block.slice(0, 1).to_pylist())) >> 1
                )
                matched = block.filter(~is_singleton).drop_columns(["seed"])
                yield matched.append_column(
                    "block", pa.array(np.full(len(matched), block_id))
                )

    def fetch_flanks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield matched suffixes with the hashes of ``reach`` words before and after their seeds.

        Words outside the windows that selected the suffix are masked to 0.
        """
        flank_offsets = np.r_[-self.reach : 0, self.seed_words : self.min_words]
        for documents in _chunk_batches(batches):
            words = Words.of(documents["text"])
            hashes = words.hashes()
            minimisers = self._minimisers(words, hashes)
            short_hashes = np.maximum(hashes.astype(np.uint32), 1)
            matched, doc_offsets = _flatten(documents["matched"], words)
            positions = doc_offsets + matched.field("position").to_numpy()
            for start in range(0, len(positions), self.block_suffixes):
                chunk = slice(start, start + self.block_suffixes)
                indices = np.searchsorted(minimisers.positions, positions[chunk])
                flank_positions = positions[chunk, None] + flank_offsets
                in_window = (
                    flank_positions >= minimisers.first_words[indices, None]
                ) & (flank_positions < minimisers.end_words[indices, None])
                flanks = np.hsplit(
                    short_hashes.take(flank_positions, mode="clip") * in_window, 2
                )
                packed = (
                    pa.array(list(map(np.ndarray.tobytes, side))) for side in flanks
                )
                yield pa.record_batch(
                    {
                        **_suffix_columns(
                            documents,
                            words,
                            positions[chunk],
                            minimisers.seeds[indices],
                        ),
                        "block": matched.field("block")[chunk],
                        **dict(zip(_SIDES, packed, strict=True)),
                    }
                )

    def extend(self, block: pa.Table) -> pa.Table:
        """Return the repeats in one block, plus passages that may also occur in another block."""
        block = _deduplicate_suffixes(
            block.sort_by([(name, "ascending") for name in _SORT_COLUMNS])
        )
        seeds = block["seed"].to_numpy()
        positions = block["position"].to_numpy()
        sides = (
            np.frombuffer(b"".join(as_list(block[side])), np.uint32) for side in _SIDES
        )
        flanks = np.hstack([side.reshape(len(block), self.reach) for side in sides])

        order = pc.sort_indices(
            block, [("seed", "ascending"), ("after", "ascending")]
        ).to_numpy()
        earlier, later = np.sort([order[:-1], order[1:]], axis=0)
        is_equal = (flanks[earlier] == flanks[later]) & (flanks[later] != 0)
        left, right = self._outwards(
            is_equal & (seeds[earlier] == seeds[later])[:, None]
        )
        is_repeat = left + right >= self.reach
        later = later[is_repeat]
        left = left[is_repeat]
        right = right[is_repeat]
        ends = positions[later] + self.seed_words + right
        matches = _build_repeats_table(block, later, positions[later] - left, ends)

        undecided = self._windows_in(*self._outwards(flanks != 0))
        pair_indices, shifts = np.nonzero(self._windows_in(left, right))
        undecided[later[pair_indices], shifts] = False
        return pa.concat_tables([matches, *self._settle(block, flanks, undecided)])

    def _settle(
        self, block: pa.Table, flanks: np.ndarray, undecided: np.ndarray
    ) -> Iterator[pa.Table]:
        """Resolve undecided windows by hash, yielding all but the first occurrence as repeats.

        A first occurrence whose seed lies on a block boundary may still repeat a window in another
        block, so it is yielded as a candidate with its ``passage`` hash.
        """
        seeds = block["seed"].to_numpy()
        rows, shifts = np.nonzero(undecided)
        passage_hashes = seeds[rows].view(np.uint64) + shifts.astype(np.uint64)
        for column in sliding_window_view(flanks, self.reach, axis=1)[rows, shifts].T:
            passage_hashes = passage_hashes * _ODD_MULTIPLIER + column
        is_first = np.zeros(len(rows), bool)
        is_first[np.unique(passage_hashes, return_index=True)[1]] = True
        at_boundary = is_first & np.isin(seeds[rows], seeds[[0, -1]])
        starts = block["position"].to_numpy()[rows] - self.reach + shifts
        ends = starts + self.min_words
        yield _build_repeats_table(
            block, rows[~is_first], starts[~is_first], ends[~is_first]
        )
        yield _build_repeats_table(
            block,
            rows[at_boundary],
            starts[at_boundary],
            ends[at_boundary],
            passage_hashes[at_boundary],
        )

    def _outwards(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the consecutive true values in ``mask`` to the left and right of each seed."""
        sides = (mask[:, self.reach - 1 :: -1], mask[:, self.reach :])
        left, right = (
            np.logical_and.accumulate(side, axis=1).sum(axis=1) for side in sides
        )
        return left, right

    def _windows_in(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of each seed's windows, leftmost first, that fit within its extensions."""
        shifts = np.arange(self.reach + 1)
        return (self.reach - shifts <= left[:, None]) & (shifts <= right[:, None])

    def _minimisers(self, words: Words, hashes: np.ndarray) -> _Minimisers:
        num_seeds = max(len(hashes) - self.seed_words + 1, 0)
        seeds = np.zeros(num_seeds, np.uint64)
        for shift in range(self.seed_words):
            seeds += hashes[shift : shift + num_seeds]
            seeds *= _ODD_MULTIPLIER
        # Pack the position into the low 32 bits, so that ties go to the leftmost seed.
        minima = (seeds & ~_LOW_32_BITS) | np.arange(num_seeds, dtype=np.uint64)
        width = 1
        while step := min(width, self.reach + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        windows = words.windows(self.min_words)
        min_positions = (minima[windows] & _LOW_32_BITS).astype(np.int64)
        is_run_start = change_mask(min_positions)
        positions = min_positions[is_run_start]
        last_windows = windows[np.roll(is_run_start, -1)]
        seeds = seeds[positions].view(np.int64)
        return _Minimisers(
            positions, seeds, windows[is_run_start], last_windows + self.min_words
        )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"]))


def _deduplicate_suffixes(
    suffixes: pa.Table | pa.RecordBatch,
) -> pa.Table | pa.RecordBatch:
    """Deduplicate sorted suffixes, so that a duplicate input row does not match itself."""
    return suffixes.filter(
        change_mask(*(suffixes[name].to_numpy() for name in _SORT_COLUMNS))
    )


def _flatten(lists: pa.ListArray, words: Words) -> tuple[pa.StructArray, np.ndarray]:
    """Flatten one list per text, returning the items and the word offset of each item's text."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(words.bounds[:-1], lengths)


def _suffix_columns(
    documents: pa.RecordBatch, words: Words, positions: np.ndarray, seeds: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    doc_indices = words.owner_of(positions)
    keys = {name: documents[name].take(doc_indices) for name in KEY_COLUMNS}
    return {
        "seed": seeds,
        **keys,
        "position": (positions - words.bounds[doc_indices]).astype(np.int32),
    }


def _build_repeats_table(
    block: pa.Table,
    rows: np.ndarray,
    first_words: np.ndarray,
    end_words: np.ndarray,
    passage_hashes: np.ndarray | None = None,
) -> pa.Table:
    nulls = pa.nulls(len(rows), pa.int64())
    return pa.table(
        {
            **{name: block[name].take(rows) for name in KEY_COLUMNS},
            "first_word": first_words.astype(np.int32),
            "end_word": end_words.astype(np.int32),
            "seed": nulls if passage_hashes is None else block["seed"].take(rows),
            "passage": (
                nulls if passage_hashes is None else passage_hashes.view(np.int64)
            ),
        }
    )


def _remove_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    results = []
    for chunk in chunk_slices(texts):
        words = Words.of(texts[chunk])
        spans, doc_offsets = _flatten(repeats[chunk], words)
        removal_mask = words.cover(
            *(doc_offsets + bound.to_numpy() for bound in spans.flatten())
        )
        removed, text = remove_marked_words(texts[chunk], words, removal_mask)
        counts = {
            "n_words": words.counts(),
            "n_removed": words.count_marked(removal_mask),
        }
        results.append(to_struct_array(text=text, **counts, removed=removed))
    return pa.concat_arrays(results)
