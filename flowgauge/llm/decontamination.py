"""Benchmark decontamination of training text, using one FM-index per shard.

A shard is a contiguous range of documents within an input partition, so the corpus is never
shuffled and there is no key skew. Each task indexes its shards one at a time, runs a backward
search for all benchmark n-grams, locates the matches and merges them into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    col,
    concat_ws,
    isnotnull,
    octet_length,
    sort_array,
)

from flowgauge.functions.rows import pushdown_barrier, record
from flowgauge.llm.corpus import Corpus
from flowgauge.llm.expressions import empty_array
from flowgauge.llm.fm_index import FMIndex
from flowgauge.llm.words import (
    SPANS_TYPE,
    Words,
    byte_class,
    chunk_slices,
    remove_marked_words,
    concat_ranges,
    to_struct_array,
)
from flowgauge.storage import write_table

_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")
_RESULT_SCHEMA = f"text string, n_words bigint, n_hit bigint, removed {SPANS_TYPE}, items array<string>"

# Separator appended to each document in a shard's index. Word symbols start above this value.
_END_OF_DOCUMENT = 1


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove every benchmark n-gram of ``window_words`` words from the documents.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lower-cased. An item shorter than the window is matched in
    full, and one with no words is ignored. ``text`` is overwritten, and these columns are added:

    - ``n_words`` and ``n_hit``: the document's word count, and the number of words in any match.
    - ``contaminated``: whether the document has a match.
    - ``removed``: the merged spans, as word and code point offsets into the original text.
    - ``items``: the distinct ids of the matched items, as sorted strings. Matches for an item with
      a null id are removed but not listed.

    Each row is processed independently, regardless of its id. Null and empty texts have no words
    and are unchanged; a text longer than ``shard_bytes`` gets its own shard. For other columns and
    empty tables see :mod:`flowgauge.llm.corpus`; an empty benchmark matches nothing.

    The benchmark is broadcast in blocks of at most ``block_bytes``, or one item if that is larger.
    Each block takes one pass over the corpus, and the block size does not affect the result.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    corpus = Corpus.of(documents)
    df = corpus.rows.withColumns(
        {
            "found": record(removed=array().cast(SPANS_TYPE)),
            "items": empty_array("string"),
        }
    )
    broadcast_block = None
    for block in _blocks(benchmark, block_bytes):
        if broadcast_block is not None:
            df = write_table(df.withColumn("found", record(removed="found.removed")))
            broadcast_block.destroy()
        broadcast_block = documents.sparkSession.sparkContext.broadcast(block)
        df = df.withColumn(
            "found",
            pushdown_barrier(_search(broadcast_block, window_words, shard_bytes)),
        )
        df = df.withColumn("items", array_union("items", "found.items"))
    return corpus.finish(
        df,
        **{name: f"found.{name}" for name in ("text", "n_words", "n_hit", "removed")},
        contaminated=col("found.n_hit") > 0,
        items=sort_array("items"),
    )


def _blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield benchmark items in size-bounded blocks, fetching one partition at a time.

    Always yields at least one block, which may be empty.
    """
    items_df = Corpus.of(benchmark, item_id="item_id").rows.filter(isnotnull("text"))
    id_col = col("item_id").cast("string")
    sized_df = items_df.select(
        id_col, "text", octet_length(concat_ws(" ", id_col, "text")) + 1
    )
    block, used_bytes = [], 0
    for item_id, text, item_bytes in sized_df.toLocalIterator():
        if block and used_bytes + item_bytes > block_bytes:
            yield block
            block, used_bytes = [], 0
        block.append((item_id, text))
        used_bytes += item_bytes
    yield block


def _search(broadcast_block: Broadcast, window_words: int, shard_bytes: int) -> Column:
    @arrow_udf(_RESULT_SCHEMA)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        ngram_index = _NgramIndex.of(broadcast_block.value, window_words)
        for texts, prior_spans in batches:
            for shard in chunk_slices(texts, shard_bytes):
                yield ngram_index.find_in(texts[shard], prior_spans[shard])

    return search("text", "found.removed")


@dataclass(frozen=True)
class _NgramIndex:
    """The n-grams of a benchmark block, stored as ranges of ``codes`` into ``vocabulary``."""

    item_ids: list[str | None]
    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, block: list[tuple[str | None, str]], window_words: int) -> _NgramIndex:
        texts = pa.array([text for _, text in block], pa.large_string())
        words = Words.of(texts, _WORD_BYTES, lower=True)
        lengths = np.minimum(words.counts(), window_words)
        ngram_counts = np.where(lengths > 0, words.counts() - lengths + 1, 0)
        item_indices = np.repeat(np.arange(len(block)), ngram_counts)
        starts = concat_ranges(words.bounds[:-1], ngram_counts)
        return cls(
            [item_id for item_id, _ in block],
            *words.encode(),
            starts,
            lengths[item_indices],
            item_indices,
        )

    def find_in(self, texts: pa.Array, prior_spans: pa.ListArray) -> pa.StructArray:
        """Index and search one shard, merging matches with ``prior_spans`` from earlier blocks."""
        words = Words.of(texts, _WORD_BYTES, lower=True)
        codes, vocabulary = words.encode()
        index = FMIndex(
            np.insert(codes + _END_OF_DOCUMENT + 1, words.bounds[1:], _END_OF_DOCUMENT)
        )
        symbols = pc.add(pc.index_in(self.vocabulary, vocabulary), _END_OF_DOCUMENT + 1)
        symbols = symbols.fill_null(-1).to_numpy()[self.codes]
        matched_ngrams, first_rows, end_rows = index.search(
            symbols, self.starts, self.lengths
        )

        # Identical n-grams from different items share a row range; deduplicate to locate it once.
        matches = np.stack(
            [first_rows, end_rows - first_rows, self.lengths[matched_ngrams]]
        )
        (first_rows, counts, lengths), match_indices = np.unique(
            matches, axis=1, return_inverse=True
        )
        positions = index.locate(concat_ranges(first_rows, counts))
        doc_starts = words.bounds + np.arange(len(words.bounds))
        doc_indices = np.searchsorted(doc_starts, positions, "right") - 1
        hit_starts = positions - doc_indices

        flat_spans = prior_spans.flatten()
        doc_offsets = np.repeat(
            words.bounds[:-1], prior_spans.value_lengths().to_numpy()
        )
        hit_mask = words.cover(
            np.append(
                hit_starts, doc_offsets + flat_spans.field("first_word").to_numpy()
            ),
            np.append(
                hit_starts + lengths.repeat(counts),
                doc_offsets + flat_spans.field("end_word").to_numpy(),
            ),
        )
        removed_spans, cleaned_texts = remove_marked_words(texts, words, hit_mask)

        items_by_match: list[set[str | None]] = [set() for _ in counts]
        for match_idx, item_idx in zip(
            match_indices.ravel().tolist(),
            self.items[matched_ngrams].tolist(),
            strict=True,
        ):
            items_by_match[match_idx].add(self.item_ids[item_idx])
        items_by_doc: list[set[str | None]] = [set() for _ in range(len(texts))]
        for pair_key in np.unique(
            np.arange(len(counts)).repeat(counts) * len(texts) + doc_indices
        ).tolist():
            match_idx, doc_idx = divmod(pair_key, len(texts))
            items_by_doc[doc_idx] |= items_by_match[match_idx]
        return to_struct_array(
            text=cleaned_texts,
            n_words=words.counts(),
            n_hit=words.count_marked(hit_mask),
            removed=removed_spans,
            items=pa.array(
                [list(ids - {None}) for ids in items_by_doc], pa.list_(pa.string())
            ),
        )
