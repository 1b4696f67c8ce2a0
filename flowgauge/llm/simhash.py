"""Near-duplicate detection by SimHash, with pigeonring filtering.

Documents with the same fingerprint collapse into one graph node, so any number of exact duplicates
costs one row. Tasks search buckets of distinct fingerprints (:mod:`flowgauge.llm.pigeonring`) and
emit one edge per fingerprint instead of every pair. The duplicate groups are the connected
components of that graph.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    lpad,
    struct,
)

from flowgauge.graph.components import connected_components
from flowgauge.llm.corpus import KEY_COLUMNS, Corpus
from flowgauge.llm.pigeonring import Ring
from flowgauge.llm.words import (
    NOT_WHITESPACE,
    Words,
    change_mask,
    chunk_slices,
    offsets,
    concat_ranges,
)
from flowgauge.operators.skew import top_n_per_group, salted_join
from flowgauge.storage import write_table

_SEED = 42
_MAX_DISTANCE = 4


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a signed integer.

    ASCII letters are lower-cased, and the text is split on ASCII whitespace. Each shingle of
    ``shingle_words`` words, or all words of a shorter text, is joined by spaces and hashed with
    XXH64 and seed 42. A bit is set if it is set in more than half of the hashes. Null texts and
    texts without words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        results = [
            _compute_fingerprints(texts[chunk], shingle_words)
            for chunk in chunk_slices(texts)
        ]
        return pa.array(np.concatenate(results))

    return simhash_udf(text)


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents transitively by a fingerprint Hamming distance of at most ``max_distance``.

    Returns one row per input row, including duplicate rows, with only these columns: ``doc_id``,
    ``fingerprint`` as 16 hex digits, and ``component_id``, the smallest id in the group, which is
    null only if all of its ids are. Null and empty texts have fingerprint zero and are matched
    like any other; long texts are not truncated. Empty input returns no rows.
    """
    members = _assign_duplicate_groups(
        Corpus.of(documents).keyed(), shingle_words, max_distance
    )
    return members.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("earliest.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group of :func:`near_duplicate_groups`.

    The row comes from the earliest document, as defined in :mod:`flowgauge.llm.corpus`. If that
    document has several rows, the remaining columns break the tie.
    """
    corpus = Corpus.of(documents)
    keyed_df = corpus.keyed()
    members = _assign_duplicate_groups(keyed_df, shingle_words, max_distance)
    duplicate_keys = members.filter(
        struct(*KEY_COLUMNS, "doc_id") != col("earliest")
    ).select(*KEY_COLUMNS)
    tiebreaker = struct(*corpus.rows.drop("text").columns).cast("string")
    deduplicated_df = top_n_per_group(keyed_df, KEY_COLUMNS, [tiebreaker], 1)
    return corpus.finish(
        deduplicated_df.join(duplicate_keys, list(KEY_COLUMNS), "left_anti")
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``src``/``dst`` edges that connect distinct fingerprints within ``max_distance``.

    The edges yield the same connected components as the full set of close pairs. A task holds one
    bucket in memory at a time. At a distance of 2, only 22 bits vary within a bucket, so it cannot
    exceed 32 MiB regardless of corpus size.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_DISTANCE}")
    ring = Ring(max_distance)
    masks = np.array(ring.bucket_masks(), np.uint64).view(np.int64).tolist()
    bucket_key = ("mask", col("fingerprint").bitwiseAND(col("mask")))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, is_bucket_start in _rebatch_by_bucket(batches):
            roots = _find_component_roots(
                len(values), ring.close_pairs(values.view(np.uint64), is_bucket_start)
            )
            non_roots = np.flatnonzero(roots != np.arange(len(values)))
            yield pa.record_batch(
                {"src": values[roots[non_roots]], "dst": values[non_roots]}
            )

    return (
        fingerprints.select("fingerprint")
        .withColumn("mask", explode(lit(masks).cast("array<bigint>")))
        .repartition(*bucket_key)
        .sortWithinPartitions(*bucket_key, "fingerprint")
        .mapInArrow(find_edges, "src bigint, dst bigint")
        .distinct()
    )


def _assign_duplicate_groups(
    keyed_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and ``fingerprint``, with the ``earliest`` document of its group."""
    doc_key = struct(*KEY_COLUMNS, "doc_id")
    members = write_table(
        keyed_df.select(
            *KEY_COLUMNS, "doc_id", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    fingerprint_stats = write_table(
        members.groupBy("fingerprint").agg(
            F.min(doc_key).alias("first"), count("*").alias("copies")
        )
    )
    components = connected_components(
        link_fingerprints(fingerprint_stats, max_distance)
    )
    duplicate_fingerprints = write_table(
        fingerprint_stats.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(isnotnull("leader") | (col("copies") > 1))
        .withColumn("leader", coalesce("leader", "fingerprint"))
    )
    groups = duplicate_fingerprints.groupBy("leader").agg(
        F.min("first").alias("earliest"), count("*").alias("classes")
    )
    group_lookup = write_table(
        salted_join(
            duplicate_fingerprints,
            groups,
            ["leader"],
            ["fingerprint"],
            row_count="classes",
        ).select("fingerprint", "copies", "earliest")
    )
    joined_df = salted_join(
        members,
        group_lookup,
        ["fingerprint"],
        KEY_COLUMNS,
        row_count="copies",
        how="left",
    )
    return joined_df.withColumn("earliest", coalesce("earliest", doc_key))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(texts, lower=True)
    word_counts = words.counts()
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    end_words = first_words + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )

    # Normalise to one space after each word, so that every shingle is a slice of one buffer.
    in_word = np.frombuffer(words.data.translate(NOT_WHITESPACE), bool)
    spaced = np.where(in_word, np.frombuffer(words.data, np.uint8), np.uint8(ord(" ")))
    normalised = spaced[in_word | np.roll(in_word, 1)].tobytes()
    word_offsets = offsets(words.ends - words.starts + 1)
    byte_ranges = zip(
        word_offsets[first_words].data, (word_offsets[end_words] - 1).data, strict=True
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(normalised[start:end], _SEED) for start, end in byte_ranges), np.uint64
    )

    non_empty = np.flatnonzero(shingle_counts)
    shingle_offsets = offsets(shingle_counts)[non_empty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), shingle_offsets)
        fingerprints[non_empty] |= (2 * bit_counts > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted fingerprints and a mask of bucket starts, without splitting any bucket."""
    masks = values = np.empty(0, np.int64)
    for batch in batches:
        masks = np.append(masks, batch["mask"].to_numpy())
        values = np.append(values, batch["fingerprint"].to_numpy())
        is_bucket_start = change_mask(masks, masks & values)
        if last_start := np.flatnonzero(is_bucket_start).max(initial=0):
            yield values[:last_start], is_bucket_start[:last_start]
            masks = masks[last_start:]
            values = values[last_start:]
    if len(values):
        yield values, change_mask(masks)


def _find_component_roots(
    num_nodes: int, pair_batches: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the smallest index in each node's connected component, using union-find."""
    roots = np.arange(num_nodes)
    for pairs in pair_batches:
        while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
            pair_roots = roots[pairs]
            np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
            while ((compressed := roots[roots]) != roots).any():
                roots = compressed
    return roots
