"""Order-preserving packing of documents into training sequences, using dynamic programming.

The corpus is range-partitioned into shards of consecutive documents in a single shuffle. Each
shard's tokens are concatenated into one stream, and the cut points between sequences are chosen to
minimize the padding plus a penalty for each cut inside a document.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flowgauge.llm.corpus import KEY_COLUMNS, Corpus, add_copy_index
from flowgauge.llm.expressions import null_to_empty
from flowgauge.llm.tokenizing import Encoder
from flowgauge.llm.words import chunk_slices

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids array<int>"
)

# Every eighth sampled document is a shard boundary, and the sample is capped at one million. Beyond
# that cap, shards grow larger and tasks process them in batches of bounded size.
_SAMPLES_PER_SHARD = 8
MAX_BOUNDARY_SAMPLES = 1_000_000

# sequence_id = shard number * _SEQUENCES_PER_SHARD + sequence index within the shard.
_SEQUENCES_PER_SHARD = 1 << 32


@dataclass(frozen=True)
class PackingRules:
    """Packing settings: end-of-document token ID, sequence length, and penalties in padding tokens.

    A cut between documents is free, and a cut between sentences costs ``sentence_penalty``. A
    sentence is split only if it exceeds the sequence length, at any token, costing ``token_penalty``.
    """

    end_id: int
    sequence_length: int = 2048
    sentence_penalty: int = 16
    token_penalty: int = 128

    def __post_init__(self) -> None:
        if (
            self.sequence_length < 1
            or min(self.sentence_penalty, self.token_penalty) < 0
        ):
            raise ValueError(
                "the sequence length must be positive and no penalty negative"
            )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    rules: PackingRules,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize the documents, append ``rules.end_id`` to each, and pack them into sequences.

    Returns one row per document piece. Other input columns are dropped:

    - ``doc_id``, ``doc_tokens`` and ``start``, the piece's token offset within the document.
    - ``ids``, their ``length``, and ``ids_crc32``, their checksum as little-endian 32-bit integers.
    - ``sequence_id`` and the piece's ``offset`` in that sequence. Sequence IDs increase in document
      order but are not consecutive.

    Every token belongs to exactly one piece, regardless of text length. A null or empty text yields
    only the end token, and duplicate rows are kept and packed next to each other. See
    :mod:`flowgauge.llm.corpus` for the ordering of null and tied IDs. An empty table produces no
    rows. The result is independent of the input partitioning. Each shard of about ``shard_bytes``
    adds half a sequence of padding on average.
    """
    corpus = Corpus.of(documents)
    df = corpus.keyed().select(*KEY_COLUMNS, col("doc_id").cast("bigint"), "text")
    if corpus.has_hot_id():
        # Salt the digest with the copy index so duplicates stay adjacent but can span many shards.
        salted_digest = col("digest").bitwiseXOR(col("copy"))
        df = add_copy_index(df).withColumn("digest", salted_digest).drop("copy")
    df = df.withColumn("size", octet_length(null_to_empty("text")) + 1)
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        next_sequence_id = 0
        for shard, batch in _rebatch_by_shard(batches, 2 * shard_bytes):
            first_sequence_id = max(next_sequence_id, shard * _SEQUENCES_PER_SHARD)
            pieces = _pack_batch(
                batch, tokenizer_bc.value["encoder"], rules, first_sequence_id
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces
            # Arrow's allocator would otherwise retain its peak memory, even while the worker is idle.
            pa.default_memory_pool().release_unused()

    return (
        df.withColumn("shard", _shard_number(df, shard_bytes))
        .repartition("shard")
        .sortWithinPartitions("shard", *KEY_COLUMNS)
        .mapInArrow(pack_partition, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces_df: DataFrame, rules: PackingRules, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``length`` and piece ``offsets``.

    Sequences are padded to the full length, except those whose length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    length = F.sum("length")
    padding = when(bit_count(length) == 1, 0).otherwise(rules.sequence_length - length)
    ids = concat(
        flatten(sorted_pieces["ids"]), array_repeat(lit(pad_id), padding.cast("int"))
    )
    return pieces_df.groupBy("sequence_id").agg(
        ids.alias("ids"),
        length.alias("length"),
        sorted_pieces["offset"].alias("offsets"),
    )


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the minimum-cost cut points among ascending ``positions``, including the first and last.

    A sequence from ``i`` to ``j`` costs its padding, ``length - positions[j] + positions[i]``, plus
    ``penalties[j]``. The best ``i`` is therefore the one within ``length`` that minimizes cumulative
    cost plus position, and a monotonic queue tracks this sliding-window minimum. Adjacent positions
    must be at most ``length`` apart.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0] + length, 0)])
    for cut in range(1, len(positions)):
        position = positions[cut]
        while queue[0][1] < position:
            queue.popleft()
        min_cost, _, predecessors[cut] = queue[0]
        cost = min_cost + length + penalties[cut]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position + length, cut))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut] for cut in reversed(path)]


def _shard_number(df: DataFrame, shard_bytes: int) -> Column:
    """Return a shard number column that splits documents into key ranges of similar byte size.

    Boundaries come from a sample of documents weighted by size. Sampling is hash-based, so unlike
    Spark's built-in range partitioning, the ranges are deterministic across runs.
    """
    bytes_per_sample = max(shard_bytes // _SAMPLES_PER_SHARD, 1)
    samples = (
        df.select(
            *KEY_COLUMNS,
            (pmod(xxhash64(*KEY_COLUMNS), lit(bytes_per_sample)) / col("size")).alias(
                "draw"
            ),
        )
        .filter(col("draw") < 1)
        .orderBy("draw", xxhash64(*KEY_COLUMNS))
        .limit(MAX_BOUNDARY_SAMPLES)
        .toArrow()
    )
    sorted_keys = np.sort(_to_sort_keys(*(samples[name] for name in KEY_COLUMNS)))
    boundaries = sorted_keys[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]
    boundaries_bc = df.sparkSession.sparkContext.broadcast(boundaries)

    @arrow_udf("bigint")
    def assign_shard(ids: pa.Array, digests: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries_bc.value, _to_sort_keys(ids, digests), "right")
        )

    return assign_shard(*KEY_COLUMNS)


def _to_sort_keys(ids: pa.Array, digests: pa.Array) -> np.ndarray:
    return np.asarray(
        np.rec.fromarrays([ids.to_numpy(), digests.to_numpy()], names=list(KEY_COLUMNS))
    )


def _rebatch_by_shard(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Regroup sorted rows into per-shard batches, starting a new batch once ``max_bytes`` is reached."""
    buffer, current_shard, buffered_bytes = [], -1, 0
    for batch in batches:
        start = 0
        shard_size_pairs = zip(
            batch["shard"].to_pylist(), batch["size"].to_pylist(), strict=True
        )
        for index, (shard, size) in enumerate(shard_size_pairs):
            if buffered_bytes and (
                shard != current_shard or buffered_bytes >= max_bytes
            ):
                yield current_shard, pa.concat_batches([*buffer, batch[start:index]])
                buffer, start, buffered_bytes = [], index, 0
            current_shard = shard
            buffered_bytes = buffered_bytes + size
        buffer.append(batch[start:])
    if buffered_bytes:
        yield current_shard, pa.concat_batches(buffer)


def _pack_batch(
    batch: pa.RecordBatch, encoder: Encoder, rules: PackingRules, first_sequence_id: int
) -> pa.RecordBatch:
    ids, doc_bounds, sentence_ends = _token_stream(batch["text"], encoder, rules.end_id)
    penalties = np.full(len(ids) + 1, -1, np.int32)
    penalties[sentence_ends] = rules.sentence_penalty
    penalties[doc_bounds] = 0
    breaks = np.flatnonzero(penalties >= 0)
    for long_sentence in np.flatnonzero(np.diff(breaks) > rules.sequence_length):
        penalties[breaks[long_sentence] + 1 : breaks[long_sentence + 1]] = (
            rules.token_penalty
        )
    candidate_cuts = np.flatnonzero(penalties >= 0)
    cuts = choose_cuts(
        candidate_cuts.data, penalties[candidate_cuts].data, rules.sequence_length
    )

    piece_bounds = np.union1d(cuts, doc_bounds)
    piece_starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, piece_starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, piece_starts, "right") - 1
    checksums = [
        zlib.crc32(piece) for piece in np.split(ids.astype("<u4"), piece_bounds[1:-1])
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_starts - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "ids_crc32": checksums,
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": piece_starts - np.array(cuts)[sequence_indices],
            "ids": pa.ListArray.from_arrays(piece_bounds.astype(np.int32), ids),
        }
    )


def _token_stream(
    texts: pa.Array, encoder: Encoder, end_id: int
) -> tuple[np.ndarray, ...]:
    """Return all token IDs with ``end_id`` after each text, plus document and sentence-end offsets."""
    ids = []
    doc_bounds = [np.zeros(1, np.int64)]
    sentence_ends = []
    offset = 0
    for chunk in chunk_slices(texts):
        tokens = encoder.encode(texts[chunk])
        doc_ends = tokens.bounds[1:]
        ids.append(np.insert(tokens.ids, doc_ends, end_id))
        doc_bounds.append(offset + doc_ends + np.arange(1, len(doc_ends) + 1))
        # The end token belongs to the last sentence, so a break at the end of a text shifts past it.
        end_ids_before = np.searchsorted(doc_ends, tokens.sentence_ends, "right")
        sentence_ends.append(offset + tokens.sentence_ends + end_ids_before)
        offset += len(ids[-1])
    return (
        np.concatenate(ids),
        np.concatenate(doc_bounds),
        np.concatenate(sentence_ends),
    )
