"""Quality scoring with a k-nearest-neighbour classifier over latent semantic (LSA) embeddings.

A text's terms are its words, its word-shape bigrams, and each word's length paired with the
distance to its previous occurrence. Terms are hashed into a fixed vocabulary and weighted by
corpus-wide IDF. A truncated SVD of the labelled documents defines the latent space, and their
embeddings are broadcast. Each document is then scored by exact brute-force search, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    isnotnull,
    log,
    xxhash64,
)

from flowgauge.functions.rows import pushdown_barrier
from flowgauge.llm.corpus import Corpus
from flowgauge.llm.words import Words, byte_class, chunk_slices

# Hashed vocabulary: buckets for words, shape bigrams, and (length, repeat distance) pairs.
_WORD_TERMS, _SHAPE_TERMS, _LEVELS = 704, 256, 8
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LEVELS**2

# A word's shape is a bitmask of the byte classes it contains.
_BYTE_CLASSES = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.,;:]",
    rb"[!?]",
    rb"""['"()\[\]-]""",
    rb"[|<>{}/\\=_]",
    rb"[#$%&*+@^`~\x00-\x08\x0E-\x1F\x7F]",
)
_SHAPE_BITS = sum(
    np.frombuffer(byte_class(pattern), np.uint8) << bit
    for bit, pattern in enumerate(_BYTE_CLASSES)
).tobytes()

# Maximum number of document-example similarities computed per block.
_BLOCK_PRODUCTS = 2 << 20
_TEXTS_PER_CHUNK = 1024
_TIE_TOLERANCE = 1e-9


class NeighbourModel(NamedTuple):
    """The term-to-latent projection, and the training examples' unit embeddings and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 12_000,
    dimensions: int = 48,
) -> NeighbourModel:
    """Fit the model on documents joined to ``labels`` on ``doc_id``, with ``label`` as 0/1 target.

    IDF is computed over all documents. At most ``max_examples`` labelled documents are sampled by
    hash, which bounds the data collected and broadcast. Null labels, null ids and texts without
    words are ignored. Multiple labels for one id are averaged, and duplicate rows count as one
    example.
    """
    texts_df = Corpus.of(documents).rows.select("doc_id", "text")
    sampled_labels_df = (
        Corpus.of(labels, label=label)
        .rows.filter(isnotnull("label"))
        .groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
        .join(texts_df.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )

    @arrow_udf("binary")
    def encode_term_vectors(batch: pa.Array) -> pa.Array:
        rows = (
            row for matrix in _term_matrices(batch) for row in matrix.astype(np.float16)
        )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    examples = (
        texts_df.join(broadcast(sampled_labels_df), "doc_id")
        .select(xxhash64("doc_id", "text"), "label", encode_term_vectors("text"))
        .toDF("draw", "label", "terms")
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    terms = np.frombuffer(b"".join(examples["terms"].to_pylist()), np.float16).reshape(
        -1, _NUM_TERMS
    )
    has_words = terms.any(axis=1)
    blocks = np.array_split(terms[has_words], len(terms) // _TEXTS_PER_CHUNK + 1)

    idf = _compute_idf(texts_df)
    gram = sum(
        tfidf.T @ tfidf for tfidf in (_l2_normalize(block * idf) for block in blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_components = np.flatnonzero(eigenvalues > _TIE_TOLERANCE)[-dimensions:]
    projection = idf[:, None] * eigenvectors[:, top_components]
    vectors = np.concatenate([_l2_normalize(block @ projection) for block in blocks])
    return NeighbourModel(projection, vectors, examples["label"].to_numpy()[has_words])


def score_quality(
    documents: DataFrame, model: NeighbourModel, neighbours: int = 15
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= 0.5`` and else 0.

    The score is the mean label of the ``neighbours`` nearest examples, including ties, weighted by
    cosine similarity. It depends on the full text and on no other column. Null or empty texts, and
    texts with no similar example, get the mean label of all examples, or 0.5 if the model has no
    examples. See :mod:`flowgauge.llm.corpus` for how other columns and empty tables are handled.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be positive")
    corpus = Corpus.of(documents)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        projection, vectors, labels = broadcast_model.value
        if not len(labels):
            return pa.array(np.full(len(batch), 0.5))
        embeddings = np.concatenate(
            [_l2_normalize(terms @ projection) for terms in _term_matrices(batch)]
        )
        blocks = np.array_split(
            embeddings, len(embeddings) * len(labels) // _BLOCK_PRODUCTS + 1
        )
        return pa.array(
            np.concatenate(
                [_weighted_vote(b @ vectors.T, labels, neighbours) for b in blocks]
            )
        )

    scored_df = corpus.rows.withColumn("score", pushdown_barrier(score("text")))
    return corpus.finish(
        scored_df, score="score", predicted=(col("score") >= 0.5).cast("int")
    )


def _weighted_vote(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    kth = max(len(labels) - neighbours, 0)
    cutoffs = np.maximum(
        np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE, _TIE_TOLERANCE
    )
    doc_indices, neighbour_indices = np.nonzero(similarities >= cutoffs[:, None])
    weights = similarities[doc_indices, neighbour_indices]
    weight_sums = np.bincount(doc_indices, weights, len(similarities))
    label_sums = np.bincount(
        doc_indices, weights * labels[neighbour_indices], len(similarities)
    )
    return np.divide(
        label_sums,
        weight_sums,
        out=np.full(len(similarities), labels.mean()),
        where=weight_sums > 0,
    )


def _compute_idf(texts_df: DataFrame) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency. Each task emits one row per term."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_TERMS, np.int64)
        n_docs = 0
        for batch in batches:
            doc_freqs += sum(
                np.count_nonzero(terms, axis=0) for terms in _term_matrices(batch[0])
            )
            n_docs += len(batch)
        doc_totals = np.full(_NUM_TERMS, n_docs)
        yield pa.record_batch(
            {"term": np.arange(_NUM_TERMS), "holders": doc_freqs, "seen": doc_totals}
        )

    idf = np.ones(_NUM_TERMS)
    log_ratios_df = (
        texts_df.select("text")
        .mapInArrow(count_doc_freqs, "term bigint, holders bigint, seen bigint")
        .groupBy("term")
        .agg(log((F.sum("seen") + 1) / (F.sum("holders") + 1)))
    )
    for term, log_ratio in log_ratios_df.collect():
        idf[term] += log_ratio
    return idf


def _term_matrices(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield one matrix per chunk of texts, with L2-normalised rows of square-rooted term counts."""
    for offset in range(0, len(texts), _TEXTS_PER_CHUNK):
        chunk = texts.slice(offset, _TEXTS_PER_CHUNK)
        for row_slice in chunk_slices(chunk):
            words = Words.of(chunk[row_slice])
            flat_indices = (words.owners() * _NUM_TERMS + _extract_terms(words)).ravel()
            counts = np.bincount(
                flat_indices, minlength=len(chunk[row_slice]) * _NUM_TERMS
            )
            yield _l2_normalize(np.sqrt(counts.reshape(-1, _NUM_TERMS)))


def _extract_terms(words: Words) -> np.ndarray:
    """Return a ``(3, n_words)`` array of term ids. No term crosses a document boundary."""
    hashes = words.hashes()
    positions = np.arange(len(words)) - words.bounds[words.owners()]

    classes = np.frombuffer(words.data.translate(_SHAPE_BITS), np.uint8)
    shapes = np.bitwise_or.reduceat(classes, words.starts).astype(np.int64)
    shape_bigrams = shapes + 37 * np.roll(shapes, 1) * (positions > 0)

    # Pack the word index into the low 32 bits so each word sorts right after its previous occurrence.
    sorted_keys = np.sort(
        hashes << np.uint64(32) | np.arange(len(words), dtype=np.uint64)
    )
    distances = np.zeros(len(words))
    distances[sorted_keys[1:].astype(np.uint32)] = np.diff(sorted_keys)
    distances[distances > positions] = 0
    distance_buckets = np.minimum(np.ceil(np.log2(distances + 1)), _LEVELS - 1).astype(
        np.int64
    )
    length_buckets = np.minimum((words.ends - words.starts) // 2, _LEVELS - 1)
    return np.stack(
        [
            (hashes % _WORD_TERMS).astype(np.int64),
            _WORD_TERMS + shape_bigrams % _SHAPE_TERMS,
            _WORD_TERMS + _SHAPE_TERMS + length_buckets * _LEVELS + distance_buckets,
        ]
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving all-zero rows unchanged."""
    return rows / np.maximum(
        np.linalg.norm(rows, axis=1, keepdims=True), _TIE_TOLERANCE
    )
