"""Executor-side word splitting, representing a batch of texts as flat NumPy arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use about 30 times the memory of their texts, so batches are split into
# chunks of this size.
CHUNK_BYTES = 2 << 20

# Text spans as word and code point offsets, both zero-based and end-exclusive.
SPANS_TYPE = "array<struct<first_word:int,end_word:int,start:int,end:int>>"
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps matching bytes to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of up to ``max_bytes`` each. A longer text gets its own slice."""
    byte_offsets = offsets(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    output_offsets = offsets(lengths)
    return np.repeat(starts - output_offsets[:-1], lengths) + np.arange(
        output_offsets[-1]
    )


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts.

    Word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    ``data`` holds the texts as UTF-8, each followed by a line feed. A null text has no words.
    """

    data: bytes
    text_starts: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NOT_WHITESPACE, lower: bool = False
    ) -> Words:
        """Split texts at every byte outside ``word_bytes``. ``lower`` lower-cases ASCII only."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        data = b"\n".join([*as_list(encoded), b""])
        data = data.lower() if lower else data
        text_starts = offsets(pc.binary_length(encoded).to_numpy() + 1)
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(data, text_starts, edges, np.searchsorted(edges, text_starts) // 2)

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def starts(self) -> np.ndarray:
        """The start byte offset of each word."""
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end byte offset of each word."""
        return self.edges[1::2]

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def owner_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts() - width + 1, 0))

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning a code per word and the vocabulary."""
        edges = np.append(self.edges, len(self.data))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges), buffers
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(self.edges), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        codes, vocabulary = self.encode()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_list(vocabulary)), np.uint64
        )[codes]

    def cover(self, first_words: np.ndarray, end_words: np.ndarray) -> np.ndarray:
        """Return a mask of the words inside any of the given ranges, which may overlap."""
        size = len(self) + 1
        deltas = np.bincount(first_words, minlength=size) - np.bincount(
            end_words, minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0

    def count_marked(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))


def as_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a Python list, many times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def remove_marked_words(
    texts: pa.Array, words: Words, mask: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Remove the words in ``mask``, returning the merged spans (``SPANS_TYPE``) and the new texts."""
    word_indices = np.flatnonzero(mask)
    text_indices = words.owner_of(word_indices)
    is_run_start = change_mask(
        word_indices - np.arange(len(word_indices)), text_indices
    )
    runs = zip(
        text_indices[is_run_start].tolist(),
        word_indices[is_run_start].tolist(),
        word_indices[np.roll(is_run_start, -1)].tolist(),
    )
    spans: list[list[tuple[int, ...]]] = [[] for _ in range(len(texts))]
    rewritten = []
    for text_index, text_runs in groupby(runs, lambda run: run[0]):
        text = texts[text_index].as_buffer().to_pybytes()
        first_byte = int(words.text_starts[text_index])
        first_word = int(words.bounds[text_index])
        fragments, byte_pos, char_pos = [], 0, 0
        for _, first, last in text_runs:
            start_byte = words.starts[first] - first_byte
            end_byte = words.ends[last] - first_byte
            fragments.append(text[byte_pos:start_byte].decode(errors="replace"))
            start_char = char_pos + len(fragments[-1])
            byte_pos = end_byte
            char_pos = start_char + len(
                text[start_byte:end_byte].decode(errors="replace")
            )
            spans[text_index].append(
                (first - first_word, last + 1 - first_word, start_char, char_pos)
            )
        rewritten.append(
            "".join([*fragments, text[byte_pos:].decode(errors="replace")])
        )
    changed = pa.array([bool(text_spans) for text_spans in spans], pa.bool_())
    span_type = pa.list_(pa.struct([(name, pa.int32()) for name in _SPAN_FIELDS]))
    cleaned_texts = pc.replace_with_mask(
        texts, changed, pa.array(rewritten, texts.type)
    )
    return pa.array(spans, span_type), cleaned_texts


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named columns into a struct array."""
    return pa.record_batch(fields).to_struct_array()
