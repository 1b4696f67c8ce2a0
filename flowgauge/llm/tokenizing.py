"""Executor-side tokenization and sentence boundary detection for batches of texts."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flowgauge.llm.words import Words, as_list, offsets, concat_ranges

# A sentence ends at a line feed, or at whitespace after ".", "!" or "?" and any trailing ASCII
# punctuation.
_SENTENCE_END = r'[.!?]["-\-/:->@\[-`{-~]*'
_BREAK = re.compile(rf"{_SENTENCE_END}(?=\s)|\n", re.ASCII)

# A plain word is Latin-1 letters, which normalisation preserves, plus optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PLAIN_WORD = f"^[{_LETTERS}]+[!-&(-/:;?]*$"
_STEM = f"^[{_LETTERS}]+$"

# If encoding this text piece by piece gives the same ids as encoding it whole, the tokenizer
# ignores whitespace and case, and splits punctuation from letters.
_PROBE_TEXT = (
    " It's  a\tPROBE,\r\n\n42 7 ... (of)\vWhite\fspace . Élan!? Straße; x### don't. "
)

# The cache evicts its newer half when its pieces and ids exceed this size.
CACHE_BYTES = 24 << 20
_PIECES_PER_CALL = 256


class Tokens(NamedTuple):
    """Concatenated token ids of several texts, with the offsets of texts and sentence ends."""

    ids: np.ndarray
    bounds: np.ndarray
    sentence_ends: np.ndarray


class _EncodedPieces(NamedTuple):
    """Pieces, their concatenated ids and token counts, as arrays to avoid per-piece objects."""

    pieces: pa.Array
    ids: np.ndarray
    sizes: np.ndarray

    def within(self, max_bytes: int) -> _EncodedPieces:
        """Halve the entries until they fit, keeping the oldest, as common pieces are seen early."""
        if sum(array.nbytes for array in self) <= max_bytes or not len(self.pieces):
            return self
        sizes = self.sizes[: len(self.sizes) // 2]
        return _EncodedPieces(
            self.pieces[: len(sizes)], self.ids[: sizes.sum()], sizes
        ).within(max_bytes)


class Encoder:
    """Encodes whole texts with a ``tokenizers`` definition, adding no special tokens.

    If the tokenizer ignores whitespace and case, a text's ids are the concatenated ids of its
    pieces (words and punctuation), so each distinct piece is encoded once and cached. This is many
    times faster and gives the same ids. Other tokenizers fall back to encoding each text directly.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = _EncodedPieces(
            pa.array([], pa.large_binary()), *np.empty((2, 0), np.int32)
        )
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

        probe = pa.array([_PROBE_TEXT])
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._by_piece = all(
            re.fullmatch(r"[<\[]\S+", token.content) for token in added_tokens
        ) and (
            np.array_equal(
                self._piece_by_piece(probe).ids, self._text_by_text(probe).ids
            )
        )

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize a batch of texts. Null texts produce no tokens."""
        return (
            self._piece_by_piece(texts) if self._by_piece else self._text_by_text(texts)
        )

    def _piece_by_piece(self, texts: pa.Array) -> Tokens:
        words = Words.of(texts)
        codes, vocabulary = words.encode()
        pieces = pa.concat_arrays(
            _split_stems_and_suffixes(vocabulary)
        ).dictionary_encode()
        cache_indices = self._look_up(pieces.dictionary.view(pa.large_binary()))
        piece_codes = pieces.indices.to_numpy().reshape(2, -1).T.ravel()
        table, sizes = _gather(
            self._cache.ids, self._cache.sizes, cache_indices[piece_codes]
        )
        ids, lengths = _gather(table, sizes[0::2] + sizes[1::2], codes)

        ends_sentence = pc.match_substring_regex(vocabulary, f"{_SENTENCE_END}$")
        line_feeds = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
        starts_sentence = np.append(
            False, ends_sentence.to_numpy(zero_copy_only=False)[codes]
        )
        starts_sentence[np.searchsorted(words.edges, line_feeds, "right") // 2] = True
        token_offsets = offsets(lengths)
        return Tokens(ids, token_offsets[words.bounds], token_offsets[starts_sentence])

    def _text_by_text(self, texts: pa.Array) -> Tokens:
        ids, sentence_ends, bounds = [], [], [0]
        for text in as_list(texts.cast(pa.large_binary()).fill_null(b"")):
            text = text.decode(errors="replace")
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            starts = [start for start, _ in encoding.offsets]
            breaks = [match.end() for match in _BREAK.finditer(text)]
            ids.append(np.array(encoding.ids, np.int32))
            sentence_ends.append(bounds[-1] + np.searchsorted(starts, breaks))
            bounds.append(bounds[-1] + len(starts))
        return Tokens(
            np.concatenate(ids), np.array(bounds), np.concatenate(sentence_ends)
        )

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        cache = self._cache.within(CACHE_BYTES)
        input_indices = pc.index_in(cache.pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        is_stem = pc.match_substring_regex(
            pieces.take(misses).view(pa.large_string()), _STEM
        )
        sorted_misses = misses[
            np.argsort(is_stem.to_numpy(zero_copy_only=False), kind="stable")
        ]
        cache_indices[sorted_misses] = len(cache.pieces) + np.arange(len(misses))
        segments = [cache]
        for start in range(0, len(misses), _PIECES_PER_CALL):
            batch = pieces.take(sorted_misses[start : start + _PIECES_PER_CALL])
            texts = [piece.decode(errors="replace") for piece in as_list(batch)]
            ids, bounds = self._encode_pieces(texts)
            segments.append(
                _EncodedPieces(batch, ids, np.diff(bounds).astype(np.int32))
            )
        all_pieces, ids, sizes = zip(*segments, strict=True)
        self._cache = _EncodedPieces(
            pa.concat_arrays(all_pieces), np.concatenate(ids), np.concatenate(sizes)
        )
        return cache_indices

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of the pieces in them.

        The fast path splits on end-of-word suffixes, which avoids tracking token alignment.
        """
        if all(map(str.isalpha, pieces)):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [" ".join(pieces)], False, False
            )
            ids = np.array(encoding.ids, np.int32)
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(pieces):
                return ids, np.append(0, ends)
        encoding = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        return np.array(encoding.ids, np.int32), offsets(counts)


def _split_stems_and_suffixes(vocabulary: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each plain word into a lower-case stem and a punctuation suffix.

    Any other word gets an empty stem and is returned unchanged as the suffix.
    """
    words = vocabulary.view(pa.large_string())
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    plain_words = pc.if_else(is_plain, words, "")
    stems = pc.utf8_lower(
        pc.ascii_rtrim(plain_words, "".join(map(chr, range(ord("!"), ord("A")))))
    )
    return stems, pc.if_else(is_plain, pc.utf8_ltrim(plain_words, _LETTERS), words)


def _gather(
    table: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the segments of ``table`` at ``indices``, concatenated, and their lengths."""
    lengths = sizes[indices]
    return table[concat_ranges(offsets(sizes)[indices], lengths)], lengths
