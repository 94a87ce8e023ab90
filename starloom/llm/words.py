"""Vectorised tokenisation and hashing of text batches directly on Arrow buffers, without creating Python strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import GOLDEN_RATIO_64, lengths_to_bounds, mix64, concat_ranges

SPACE = 0x20

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class Words:
    """A tokenised batch of texts.

    Word w is data[starts[w]:ends[w]]. Text t starts at byte offsets[t] and at word index bounds[t].
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray):
        transitions = np.flatnonzero(np.diff(in_word, prepend=False))
        self.data = data
        self.offsets = offsets
        self._in_word = in_word
        self.starts = transitions[0::2].copy()
        self.ends = transitions[1::2].copy()
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenise on ASCII whitespace without normalising the text."""
        data, offsets = _to_padded_bytes(texts)
        return cls(data, offsets, (data != SPACE) & ~_between(data, 0x09, 0x0D))

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Tokenise into lowercase words without punctuation, preserving code point positions."""
        data, offsets = _to_padded_bytes(pc.utf8_lower(texts))
        in_word = (
            (data >= 0x80)
            | _between(data, ord("a"), ord("z"))
            | _between(data, ord("0"), ord("9"))
        )
        # In UTF-8, Latin-1 symbols start with C2 and general punctuation starts with E2 80.
        symbol_starts = np.flatnonzero(data == 0xC2)
        punct_starts = np.flatnonzero(data == 0xE2)
        in_word[symbol_starts[:, None] + np.arange(2)] = False
        in_word[punct_starts[data[punct_starts + 1] == 0x80, None] + np.arange(3)] = (
            False
        )
        return cls(data, offsets, in_word)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(
            self.prefixes(8) + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_words] - 1) // 8
        word = np.repeat(long_words, chunk_counts)
        offset = 8 * concat_ranges(1, chunk_counts)
        chunk_hashes = mix64(
            self._bytes_at(self.starts[word] + offset, self.lengths[word] - offset)
            ^ mix64(offset)
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_bounds(chunk_counts)[:-1]
        )
        return hashes

    def prefixes(self, size: int) -> np.ndarray:
        """Pack the first `size` bytes of each word (at most eight) into an integer."""
        return self._bytes_at(self.starts, np.minimum(self.lengths, size))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word n-gram within a text, and the n-gram count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each with one trailing space, and the word boundaries in it."""
        keep_mask = self._in_word.copy()
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        bounds = lengths_to_bounds(self.lengths + 1)
        data[bounds[1:] - 1] = SPACE
        return data, bounds

    def interned(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words. Return the indices and the vocabulary, whose entries end in one space."""
        data, bounds = self.spaced()
        encoded = to_binary_array(data, bounds).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def code_point_spans(
        self, text_index: int, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to zero-based start and end code point offsets within their text."""
        text_start = self.offsets[text_index]
        char_offsets = lengths_to_bounds(
            self.data[text_start : self.offsets[text_index + 1]] & 0xC0 != 0x80
        )
        return (
            char_offsets[self.starts[first] - text_start],
            char_offsets[self.ends[last] - text_start],
        )

    def _bytes_at(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return sliding_view[positions] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap byte sequences in an Arrow binary array without copying the data."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def get_bytes_and_bounds(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and string boundaries of an Arrow string array, which must not contain nulls."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets with a space after each text, padded to allow an eight-byte read from any word."""
    data, offsets = get_bytes_and_bounds(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    return np.concatenate([data, np.full(8, SPACE, np.uint8)]), offsets


def _between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low
