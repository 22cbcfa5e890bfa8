"""Vectorized word splitting and n-gram fingerprinting for batches of UTF-8 texts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import xxhash


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Byte classes that define word characters. Non-ASCII characters always count as part of a word.
NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48
_HASH_BASE = 0x9E3779B97F4A7C15


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``data[text_starts[t]]`` and contains
    ``counts[t]`` words, starting at word index ``first[t]``.
    """

    def __init__(self, texts: Sequence[bytes], word_byte_table: bytes = NON_SPACE):
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        is_word_byte = self.bytes_in(word_byte_table)
        bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = bounds[0::2].copy()
        self.ends = bounds[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_in(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that match a table from :func:`build_byte_class_table`."""
        return np.frombuffer(self.data.translate(table), bool)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(np.append(0, np.cumsum(values))[self.first])

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_blocks = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending]) ^ next_blocks
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return splitmix64(hashes)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit rolling hash of each word range, ignoring the separators between words."""
        prefix_sums, inverse_powers = self._polynomial
        return splitmix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.full(len(self), pow(_HASH_BASE, exponent, 1 << 64), np.uint64).cumprod()
            for exponent in (1, -1)
        )
        return np.append(np.uint64(0), np.cumsum(self.hashes * powers)), inverse_powers

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every ``size``-word sliding window that fits within a single text."""
        return np.flatnonzero(
            np.arange(size, len(self) + size) <= np.repeat(self.first[1:], self.counts)
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle fingerprints and the count per text. A text of 1 to ``size`` words is one shingle."""
        widths = np.minimum(self.counts, size)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        starts = concat_ranges(self.first[:-1], counts)
        return self.fingerprints(starts, starts + np.repeat(widths, counts)), counts

    def in_repeated_window(self, size: int) -> np.ndarray:
        """Return a boolean mask of the words covered by a ``size``-word window that repeats in the same text."""
        starts = self.windows(size)
        starts = starts[
            duplicate_mask(
                self.fingerprints(starts, starts + size)
                + self.owners[starts].view(np.uint64)
            )
        ]
        return interval_mask(starts, starts + size, len(self))

    def spaced(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[bytes, np.ndarray]:
        """Return the selected words, each followed by a space, and their output offsets plus the end offset."""
        starts = self.starts[selection]
        ends = self.ends[selection]
        data = np.frombuffer(self.data, np.uint8).copy()
        data[ends] = ord(" ")
        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends + 1]).ravel(), [len(data)]]
        )
        is_selected = np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))
        return data[is_selected].tobytes(), np.append(0, np.cumsum(ends + 1 - starts))

    def normalised(self) -> tuple[list[str], np.ndarray]:
        """Return each text with one space before, between and after its words, plus each word's offset in it.

        Offsets point to the space before each word. Texts are decoded as Latin-1, so each character is one byte.
        """
        joined_words, offsets = self.spaced()
        padded = " " + joined_words.decode("latin-1")
        texts = [
            padded[start : end + 1]
            for start, end in pairwise(offsets[self.first].tolist())
        ]
        return texts, offsets[:-1] - np.repeat(offsets[self.first[:-1]], self.counts)

    def character_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to start and end code point offsets in their original texts."""
        offsets = np.stack(
            [
                self.text_starts[self.owners[starts]],
                self.starts[starts],
                self.ends[ends - 1],
            ]
        )
        text_start, start, end = offsets - np.searchsorted(
            find_continuation_bytes(self.data), offsets
        )
        return start - text_start, end - text_start


def find_continuation_bytes(data: bytes) -> np.ndarray:
    """Return the offsets of UTF-8 continuation bytes."""
    return np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any half-open interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open intervals and return them sorted. Adjacent intervals are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] >= ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )
