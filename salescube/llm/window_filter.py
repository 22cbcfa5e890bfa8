"""A Bloom filter (Bloom, 1970) over word n-grams, for prefiltering texts with no false negatives."""

from __future__ import annotations

import numpy as np

from salescube.llm.words import WordBatch, splitmix64

_NUM_PROBES = 12


class WindowBloomFilter:
    """A ``size``-byte Bloom filter of ``window``-word n-grams. The false positive rate rises as it fills."""

    def __init__(self, window: int, size: int):
        self._window = window
        self._bytes = np.zeros(size, np.uint8)
        self._widths = set()

    def add(self, words: WordBatch) -> None:
        """Add every window in the batch. Texts shorter than the window are added whole."""
        self._widths.update(
            np.minimum(words.counts[words.counts > 0], self._window).tolist()
        )
        keys, _ = words.shingles(self._window)
        for probe in range(_NUM_PROBES):
            np.bitwise_or.at(self._bytes, *self._bit(keys, probe))

    def suspects(self, words: WordBatch) -> np.ndarray:
        """Return a boolean mask of the texts that may contain a previously added window."""
        is_candidate = np.zeros(len(words.counts), bool)
        for width in self._widths:
            starts = words.windows(width)
            keys = words.fingerprints(starts, starts + width)
            for probe in range(_NUM_PROBES):
                byte_indices, bit_masks = self._bit(keys, probe)
                is_set = self._bytes[byte_indices] & bit_masks > 0
                starts, keys = starts[is_set], keys[is_set]
            is_candidate[words.owners[starts]] = True
        return is_candidate

    def _bit(self, keys: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64(keys + probe)
        return ((hashes >> 3) % len(self._bytes)).view(np.int64), 1 << (
            hashes & 7
        ).astype(np.uint8)
