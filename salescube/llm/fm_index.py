"""An FM-index over sequences of integer symbols, with search vectorised across query sequences.

See Ferragina and Manzini (2000) for backward search, Claude, Navarro and Ordóñez (2015) for the
level-wise, Huffman-shaped wavelet tree, and Ohlebusch, Gog and Kügel (2010) for matching statistics.
"""

from __future__ import annotations

import numpy as np

TERMINATOR = 0

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)
_BLOCK_SIZE = 16


class BitVector:
    """Packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._before = np.append(0, np.bitwise_count(self._words)).cumsum(
            dtype=np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & _LOW_BIT_MASKS[positions & 63]
        )


class WaveletTree:
    """Huffman-shaped wavelet tree that stores a sequence in space close to its entropy.

    A symbol's path from the root is its Huffman code. All nodes on a level share one bit vector.
    """

    def __init__(self, symbols: np.ndarray):
        # The last entry is a sentinel for symbols greater than any in the sequence.
        counts = np.append(np.bincount(symbols), 0)
        self._codes = build_huffman_codes(counts)
        self._levels = []
        codes = self._codes[symbols]
        while len(codes := codes[codes > 1]):
            bits = (codes & 1).astype(bool)
            self._levels.append((BitVector(bits), len(bits) - np.count_nonzero(bits)))
            codes = np.concatenate([codes[~bits], codes[bits]]) >> 1
        leaf_offsets = self._descend(self._codes, np.zeros(len(counts), np.int64))
        self._shifts = (np.cumsum(counts) - counts - leaf_offsets).astype(np.int32)

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of entries smaller than each symbol, plus its rank at each position."""
        symbols = np.minimum(symbols, len(self._codes) - 1)
        return self._shifts[symbols] + self._descend(self._codes[symbols], positions)

    def _descend(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map root positions to leaf positions. Sorting by code keeps the active queries in a trailing slice."""
        order = np.argsort(codes)
        codes = codes[order]
        level_positions = positions.take(order, axis=-1)
        for level, (bits, num_zeros) in enumerate(self._levels):
            first_active = np.searchsorted(codes, codes.dtype.type(2 << level))
            ranks = bits.rank(active_positions := level_positions[..., first_active:])
            active_positions[:] = np.where(
                codes[first_active:] >> level & 1,
                num_zeros + ranks,
                active_positions - ranks,
            )
        leaf_positions = np.empty_like(level_positions)
        leaf_positions[..., order] = level_positions * (codes > 0)
        return leaf_positions


def build_huffman_codes(counts: np.ndarray) -> np.ndarray:
    """Return each symbol's Huffman code, or 0 for an absent symbol.

    Codes are read from the least significant bit up to a sentinel 1 bit. Leaves are placed last on each
    level, so entries whose codes are complete can be truncated from the end of its bit vector.
    """
    symbols = np.flatnonzero(counts)
    weights = counts[symbols]
    tree_ids = np.arange(len(symbols))
    code_lengths = np.zeros(len(symbols), np.int64)
    while len(weights) > 1:
        order = np.argsort(weights)
        weights = weights[order]
        tree_ids = np.argsort(order)[tree_ids]
        # Trees with weight up to the sum of the two smallest merge before any resulting tree does, so batch them.
        num_paired = np.searchsorted(weights, weights[0] + weights[1], "right") // 2 * 2
        code_lengths += tree_ids < num_paired
        tree_ids = np.where(
            tree_ids < num_paired, tree_ids // 2, tree_ids - num_paired // 2
        )
        weights = np.append(
            weights[0:num_paired:2] + weights[1:num_paired:2], weights[num_paired:]
        )

    codes = np.zeros(len(counts), np.int64)
    nodes = np.zeros(1, np.int64)
    for level in range(code_lengths.max() + 1):
        leaf_symbols = symbols[code_lengths == level]
        nodes, leaves = np.split(nodes, [len(nodes) - len(leaf_symbols)])
        codes[leaf_symbols] = leaves | 1 << level
        nodes = np.append(nodes, nodes | 1 << level)
    return codes.astype(np.min_scalar_type(codes.max()))


class RangeMinTree:
    """Tree of block minima for nearest-smaller-value queries on small integers. Both end values must be 0."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        values = values.astype(np.min_scalar_type(values.max()))
        while len(values) > 1:
            self._levels.append(
                np.pad(values, (0, -len(values) % _BLOCK_SIZE)).reshape(-1, _BLOCK_SIZE)
            )
            values = self._levels[-1].min(axis=1)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._levels[0].take(positions)

    def nearest_below(
        self, positions: np.ndarray, limits: np.ndarray, step: int, level: int = 0
    ) -> np.ndarray:
        """For each position, return the next (``step=1``) or previous (``step=-1``) index with a value below its limit.

        Limits must be positive.
        """
        blocks, (block_indices, offsets) = self._levels[level], np.divmod(
            positions, _BLOCK_SIZE
        )
        direction_mask = (np.greater if step > 0 else np.less)(
            np.arange(_BLOCK_SIZE), offsets[:, None]
        )
        is_below = (blocks[block_indices] < limits[:, None]) & direction_mask
        if len(unresolved := np.flatnonzero(~is_below.any(axis=1))):
            block_indices[unresolved] = self.nearest_below(
                block_indices[unresolved], limits[unresolved], step, level + 1
            )
            is_below[unresolved] = (
                blocks[block_indices[unresolved]] < limits[unresolved, None]
            )
        return (
            block_indices * _BLOCK_SIZE
            + np.arange(_BLOCK_SIZE)[::step][is_below[:, ::step].argmax(axis=1)]
        )


class FMIndex:
    """FM-index over ``text``, a concatenation of sequences of positive symbols, each ending in ``TERMINATOR``.

    Matches never cross a terminator. Positions flagged in ``is_duplicated`` count as two occurrences, so a
    duplicated sequence is stored only once. The text and its suffix array are discarded. The index keeps
    the Burrows-Wheeler transform as a compressed wavelet tree, and the longest common prefix (LCP) array,
    usually one byte per entry, which determines how far to shorten a match that cannot be extended.
    """

    def __init__(self, text: np.ndarray, is_duplicated: np.ndarray):
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._doubled = BitVector(is_duplicated[suffix_array])
        self._common = RangeMinTree(lcp)

    def matching_statistics(self, text: np.ndarray, occurrences: int = 1) -> np.ndarray:
        """Return the length of the longest match starting at each position of ``text``.

        A match must appear in the index at least ``occurrences`` times. ``text`` has the same layout as
        the indexed text. Backward search reads each sequence from right to left, tracking the suffix
        array interval of the current match.
        """
        lengths = np.zeros(len(text), np.int64)
        positions = np.flatnonzero(text == TERMINATOR) - 1
        interval = np.tile([[0], [self._size]], len(positions))
        match_lengths = np.zeros(len(positions), np.int64)
        while (is_active := text[positions] != TERMINATOR).any():
            positions = positions[is_active]
            interval = interval.compress(is_active, axis=1)
            match_lengths = match_lengths[is_active]
            next_interval = self._transform.sorted_position(text[positions], interval)
            low, high = next_interval + self._doubled.rank(next_interval)
            is_match = high - low >= occurrences
            should_advance = is_match | (match_lengths == 0)
            mismatches = np.flatnonzero(~is_match)
            match_lengths += is_match
            next_interval[:, mismatches], match_lengths[mismatches] = self._widened(
                interval[:, mismatches]
            )
            interval, lengths[positions] = next_interval, match_lengths
            positions = positions - should_advance
        return lengths

    def _widened(self, interval: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP intervals and their lengths: each match's longest prefix shared by more suffixes."""
        lengths = self._common[interval].max(axis=0)
        parent_interval = np.tile([[0], [self._size]], len(lengths))
        non_root = np.flatnonzero(lengths)
        for side, step in enumerate((-1, 1)):
            parent_interval[side, non_root] = self._common.nearest_below(
                interval[side, non_root] - step, lengths[non_root], step
            )
        return parent_interval, lengths


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and the LCP array, zero-padded at both ends."""
    size = len(text)
    is_terminator = text == TERMINATOR
    ranks = [np.where(is_terminator, np.cumsum(is_terminator) - 1, text + size)]
    while True:
        rank = ranks[-1].astype(np.int64)
        rank_pairs = rank << 32 | np.roll(rank, -(1 << len(ranks) - 1))
        unique_pairs, rank = np.unique(rank_pairs, return_inverse=True)
        if len(unique_pairs) == size:
            break
        ranks.append(rank.astype(np.int32))
    suffix_array = np.empty(size, np.int64)
    suffix_array[rank] = np.arange(size)
    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) << level
    return suffix_array, np.pad(lcp, 1)
