import heapq
import pickle
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salescube.llm.fm_index import (
    TERMINATOR,
    FMIndex,
    RangeMinTree,
    build_huffman_codes,
)

INDEXED_SEQUENCES = st.lists(
    st.tuples(st.text("abc", max_size=20), st.booleans()), min_size=1
)


def encode_sequences(sequences) -> np.ndarray:
    return np.array(
        [
            symbol
            for sequence in sequences
            for symbol in (*map(ord, sequence), TERMINATOR)
        ]
    )


@settings(deadline=None)
@given(INDEXED_SEQUENCES, st.lists(st.text("abcá"), min_size=1), st.integers(1, 3))
def test_matching_statistics(corpus, queries, min_occurrences):
    def count_occurrences(pattern: str) -> int:
        return sum(
            (1 + is_dup) * text.startswith(pattern, pos)
            for text, is_dup in corpus
            for pos in range(len(text))
        )

    expected = [
        sum(
            count_occurrences(text[start:end]) >= min_occurrences
            for end in range(start + 1, len(text) + 1)
        )
        for text in queries
        for start in range(len(text) + 1)
    ]
    duplicate_mask = np.array(
        [is_dup for text, is_dup in corpus for _ in range(len(text) + 1)]
    )
    index = FMIndex(encode_sequences(text for text, _ in corpus), duplicate_mask)
    assert (
        index.matching_statistics(encode_sequences(queries), min_occurrences).tolist()
        == expected
    )


@given(st.lists(st.integers(0, 1000), min_size=1).filter(any))
def test_huffman_code_lengths_are_optimal(counts):
    heap = sorted(filter(None, counts))
    optimal_bits = 0
    while len(heap) > 1:
        heapq.heappush(heap, merged_weight := heapq.heappop(heap) + heapq.heappop(heap))
        optimal_bits += merged_weight
    codes = build_huffman_codes(np.array(counts)).tolist()
    assert (
        sum(count * (code.bit_length() - 1) for count, code in zip(counts, codes))
        == optimal_bits
    )


@pytest.mark.parametrize("step", [-1, 1])
def test_nearest_smaller_value_is_found_at_any_distance(step):
    values = np.pad(np.random.default_rng(2).integers(1, 3000, 5000), 1)
    positions = np.flatnonzero(values)
    expected = [
        pos + step * np.argmax(values[pos::step] < values[pos]) for pos in positions
    ]
    assert (
        RangeMinTree(values).nearest_below(positions, values[positions], step).tolist()
        == expected
    )


def test_serialised_index_is_smaller_than_int32_text():
    text = np.random.default_rng(3).zipf(1.2, 200_000) % 10_000 + 1
    text[49::50] = TERMINATOR
    assert len(pickle.dumps(FMIndex(text, np.zeros(len(text), bool)))) < 4 * len(text)
