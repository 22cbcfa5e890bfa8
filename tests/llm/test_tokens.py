"""Tests for encoding, token attribution and sequence packing, with the ``tokenizers`` library as the reference."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salescube.llm.packing import best_two_fit, pack_pieces
from salescube.llm.token_counts import count_field_tokens
from salescube.llm.tokenizer import DEFAULT_VOCABULARY, Encoder
from salescube.runtime.actions import create_literal_df


def get_tokenizer_path(name: str = DEFAULT_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(library) -> Encoder:
    return Encoder(library.to_str())


def assert_section_token_counts(
    row, offsets: list[tuple[int, int]], attribution_rule: str
) -> None:
    counts, boundary_counts = Counter(), Counter()
    for start, end in offsets:
        overlaps = {
            n: min(end, s.end) - max(start, s.start) for n, s in enumerate(row.sections)
        }
        matches = [n for n, overlap in overlaps.items() if overlap > 0] or [None]
        section_idx = {
            "first": matches[0],
            "last": matches[-1],
            "largest": max(matches, key=overlaps.get),
        }[attribution_rule]
        counts[section_idx] += 1
        boundary_counts[section_idx] += overlaps.get(section_idx) != end - start
    assert (row.n_tokens, row.n_unassigned) == (len(offsets), counts[None])
    assert [s[-2:] for s in row.sections] == [
        (counts[n], boundary_counts[n]) for n in range(len(row.sections))
    ]


@pytest.mark.parametrize(
    ("separator", "name"), [("", DEFAULT_VOCABULARY), (" |\n", "word_bpe_49k.json")]
)
def test_fields_are_concatenated_before_encoding(spark, separator, name):
    records = [("under", "stand", "ing it"), (None, "é😀", ""), (None, None, None)]
    docs_df = create_literal_df(
        spark, records, "title string, body string, sections string"
    )
    result = count_field_tokens(
        docs_df, docs_df.columns, separator, vocabulary=get_tokenizer_path(name)
    ).collect()
    for record, row in zip(records, result, strict=True):
        text = separator.join(value or "" for value in record)
        assert [section.name for section in row.sections] == docs_df.columns
        assert [text[section.start : section.end] for section in row.sections] == [
            value or "" for value in record
        ]
        encoded = Tokenizer.from_file(get_tokenizer_path(name)).encode(
            text, add_special_tokens=False
        )
        assert_section_token_counts(row, encoded.offsets, "largest")


def test_best_two_fit_swaps_smallest_item_for_better_fitting_pair():
    assert best_two_fit(np.array([5, 4, 3, 2, 6]), 10) == [[6, 4], [5, 3, 2]]
    assert best_two_fit(np.array([5, 4, 3, 3, 3, 2]), 10) == [[5, 3, 2], [4, 3, 3]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=30))
def test_best_two_fit_matches_reference_implementation(lengths):
    remaining, expected = sorted(lengths, reverse=True), []
    while remaining:
        packed = []
        for length in list(remaining):
            if sum(packed) + length <= 30:
                packed.append(remaining.pop(remaining.index(length)))
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if packed[-1] < sum(pair) <= 30 - sum(packed[:-1])
        ]
        if len(packed) > 1 and pairs:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, packed.pop()]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            packed += best_pair
        expected.append(packed)
    assert best_two_fit(np.array(lengths, int), 30) == expected


def test_duplicate_rows_are_distributed_across_pools(spark):
    pieces_df = spark.range(3000).selectExpr(
        "7L AS doc_id", "0 AS piece", "1L AS length"
    )
    sequence_sizes = (
        pack_pieces(pieces_df, capacity=3000, pool_size=300)
        .groupBy("sequence_id")
        .count()
        .collect()
    )
    assert (
        len(sequence_sizes) == 10 and max(row["count"] for row in sequence_sizes) < 600
    )
