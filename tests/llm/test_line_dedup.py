import random
from decimal import Decimal
from itertools import combinations

import pytest

from salescube.llm import line_dedup
from salescube.llm.line_dedup import drop_duplicate_lines, remove_duplicate_lines
from salescube.runtime.actions import create_literal_df
from tests.comparison import rows
from tests.llm.brute_force import components, edit_distance


def group_representatives(lines: list[str], min_similarity_pct: int = 80) -> set[int]:
    """Cluster lines by pairwise word edit distance and return the index of the first line in each cluster."""
    edges = [
        (a, b)
        for (a, words_a), (b, words_b) in combinations(
            enumerate(map(str.split, lines)), 2
        )
        if 100 * edit_distance(words_a, words_b)
        <= (100 - min_similarity_pct) * max(len(words_a), len(words_b))
    ]
    return set(components(len(lines), edges))


def test_dedup_handles_normalisation_ordering_and_edge_cases(spark):
    data = [
        (None, "own\npage"),
        (2, "PAGE  2!\n\n42\nRest"),
        (1, "Page 1\nrest\nrest\n42"),
        (3, None),
        (4, "rest\n "),
    ]
    docs_df = create_literal_df(spark, [*data, data[2]], "doc_id long, text string")
    expected_docs = [
        (None, "own"),
        (1, "Page 1\nrest\n42"),
        (1, "Page 1\nrest\n42"),
        (2, "\n42"),
        (3, None),
    ]
    expected_counts = [(2, 1), (4, 1), (4, 1), (4, 2), (0, 0)]
    assert rows(remove_duplicate_lines(docs_df)) == [
        *map(tuple.__add__, expected_docs, expected_counts),
        (4, " ", 2, 1),
    ]
    assert rows(drop_duplicate_lines(docs_df)) == expected_docs


def test_candidate_pairs_are_deduplicated_across_hot_buckets(spark):
    data = [
        (group, line_id, 10, [0] * line_dedup._BITMAP_LONGS)
        for group in range(30)
        for line_id in range(20)
    ]
    buckets_df = create_literal_df(
        spark, data, "group long, id long, length int, bitmap array<long>"
    )
    pairs_df = line_dedup._find_cross_component_pairs(
        buckets_df,
        create_literal_df(spark, [], "node long, component long"),
        Decimal("0.2"),
    )
    assert sorted(
        tuple(sorted(pair)) for pair in rows(pairs_df.select("id", "other"))
    ) == [*combinations(range(20), 2)]
