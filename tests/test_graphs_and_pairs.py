"""Test hierarchy, connected-component and pair-finding operators against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from salescube.operators.cooccurrence import frequent_pairs
from salescube.operators.graphs import connected_components, find_roots, subtree_totals
from salescube.operators.similarity import candidate_tiles, similar_pairs
from salescube.runtime.actions import create_literal_df
from tests.comparison import sort_rows, rows


def build_parent_map_with_cycles() -> dict[int, int | None]:
    """Build a parent map with a long chain, a wide star, and cycles of 2, 4 and 11 nodes, the last with a long tail."""
    parents = (
        {0: None} | {n: n - 1 for n in range(1, 70)} | {n: 3 for n in range(100, 160)}
    )
    parents |= {200: 201, 201: 200} | {210 + n: 210 + (n + 1) % 4 for n in range(4)}
    return (
        parents
        | {300 + n: 300 + (n + 4) % 11 for n in range(11)}
        | {n: n + 1 for n in range(280, 300)}
    )


def get_ancestor_path(node: int | None, parents: dict) -> list[int]:
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_find_roots(spark):
    parents = build_parent_map_with_cycles()
    paths = [get_ancestor_path(node, parents) for node in parents]
    expected = [
        (p[0], p[-1], len(p) - 1) if parents[p[-1]] is None else (p[0], None, None)
        for p in paths
    ]
    assert rows(
        find_roots(create_literal_df(spark, parents.items(), "node long, parent long"))
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "parents",
    [
        build_parent_map_with_cycles(),
        {n: (n + 1) % 19 for n in range(19)},
        {1: None, 2: 1, 3: 2},
    ],
    ids=["tangled", "one loop", "no loop"],
)
def test_subtree_totals(spark, parents):
    nodes_df = create_literal_df(
        spark, parents.items(), "node long, parent long"
    ).selectExpr("*", "node * node + 1 AS own")
    expected = [
        (n, sum(m * m + 1 for m in parents if n in get_ancestor_path(m, parents)))
        for n in parents
    ]
    assert rows(subtree_totals(nodes_df, ["own"])) == sort_rows(expected)


def test_connected_components(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(-500, 500), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star),
        *zip(ring, ring[1:] + ring[:1]),
    ] * 2
    expected = [
        (n, min(component))
        for component in (chain, star, ring)
        for n in component
        if n != min(component)
    ]
    assert rows(
        connected_components(create_literal_df(spark, edges, "one long, other long"))
    ) == sort_rows(expected)


@pytest.mark.parametrize("giants", [0, 1, 5])
def test_frequent_pairs(spark, giants):
    rng = random.Random(giants)
    baskets = [rng.sample(range(40), rng.randint(1, 9)) for _ in range(60)]
    baskets += [rng.sample(range(600), rng.choice([150, 300])) for _ in range(giants)]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = create_literal_df(spark, basket_items, "basket long, item long")
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert rows(frequent_pairs(basket_items_df, 3)) == sort_rows(
        (*pair, n) for pair, n in counts.items() if n >= 3
    )


def test_frequent_pairs_avoids_pair_explosion_for_two_large_baskets(spark):
    large_baskets_df = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    basket_items_df = large_baskets_df.union(
        create_literal_df(
            spark, [(2, 5), (2, 199_999), (2, -1)], "basket long, item long"
        )
    )
    assert rows(frequent_pairs(basket_items_df, 3)) == [(5, 199_999, 3)]


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        row = [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def test_similar_pairs_in_large_and_small_blocks(spark):
    rng, alphabet = random.Random(6), "abçé星😀 "

    def apply_random_edit(text: str) -> str:
        pos = rng.randint(0, len(text))
        return (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )

    texts = []
    for length in [*range(1, 15), 23, 40] * 2:
        original = "".join(rng.choices(alphabet, k=length))
        texts += [
            original,
            original,
            apply_random_edit(original),
            *(apply_random_edit(apply_random_edit(original)) for _ in range(5)),
        ]
    records = [
        (key, block, text)
        for key, text in enumerate(texts)
        for block in {0 if key % 7 else 1, 2 + key // 12}
    ]
    expected = {
        (left_id, right_id, distance)
        for (left_id, left_block, left), (right_id, right_block, right) in combinations(
            records, 2
        )
        if left_block == right_block
        and abs(len(left) - len(right)) <= 2
        and (distance := edit_distance(left, right)) <= 2
    }
    df = create_literal_df(spark, records, "id long, phone long, name string")
    assert rows(similar_pairs(df, "id", "phone", "name")) == sort_rows(expected)


def generate_names_with_shared_prefix(
    count: int, alphabet: str, suffix_lengths: range
) -> list[str]:
    """Generate synthetic names with a long common prefix."""
    rng = random.Random(7)
    return [
        "maria aparecida "
        + "".join(rng.choices(alphabet, k=rng.choice(suffix_lengths)))
        for _ in range(count)
    ]


def test_similar_pairs_finds_all_matches_with_skewed_signature(spark):
    names = generate_names_with_shared_prefix(900, "abcdé", range(4, 9)) + [
        "".join(pair) for pair in combinations("abcdefghijklmnopqrst", 2)
    ]
    df = create_literal_df(
        spark,
        [(n, 0, name) for n, name in enumerate(names)],
        "id long, phone long, name string",
    )
    all_pairs_df = df.toDF("a", "phone", "one").join(
        df.toDF("b", "phone", "other"), "phone"
    )
    expected_df = all_pairs_df.selectExpr(
        "a", "b", "levenshtein(one, other) AS distance"
    ).filter("a < b AND distance <= 2")
    assert rows(similar_pairs(df, "id", "phone", "name")) == rows(expected_df)


def test_candidate_count_is_linear_for_names_with_shared_prefix(spark):
    names = set(
        generate_names_with_shared_prefix(
            5_000, "abcdefghijklmnopqrstuvwxyz", range(8, 9)
        )
    )
    tiles_df = candidate_tiles(
        create_literal_df(
            spark, [(0, name) for name in names], "block long, text string"
        )
    )
    pair_counts_df = tiles_df.groupBy("tile").agg(
        expr("count_if(is_longer) * count_if(NOT is_longer) AS pairs")
    )
    max_pairs, total_pairs = pair_counts_df.agg(F.max("pairs"), F.sum("pairs")).first()
    assert max_pairs <= 100 and total_pairs <= 5 * len(names)
