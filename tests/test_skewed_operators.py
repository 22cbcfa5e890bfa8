"""Tests for correctness and skew handling of joins, surrogate keys, running aggregates and sampling."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import accumulate
from statistics import median_low

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from salescube.operators.joins import as_of_join, lookup_join
from salescube.operators.keys import build_key_map, lookup_keys, add_surrogate_keys
from salescube.operators.running import (
    counts_below,
    max_before,
    medians,
    min_after,
    running_totals,
    sum_before,
    trailing_medians,
    with_running_aggregates,
)
from salescube.operators.sampling import stratified_sample
from salescube.operators.timelines import fill_periods, merge_sessions
from salescube.runtime.actions import create_literal_df
from tests.comparison import sort_rows, rows

START = datetime(2025, 1, 1)


@pytest.fixture
def fixed_tasks(spark):
    """Return a session with 16 shuffle partitions and AQE and auto-broadcast disabled, so skew can be measured."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def build_skewed_df(session):
    return session.range(60_000).selectExpr("id", "if(id % 2 = 0, -1, id % 999) AS key")


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition of the DataFrame's final stage."""
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(either, how):
    fact_df = create_literal_df(
        either,
        [(n, [7, 7, None, n % 11][n % 4]) for n in range(200)],
        "id long, key long",
    )
    lookup_df = create_literal_df(
        either,
        [(7, "a"), (7, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key long, label string",
    )
    assert rows(lookup_join(fact_df, lookup_df, "key", how)) == rows(
        fact_df.join(lookup_df, "key", how)
    )


def test_lookup_join_matches_keys_of_different_integer_types(large):
    fact_df = create_literal_df(
        large, [(n, 7) for n in range(100)], "id long, key long"
    )
    assert (
        lookup_join(
            fact_df,
            create_literal_df(large, [(7, "a")], "key int, label string"),
            "key",
        ).count()
        == 100
    )


def test_lookup_join_distributes_hot_key_across_partitions(fixed_tasks):
    lookup_df = fixed_tasks.range(-1, 999).selectExpr("id AS key", "-id AS label")
    assert (
        get_max_partition_fraction(build_skewed_df(fixed_tasks).join(lookup_df, "key"))
        > 0.5
    )
    assert (
        get_max_partition_fraction(
            lookup_join(build_skewed_df(fixed_tasks), lookup_df, "key")
        )
        < 0.15
    )


def test_lookup_join_broadcasts_only_small_tables(spark, capsys):
    for size, expect_broadcast in [(10, True), (10**12, False)]:
        lookup_join(
            spark.range(10**13),
            spark.range(size),
            "id",
            "left_semi",
            like=spark.range(5),
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast


def test_surrogate_keys_are_consecutive_and_independent_of_input_order(either):
    ids = [-(2**63), 2**63 - 1, *(n**5 for n in range(-300, 300))]
    random.Random(1).shuffle(ids)
    dimension_df = create_literal_df(
        either, [(n,) for n in ids], "id long"
    ).repartition(5)
    assert rows(add_surrogate_keys(dimension_df, ["id"], "key", after=10)) == list(
        enumerate(sorted(ids), start=11)
    )


def test_surrogate_keys_balance_partitions_with_skewed_leading_column(fixed_tasks):
    assert (
        get_max_partition_fraction(
            add_surrogate_keys(build_skewed_df(fixed_tasks), ["key", "id"], "number")
        )
        < 0.2
    )


def test_key_lookup_uses_latest_key_and_keeps_unmatched_rows(spark):
    dimension_df = create_literal_df(
        spark, [(1, "a"), (2, "a"), (3, "b")], "key long, code string"
    )
    fact_df = create_literal_df(spark, [("a",), ("z",)], "code string")
    assert rows(
        lookup_keys(fact_df, {"code": build_key_map(dimension_df, "code", "key")})
    ) == [("a", 2), ("z", None)]


def test_running_totals_preserve_decimal_precision(spark):
    values = [10**28 + n for n in range(300)]
    df = create_literal_df(
        spark,
        [(n, Decimal(value)) for n, value in enumerate(values)],
        "id long, value decimal(33,4)",
    )
    totals_df = running_totals(df, ["id"], total=col("value")).select("id", "total")
    assert rows(totals_df) == list(enumerate(accumulate(values)))


def test_trailing_medians_span_range_boundaries(either):
    values = random.Random(11).sample(range(-900, 0), 500)
    df = create_literal_df(either, enumerate(values), "id long, value int")
    expected = [
        (n, value, median_low(values[max(n - 3, 0) : n + 1]))
        for n, value in enumerate(values)
    ]
    assert rows(trailing_medians(df, ["id"], "value", 3)) == expected


def test_running_aggregates_span_range_boundaries(either):
    rng = random.Random(2)
    data = [
        (rng.choice([1, 1, None, n % 40]), n, rng.choice([None] * 20 + [n % 97]))
        for n in range(900)
    ]
    value_col = col("value")
    df = create_literal_df(either, data, "key long, at long, value long")
    result = with_running_aggregates(
        df,
        ["key"],
        ["at"],
        total=sum_before(value_col),
        top=max_before(value_col),
        low=min_after(value_col),
    )

    expected = []
    for key, position, value in data:
        preceding = [
            v for k, t, v in data if k == key and t < position and v is not None
        ]
        following = [
            v for k, t, v in data if k == key and t > position and v is not None
        ]
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert rows(result) == sort_rows(expected)


def test_running_aggregates_distribute_hot_key_across_partitions(fixed_tasks):
    assert (
        get_max_partition_fraction(
            with_running_aggregates(
                build_skewed_df(fixed_tasks), ["key"], ["id"], before=sum_before(lit(1))
            )
        )
        < 0.2
    )


def test_counts_below_groups_tied_values(large):
    df = create_literal_df(
        large,
        [("a", 5), ("a", 5), ("a", 7), ("a", 1), ("b", 9)],
        "key string, value long",
    )
    assert rows(counts_below(df, ["key"], "value")) == [
        ("a", 1, 0),
        ("a", 5, 1),
        ("a", 7, 3),
        ("b", 9, 0),
    ]


def test_medians_are_exact(either):
    rng = random.Random(12)
    groups = {
        0: rng.choices(range(90), k=400),
        1: [5],
        2: [1, 2],
        3: [1, 2, 2],
        4: [1, 1, 2, 2],
        5: [3, 1, 2],
    }
    df = create_literal_df(
        either,
        [(key, value) for key in groups for value in groups[key]],
        "key long, value long",
    )
    assert rows(medians(df, ["key"], "value")) == [
        (key, median_low(values)) for key, values in groups.items()
    ]


def test_periods_are_filled_from_per_key_min_to_global_max(spark):
    totals_df = create_literal_df(
        spark, [("a", 1, 5), ("a", 3, 6), ("b", 4, 7)], "key string, period int, n long"
    )
    expected = [("a", 1, 5), ("a", 2, 0), ("a", 3, 6), ("a", 4, 0), ("b", 4, 7)]
    assert rows(fill_periods(totals_df, ["key"], "period", ["n"])) == expected


def test_as_of_join(either):
    rng = random.Random(4)

    def make_timestamped_row(row_id: int) -> tuple:
        timestamp = START + timedelta(microseconds=rng.choice([5, rng.randrange(60)]))
        return rng.choice([1, 1, row_id % 9]), timestamp, row_id

    events = [make_timestamped_row(n) for n in range(500)]
    states = [(*make_timestamped_row(n), f"state {n}") for n in range(25)]
    result = as_of_join(
        create_literal_df(either, events, "key long, at timestamp_ntz, event long"),
        create_literal_df(
            either, states, "key long, since timestamp_ntz, state long, label string"
        ),
        "key",
        ("at", "event"),
        ("since", "state"),
    )
    expected = [
        (
            key,
            event_time,
            event_id,
            *max(
                (s[1:] for s in states if s[0] == key and s[1] <= event_time),
                default=(None,) * 3,
            ),
        )
        for key, event_time, event_id in events
    ]
    assert rows(result) == sort_rows(expected)


def test_sessions_split_only_when_gap_is_exceeded(spark):
    def to_timestamp(minutes: float) -> datetime:
        return START + timedelta(minutes=minutes)

    intervals = [
        (1, 0, 0),
        (1, 30, 30),
        (1, 60.001, 60.001),
        (2, 0, 500),
        (2, 100, 100),
        (2, 530, 530),
        (2, 561, 561),
    ]
    schema = "key long, started_at timestamp_ntz, ended_at timestamp_ntz, n long"
    df = create_literal_df(
        spark,
        [
            (key, to_timestamp(start), to_timestamp(end), 1)
            for key, start, end in intervals
        ],
        schema,
    )
    assert rows(merge_sessions(df, "key", timedelta(minutes=30), ["n"])) == [
        (1, to_timestamp(0), to_timestamp(30), 2),
        (1, to_timestamp(60.001), to_timestamp(60.001), 1),
        (2, to_timestamp(0), to_timestamp(530), 3),
        (2, to_timestamp(561), to_timestamp(561), 1),
    ]


def test_stratified_sample_has_exact_size_and_is_uniform_and_deterministic(
    spark, large
):
    def collect_sample(session, seed: int) -> list[tuple]:
        df = session.range(30_000).selectExpr(
            "id", "if(id < 7, 'few', 'many') AS stratum"
        )
        sample_df = stratified_sample(
            df, ["stratum"], "id", lambda n: least(n, lit(1000)), seed
        )
        return rows(sample_df.select("stratum", "id"))

    sample = collect_sample(spark, seed=1)
    assert Counter(stratum for stratum, _ in sample) == {"few": 7, "many": 1000}
    assert all(
        60 < count < 145
        for count in Counter(row_id // 3000 for _, row_id in sample).values()
    )
    assert collect_sample(large, seed=1) == sample != collect_sample(spark, seed=2)
