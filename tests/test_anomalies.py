"""Tests for the median growth of sibling cells, the baseline for detecting anomalous cube cells."""

import random
from statistics import median_high, median_low

from salescube.cubes.anomalies import _compute_parent_growth_bounds
from salescube.runtime.actions import create_literal_df
from tests.comparison import rows
from tests.shuffles import collect_stage_metrics

SCHEMA = "parent long, amount double, usual double, sale_square double"


def test_median_is_exact_without_shuffling_most_rows(spark):
    rng = random.Random(21)
    groups = [
        [rng.randint(-50, 4000) for _ in range(size)] for size in [1, 2, 3, 4, 5, 6] * 8
    ]
    groups += [
        [1000] * 4,
        [10, 20],
        [10, 3000],
        [rng.randrange(1 << 22) / 1024 for _ in range(100_000)],
    ]
    data = [
        (parent, float(amount), 1000.0, 0.0)
        for parent, amounts in enumerate(groups)
        for amount in amounts
    ]
    siblings_df = create_literal_df(spark, data, SCHEMA)
    parents_df = spark.range(len(groups)).toDF("parent")
    actual = []
    stages = collect_stage_metrics(
        spark,
        lambda: actual.extend(
            _compute_parent_growth_bounds(siblings_df, parents_df).collect()
        ),
    )

    def compute_bounds(amounts: list[float]) -> list[float]:
        median = min(max(1000, median_low(amounts)), median_high(amounts))
        return sorted([median / 1000, sum(amounts) / (1000 * len(amounts))])

    assert sorted(map(tuple, actual)) == [
        (parent, *compute_bounds(amounts)) for parent, amounts in enumerate(groups)
    ]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 4 * len(data)


def test_median_excludes_siblings_with_null_amount(spark):
    siblings_df = create_literal_df(
        spark, [(0, None, 5.0, 0.0), (1, None, 5.0, 0.0), (1, 15.0, 5.0, 0.0)], SCHEMA
    )
    assert rows(
        _compute_parent_growth_bounds(siblings_df, spark.range(2).toDF("parent"))
    ) == [(0, 1, 1), (1, 1.5, 3)]
