"""Tests for cubes over large, sparse fact tables with few rows per cell."""

import random
from decimal import Decimal

import pytest

from salescube.operators.compact_cubes import closed_cube, iceberg_cube
from salescube.operators.cube import cube
from salescube.runtime.actions import create_literal_df
from tests.comparison import rows
from tests.shuffles import count_shuffled_rows
from tests.test_cube_operators import (
    HINTED_LATTICE,
    MEASURES,
    SCHEMA,
    group_rows_by_cell,
    aggregate_cells,
)

SIZE = 3000


@pytest.fixture(scope="module")
def fact() -> list[tuple]:
    """Return fact rows with high-cardinality clerk IDs, including a hot key (10% of rows) and some nulls."""
    rng = random.Random(20)
    clerk_ids = [
        0 if n % 10 == 0 else None if n % 97 == 0 else rng.randrange(1200)
        for n in range(SIZE)
    ]
    return [
        (
            rng.choice([1, 2, None]),
            clerk_id,
            clerk_id and clerk_id // 2,
            rng.randint(1, 9),
            1,
            Decimal(n).scaleb(-4),
        )
        for n, clerk_id in enumerate(clerk_ids)
    ]


def collect_cells_and_check_shuffle(session, fact_rows, build_cube) -> list[tuple]:
    """Collect cells, asserting the clerk and shop cuboid families together shuffle the input about 2x, not 4x."""
    cells = []
    assert (
        count_shuffled_rows(
            session,
            lambda: cells.extend(
                rows(build_cube(create_literal_df(session, fact_rows, SCHEMA)))
            ),
        )
        < 2.6 * SIZE
    )
    return cells


def test_cube(large, fact):
    cells = collect_cells_and_check_shuffle(
        large, fact, lambda df: cube(df, HINTED_LATTICE, MEASURES)
    )
    assert cells == aggregate_cells(group_rows_by_cell(fact))


def test_closed_cube(spark, large, fact):
    def build_cube(df):
        return closed_cube(df, HINTED_LATTICE, MEASURES)

    assert collect_cells_and_check_shuffle(large, fact, build_cube) == rows(
        build_cube(create_literal_df(spark, fact, SCHEMA))
    )


def test_iceberg_cube(large, fact):
    cells = collect_cells_and_check_shuffle(
        large, fact, lambda df: iceberg_cube(df, HINTED_LATTICE, MEASURES, "n", 4)
    )
    assert cells == [
        cell for cell in aggregate_cells(group_rows_by_cell(fact)) if cell[5] >= 4
    ]


def test_cuboid_families_with_common_dimension_share_one_fact_shuffle(
    spark, large, fact
):
    def collect_cells(session):
        return rows(
            closed_cube(
                create_literal_df(session, fact, SCHEMA), HINTED_LATTICE, MEASURES
            )
        )

    cells = []
    assert (
        count_shuffled_rows(large, lambda: cells.extend(collect_cells(large)))
        < 1.9 * SIZE
    )
    assert cells == collect_cells(spark)
