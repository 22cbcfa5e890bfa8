"""Test the cube operators against brute-force reference implementations."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import grouping_id

from salescube.operators.compact_cubes import closed_cube, iceberg_cube
from salescube.operators.cube import cube, cuboid, full_cube, slice_cuboid
from salescube.operators.cube_sizes import count_cells
from salescube.operators.lattice import Lattice
from salescube.runtime.actions import create_literal_df
from tests.comparison import sort_rows, rows

DIMENSIONS = ("kind", "clerk", "shop", "day")
SCHEMA = "kind long, clerk long, shop long, day long, n long, money decimal(23,4)"
MEASURES = ["n", "money"]
PLAIN_LATTICE = Lattice(DIMENSIONS)
HINTED_LATTICE = Lattice(
    DIMENSIONS, large=("clerk", "shop"), determined_by={"shop": "clerk"}
)
SHOP_BY_CLERK = {1: 10, 2: 10, 3: None, 4: 2**63 - 1}


def generate_fact_rows(num_rows: int = 80) -> list[tuple]:
    rng = random.Random(3)
    fact_rows = []
    for _ in range(num_rows):
        clerk = rng.choice([1, 1, 2, 3, 4, None])
        shop = SHOP_BY_CLERK[clerk] if clerk else rng.choice([10, 11, None])
        amount = Decimal(rng.randint(-(10**19), 10**19)).scaleb(-4)
        fact_rows.append(
            (rng.choice([1, -(2**63), None]), clerk, shop, rng.randint(1, 9), 1, amount)
        )
    return fact_rows


def group_rows_by_cell(fact_rows: list[tuple]) -> dict[tuple, list[tuple]]:
    """Group fact rows by cube cell, keyed by dimension values and grouping ID."""
    cells = defaultdict(list)
    for row in fact_rows:
        for gid in range(16):
            is_grouped = [not gid & (8 >> i) for i in range(4)]
            if all(row[i] is not None for i in range(4) if is_grouped[i]):
                cells[
                    (*(row[i] if is_grouped[i] else None for i in range(4)), gid)
                ].append(row)
    return cells


def aggregate_cells(cells: dict[tuple, list[tuple]]) -> list[tuple]:
    return sort_rows(
        (*cell, len(cell_rows), sum(row[5] for row in cell_rows))
        for cell, cell_rows in cells.items()
    )


@pytest.mark.parametrize(
    "lattice", [PLAIN_LATTICE, HINTED_LATTICE], ids=["plain", "hinted"]
)
def test_full_cube(spark, lattice):
    fact_rows = generate_fact_rows()
    assert rows(
        full_cube(create_literal_df(spark, fact_rows, SCHEMA), lattice, MEASURES)
    ) == aggregate_cells(group_rows_by_cell(fact_rows))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(gids=st.sets(st.integers(0, 15), min_size=1))
def test_cube_supports_arbitrary_grouping_sets(spark, gids):
    fact_rows = generate_fact_rows()
    cube_df = cube(
        create_literal_df(spark, fact_rows, SCHEMA),
        HINTED_LATTICE,
        MEASURES,
        [HINTED_LATTICE.grouped(gid) for gid in gids],
    )
    assert rows(cube_df) == [
        cell
        for cell in aggregate_cells(group_rows_by_cell(fact_rows))
        if cell[4] in gids
    ]


def test_only_full_cube_returns_grand_total_for_empty_input(spark):
    empty_df = create_literal_df(spark, [], SCHEMA)
    assert rows(full_cube(empty_df, HINTED_LATTICE, MEASURES)) == [
        (None, None, None, None, 15, 0, 0)
    ]
    assert rows(cube(empty_df, HINTED_LATTICE, MEASURES)) == []


@pytest.mark.parametrize(
    "lattice", [PLAIN_LATTICE, HINTED_LATTICE], ids=["plain", "hinted"]
)
def test_iceberg_cube(spark, lattice):
    fact_rows = generate_fact_rows()
    cube_df = iceberg_cube(
        create_literal_df(spark, fact_rows, SCHEMA), lattice, MEASURES, "n", 9
    )
    assert rows(cube_df) == [
        cell for cell in aggregate_cells(group_rows_by_cell(fact_rows)) if cell[5] >= 9
    ]


@pytest.mark.parametrize(
    "lattice", [PLAIN_LATTICE, HINTED_LATTICE], ids=["plain", "hinted"]
)
def test_closed_cube_keeps_most_specific_cell_per_row_set(spark, lattice):
    fact_rows = generate_fact_rows(30)
    cells = group_rows_by_cell(fact_rows)
    closed_cells = {
        tuple(cells[cell]): cell for cell in sorted(cells, key=lambda cell: -cell[4])
    }
    expected = aggregate_cells({cell: cells[cell] for cell in closed_cells.values()})
    assert (
        rows(
            closed_cube(create_literal_df(spark, fact_rows, SCHEMA), lattice, MEASURES)
        )
        == expected
    )


def test_slicing_by_gid_or_null_pattern_matches_cuboid(spark):
    fact_df = create_literal_df(spark, generate_fact_rows(), SCHEMA)
    grouping_sets = [["kind", "shop"], ["clerk"], []]
    cube_df = cube(fact_df, PLAIN_LATTICE, MEASURES, grouping_sets)
    assert cube_df.count() == sum(
        cuboid(fact_df, group_cols, MEASURES).count() for group_cols in grouping_sets
    )
    for group_cols in grouping_sets:
        expected = rows(cuboid(fact_df, group_cols, MEASURES))
        assert rows(slice_cuboid(cube_df, PLAIN_LATTICE, group_cols)) == expected
        assert (
            rows(slice_cuboid(cube_df.drop("gid"), PLAIN_LATTICE, group_cols))
            == expected
        )


def test_count_cells(spark):
    fact_rows = [row for row in generate_fact_rows() if row[2] is not None]
    cells = group_rows_by_cell(fact_rows)
    expected = {gid: sum(cell[4] == gid for cell in cells) for gid in range(16)}
    assert (
        count_cells(create_literal_df(spark, fact_rows, SCHEMA), HINTED_LATTICE)
        == expected
    )


def test_cells_are_not_shuffled_after_explode(spark, capsys):
    cube(
        create_literal_df(spark, generate_fact_rows(), SCHEMA), HINTED_LATTICE, MEASURES
    ).explain()
    after_last_shuffle = capsys.readouterr().out.split("Exchange")[0]
    assert after_last_shuffle.count("Generate explode") == 2
    assert "partial_sum" in after_last_shuffle


def test_gid_matches_spark_grouping_id(spark):
    single_row_df = create_literal_df(spark, [(1, 1, 1, 1, 1, None)], SCHEMA)
    for row in (
        single_row_df.cube(*DIMENSIONS).agg(grouping_id().alias("gid")).collect()
    ):
        group_cols = [name for name in DIMENSIONS if row[name]]
        assert PLAIN_LATTICE.gid(group_cols) == row.gid
        assert PLAIN_LATTICE.grouped(row.gid) == group_cols
