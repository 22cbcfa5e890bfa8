"""Summarise the revenue change between two years as a short list of cube cells."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    struct,
    when,
)

from salescube.functions.labels import replace_keys_with_names
from salescube.functions.measures import exact_total, safe_divide, sums, to_cents
from salescube.operators.cube import cube, grand_total
from salescube.operators.lattice import GID, Lattice
from salescube.plans.sales import natural_lattice, sales_summary
from salescube.runtime.actions import create_literal_df
from salescube.runtime.scratch import materialize
from salescube.runtime.sizing import repartition_if_small
from salescube.sources.source import SourceLike, open_source

_DIMENSIONS = (
    "type_key",
    "category_id",
    "employee_id",
    "store_id",
    "channel_key",
    "month",
)
_SIDES = ("old", "new")
# A cell is selected only if its log-likelihood gain exceeds this fraction of total revenue.
_EPSILON = 1e-6


def explain_sales_change(
    spark: SparkSession,
    source: SourceLike,
    years: Sequence[int] | None = None,
    cells: int = 8,
    dimensions: Sequence[str] = _DIMENSIONS,
) -> DataFrame:
    """Attribute the change in revenue between two years, by default the last two, to a few cube cells.

    Each step searches all grouping sets of ``dimensions``, which may also include ``customer_id``, for the
    cell whose growth best separates it from the sales still unexplained, in the spirit of Sarawagi
    (1999). Each sale is attributed to the first step that matches it. The last row, with all dimensions
    null, holds the remainder, so ``change`` sums to the total change.
    """
    tables = open_source(spark, source)
    if years is None:
        latest_year = (
            tables["sale_records"].agg(F.max(F.year("sold_at"))).first()[0] or 0
        )
        years = (latest_year - 1, latest_year)
    summary = sales_summary(tables, [*dimensions, "year"]).filter(
        col("year").isin(*years)
    )
    amounts = [
        exact_total(when(col("year") == y, col("amount"))).alias(side)
        for side, y in zip(_SIDES, years)
    ]
    base_cuboid = materialize(
        repartition_if_small(summary.groupBy(*dimensions).agg(*amounts), dimensions)
    )

    steps = list(
        enumerate(_pick_cells(base_cuboid, natural_lattice(dimensions), cells), start=1)
    )
    step = coalesce(
        *(when(_cell_predicate(cell), number) for number, cell in steps),
        lit(len(steps) + 1),
    ).alias("step")
    selected_cells = create_literal_df(
        spark,
        [(number, *cell) for number, cell in steps],
        base_cuboid.select(step, *dimensions).schema,
    )
    totals = (
        base_cuboid.groupBy(step)
        .agg(*sums(_SIDES))
        .join(selected_cells, "step", "left")
    )
    change = col("new") - col("old")
    attribution = totals.select(
        "step",
        *dimensions,
        *(lit(year).alias(f"{side}_year") for side, year in zip(_SIDES, years)),
        *(to_cents(side).alias(f"{side}_amount") for side in _SIDES),
        to_cents(change).alias("change"),
        when(col("old") > 0, safe_divide(change, "old")).alias("growth"),
    )
    return replace_keys_with_names(attribution).orderBy("step")


def _pick_cells(base_cuboid: DataFrame, lattice: Lattice, max_cells: int) -> list[Row]:
    """Greedily select the cells that most increase the likelihood of the revenue split between the two years."""
    # Integer cents are fast to sum, and the result does not depend on summation order.
    base_cuboid = base_cuboid.withColumns(
        {side: (col(side) * 100).cast("long") for side in _SIDES}
    )
    old_total, new_total = grand_total(base_cuboid, _SIDES).first()
    min_gain = _EPSILON * (abs(old_total) + abs(new_total))
    selected_cells: list[Row] = []
    while len(selected_cells) < max_cells:
        best = _find_best_cell(base_cuboid, lattice, old_total, new_total)
        if best is None or best.gain <= min_gain:
            break
        selected_cells.append(best.cell)
        base_cuboid = base_cuboid.filter(~_cell_predicate(best.cell))
        old_total = old_total - best.old
        new_total = new_total - best.new
    return selected_cells


def _find_best_cell(
    unexplained_df: DataFrame, lattice: Lattice, old_total: int, new_total: int
) -> Row | None:
    """Return the cell with the highest log-likelihood gain, breaking ties in favour of the coarsest."""
    old_amount = col("old")
    new_amount = col("new")
    split_log_likelihood = _log_likelihood(old_amount, new_amount) + _log_likelihood(
        old_total - old_amount, new_total - new_amount
    )
    gain = split_log_likelihood - _log_likelihood(lit(old_total), lit(new_total))
    # A dimension that functionally determines another has the finer grain of the two.
    coarseness = bit_count(GID) + bit_count(
        col(GID).bitwiseAND(lattice.bits(lattice.determined_by.values()))
    )
    return (
        cube(unexplained_df, lattice, _SIDES)
        .select(
            struct(*lattice.dimensions).alias("cell"), *_SIDES, gain.alias("gain"), GID
        )
        .orderBy(desc("gain"), desc(coarseness), "cell")
        .first()
    )


def _cell_predicate(cell: Row) -> Column:
    conditions = [
        col(name).eqNullSafe(value)
        for name, value in cell.asDict().items()
        if value is not None
    ]
    return reduce(operator.and_, conditions)


def _log_likelihood(old_amount: Column, new_amount: Column) -> Column:
    """Return the log-likelihood of two amounts under their observed ratio. Net returns (negatives) count as zero."""
    total = greatest(old_amount, lit(0.0)) + greatest(new_amount, lit(0.0))
    return sum(
        when(amount > 0, amount * log(amount / total)).otherwise(0.0)
        for amount in (old_amount, new_amount)
    )
