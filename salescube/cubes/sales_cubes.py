"""Cubes over all eight sales dimensions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from salescube.functions.labels import replace_keys_with_names
from salescube.functions.measures import COUNTED_MEASURES, MEASURES, round_measures
from salescube.operators import compact_cubes
from salescube.plans.sales import NATURAL_LATTICE, sales_summary
from salescube.plans.star import (
    REPORT_GROUPINGS,
    Grouping,
    groupings_to_gids,
    keyed_sales,
    sales_cube,
)
from salescube.runtime.scratch import materialize
from salescube.sources.source import SourceLike, open_source


def full_cube(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate quantity and amount over all 256 grouping sets into one fact table. A null key means "all"."""
    return sales_cube(keyed_sales(spark, source), groupings_to_gids(None))


def partial_cube(
    spark: SparkSession,
    source: SourceLike,
    groupings: Iterable[Grouping] = REPORT_GROUPINGS,
) -> DataFrame:
    """Build the given grouping sets in the full cube's schema (default: the six report sets and the grand total)."""
    return sales_cube(keyed_sales(spark, source), groupings_to_gids(groupings))


def iceberg_cube(
    spark: SparkSession, source: SourceLike, minimum_sales: int = 50
) -> DataFrame:
    """Return the cells with at least ``minimum_sales`` sales across all 256 grouping sets, using natural keys."""
    base_cuboid_df = sales_summary(
        open_source(spark, source), NATURAL_LATTICE.dimensions
    )
    cube_df = compact_cubes.iceberg_cube(
        base_cuboid_df, NATURAL_LATTICE, COUNTED_MEASURES, "sale_count", minimum_sales
    )
    return replace_keys_with_names(round_measures(cube_df))


def closed_cube(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compress the full cube losslessly by keeping only the most specific of the cells that cover the same sales."""
    base_cuboid_df = materialize(
        sales_summary(open_source(spark, source), NATURAL_LATTICE.dimensions)
    )
    return replace_keys_with_names(
        round_measures(
            compact_cubes.closed_cube(base_cuboid_df, NATURAL_LATTICE, MEASURES)
        )
    )
