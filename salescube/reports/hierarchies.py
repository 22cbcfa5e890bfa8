"""Rollup reports. Subtotals are summed from unrounded amounts; ``depth`` identifies the hierarchy level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, struct, when

from salescube.functions.labels import replace_keys_with_names
from salescube.functions.measures import MEASURES, safe_divide, round_measures, sums
from salescube.operators.cube import full_cube
from salescube.operators.joins import lookup_join, star_join
from salescube.operators.lattice import GID, Lattice
from salescube.operators.running import counts_below
from salescube.plans.dimensions import employee_members, join_store_location
from salescube.plans.sales import sales_summary
from salescube.runtime.scratch import materialize
from salescube.sources.source import SourceLike, open_source


def employee_time_rollup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return sales by employee and month, with year subtotals, employee totals and the grand total."""
    tables = open_source(spark, source)
    levels = ("employee_id", "year", "month")
    grouping_sets = [levels[:depth] for depth in range(len(levels) + 1)]
    cells = full_cube(
        sales_summary(tables, levels),
        Lattice(levels, large=("employee_id",)),
        MEASURES,
        grouping_sets,
    )
    labelled = round_measures(cells).join(
        employee_members(tables), "employee_id", "left"
    )
    return labelled.select(
        _depth(col(GID)), "employee_id", "employee_name", "year", "month", *MEASURES
    )


def geography_rollup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Roll up sales by store, city and state, with a count of the stores that have sales."""
    tables = open_source(spark, source)
    levels = ("state_code", "city_id", "store_id")
    store_sales = star_join(
        sales_summary(tables, ["store_id"]), {"store_id": join_store_location(tables)}
    )
    cells = store_sales.rollup(*levels).agg(
        _depth(F.grouping_id()), count("*").alias("store_count"), *sums(MEASURES)
    )
    return round_measures(cells.filter(col("depth") > 0)).select(
        "depth", *levels, "store_count", *MEASURES
    )


def product_drilldown(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Roll up sales by type, category and product, with each row's share of and rank within its parent.

    Products without a type are grouped as a separate type.
    """
    levels = ("type_key", "category_id", "product_id")
    product_sales = sales_summary(open_source(spark, source), levels)
    cells = materialize(
        product_sales.rollup(*levels).agg(_depth(F.grouping_id()), *sums(MEASURES))
    )

    def build_parent_key(depth: Column) -> Column:
        path = [
            when(depth > level, col(name)).alias(name)
            for level, name in enumerate(levels[:-1])
        ]
        return struct(depth.alias("depth"), *path).alias("parent")

    depth = col("depth")
    children = cells.filter(depth > 0).select(
        "*", build_parent_key(depth - 1), (-col("amount")).alias("descending")
    )
    parents = cells.filter(depth < len(levels)).select(
        build_parent_key(depth), col("amount").alias("parent_amount")
    )
    ranked = lookup_join(
        children,
        counts_below(children, ["parent"], "descending"),
        ["parent", "descending"],
    )
    report = lookup_join(ranked, parents, "parent", like=children).select(
        "depth",
        *levels,
        *MEASURES,
        safe_divide("amount", "parent_amount").alias("parent_share"),
        (col("below") + 1).alias("sibling_rank"),
    )
    return replace_keys_with_names(round_measures(report))


def _depth(grouping_id: Column, num_levels: int = 3) -> Column:
    return (num_levels - bit_count(grouping_id)).alias("depth")
