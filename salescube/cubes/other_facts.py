"""Cubes over fact tables other than sales: purchases, and the order lines of a separate star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from salescube.functions.dates import extract_month_and_year
from salescube.functions.measures import MEASURES, line_amount, round_measures
from salescube.operators.cube import full_cube
from salescube.operators.joins import lookup_join
from salescube.operators.lattice import Lattice
from salescube.plans.sales import product_category
from salescube.sources.source import Source, SourceLike, open_source


def purchases_cube(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate deliveries, quantity and cost over all grouping sets of category, supplier, month and year.

    A purchase with a null date or an unknown product counts only in grouping sets that do not use
    the missing dimension. A null quantity or cost counts as zero.
    """
    tables = open_source(spark, source)
    lattice = Lattice(
        ("category_id", "supplier_id", "month", "year"), large=("supplier_id",)
    )
    purchases = lookup_join(
        tables["purchases"], product_category(tables), "product_id", "left"
    ).select(
        "category_id",
        "supplier_id",
        *extract_month_and_year("bought_at"),
        lit(1).alias("deliveries"),
        coalesce("quantity", lit(0)).alias("quantity"),
        coalesce(line_amount(price="unit_cost"), lit(0)).alias("amount"),
    )
    return round_measures(full_cube(purchases, lattice, ["deliveries", *MEASURES]))


def order_lines(source: Source) -> DataFrame:
    """Left join ``lineitem`` to its order and customer attributes, which are null where there is no match."""
    segments = source["customer"].selectExpr(
        "c_custkey AS customer_key", "c_mktsegment AS segment"
    )
    orders = source["orders"].selectExpr(
        "o_orderkey AS order_key",
        "o_custkey AS customer_key",
        "o_orderpriority AS priority",
        "year(o_orderdate) AS order_year",
    )
    line_items = source["lineitem"].selectExpr(
        "l_orderkey AS order_key",
        "l_returnflag AS return_flag",
        "l_linestatus AS line_status",
        "l_quantity AS quantity",
        "l_extendedprice AS amount",
    )
    return lookup_join(
        line_items,
        lookup_join(orders, segments, "customer_key", "left"),
        "order_key",
        "left",
    )


def cube_other_star(
    spark: SparkSession,
    source: SourceLike,
    dimensions: Sequence[str] = (
        "return_flag",
        "line_status",
        "priority",
        "segment",
        "order_year",
    ),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Cube order lines with string dimensions and floating-point measures. A null or NaN measure counts as zero."""
    line_items = (
        order_lines(open_source(spark, source))
        .fillna(0, list(measures))
        .withColumn("line_count", lit(1))
    )
    return full_cube(line_items, Lattice(tuple(dimensions)), ["line_count", *measures])
