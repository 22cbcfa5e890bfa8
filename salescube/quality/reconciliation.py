"""Reconcile source sales with warehouse totals and account for every difference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    last_day,
    lit,
    unix_date,
    when,
)

from salescube.functions.measures import EXACT_TOTAL_TYPE, MEASURES, exact_total, sums
from salescube.operators.cube import zero_total
from salescube.operators.lattice import GID
from salescube.operators.running import trailing_medians
from salescube.plans.dimensions import CATEGORY, CUSTOMER, EMPLOYEE, STORE
from salescube.plans.sales import (
    distinct_keys,
    join_employee_store,
    join_product,
    join_product_type,
    join_to_sales,
    with_measures,
    product_category,
)
from salescube.plans.star import REPORT_GROUPINGS, totals_by_null_keys
from salescube.runtime.actions import create_literal_df, union_by_name
from salescube.runtime.scratch import output_folder
from salescube.sources.snapshots import Snapshot
from salescube.sources.source import Source, SourceLike, open_source
from salescube.warehouse.audit import IntegrityError
from salescube.warehouse.load import WarehouseLoad
from salescube.warehouse.reading import grouping_sizes, stored_gids


def reconcile_warehouse(warehouse: Snapshot, source: Source) -> DataFrame:
    """Report stored totals, totals omitted due to null keys, and rounding drift per stored grouping set.

    Raises :class:`IntegrityError` if stored and omitted quantities do not add up to the counted sales quantity.
    """
    # Sales with the same null keys are omitted from the same grouping sets, so there are at most 256 patterns.
    null_key_totals = totals_by_null_keys(source, warehouse)
    gids = lit(stored_gids(warehouse)).cast("array<int>")
    is_omitted = expr(f"lacking & ~{GID} != 0")
    expected = (
        union_by_name([null_key_totals, zero_total(source.spark, MEASURES)])
        .withColumn(GID, explode(gids))
        .groupBy(GID)
        .agg(
            F.sum("quantity").alias("all_quantity"),
            exact_total("amount").alias("all_amount"),
            F.sum(when(is_omitted, col("quantity")).otherwise(0)).alias(
                "omitted_quantity"
            ),
            exact_total(when(is_omitted, col("amount"))).alias("omitted_amount"),
        )
    )
    comparison = expected.join(grouping_sizes(warehouse), GID).select(
        GID,
        col("quantity").alias("stored_quantity"),
        col("amount").alias("stored_amount"),
        "omitted_quantity",
        "omitted_amount",
        expr("amount + omitted_amount - all_amount")
        .cast(EXACT_TOTAL_TYPE)
        .alias("rounding_drift"),
        expr("quantity + omitted_quantity = all_quantity").alias("balanced"),
    )
    rows = comparison.collect()
    if mismatched_gids := sorted(row[GID] for row in rows if not row.balanced):
        raise IntegrityError(
            f"quantities do not reconcile in the groupings {mismatched_gids}"
        )
    return create_literal_df(source.spark, rows, comparison.schema).drop("balanced")


def reconcile_cube(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load the report grouping sets and reconcile the stored cube with the source sales."""
    tables = open_source(spark, source)
    warehouse = WarehouseLoad(
        spark, tables, output_folder(spark, target, "warehouse"), REPORT_GROUPINGS
    ).run()
    return reconcile_warehouse(warehouse, tables)


def extract_loss_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report, per month, the sales dropped by joins and those duplicated by product type fan-out."""
    tables = open_source(spark, source)
    fanout = (
        join_product_type(product_category(tables), tables)
        .groupBy("product_id")
        .agg(count("*").alias("copies"))
    )
    employees = distinct_keys(tables["employees"], "employee_id").withColumn(
        "staffed", lit(1)
    )
    sales = join_to_sales(tables["sale_records"], tables, fanout, "product_id", "left")
    sales = join_to_sales(sales, tables, employees, "employee_id", "left")
    multiplicity_expr = (
        coalesce(col("copies") * col("staffed"), lit(0)).cast("int").alias("times")
    )
    totals = (
        with_measures(sales)
        .groupBy("year", "month", multiplicity_expr)
        .agg(*sums(["sale_count", "amount"]))
    )

    multiplicity = col("times")
    weights = {
        "source": lit(1),
        "dropped": (multiplicity == 0).cast("int"),
        "extra": greatest(multiplicity - 1, lit(0)),
        "extracted": multiplicity,
    }
    aggregations: list[Column] = []
    for name, weight in weights.items():
        aggregations.append(F.sum(weight * col("sale_count")).alias(f"{name}_rows"))
        aggregations.append(exact_total(weight * col("amount")).alias(f"{name}_amount"))
    return totals.groupBy("year", "month").agg(*aggregations)


def late_entry_audit(
    spark: SparkSession, source: SourceLike, neighbours: int = 50
) -> DataFrame:
    """Report late-arriving sales per month, and those a month-end load would have missed.

    Sale IDs are assigned in entry order, so a sale's earliest entry date is estimated as the rolling median
    date of that sale and the ``neighbours`` preceding it. The median is robust to a few mistyped dates.
    The result shows how long a month must stay open for restatement.
    """
    sale_date = col("sold_at").cast("date")
    sales = open_source(spark, source)["sale_records"].withColumn(
        "day", unix_date(sale_date)
    )
    sales = trailing_medians(sales, ["sale_id"], "day", neighbours).withColumn(
        "entered", greatest("day", "median")
    )
    days_late = col("entered") - unix_date(sale_date)
    is_after_month_end = col("entered") > unix_date(last_day(sale_date))
    return (
        with_measures(sales)
        .groupBy("year", "month")
        .agg(
            *sums(["sale_count"]),
            count_if(days_late > 0).alias("late_sales"),
            F.max(days_late).alias("most_days_late"),
            count_if(is_after_month_end).alias("missed_sales"),
            exact_total(when(is_after_month_end, col("amount"))).alias("missed_amount"),
        )
    )


def unused_dimension_members(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the categories, employees, customers and stores that have no counted sales and so appear in no report."""
    tables = open_source(spark, source)
    dimensions = (CATEGORY, EMPLOYEE, CUSTOMER, STORE)
    join_keys = ["dimension_name", "member_id"]
    sales = join_employee_store(join_product(tables["sale_records"], tables), tables)
    used_members = sales.unpivot(
        [], [col(d.natural).alias(d.name) for d in dimensions], *join_keys
    ).distinct()
    members = union_by_name(
        d.members(tables)
        .select(lit(d.name), d.natural, d.labels[0])
        .toDF(*join_keys, "member_name")
        for d in dimensions
    )
    return members.join(used_members, join_keys, "left_anti")
