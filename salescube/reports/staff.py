"""Employee activity and commission reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from salescube.functions.measures import round_measures, sale_totals, sums, to_cents
from salescube.operators.joins import lookup_join
from salescube.plans.dimensions import join_store_location, role_periods
from salescube.plans.sales import distinct_keys, join_to_sales, with_measures
from salescube.runtime.actions import union_by_name
from salescube.runtime.scratch import materialize
from salescube.sources.source import SourceLike, open_source


def customers_served(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return sale, basket and distinct customer counts for every employee, with their store's location."""
    tables = open_source(spark, source)
    count_cols = ["sale_count", "baskets", "customer_count"]
    # Aggregate in stages to spread skewed employee keys across tasks and avoid the row expansion of distinct counts.
    employee_counts = (
        tables["sale_records"]
        .groupBy("employee_id", "customer_id", "sold_at")
        .agg(count("*").alias("sale_count"))
        .groupBy("employee_id", "customer_id")
        .agg(*sums(["sale_count"]), count("*").alias("baskets"))
        .groupBy("employee_id")
        .agg(*sums(["sale_count", "baskets"]), count("*").alias("customer_count"))
    )
    employee_stores = tables["employees"].select("employee_id", "store_id")
    employee_locations = lookup_join(
        employee_stores, join_store_location(tables), "store_id", "left"
    )
    report = employee_locations.join(employee_counts, "employee_id", "left").fillna(
        0, count_cols
    )
    return report.select(
        "employee_id", "store_id", "city_name", "state_code", *count_cols
    )


def monthly_commission(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute commission by employee, month and role, using the role held at the time of each sale."""
    tables = open_source(spark, source)
    # Every employee also has a period without a role, which lasts until the first promotion.
    first_promotions = (
        tables["employee_roles"]
        .groupBy("employee_id")
        .agg(F.min("promoted_at").alias("valid_to"))
    )
    no_role_periods = distinct_keys(tables["employees"], "employee_id").join(
        first_promotions, "employee_id", "left"
    )
    periods = union_by_name([role_periods(tables), no_role_periods]).drop(
        "version_no", "role_name", "salary"
    )
    sales_with_role = join_to_sales(
        tables["sale_records"], tables, materialize(periods), "employee_id"
    ).filter(
        "coalesce(sold_at >= valid_from, true) AND coalesce(sold_at < valid_to, true)"
    )
    monthly_sales = (
        with_measures(sales_with_role)
        .groupBy("employee_id", "year", "month", "role_id", "commission")
        .agg(*sale_totals())
    )
    commission_due = to_cents(coalesce(col("amount") * col("commission"), lit(0)))
    return round_measures(
        monthly_sales.withColumn("commission_due", commission_due)
    ).drop("commission", "sale_count")
