"""Data quality checks for records that pass all constraints but still distort the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode, struct, when

from salescube.functions.measures import MEASURES, line_amount, round_measures, sums
from salescube.functions.text import normalise_name, extract_phone_numbers
from salescube.operators.joins import as_of_join, lookup_join
from salescube.operators.running import medians
from salescube.operators.similarity import similar_pairs
from salescube.plans.sales import (
    SALE_ORDER,
    distinct_keys,
    join_to_sales,
    with_measures,
)
from salescube.runtime.scratch import materialize
from salescube.sources.source import SourceLike, open_source


def double_rung_sales(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return sales that duplicate an earlier sale in every column except ``sale_id``."""
    sales = open_source(spark, source)["sale_records"]
    match_cols = [name for name in sales.columns if name != "sale_id"]
    groups = sales.groupBy(*match_cols).agg(
        F.min("sale_id").alias("original_sale_id"), count("*").alias("group_size")
    )
    # Duplicates are rare. Materialize for an accurate size, so a broadcast can avoid shuffling the sales again.
    duplicate_groups = materialize(groups.filter(col("group_size") > 1))
    duplicates = lookup_join(sales, duplicate_groups, match_cols).filter(
        col("sale_id") != col("original_sale_id")
    )
    return duplicates.select(
        "sale_id",
        "original_sale_id",
        "group_size",
        line_amount().alias("excess_amount"),
    )


def sales_outside_employment(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate sales dated before the employee's hire date or after their leaving date."""
    tables = open_source(spark, source)
    employment_periods = tables["employees"].select(
        "employee_id", "hired_at", "left_at"
    )
    sale_date, hire_date, leave_date = (
        col(name).cast("date") for name in ("sold_at", "hired_at", "left_at")
    )
    problem = when(sale_date < hire_date, "before_hire").when(
        sale_date > leave_date, "after_leaving"
    )
    sales = with_measures(
        join_to_sales(tables["sale_records"], tables, employment_periods, "employee_id")
    ).withColumn("problem", problem)
    totals = (
        sales.filter(col("problem").isNotNull())
        .groupBy("employee_id", "problem")
        .agg(
            *sums(["sale_count"]),
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
            *sums(MEASURES),
        )
    )
    return round_measures(totals)


def misplaced_price_sales(
    spark: SparkSession, source: SourceLike, factor: int = 5
) -> DataFrame:
    """Return sales priced at least ``factor`` times, or at most ``1 / factor`` of, the product's median price.

    This detects misplaced decimal points. Non-positive prices are always flagged, even if the product
    has no positive prices to compute a median from. ``excess_amount`` is the difference between the
    sale's amount and its amount at the median price.
    """
    tables = open_source(spark, source)
    sales = tables["sale_records"]
    price = col("unit_price")
    median_price = col("median")
    product_medians = medians(sales.filter(price > 0), ["product_id"], "unit_price")
    sales_with_median = join_to_sales(
        sales, tables, product_medians, "product_id", "left"
    )
    return sales_with_median.filter(
        (price <= 0)
        | (price >= median_price * factor)
        | (price * factor <= median_price)
    ).select(
        "sale_id",
        "product_id",
        "unit_price",
        median_price.alias("median_price"),
        line_amount(price=price - median_price).alias("excess_amount"),
    )


def match_returns(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Match each return to the customer's latest prior purchase of the product and compare refund to price paid.

    The purchase columns are null for unmatched returns.
    """
    sales = open_source(spark, source)["sale_records"].withColumn(
        "pair", struct("customer_id", "product_id")
    )
    returns = materialize(sales.filter(col("quantity") < 0))
    # Returns are rare, so a semi join filters out most purchases before the sort.
    candidates = lookup_join(
        sales.filter(col("quantity") > 0),
        distinct_keys(returns, "pair"),
        "pair",
        "left_semi",
    )
    purchases = candidates.selectExpr(
        "pair",
        "sold_at AS bought_at",
        "sale_id AS original_sale_id",
        "unit_price AS paid",
    )
    return as_of_join(
        returns,
        materialize(purchases),
        "pair",
        SALE_ORDER,
        ("bought_at", "original_sale_id"),
    ).select(
        "sale_id",
        "original_sale_id",
        datediff("sold_at", "bought_at").alias("days_kept"),
        (-line_amount()).alias("refund"),
        line_amount(price=col("paid") - col("unit_price")).alias("excess_refund"),
    )


def duplicate_customers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return customer pairs with a shared phone number and normalised names within an edit distance of two."""
    customers = open_source(spark, source)["customers"].select(
        "customer_id",
        normalise_name(col("customer_name")).alias("name"),
        extract_phone_numbers("home_phone", "mobile_phone").alias("numbers"),
    )
    customer_phones = materialize(
        customers.select("customer_id", "name", explode("numbers").alias("number"))
    )
    pairs = similar_pairs(
        customer_phones.filter(col("name") != ""), "customer_id", "number", "name"
    )
    return pairs.toDF("customer_id_a", "customer_id_b", "name_distance")
