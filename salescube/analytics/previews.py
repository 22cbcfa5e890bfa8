"""Low-memory sales previews using heavy-hitter detection and stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
    year,
)

from salescube.functions.measures import MONEY_TYPE, line_amount
from salescube.operators.sampling import stratified_sample
from salescube.plans.sales import join_product
from salescube.runtime.scratch import output_folder, write_table
from salescube.sources.source import SourceLike, open_source


def heavy_hitter_members(
    spark: SparkSession,
    source: SourceLike,
    columns: Sequence[str] = ("customer_id", "product_id", "employee_id"),
    one_in: int = 200,
) -> DataFrame:
    """Return the dimension members that appear in at least ``1 / one_in`` of all sales.

    The first pass keeps a few hundred counters per column (Karp, Shenker and Papadimitriou, 2003) and
    has no false negatives. The second pass counts only those candidates, so the shuffle is minimal.
    """
    sales = open_source(spark, source)["sale_records"]
    candidates = sales.freqItems(list(columns), support=0.5 / one_in).first()
    candidate_cols = [
        when(col(name).isin(ids), col(name)).alias(name)
        for name, ids in zip(columns, candidates)
    ]
    grouped = sales.unpivot([], candidate_cols, "column_name", "member_id").groupBy(
        "column_name", "member_id"
    )
    counts = grouped.agg(count("*").alias("estimated_rows"))
    is_frequent = expr(
        f"estimated_rows * {one_in} >= sum(estimated_rows) OVER (PARTITION BY column_name)"
    )
    return (
        counts.withColumn("frequent", is_frequent)
        .filter("frequent AND member_id IS NOT NULL")
        .drop("frequent")
    )


def sampled_report_preview(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    seed: int = 0,
    one_in: int = 100,
    at_least: int = 100,
) -> DataFrame:
    """Write a weighted sales sample stratified by category and year, and estimate revenue from the sample."""
    tables = open_source(spark, source)
    strata = ["category_id", "year"]

    def compute_sample_size(population: Column) -> Column:
        return least(population, greatest(ceil(population / one_in), lit(at_least)))

    sales = join_product(tables["sale_records"], tables).withColumn(
        "year", year("sold_at")
    )
    sampled_sales = stratified_sample(
        sales, strata, "sale_id", compute_sample_size, seed
    )
    weighted = sampled_sales.withColumn(
        "weight", col("population") / col("sample_size")
    )
    sample = write_table(weighted, output_folder(spark, target, "sample"))
    totals = sample.groupBy(*strata, "population", "sample_size").agg(
        F.sum(line_amount()).alias("amount")
    )
    # Truncate the quotient to three decimal places so that rounding to cents stays exact.
    estimate = expr("(amount * population * 1000) div sample_size * 0.001").cast(
        MONEY_TYPE
    )
    return totals.select(
        *strata,
        col("population").alias("sale_count"),
        col("sample_size").alias("sample_count"),
        estimate.alias("estimated_amount"),
    )
