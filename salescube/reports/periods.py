"""Reports that compare sales across calendar months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from salescube.functions.dates import to_month_index, split_month_index
from salescube.functions.measures import safe_divide, to_cents
from salescube.operators.joins import star_join
from salescube.operators.timelines import fill_periods
from salescube.plans.dimensions import category_members
from salescube.plans.sales import sales_summary
from salescube.runtime.scratch import materialize
from salescube.sources.source import SourceLike, open_source


def month_crosstab(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Pivot amounts to one row per category and year and one column per month. Months without sales are null."""
    tables = open_source(spark, source)
    month_exprs = {
        f"m{month:02d}": when(col("month") == month, col("amount"))
        for month in range(1, 13)
    }
    amount_exprs = {**month_exprs, "total": col("amount")}
    monthly_sales = sales_summary(tables, ["category_id", "year", "month"])
    pivoted = monthly_sales.groupBy("category_id", "year").agg(
        *(to_cents(F.sum(expr)).alias(name) for name, expr in amount_exprs.items())
    )
    labelled = star_join(pivoted, {"category_id": category_members(tables)})
    return labelled.select("category_id", "year", "category_name", *amount_exprs)


def store_time_comparison(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return monthly sales by store, with year-to-date and trailing 12-month totals and year-over-year growth.

    Each store's series is gap-filled from its first sale to the latest month across all stores.
    """
    monthly_sales = sales_summary(
        open_source(spark, source), ["store_id", "year", "month"]
    )
    period_sales = materialize(
        monthly_sales.select("store_id", to_month_index().alias("period"), "amount")
    )
    series = fill_periods(period_sales, ["store_id"], "period", ["amount"]).select(
        "*", *split_month_index(col("period"))
    )
    store_window = Window.partitionBy("store_id").orderBy("period")
    metrics = series.select(
        "store_id",
        "year",
        "month",
        to_cents("amount").alias("amount"),
        to_cents(
            F.sum("amount").over(
                Window.partitionBy("store_id", "year").orderBy("period")
            )
        ).alias("ytd_amount"),
        to_cents(F.sum("amount").over(store_window.rowsBetween(-11, 0))).alias(
            "trailing_amount"
        ),
        to_cents(lag("amount", 12).over(store_window)).alias("prior_year_amount"),
    )
    prior_amount = col("prior_year_amount")
    return metrics.withColumn(
        "growth",
        when(prior_amount > 0, safe_divide(col("amount") - prior_amount, prior_amount)),
    )
