"""Forecast a year of monthly units per category."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from salescube.functions.measures import sums
from salescube.plans.sales import join_product, with_measures
from salescube.runtime.scratch import materialize, output_folder, write_table
from salescube.sources.source import SourceLike, open_source

_MONTHS = 12
# Exponential decay for the trend fit: each year's weight relative to the following year.
_YEARLY_DECAY = 0.6
# Sale count at which category and chain-wide seasonality are weighted equally.
_SEASON_PRIOR_SALES = 300
# Sale count at which a category's previous-year and long-term shares are weighted equally.
_SHARE_PRIOR_SALES = 5000


def forecast_category_demand(
    spark: SparkSession, source: SourceLike, target: str | None = None, year: int = 2025
) -> DataFrame:
    """Forecast ``year`` from earlier sales, with actuals and the previous year's monthly mean as a baseline.

    The forecast is the product of the chain-wide yearly trend, category share and seasonal share. For
    categories with few sales, these shares shrink towards long-term and chain-wide values respectively.
    Writes the ``forecast`` and the total absolute ``errors`` of the forecast and baseline to ``target``.
    """
    tables = open_source(spark, source)
    output_dir = output_folder(spark, target, "demand")
    sales = with_measures(join_product(tables["sale_records"], tables)).filter(
        col("year") <= year
    )
    monthly = materialize(
        sales.groupBy("category_id", "year", "month").agg(
            *sums(["sale_count", "quantity"])
        )
    )
    units_by_year = dict(
        monthly.filter(col("year") < year).groupBy("year").sum("quantity").collect()
    )

    predicted_units = (
        _forecast_trend(units_by_year, year)
        * _category_share(units_by_year, year)
        * _seasonal_share()
    )
    monthly_forecast = _monthly_history(monthly, year).select(
        "category_id",
        "month",
        "actual_quantity",
        (_sum_over_months("recent_units") / _MONTHS).alias("baseline_quantity"),
        greatest(predicted_units, lit(0.0)).alias("forecast_quantity"),
    )
    forecast = write_table(monthly_forecast, f"{output_dir}/forecast")
    errors = forecast.selectExpr(
        "sum(abs(forecast_quantity - actual_quantity)) AS forecast_error",
        "sum(abs(baseline_quantity - actual_quantity)) AS baseline_error",
    )
    write_table(errors, f"{output_dir}/errors")
    return forecast


def _monthly_history(monthly: DataFrame, year: int) -> DataFrame:
    """Return actual and historical totals for all twelve months of each category with sales before ``year``."""

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    is_historical = col("year") < year
    categories = monthly.filter(is_historical).select("category_id").distinct()
    return (
        categories.withColumn("month", explode(sequence(lit(1), lit(_MONTHS))))
        .join(monthly, ["category_id", "month"], "left")
        .groupBy("category_id", "month")
        .agg(
            sum_if("quantity", col("year") == year).alias("actual_quantity"),
            sum_if("quantity", col("year") == year - 1).alias("recent_units"),
            sum_if("quantity", is_historical).alias("past_units"),
            sum_if("sale_count", is_historical).alias("past_sales"),
        )
        .withColumn(
            "chain_sales", F.sum("past_sales").over(Window.partitionBy("month"))
        )
    )


def _sum_over_months(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy("category_id"))


def _forecast_trend(units_by_year: Mapping[int, int], year: int) -> float:
    """Forecast chain-wide units for ``year`` using a linear regression weighted towards recent years."""
    if len(units_by_year) < 2:
        return float(sum(units_by_year.values()))
    years, units = np.array(sorted(units_by_year.items()), float).T
    weights = np.maximum(_YEARLY_DECAY ** (years[-1] - years), 1e-12)
    _, intercept = np.polyfit(years - year, units, 1, w=np.sqrt(weights))
    return max(float(intercept), 0.0)


def _category_share(units_by_year: Mapping[int, int], year: int) -> Column:
    """Return a weighted average of the category's previous-year and long-term shares of chain-wide units."""
    long_term_share = _sum_over_months("past_units") / max(
        sum(units_by_year.values()), 1
    )
    recent_share = try_divide(
        _sum_over_months("recent_units"), lit(units_by_year.get(year - 1, 0))
    )
    recent_weight = _sum_over_months("past_sales") / (
        _sum_over_months("past_sales") + _SHARE_PRIOR_SALES
    )
    return (
        recent_weight * coalesce(recent_share, long_term_share)
        + (1 - recent_weight) * long_term_share
    )


def _seasonal_share() -> Column:
    """Return the month's share of the category's sale count, which is less sensitive to bulk orders than units."""
    prior = col("chain_sales") / _sum_over_months("chain_sales")
    return (col("past_sales") + _SEASON_PRIOR_SALES * prior) / (
        _sum_over_months("past_sales") + _SEASON_PRIOR_SALES
    )
