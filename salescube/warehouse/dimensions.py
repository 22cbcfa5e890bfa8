"""Jobs that rebuild individual dimensions, each as a plain Parquet table at ``target/dim_<name>``.

Surrogate keys are regenerated on every run. To update a published warehouse, run a load instead,
which replaces the fact table together with the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from salescube.plans.dimensions import (
    CATEGORY,
    CHANNEL,
    CUSTOMER,
    EMPLOYEE,
    MONTH,
    STORE,
    TYPE,
    YEAR,
    Dimension,
)
from salescube.runtime.actions import run_concurrently, union_by_name
from salescube.runtime.scratch import output_folder, write_table
from salescube.sources.source import SourceLike, open_source


def write_dimension(
    spark: SparkSession, source: SourceLike, dimension: Dimension, target: str | None
) -> DataFrame:
    """Overwrite one dimension table and return its rows."""
    folder = output_folder(spark, target, "dimensions")
    return write_table(
        dimension.build(open_source(spark, source)), f"{folder}/{dimension.table.name}"
    )


def dim_category(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Rebuild the category dimension with surrogate keys in ascending ID order, including categories with no sales."""
    return write_dimension(spark, source, CATEGORY, target)


def dim_employee(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Rebuild the employee dimension, one row per employee and role; ``is_mapped`` flags the row that sales join to."""
    return write_dimension(spark, source, EMPLOYEE, target)


def dim_customer(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension with surrogate keys in ascending ID order, excluding phone numbers."""
    return write_dimension(spark, source, CUSTOMER, target)


def dim_store(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Rebuild the store dimension with city and state, excluding stores that have no matching address."""
    return write_dimension(spark, source, STORE, target)


def small_dimensions(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Rebuild the type, channel, month and year dimensions (only years with sales) and return their members."""
    folder = output_folder(spark, target, "dimensions")

    def write_and_list_members(dimension: Dimension) -> DataFrame:
        member_name = (
            col(dimension.labels[0]) if dimension.names else lit(None).cast("string")
        )
        members_df = write_dimension(spark, source, dimension, folder).select(
            lit(dimension.name), dimension.key, member_name
        )
        return members_df.toDF("dimension_name", "member_key", "member_name")

    return union_by_name(
        run_concurrently(spark, write_and_list_members, (TYPE, CHANNEL, MONTH, YEAR))
    )
