"""Check the source tables against their declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from salescube.changes.feed import is_delete
from salescube.operators import constraints
from salescube.plans.sales import distinct_keys
from salescube.runtime.actions import union_by_name
from salescube.sources.schemas import SALE_FEED, SOURCE_TABLES
from salescube.sources.source import SourceLike, open_source
from salescube.tables import Table


def check_primary_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List duplicate primary keys. Products with multiple kinds are also reported, under ``product_types``."""
    tables = open_source(spark, source)
    checks = {
        table.name: (tables[table.name], table.key) for table in SOURCE_TABLES.values()
    }
    checks["product_types"] = (
        distinct_keys(tables["product_variants"], "product_id", "kind"),
        ("product_id",),
    )
    return union_by_name(
        constraints.check_primary_key(df, key_columns).select(
            lit(name).alias("table_name"),
            concat_ws("|", *key_columns).alias("key_value"),
            "row_count",
        )
        for name, (df, key_columns) in checks.items()
    )


def check_foreign_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List orphaned foreign key values with their row counts."""
    tables = open_source(spark, source)
    return union_by_name(
        constraints.check_foreign_key(
            tables[table.name], tables[foreign_key.parent], foreign_key.columns
        )
        .select(
            lit(table.name),
            lit(*foreign_key.columns),
            *foreign_key.columns,
            "row_count",
        )
        .toDF("table_name", "column_name", "missing_id", "row_count")
        for table in SOURCE_TABLES.values()
        for foreign_key in table.foreign_keys
    )


def check_not_null(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count nulls per column and flag required columns that contain any.

    Delete records in the change feed are excluded because they do not need column values.
    """
    tables = open_source(spark, source)

    def check_table(table: Table) -> DataFrame:
        df = (
            tables[table.name].filter(~is_delete())
            if table is SALE_FEED
            else tables[table.name]
        )
        is_required = col("column_name").isin(
            [field.name for field in table.fields if field.required]
        )
        is_violated = (is_required & (col("null_count") > 0)).alias("violated")
        null_counts = constraints.check_not_null(df, table.columns)
        return null_counts.select(lit(table.name).alias("table_name"), "*", is_violated)

    return union_by_name(map(check_table, SOURCE_TABLES.values()))


def check_bounds(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the values that exceed their column's declared length or number of digits."""
    tables = open_source(spark, source)
    return union_by_name(
        constraints.check_bounds(tables[table.name], fields).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in SOURCE_TABLES.values()
        if (fields := constraints.bounded_fields(table))
    )
