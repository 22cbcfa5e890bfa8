"""Queries that detect constraint violations, since file-based tables do not enforce constraints."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, inline, length, lit, when

from salescube.functions.text import whole_digits
from salescube.runtime.actions import union_by_name
from salescube.tables import Field, Table


class Tables(Protocol):
    def __getitem__(self, name: str) -> DataFrame: ...


def check_primary_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate key values with their ``row_count``."""
    return _count_by_key(df, columns).filter(col("row_count") > 1)


def check_foreign_key(
    child: DataFrame, parent: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return key values missing from the parent, with their ``row_count``. Keys containing a null are ignored.

    Keys are aggregated before the join, so a hot key contributes a single row and cannot cause skew.
    """
    child_keys = _count_by_key(child.dropna(subset=list(columns)), columns)
    return child_keys.join(parent.select(*columns), list(columns), "left_anti")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``null_count`` per ``column_name`` in a single scan."""
    stats_sql = ", ".join(
        f"struct('{name}', count(*), count(*) - count(`{name}`))" for name in columns
    )
    summary = df.agg(expr(f"array({stats_sql})").alias("figures"))
    return summary.select(inline("figures")).toDF(
        "column_name", "row_count", "null_count"
    )


def check_bounds(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Compute ``size_limit``, ``max_size`` and ``violations`` per bounded ``column_name`` in a single scan."""
    limits = {field.name: field.length or field.digits for field in fields}
    sizes = df.select(*(_size(field).alias(field.name) for field in fields))
    stats_sql = ", ".join(
        f"struct('{c}', {limit}, max(`{c}`), count_if(`{c}` > {limit}))"
        for c, limit in limits.items()
    )
    summary = sizes.agg(expr(f"array({stats_sql})").alias("figures"))
    return summary.select(inline("figures")).toDF(
        "column_name", "size_limit", "max_size", "violations"
    )


def bounded_fields(table: Table) -> list[Field]:
    return [field for field in table.fields if field.length or field.digits]


def first_violation_message(table: Table) -> Column:
    """Return an error message for a row's first missing or oversized value, or null if the row is valid."""
    missing = [
        when(col(f.name).isNull(), f"{f.name} is missing")
        for f in table.fields
        if f.required
    ]
    oversized = [
        when(_size(f) > (f.length or f.digits), f"{f.name} is too long")
        for f in bounded_fields(table)
    ]
    return coalesce(*missing, *oversized, lit(None).cast("string"))


def violation_counts(tables: Iterable[Table], dataframes: Tables) -> DataFrame:
    """Return ``table_name``, ``rule``, ``columns`` and ``row_count`` for each violated constraint."""
    results = []

    def add_result(
        table: Table,
        rule: str,
        check_df: DataFrame,
        columns: Column | str,
        count_col: str,
    ) -> None:
        result = check_df.select(lit(table.name), lit(rule), columns, count_col)
        results.append(result.toDF("table_name", "rule", "columns", "row_count"))

    for table in tables:
        df = dataframes[table.name]
        if table.key:
            add_result(
                table,
                "primary key",
                check_primary_key(df, table.key),
                lit(", ".join(table.key)),
                "row_count",
            )
        for key in table.foreign_keys:
            orphans = check_foreign_key(df, dataframes[key.parent], key.columns)
            add_result(
                table, "foreign key", orphans, lit(", ".join(key.columns)), "row_count"
            )
        if required := [field.name for field in table.fields if field.required]:
            add_result(
                table,
                "required",
                check_not_null(df, required),
                "column_name",
                "null_count",
            )
        if bounded := bounded_fields(table):
            add_result(
                table, "size", check_bounds(df, bounded), "column_name", "violations"
            )
    violations = union_by_name(results).filter(col("row_count") > 0)
    return violations.groupBy("table_name", "rule", "columns").agg(
        F.sum("row_count").alias("row_count")
    )


def _count_by_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("row_count"))


def _size(field: Field) -> Column:
    return length(field.name) if field.length else whole_digits(col(field.name))
