"""The common interface through which jobs read their input tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salescube.functions.dates import start_of_day
from salescube.operators.skew import HotKeys
from salescube.runtime.files import Folder
from salescube.sources.schemas import SOURCE_TABLES
from salescube.tables import Table

_DATE_COLUMNS = {
    "sale_records": "sold_at",
    "employees": "hired_at",
    "employee_roles": "promoted_at",
}


class Source:
    """Lazily opened input tables, accessed by name: ``source["products"]``.

    ``read_table`` opens a table. If the storage supports it, ``get_fingerprint`` returns a string that
    changes whenever the table does, so a resumed load can check whether its completed steps are still valid.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        get_fingerprint: Callable[[str], str | None] = lambda name: None,
    ):
        self.spark = spark
        self._read = read_table
        self._stamp = get_fingerprint
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    @cached_property
    def hot_members(self) -> HotKeys:
        """The skewed customer, product and employee keys in the sales, computed once and shared by all joins."""
        return HotKeys(
            self["sale_records"], ["customer_id", "product_id", "employee_id"]
        )

    def replace(self, **tables: DataFrame) -> Source:
        """Return a copy of this source with the named tables overridden by the given DataFrames."""
        return Source(
            self.spark,
            lambda name: tables[name] if name in tables else self[name],
            lambda name: None if name in tables else self._stamp(name),
        )

    def before(self, cutoff: date, *names: str) -> Source:
        """Return a copy with the named tables filtered to sales, hires or promotions before ``cutoff``."""
        return self.replace(
            **{
                name: self[name].filter(col(_DATE_COLUMNS[name]) < start_of_day(cutoff))
                for name in names
            }
        )

    def stamps(self, names: Iterable[str]) -> dict[str, str | None]:
        return {name: self._stamp(name) for name in names}


SourceLike = Source | str | os.PathLike


def open_source(
    spark: SparkSession,
    source: SourceLike,
    declared: Mapping[str, Table] = SOURCE_TABLES,
    verify: bool = False,
) -> Source:
    """Open a folder of ``<table>.parquet`` datasets with their declared schemas, or return a ``Source`` unchanged.

    Columns missing from the Parquet files are read as null. With ``verify``, opening such a table raises instead.
    """
    if isinstance(source, Source):
        return source
    folder = os.fspath(source).rstrip("/")

    def read_table(name: str) -> DataFrame:
        path = f"{folder}/{name}.parquet"
        if name not in declared:
            return spark.read.parquet(path)
        if verify and (
            missing := set(declared[name].columns)
            - set(map(str.lower, spark.read.parquet(path).columns))
        ):
            raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
        return spark.read.schema(declared[name].schema).parquet(path)

    def get_fingerprint(name: str) -> str:
        return f"{folder}: " + Folder(spark, folder).stamp(f"{name}.parquet")

    return Source(spark, read_table, get_fingerprint)


def catalog_source(spark: SparkSession, database: str) -> Source:
    """Return a source backed by a database in the Spark catalog."""
    return Source(spark, lambda name: spark.table(f"{database}.{name}"))


def scan_table(
    source: Source, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table, pruning the scan to ``columns`` if given."""
    return source[table].select(*columns) if columns else source[table]


def scan_query(source: Source, query: str) -> DataFrame:
    """Run a Spark SQL query that references source tables in braces: ``SELECT * FROM {stores}``."""
    referenced_tables = {
        name: source[name] for name in SOURCE_TABLES if f"{{{name}}}" in query
    }
    return source.spark.sql(query, **referenced_tables)
