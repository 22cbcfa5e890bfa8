"""Sales counted by the warehouse, denormalized with their natural keys.

These business rules apply to every report and cube:

* A sale is counted only if its product and its employee exist.
* It is counted once per product type, so sales of a product listed under two kinds are double-counted.
  A sale of a product without variants is counted once, with a null type.
* It is attributed to the employee's store, and to the online channel if the customer has any login.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from salescube.functions.dates import extract_month_and_year
from salescube.functions.labels import (
    VARIANT_KINDS,
    sales_channel,
    type_key_for_kind,
    replace_keys_with_names,
)
from salescube.functions.measures import (
    COUNTED_MEASURES,
    sale_measures,
    sale_totals,
    scale_measures,
)
from salescube.operators.joins import lookup_join, with_true_size
from salescube.operators.lattice import Lattice
from salescube.runtime.sizing import is_small, task_count
from salescube.sources.source import Source, SourceLike, open_source, scan_table

NATURAL_LATTICE = Lattice(
    (
        "type_key",
        "category_id",
        "employee_id",
        "customer_id",
        "store_id",
        "channel_key",
        "month",
        "year",
    ),
    large=("employee_id", "customer_id", "store_id"),
    determined_by={"store_id": "employee_id", "channel_key": "customer_id"},
)

# Chronological sort order, with sale_id as the tiebreaker.
SALE_ORDER = ("sold_at", "sale_id")

# Approximate hash table bytes per byte of Parquet input for a high-cardinality aggregation.
_MEMORY_PER_BYTE = 24

_SALES_JOIN_KEYS = {
    "products": "product_id",
    "product_variants": "product_id",
    "employees": "employee_id",
    "logins": "customer_id",
}


def natural_lattice(dimensions: Sequence[str]) -> Lattice:
    """Build the grouping lattice for the given natural keys and any extra low-cardinality dimensions."""
    selected = set(dimensions)
    dependencies = {
        name: parent
        for name, parent in NATURAL_LATTICE.determined_by.items()
        if {name, parent} <= selected
    }
    return Lattice(
        tuple(dimensions),
        tuple(name for name in NATURAL_LATTICE.large if name in selected),
        dependencies,
    )


def distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Select and deduplicate the key columns so that joining on them cannot fan out."""
    return df.select(*columns).distinct()


def typed_variants(source: Source) -> DataFrame:
    """Return ``product_id`` and ``type_key`` for every variant of a known kind."""
    known_variants = source["product_variants"].filter(col("kind").isin(*VARIANT_KINDS))
    return known_variants.select(
        "product_id", type_key_for_kind(col("kind")).alias("type_key")
    )


def join_product_type(products: DataFrame, source: Source) -> DataFrame:
    """Return one row per product and type. Products without a type get one row with a null ``type_key``."""
    return products.join(
        distinct_keys(typed_variants(source), "product_id", "type_key"),
        "product_id",
        "left",
    )


def product_category(source: Source) -> DataFrame:
    return scan_table(source, "products", ["product_id", "category_id"])


def employee_store(source: Source) -> DataFrame:
    """Return one store per employee, using the lowest ``store_id`` if the employee has duplicate rows."""
    return (
        source["employees"]
        .groupBy("employee_id")
        .agg(F.min("store_id").alias("store_id"))
    )


def customers_with_login(source: Source) -> DataFrame:
    return distinct_keys(source["logins"], "customer_id").withColumn(
        "has_login", lit(True)
    )


def with_sales(source: Source, sales: DataFrame) -> Source:
    """Return the source with its sales replaced, e.g. by corrections or a streaming micro-batch.

    If ``sales`` is small, large lookup tables are pre-filtered to the referenced keys with a
    broadcast semi join to avoid shuffling them in full.
    """
    updated_source = source.replace(sale_records=sales)
    if not is_small(sales):
        return updated_source

    def read_table(name: str) -> DataFrame:
        join_key = _SALES_JOIN_KEYS.get(name)
        if join_key is None or is_small(source[name]):
            return updated_source[name]
        return source[name].join(
            broadcast(sales.select(join_key)), join_key, "left_semi"
        )

    return Source(source.spark, read_table)


def join_to_sales(
    sales: DataFrame,
    source: Source,
    lookup: DataFrame,
    join_key: str,
    how: str = "inner",
) -> DataFrame:
    """Join raw or aggregated sales to a lookup table, salting keys that are skewed in the source sales."""
    salt_columns = ["sale_id"] if "sale_id" in sales.columns else None
    return lookup_join(
        sales, lookup, join_key, how, like=source.hot_members, spread_by=salt_columns
    )


def join_product(sales: DataFrame, source: Source) -> DataFrame:
    """Add ``category_id`` without fanning out by type, dropping sales with no matching product."""
    return join_to_sales(sales, source, product_category(source), "product_id")


def join_employee_store(sales: DataFrame, source: Source) -> DataFrame:
    """Add the employee's ``store_id``, dropping sales with no matching employee."""
    return join_to_sales(
        sales, source, with_true_size(employee_store(source)), "employee_id"
    )


def join_channel(sales: DataFrame, source: Source) -> DataFrame:
    """Add ``channel_key``. Multiple logins for a customer do not duplicate sales."""
    joined = join_to_sales(
        sales,
        source,
        with_true_size(customers_with_login(source)),
        "customer_id",
        "left",
    )
    return joined.withColumn("channel_key", sales_channel(col("has_login"))).drop(
        "has_login"
    )


def with_measures(sales: DataFrame) -> DataFrame:
    """Add ``month``, ``year``, ``sale_count`` and the unrounded ``amount`` to individual sales.

    If a ``sign`` column is present, a value of -1 negates the measures, retracting the sale from any sum.
    """
    df = sales.select(
        *(name for name in sales.columns if name != "quantity"),
        *extract_month_and_year(),
        *sale_measures(),
    )
    return scale_measures(df, col("sign")) if "sign" in sales.columns else df


def typed_sales(source: Source) -> DataFrame:
    """Return sales with a matching product, one row per sale and ``type_key``, with measures and ``category_id``."""
    products = with_true_size(join_product_type(product_category(source), source))
    return with_measures(
        join_to_sales(source["sale_records"], source, products, "product_id")
    )


def counted_sales(source: Source) -> DataFrame:
    """Return one row per counted sale and product type, with measures and all eight natural keys."""
    return join_channel(join_employee_store(typed_sales(source), source), source)


def sales_summary(source: Source, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate the counted sales by the given natural keys, including null keys.

    Nothing is dropped or rounded, so the result can be rolled up to any coarser grain. Lookup tables
    whose join key is in ``dimensions`` are joined after aggregation rather than to every sale.
    """
    joins = {"employee_id": join_employee_store}
    if "channel_key" in dimensions:
        joins["customer_id"] = join_channel
    df = typed_sales(source)
    for key, join in joins.items():
        if key not in dimensions:
            df = join(df, source)
    if repartition_key := _choose_repartition_key(source, dimensions):
        df = df.repartition(task_count(df, _MEMORY_PER_BYTE), repartition_key)
    df = df.groupBy(*(name for name in dimensions if name in df.columns)).agg(
        *sale_totals()
    )
    for key in sorted(joins, key=lambda key: key != repartition_key):
        if key in dimensions:
            df = joins[key](df, source)
    return df.select(*dimensions, *COUNTED_MEASURES)


def _choose_repartition_key(source: Source, dimensions: Sequence[str]) -> str | None:
    """Choose an unskewed key, if any, to repartition a large batch before aggregating by customer and employee.

    Map-side aggregation barely reduces rows at this grain, yet would hold a whole input split in memory.
    Repartitioning first bounds the task size, and the lookup join on that key reuses the partitioning.
    """
    keys = ("customer_id", "employee_id")
    sales = source["sale_records"]
    if not set(keys) <= set(dimensions) or sales.isStreaming or is_small(sales):
        return None
    return next((key for key in keys if source.hot_members.pieces([key]) is None), None)


def atomic_sales(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Denormalize every counted sale with its eight natural keys and two measures."""
    sales = counted_sales(open_source(spark, source)).select(
        "customer_id",
        "employee_id",
        "category_id",
        "store_id",
        "month",
        "year",
        "quantity",
        "amount",
        "type_key",
        "channel_key",
    )
    return replace_keys_with_names(sales)


def product_types(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List each product's types. A ``type_count`` above 1 means its sales are counted more than once."""
    variants = typed_variants(open_source(spark, source))
    types = variants.groupBy("product_id", "type_key").agg(
        count("*").alias("variant_count")
    )
    return replace_keys_with_names(
        types.withColumn(
            "type_count", count("*").over(Window.partitionBy("product_id")).cast("int")
        )
    )
