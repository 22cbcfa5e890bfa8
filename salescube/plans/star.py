"""Build the surrogate-keyed sales fact table and the stored sales cube."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, explode, lit, trunc, when
from pyspark.sql.types import IntegerType

from salescube.functions.labels import sales_channel
from salescube.functions.measures import MEASURES, round_measures, sale_totals, sums
from salescube.operators.constraints import Tables
from salescube.operators.cube import full_cube
from salescube.operators.joins import split_by_keys, with_true_size
from salescube.operators.keys import build_key_map, lookup_keys
from salescube.operators.lattice import GID, Lattice
from salescube.plans.dimensions import (
    CATEGORY,
    CUSTOMER,
    DIMENSIONS,
    EMPLOYEE,
    STORE,
    Dimension,
    get_dimensions,
)
from salescube.plans.sales import (
    distinct_keys,
    employee_store,
    join_product_type,
    join_to_sales,
    customers_with_login,
    with_measures,
    product_category,
)
from salescube.runtime.actions import run_concurrently, union_by_name
from salescube.runtime.scratch import materialize
from salescube.runtime.sizing import is_small, is_broadcast_enabled
from salescube.sources.source import Source, SourceLike, open_source
from salescube.tables import Field, ForeignKey, Table, decimal, integer, optional

Grouping = Sequence[str]
# IDs with their ``gaps`` (one gid bitmask of null keys per lookup row), and the default ``gaps`` for unmatched IDs.
Irregular = tuple[DataFrame, Column]

KEY_LATTICE = Lattice(
    tuple(dimension.key for dimension in DIMENSIONS.values()),
    large=("employee_key", "customer_key", "store_key"),
    determined_by={"store_key": "employee_key", "channel_key": "customer_key"},
)

SALES_CUBE = Table(
    "sales_cube",
    (
        *(optional(integer(key)) for key in KEY_LATTICE.dimensions),
        integer("quantity"),
        decimal("amount", 18, 2),
        Field(GID, IntegerType()),
    ),
    foreign_keys=tuple(ForeignKey((d.key,), d.table.name) for d in DIMENSIONS.values()),
)

STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS.values()), SALES_CUBE)

# The six business reports and their grouping sets.
REPORTS = {
    "sales_by_type_category": ("type", "category"),
    "sales_by_employee_month": ("employee", "month", "year"),
    "sales_by_employee": ("employee",),
    "sales_by_employee_store": ("employee", "store"),
    "sales_by_customer_month": ("customer", "month", "year"),
    "sales_by_customer_channel_month": ("customer", "channel", "month", "year"),
}

REPORT_GROUPINGS = (*REPORTS.values(), ())

# Surrogate keys and join type for each ID column. Sales without a matching customer are still counted.
_KEYS_BY_ID = {
    "product_id": ("type_key", "category_key"),
    "employee_id": ("employee_key", "store_key"),
    "customer_id": ("customer_key", "channel_key"),
}
_JOIN_BY_ID = {"product_id": "inner", "employee_id": "inner", "customer_id": "left"}


def keys_of(grouping: Grouping) -> list[str]:
    """Return the fact table's key columns for the given dimension names."""
    return [dimension.key for dimension in get_dimensions(grouping)]


def groupings_to_gids(groupings: Iterable[Grouping] | None) -> list[int]:
    """Convert grouping sets of dimension names to grouping IDs (gids). None selects all 256."""
    return KEY_LATTICE.gids(None if groupings is None else map(keys_of, groupings))


def keyed_dimensions(source: Source) -> Tables:
    """Build the four dimensions that require surrogate key lookups directly from the source."""
    dimensions = (CATEGORY, EMPLOYEE, CUSTOMER, STORE)
    dimension_dfs = run_concurrently(
        source.spark, lambda dimension: dimension.build(source), dimensions
    )
    return {
        dimension.table.name: df for dimension, df in zip(dimensions, dimension_dfs)
    }


def base_fact(source: Source, dimensions: Tables) -> DataFrame:
    """Return one row per counted sale and product type, with keys from ``dimensions`` (null if unmatched).

    Keys are attached to products, employees and customers first, so the sales are joined three
    times rather than once per dimension. Both sides are pruned to the required columns, so the lookups
    can be broadcast even when the full tables are too large, and any shuffled sales rows stay narrow.
    """
    sales = _monthly_sales(source).drop("lacking")
    for join_key, lookup in _key_tables(source, dimensions).items():
        sales = _join_keys(sales, source, lookup, join_key)
    return project_fact(with_measures(sales))


def _key_tables(source: Source, dimensions: Tables) -> dict[str, DataFrame]:
    """Build the product, employee and customer surrogate key lookups, indexed by join key."""

    def select_keys(dimension: Dimension) -> DataFrame:
        return dimensions[dimension.table.name].select(dimension.natural, dimension.key)

    products = join_product_type(
        lookup_keys(product_category(source), {"category_id": select_keys(CATEGORY)}),
        source,
    )
    employee_keys = build_key_map(
        dimensions[EMPLOYEE.table.name].filter("is_mapped"),
        EMPLOYEE.natural,
        EMPLOYEE.key,
    )
    employees = lookup_keys(
        employee_store(source),
        {"employee_id": employee_keys, "store_id": select_keys(STORE)},
    )
    customers = select_keys(CUSTOMER).join(
        customers_with_login(source), "customer_id", "full"
    )
    lookups = products.drop("category_id"), employees.drop("store_id"), customers
    return dict(zip(_KEYS_BY_ID, map(with_true_size, lookups)))


def _join_keys(
    sales: DataFrame, source: Source, lookup: DataFrame, join_key: str
) -> DataFrame:
    """Replace ``join_key`` in raw or aggregated sales with the surrogate keys it maps to."""
    joined = join_to_sales(sales, source, lookup, join_key, _JOIN_BY_ID[join_key]).drop(
        join_key
    )
    return (
        joined.withColumn("channel_key", sales_channel(col("has_login")))
        if join_key == "customer_id"
        else joined
    )


def _irregular_ids(
    source: Source, lookups: Mapping[str, DataFrame]
) -> dict[str, Irregular]:
    """For each join key, find the IDs that do not match exactly one lookup row or that have null surrogate keys."""

    def find_irregular_ids(join_key: str) -> Irregular:
        key_columns = [
            name for name in lookups[join_key].columns if name in KEY_LATTICE.dimensions
        ]
        null_mask = sum(
            (
                col(name).isNull().cast("int") * KEY_LATTICE.bits([name])
                for name in key_columns
            ),
            lit(0),
        )
        unmatched_masks = (
            [KEY_LATTICE.bits(key_columns)] if _JOIN_BY_ID[join_key] == "left" else []
        )
        default_masks = lit(unmatched_masks).cast("array<int>")

        masks_by_id = (
            lookups[join_key]
            .groupBy(join_key)
            .agg(collect_list(null_mask).alias("gaps"))
        )
        if unmatched_masks != [0]:
            referenced_ids = distinct_keys(source["sale_records"], join_key).join(
                masks_by_id, join_key, "left"
            )
            masks_by_id = referenced_ids.withColumn(
                "gaps", coalesce("gaps", default_masks)
            )
        return (
            materialize(masks_by_id.filter(col("gaps") != lit([0])).hint("rebalance")),
            default_masks,
        )

    return dict(
        zip(lookups, run_concurrently(source.spark, find_irregular_ids, lookups))
    )


def _counted_sales(source: Source, irregular_ids: Mapping[str, Irregular]) -> DataFrame:
    """Filter and fan out the monthly sales as the lookup joins would, without fetching surrogate keys.

    The gid bits of keys that would be null are added to ``lacking``. Only irregular IDs affect the result.
    If there are too many to broadcast, only the sales that may reference one are shuffled for the join.
    """
    sales = _monthly_sales(source)
    passthrough_dfs = []
    lookups = {join_key: lookup for join_key, (lookup, _) in irregular_ids.items()}
    if is_broadcast_enabled(source.spark) and not all(map(is_small, lookups.values())):
        sales, *passthrough_dfs = split_by_keys(sales, lookups)
    for join_key, (lookup, default_masks) in irregular_ids.items():
        null_masks = when(col(join_key).isNull(), default_masks).otherwise(
            coalesce("gaps", lit([0]))
        )
        exploded = join_to_sales(sales, source, lookup, join_key, "left").withColumn(
            "gap", explode(null_masks)
        )
        sales = exploded.withColumn("lacking", col("lacking") + col("gap")).drop(
            "gap", "gaps"
        )
    return union_by_name([sales, *passthrough_dfs])


def _monthly_sales(source: Source) -> DataFrame:
    """Drop ``sale_id``, truncate ``sold_at`` to the month and initialize the null-key bitmask ``lacking`` to 0."""
    sales = source["sale_records"].drop("sale_id")
    return sales.withColumns({"sold_at": trunc("sold_at", "month"), "lacking": lit(0)})


def totals_by_null_keys(source: Source, dimensions: Tables) -> DataFrame:
    """Return unrounded base fact totals per combination of null keys, encoded as a gid bitmask in ``lacking``."""
    sales = _counted_sales(
        source, _irregular_ids(source, _key_tables(source, dimensions))
    )
    null_date_mask = col("sold_at").isNull().cast("int") * KEY_LATTICE.bits(
        ["month_key", "year_key"]
    )
    totals = (
        with_measures(sales)
        .groupBy((col("lacking") + null_date_mask).alias("lacking"))
        .agg(*sale_totals())
    )
    return totals.select("lacking", *MEASURES)


def project_fact(sales: DataFrame) -> DataFrame:
    """Select the eight keys and two measures in fact table order. Month and year use their values as keys."""
    df = sales.withColumns(
        {"month_key": col("month").cast("long"), "year_key": col("year").cast("long")}
    )
    return df.select(*KEY_LATTICE.dimensions, *MEASURES)


def sales_cube(
    fact: DataFrame, gids: Sequence[int], clustered: bool = False
) -> DataFrame:
    """Aggregate the base fact by the given grouping sets and return rounded cells in the ``SALES_CUBE`` schema."""
    if 0 in gids and is_small(fact):
        # Pre-aggregate to the finest grain so that each family of grouping sets reads fewer rows.
        fact = fact.groupBy(*KEY_LATTICE.dimensions).agg(*sums(MEASURES))
    cells = full_cube(
        fact, KEY_LATTICE, MEASURES, map(KEY_LATTICE.grouped, gids), clustered
    )
    return round_measures(cells).select(SALES_CUBE.columns)


def required_id_columns(gid: int) -> list[str]:
    """Return the ID columns needed to look up a grouping set's surrogate keys."""
    return [
        id_column
        for id_column, key_columns in _KEYS_BY_ID.items()
        if ~gid & KEY_LATTICE.bits(key_columns)
    ]


def cube_from_totals(
    source: Source, dimensions: Tables, gids: Sequence[int], clustered: bool = False
) -> DataFrame:
    """Compute :func:`sales_cube` of the base fact for grouping sets that each need at most one ID column.

    Sales are pre-aggregated by that ID before the surrogate key lookup. The other two IDs only determine
    how many times a sale is counted, so individual sales need not be shuffled, regardless of dimension size.
    """
    gids_by_key = defaultdict(list)
    for gid in gids:
        [key] = required_id_columns(gid) or ["product_id"]
        gids_by_key[key].append(gid)
    lookups = _key_tables(source, dimensions)
    irregular_ids = _irregular_ids(
        source,
        {
            key: df.select(key)
            for key, df in lookups.items()
            if set(gids_by_key) != {key}
        },
    )

    def build_cells(key: str, key_gids: list[int]) -> DataFrame:
        sales = _counted_sales(
            source,
            {
                other_key: ids
                for other_key, ids in irregular_ids.items()
                if other_key != key
            },
        )
        grouped_keys = {name for gid in key_gids for name in KEY_LATTICE.grouped(gid)}
        periods = [
            col(p).cast("long").alias(f"{p}_key")
            for p in ("month", "year")
            if f"{p}_key" in grouped_keys
        ]
        totals = (
            with_measures(sales)
            .groupBy(key, *periods)
            .agg(*sale_totals())
            .drop("sale_count")
        )
        joined = _join_keys(totals, source, lookups[key], key)
        null_keys = {
            name: lit(None).cast("long")
            for name in KEY_LATTICE.dimensions
            if name not in joined.columns
        }
        return sales_cube(
            joined.withColumns(null_keys).select(*KEY_LATTICE.dimensions, *MEASURES),
            key_gids,
            clustered,
        )

    return union_by_name(
        build_cells(key, key_gids) for key, key_gids in gids_by_key.items()
    )


def keyed_sales(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Map every counted sale's natural keys to the warehouse's surrogate keys."""
    tables = open_source(spark, source)
    return base_fact(tables, keyed_dimensions(tables))
