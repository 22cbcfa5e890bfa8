"""Table definitions and builders for the eight dimensions of the star schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, year
from pyspark.sql.types import BooleanType

from salescube.functions.labels import CHANNEL_NAMES, MONTH_NAMES, TYPE_NAMES
from salescube.operators.joins import lookup_join
from salescube.operators.keys import add_surrogate_keys
from salescube.operators.running import min_after, sum_before, with_running_aggregates
from salescube.plans.sales import distinct_keys
from salescube.runtime.actions import create_literal_df, union_by_name
from salescube.sources.source import Source, scan_table
from salescube.tables import Field, Table, integer, optional, text


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table and how it joins to sales.

    ``natural`` is the natural key column in the counted sales. Dimension members come from
    a static list (``names``, in key order), from the source tables (``members``), or, as with
    the year dimension, from the sales themselves.
    """

    name: str
    natural: str
    fields: tuple[Field, ...]
    labels: tuple[str, ...]
    build: Callable[[Source], DataFrame]
    names: tuple[str, ...] = ()
    members: Callable[[Source], DataFrame] | None = None

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def table(self) -> Table:
        return Table(
            f"dim_{self.name}", (integer(self.key), *self.fields), key=(self.key,)
        )


def category_members(source: Source) -> DataFrame:
    return scan_table(source, "categories", ["category_id", "category_name"])


def customer_members(source: Source) -> DataFrame:
    return scan_table(source, "customers", ["customer_id", "customer_name"])


def employee_members(source: Source) -> DataFrame:
    return scan_table(source, "employees", ["employee_id", "employee_name"])


def join_store_location(source: Source) -> DataFrame:
    """Join stores to their city and state, dropping stores without a matching address."""
    addresses = source["addresses"].select(
        "address_id", "city_id", "city_name", "state_code"
    )
    return lookup_join(
        source["stores"].select("store_id", "address_id"), addresses, "address_id"
    ).drop("address_id")


def join_employee_roles(
    source: Source, latest_by: Sequence[str] = ("role_id",)
) -> DataFrame:
    """Return one row per employee and role, flagging each employee's latest row with ``is_latest``.

    Employees without a role get a single row with null role columns.
    """
    roles = source["employee_roles"]
    latest = roles.groupBy("employee_id").agg(
        max_by("role_id", struct(*latest_by)).alias("latest_role_id")
    )
    employees = employee_members(source).join(latest, "employee_id", "left")
    employee_roles = lookup_join(
        roles.select("employee_id", "role_id", "role_name"), employees, "employee_id"
    )
    members = union_by_name(
        [employee_roles, employees.filter(col("latest_role_id").isNull())]
    )
    is_latest = col("role_id").eqNullSafe(col("latest_role_id"))
    return members.select(
        "employee_id",
        "role_id",
        "employee_name",
        "role_name",
        is_latest.alias("is_latest"),
    )


def role_periods(source: Source) -> DataFrame:
    """Return each known employee's role history with contiguous validity periods.

    If several roles start at the same time, only the one with the highest ``role_id`` is kept.
    """
    roles = lookup_join(
        source["employee_roles"],
        source["employees"].select("employee_id"),
        "employee_id",
        "left_semi",
    )
    max_role = F.max(struct("role_id", "role_name", "salary", "commission")).alias(
        "role"
    )
    promotions = roles.groupBy(
        "employee_id", col("promoted_at").alias("valid_from")
    ).agg(max_role)
    periods = with_running_aggregates(
        promotions,
        keys=["employee_id"],
        order=["valid_from"],
        earlier=sum_before(lit(1)),
        valid_to=min_after(col("valid_from")),
    )
    version = (col("earlier") + 1).cast("int").alias("version_no")
    return periods.select("employee_id", version, "role.*", "valid_from", "valid_to")


def _build_category_dimension(source: Source) -> DataFrame:
    return add_surrogate_keys(category_members(source), ["category_id"], "category_key")


def _build_customer_dimension(source: Source) -> DataFrame:
    return add_surrogate_keys(customer_members(source), ["customer_id"], "customer_key")


def _build_employee_dimension(source: Source) -> DataFrame:
    members = join_employee_roles(source).withColumnRenamed("is_latest", "is_mapped")
    return add_surrogate_keys(members, ["employee_id", "role_id"], "employee_key")


def _build_store_dimension(source: Source) -> DataFrame:
    return add_surrogate_keys(
        join_store_location(source).drop("city_id"), ["store_id"], "store_key"
    )


def _build_year_dimension(source: Source) -> DataFrame:
    return distinct_keys(
        source["sale_records"].withColumn("year_key", year("sold_at").cast("long")),
        "year_key",
    )


def static_dimension(
    name: str, natural_key: str, member_names: Sequence[str]
) -> Dimension:
    """Create a dimension from a fixed list of member names, with surrogate keys starting at 1."""

    def build(source: Source) -> DataFrame:
        return create_literal_df(
            source.spark, enumerate(member_names, start=1), dimension.table.schema
        ).coalesce(1)

    dimension = Dimension(
        name,
        natural_key,
        (text(f"{name}_name", 20),),
        (f"{name}_name",),
        build,
        names=tuple(member_names),
    )
    return dimension


TYPE = static_dimension("type", "type_key", TYPE_NAMES)
CATEGORY = Dimension(
    "category",
    natural="category_id",
    fields=(integer("category_id"), text("category_name")),
    labels=("category_name",),
    build=_build_category_dimension,
    members=category_members,
)
EMPLOYEE = Dimension(
    "employee",
    natural="employee_id",
    fields=(
        integer("employee_id"),
        optional(integer("role_id")),
        text("employee_name"),
        optional(text("role_name")),
        Field("is_mapped", BooleanType()),
    ),
    labels=("employee_name",),
    build=_build_employee_dimension,
    members=employee_members,
)
CUSTOMER = Dimension(
    "customer",
    natural="customer_id",
    fields=(integer("customer_id"), text("customer_name")),
    labels=("customer_name",),
    build=_build_customer_dimension,
    members=customer_members,
)
STORE = Dimension(
    "store",
    natural="store_id",
    fields=(integer("store_id"), text("city_name"), optional(text("state_code", 2))),
    labels=("city_name", "state_code"),
    build=_build_store_dimension,
    members=join_store_location,
)
CHANNEL = static_dimension("channel", "channel_key", CHANNEL_NAMES)
MONTH = static_dimension("month", "month", MONTH_NAMES)
YEAR = Dimension(
    "year", natural="year", fields=(), labels=("year",), build=_build_year_dimension
)

DIMENSIONS = {
    d.name: d for d in (TYPE, CATEGORY, EMPLOYEE, CUSTOMER, STORE, CHANNEL, MONTH, YEAR)
}


def get_dimensions(names: Sequence[str]) -> list[Dimension]:
    unknown = [name for name in names if name not in DIMENSIONS]
    if unknown:
        raise ValueError(
            f"unknown dimensions {unknown}; choose from {list(DIMENSIONS)}"
        )
    return [DIMENSIONS[name] for name in names]
