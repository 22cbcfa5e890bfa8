"""Adapter that maps a fully normalised, nineteen-table source to the schema the jobs read.

The normalised schema has separate tables for cities and roles, and one variant table each for food,
electronics and clothing. No job reads states, former customers, suppliers or the change log; they
are declared so that they can be provisioned, ingested and validated.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salescube.functions.labels import VARIANT_KINDS
from salescube.operators.joins import lookup_join
from salescube.runtime.actions import union_by_name
from salescube.sources import schemas
from salescube.sources.source import Source, SourceLike, open_source
from salescube.tables import (
    ForeignKey,
    Table,
    integer,
    local_time,
    optional,
    parents,
    text,
)


def _drop_column(table: Table, column: str, *foreign_keys: ForeignKey) -> Table:
    remaining_fields = tuple(field for field in table.fields if field.name != column)
    return replace(
        table, fields=remaining_fields, foreign_keys=table.foreign_keys + foreign_keys
    )


def _items(kind: str, *extra_columns: str, required: str | None = None) -> Table:
    fields = schemas.PRODUCT_VARIANTS.select(
        ["item_id", "product_id", "detail", *extra_columns, "list_price"]
    ).fields
    fields = tuple(
        replace(field, required=True) if field.name == required else field
        for field in fields
    )
    return Table(
        f"{kind}_items",
        fields,
        ("item_id", "product_id"),
        parents(product_id="products"),
    )


_TABLES = (
    Table("states", (text("state_code", 2), text("state_name")), key=("state_code",)),
    Table(
        "cities",
        (integer("city_id"), text("state_code", 2), text("city_name")),
        key=("city_id", "state_code"),
        foreign_keys=parents(state_code="states"),
    ),
    _drop_column(
        schemas.ADDRESSES, "city_name", ForeignKey(("city_id", "state_code"), "cities")
    ),
    schemas.STORES,
    schemas.EMPLOYEES,
    Table("roles", (integer("role_id"), text("role_name")), key=("role_id",)),
    _drop_column(schemas.EMPLOYEE_ROLES, "role_name", *parents(role_id="roles")),
    schemas.CUSTOMERS,
    Table(
        "former_customers",
        (integer("customer_id"), optional(text("customer_name"))),
        key=("customer_id",),
    ),
    schemas.LOGINS,
    schemas.CATEGORIES,
    schemas.PRODUCTS,
    _items("food", "unit_name", "lot", "expires_at", required="unit_name"),
    _items("electronics", "voltage", "energy_class"),
    _items("clothing", "audience", "size_label", "size_number", required="audience"),
    schemas.SALE_RECORDS,
    Table(
        "suppliers",
        (
            integer("supplier_id"),
            optional(text("legal_name")),
            optional(text("trade_name")),
            optional(text("phone", 15)),
            optional(integer("address_id")),
        ),
        key=("supplier_id",),
        foreign_keys=parents(address_id="addresses"),
    ),
    replace(
        schemas.PURCHASES,
        foreign_keys=parents(product_id="products", supplier_id="suppliers"),
    ),
    Table(
        "change_log",
        (
            integer("log_id"),
            text("object_name", 100),
            text("dml", 25),
            local_time("logged_at"),
        ),
        key=("log_id",),
    ),
)

NORMALISED_TABLES = {table.name: table for table in _TABLES}

# Maps each denormalised table to the normalised tables it is built from.
_COMPONENT_TABLES = {
    "addresses": ("addresses", "cities"),
    "employee_roles": ("employee_roles", "roles"),
    "product_variants": tuple(f"{kind}_items" for kind in VARIANT_KINDS),
}


def open_normalised(
    spark: SparkSession, source: SourceLike, verify: bool = False
) -> Source:
    """Wrap a normalised source, or a folder of its tables, in the denormalised schema that the jobs expect."""
    tables = open_source(spark, source, NORMALISED_TABLES, verify)

    def read_table(name: str) -> DataFrame:
        if name == "addresses":
            df = lookup_join(
                tables[name], tables["cities"].select("city_id", "city_name"), "city_id"
            )
        elif name == "employee_roles":
            df = lookup_join(tables[name], tables["roles"], "role_id", "left")
        elif name == "product_variants":
            df = union_by_name(
                tables[f"{kind}_items"].withColumn("kind", lit(kind))
                for kind in VARIANT_KINDS
            )
        else:
            return tables[name]
        return df.select(schemas.SOURCE_TABLES[name].columns)

    def get_fingerprint(name: str) -> str | None:
        fingerprints = tables.stamps(_COMPONENT_TABLES.get(name, [name])).values()
        return "; ".join(fingerprints) if all(fingerprints) else None

    return Source(spark, read_table, get_fingerprint)
