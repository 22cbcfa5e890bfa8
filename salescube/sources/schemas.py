"""Table schemas for the retail chain's transactional database."""

from pyspark.sql.types import IntegerType

from salescube.tables import (
    Field,
    Table,
    decimal,
    integer,
    local_time,
    numeric_text,
    optional,
    parents,
    text,
)

ADDRESSES = Table(
    "addresses",
    (
        integer("address_id"),
        text("state_code", 2),
        integer("city_id"),
        text("city_name"),
        text("street"),
        text("street_number", 10),
        optional(text("extra")),
        optional(text("landmark")),
        text("district"),
        text("postcode", 15),
    ),
    key=("address_id",),
)

STORES = Table(
    "stores",
    (
        integer("store_id"),
        optional(integer("address_id")),
        optional(integer("head_store_id")),
        text("tax_id", 20),
        optional(text("state_tax_id", 20)),
    ),
    key=("store_id",),
    foreign_keys=parents(address_id="addresses"),
)

EMPLOYEES = Table(
    "employees",
    (
        integer("employee_id"),
        integer("store_id"),
        integer("address_id"),
        text("employee_name"),
        local_time("born_at"),
        text("tax_id", 17),
        text("national_id", 15),
        text("work_status", 20),
        local_time("hired_at"),
        optional(local_time("left_at")),
    ),
    key=("employee_id",),
    foreign_keys=parents(store_id="stores", address_id="addresses"),
)

EMPLOYEE_ROLES = Table(
    "employee_roles",
    (
        integer("employee_id"),
        integer("role_id"),
        text("role_name"),
        decimal("salary", 10, 2),
        decimal("commission", 5, 2),
        local_time("promoted_at"),
    ),
    key=("employee_id", "role_id"),
    foreign_keys=parents(employee_id="employees"),
)

CUSTOMERS = Table(
    "customers",
    (
        integer("customer_id"),
        text("customer_name"),
        text("home_phone"),
        optional(text("mobile_phone")),
    ),
    key=("customer_id",),
)

LOGINS = Table(
    "logins",
    (
        text("login_name"),
        integer("customer_id"),
        text("password_hash"),
        optional(local_time("registered_at")),
    ),
    key=("login_name",),
    foreign_keys=parents(customer_id="customers"),
)

CATEGORIES = Table(
    "categories", (integer("category_id"), text("category_name")), key=("category_id",)
)

PRODUCTS = Table(
    "products",
    (integer("product_id"), integer("category_id"), text("product_name")),
    key=("product_id",),
    foreign_keys=parents(category_id="categories"),
)

PRODUCT_VARIANTS = Table(
    "product_variants",
    (
        integer("item_id"),
        text("kind", None),
        integer("product_id"),
        text("detail"),
        optional(text("unit_name")),
        optional(text("lot")),
        optional(local_time("expires_at")),
        optional(text("voltage")),
        optional(text("energy_class", 1)),
        optional(text("audience", 1)),
        optional(text("size_label")),
        optional(Field("size_number", IntegerType())),
        optional(decimal("list_price", 10, 2)),
    ),
    key=("item_id", "product_id", "kind"),
    foreign_keys=parents(product_id="products"),
)

SALE_RECORDS = Table(
    "sale_records",
    (
        integer("sale_id"),
        integer("customer_id"),
        integer("product_id"),
        integer("employee_id"),
        local_time("sold_at"),
        integer("quantity"),
        decimal("unit_price", 12, 4),
    ),
    key=("sale_id", "employee_id", "customer_id", "product_id"),
    foreign_keys=parents(
        customer_id="customers", product_id="products", employee_id="employees"
    ),
)

PURCHASES = Table(
    "purchases",
    (
        integer("purchase_id"),
        integer("product_id"),
        integer("supplier_id"),
        optional(local_time("bought_at")),
        optional(integer("quantity")),
        optional(decimal("unit_cost", 12, 2)),
    ),
    key=("purchase_id", "product_id", "supplier_id"),
    foreign_keys=parents(product_id="products"),
)

# The raw change feed. Its constraints mirror those of the target sales table.
SALE_FEED = Table(
    "sale_feed",
    (
        integer("log_id"),
        text("dml", None),
        local_time("logged_at"),
        integer("sale_id", digits=10),
        integer("customer_id", digits=15),
        integer("product_id", digits=10),
        integer("employee_id", digits=10),
        text("sold_at", None),
        numeric_text("quantity", digits=10),
        numeric_text("unit_price", digits=8),
    ),
    key=("log_id",),
    foreign_keys=SALE_RECORDS.foreign_keys,
)

DATABASE_TABLES = (
    ADDRESSES,
    STORES,
    EMPLOYEES,
    EMPLOYEE_ROLES,
    CUSTOMERS,
    LOGINS,
    CATEGORIES,
    PRODUCTS,
    PRODUCT_VARIANTS,
    SALE_RECORDS,
    PURCHASES,
)

SOURCE_TABLES = {table.name: table for table in (*DATABASE_TABLES, SALE_FEED)}
