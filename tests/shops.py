"""Builders for small test datasets. All names, numbers and logins are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from salescube.sources.schemas import SOURCE_TABLES
from salescube.tables import Field, Table, integer, local_time, text

_DEFAULTS_BY_TYPE = {
    LongType: 1,
    StringType: "x",
    DecimalType: Decimal(0),
    TimestampNTZType: datetime(2020, 1, 1),
}

_ORDER_TABLES = (
    Table("customer", (integer("c_custkey"), text("c_mktsegment"))),
    Table(
        "orders",
        (
            integer("o_orderkey"),
            integer("o_custkey"),
            text("o_orderpriority"),
            local_time("o_orderdate"),
        ),
    ),
    Table(
        "lineitem",
        (
            integer("l_orderkey"),
            text("l_returnflag"),
            text("l_linestatus"),
            Field("l_quantity", DoubleType(), required=False),
            Field("l_extendedprice", DoubleType(), required=False),
        ),
    ),
)

# Synthetic names that exercise edge cases in text formats, databases and name matching.
EDGE_CASE_NAMES = [
    "",
    " ",
    "  Ana  Lúcia ",
    "ANA LU\u0301CIA",
    "ana\tlucia",
    'O\'Neil, "Bo"',
    "line\nbreak\r\nand\rreturn",
    "back\\slash\\",
    r"\N",
    r"\\n\t\s",
    "null",
    "星の店",
    "😀" * 255,
    "\ufeffmarked",
    "#not a comment",
]


def write_rows(path: Path, table: Table, rows: list[dict | tuple]) -> None:
    """Write rows (dicts, or tuples in column order) to Parquet, using defaults for omitted required columns."""
    defaults = {
        f.name: _DEFAULTS_BY_TYPE[type(f.type)] for f in table.fields if f.required
    }
    records = [
        defaults | (row if isinstance(row, dict) else dict(zip(table.columns, row)))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema.toNullable())), path
    )


def write_source_tables(folder: Path, **tables: list) -> str:
    """Write all source tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for table in (*SOURCE_TABLES.values(), *_ORDER_TABLES):
        write_rows(folder / f"{table.name}.parquet", table, tables.get(table.name, []))
    return str(folder)


def sale(
    sale_id,
    sold_at="2025-01-04",
    customer=1,
    product=1,
    employee=1,
    quantity=1,
    price="1",
) -> tuple:
    timestamp = datetime.fromisoformat(sold_at) if isinstance(sold_at, str) else sold_at
    return (sale_id, customer, product, employee, timestamp, quantity, Decimal(price))


def line(
    log_id,
    dml="INSERT",
    sale_id=1,
    sold_at="1/4/2026",
    quantity="1",
    price="1",
    ids=(1, 1, 1),
) -> tuple:
    return (
        log_id,
        dml,
        datetime(2026, 1, 1 + log_id % 28),
        sale_id,
        *ids,
        sold_at,
        quantity,
        price,
    )


def build_minimal_dataset() -> dict[str, list]:
    """Build a dataset of four sales, small enough to compute expected results by hand."""
    return {
        "sale_records": [
            sale(1, "2024-01-04", 101, 1, 1, 1, "1.0050"),
            sale(2, "2025-01-04", 101, 1, 1, 1, "1.0050"),
            sale(3, "2025-01-31", 102, 2, 1, 2, "5"),
            sale(4, "2025-12-31", 102, 3, 2, 3, "100"),
        ],
        "products": [(1, 1), (2, 2), (3, 3), (4, 4)],
        "categories": [(1, "Snacks"), (2, "Staples"), (3, "Audio"), (4, "Hats")],
        "product_variants": [
            (1, "food", 1),
            (2, "food", 1),
            (1, "electronics", 3),
            (1, "clothing", 4),
        ],
        "customers": [(101, "Ana"), (102, "Ana"), (103, "Caio")],
        "logins": [("first", 101), ("second", 101)],
        "employees": [(1, 1, 1, "Bia"), (2, 2, 1, "Davi")],
        "employee_roles": [(1, 1, "Clerk"), (1, 2, "Lead")],
        "stores": [(1, 1), (2, None)],
        "addresses": [(1, "PR", 1, "Maringá")],
    }


def build_edge_case_dataset() -> dict[str, list]:
    """Build a retail dataset with orphaned foreign keys, ties, extreme IDs and unusual strings.

    Keys are skewed, with a single hot key accounting for about a third of the rows.
    """
    rng = random.Random(7)

    def skewed_choice(ids: list[int]) -> int:
        return ids[0] if rng.random() < 1 / 3 else rng.choice(ids)

    def random_ts() -> datetime:
        day = datetime(
            rng.choice([2021, 2023, 2024, 2025]),
            rng.choice([1, 2, 3, 11, 12]),
            rng.choice([1, 9, 28]),
        )
        return day + rng.choice(
            [
                timedelta(),
                timedelta(minutes=30),
                timedelta(hours=2.5),
                timedelta(microseconds=-1),
            ]
        )

    def maybe_null(value):
        return value if rng.random() < 0.8 else None

    def random_name() -> str:
        return rng.choice(EDGE_CASE_NAMES)

    def random_amount(scale: int) -> Decimal:
        return Decimal(
            rng.choice([0, 50, 50, 10050, -2550, rng.randrange(10**7)])
        ).scaleb(-scale)

    def random_phone() -> str:
        number = f"44{skewed_choice(list(range(60))):08d}"
        return rng.choice(
            [
                number,
                f"({number[:2]}) {number[2:6]}-{number[6:]}",
                number,
                "0000-0000",
                "1234567",
                "",
            ]
        )

    customers = [55555555555, -(2**63), 2**63 - 1, 0, *range(1, 150)]
    products = [5, -5, *range(10, 30)]
    employees = [3, -3, *range(10, 22)]
    baskets = [
        (
            skewed_choice(customers[:25] + [777]),
            skewed_choice(employees[:-1] + [777]),
            random_ts(),
        )
        for _ in range(120)
    ]
    sales = []
    for i in range(360):
        customer, employee, sold_at = skewed_choice(baskets)
        quantity = rng.choice([1, 1, 2, 3, 0, -1])
        sales.append(
            sale(
                i**3 - 8,
                sold_at,
                customer,
                skewed_choice(products + [777]),
                employee,
                quantity,
                random_amount(4),
            )
        )
    sales += [(2**63 - 1 - offset, *sales[0][1:]) for offset in range(40)]
    variant_types = ["food", "food", "electronics", "clothing", "Food", "toys"]
    parent_by_store = {1: None, 2: 1, 3: 2, 4: 3, 5: 5, 6: 7, 7: 8, 8: 6, 9: 8, 10: 777}
    return {
        "addresses": [
            (n, rng.choice(["PR", "pr", "SP"]), n % 3, random_name())
            for n in range(1, 7)
        ],
        "stores": [
            (n, rng.choice([1, 1, 2, 3, 4, None, 777]), parent_id)
            for n, parent_id in parent_by_store.items()
        ],
        "employees": [
            (
                n,
                skewed_choice([*parent_by_store, 777]),
                n % 8,
                random_name(),
                random_ts(),
                "x",
                "y" * (n % 17),
                "z",
                random_ts(),
                maybe_null(random_ts()),
            )
            for n in employees
        ]
        + [
            {
                "employee_id": 50,
                "employee_name": "Promoted late",
                "hired_at": datetime(2021, 1, 1),
            }
        ],
        "employee_roles": [
            (
                skewed_choice(employees[:9] + [777]),
                role,
                random_name(),
                random_amount(2),
                Decimal(role).scaleb(-2),
                random_ts(),
            )
            for role in range(-5, 55)
        ]
        + [{"employee_id": 50, "promoted_at": datetime(2024, 1, 1)}],
        "customers": [
            (n, random_name(), random_phone(), maybe_null(random_phone()))
            for n in customers
        ],
        "logins": [
            (
                f"\ufeff{n}",
                skewed_choice(customers[1:12] + [777]),
                "made up",
                maybe_null(random_ts()),
            )
            for n in range(20)
        ],
        "categories": [(n, random_name()) for n in (-1, 2, 4, 8, 16)],
        "products": [
            (n, skewed_choice([2, -1, 4, 8, 777]), random_name()) for n in products
        ],
        "product_variants": [
            (
                n,
                rng.choice(variant_types),
                skewed_choice(products + [778]),
                random_name(),
            )
            for n in range(50)
        ],
        "purchases": [
            (
                n,
                skewed_choice(products + [779]),
                1,
                maybe_null(random_ts()),
                maybe_null(rng.randint(-2, 9)),
                maybe_null(random_amount(2)),
            )
            for n in range(150)
        ],
        "sale_records": sales,
        "sale_feed": _build_edge_case_feed(rng, sales),
        "customer": [(1, "AUTO"), (2, "auto"), (3, None)],
        "orders": [
            (
                n,
                maybe_null(n % 5),
                maybe_null(rng.choice(["HIGH", ""])),
                maybe_null(random_ts()),
            )
            for n in range(12)
        ],
        "lineitem": [
            (
                skewed_choice(list(range(14))),
                maybe_null("R"),
                rng.choice("OF"),
                *rng.choices([0.5, 3.0, math.nan, None], k=2),
            )
            for _ in range(90)
        ],
    }


def _build_edge_case_feed(rng: random.Random, sales: list[tuple]) -> list[tuple]:
    # Some values are intentionally invalid.
    dml_values = [
        "INSERT",
        "UPDATE",
        " update ",
        "Delete",
        "DELETE",
        "insert",
        "INSERT\n",
        "ınsert",
        "",
    ]
    dates = [
        "1/4/2026",
        "01/04/2026 23:59:59",
        " 2/29/2024 ",
        "3/8/2026 02:30:00",
        "1/1/0001",
        "12/31/9999",
    ] * 4
    dates += [
        "2/29/2025",
        "13/1/2026",
        "1/1/0000",
        "1/4/26",
        "1/4/2026 24:00:00",
        "2026-01-04",
        "1/4/2026\n",
        None,
    ]
    quantities = ["1", " 2", "-3", "0", "-000000000000000000000004"] * 5 + [
        "10000000000",
        "1.0",
        "+1",
        "NaN",
        "",
        None,
    ]
    prices = ["1.005", "0.00005", "-2.12345", "7 ", "0." + "3" * 60] * 5
    prices += ["99999999.99995", "1,5", "1e3", ".5", "Infinity", "9" * 60, None]
    records = []
    for log_id in range(200):
        existing_sale = rng.choice(sales[:40])
        sale_id = rng.choice(
            [
                existing_sale[0],
                existing_sale[0],
                existing_sale[0] + 10**12,
                sales[1][0],
                None,
            ]
        )
        ids = existing_sale[1:4] if log_id % 25 else (None, 10**15, 1)
        records.append(
            line(
                log_id,
                rng.choice(dml_values),
                sale_id,
                *map(rng.choice, (dates, quantities, prices)),
                ids,
            )
        )
    records += rng.choices(records, k=30)
    rng.shuffle(records)
    return records
