"""Test the aggregation rules against hand-calculated results for four sales."""

from decimal import Decimal as D

import pytest

from salescube.cubes.on_demand import cuboid_on_demand, grand_total
from salescube.cubes.sales_cubes import partial_cube
from tests.comparison import rows
from tests.shops import build_minimal_dataset, write_source_tables

EXPECTED_RESULTS = {
    # The sale with no product type is excluded. Amounts are summed before rounding: 1.005 + 1.005 is 2.01, not 2.02.
    "sales_by_type_category": [
        ("Alimento", "Snacks", 2, D("2.01")),
        ("Eletro", "Audio", 3, D(300)),
    ],
    "sales_by_employee_month": [
        ("Bia", "Janeiro", 2024, 1, D("1.01")),
        ("Bia", "Janeiro", 2025, 3, D("11.01")),
        ("Davi", "Dezembro", 2025, 3, D(300)),
    ],
    "sales_by_employee": [("Bia", 4, D("12.01")), ("Davi", 3, D(300))],
    # Davi is excluded because his store has no address.
    "sales_by_employee_store": [("Bia", "Maringá", "PR", 4, D("12.01"))],
    # Two distinct customers share the name Ana.
    "sales_by_customer_month": [
        ("Ana", "Janeiro", 2024, 1, D("1.01")),
        ("Ana", "Janeiro", 2025, 1, D("1.01")),
        ("Ana", "Janeiro", 2025, 2, D(10)),
        ("Ana", "Dezembro", 2025, 3, D(300)),
    ],
    "sales_by_customer_channel_month": [
        ("Ana", "Loja Virtual", "Janeiro", 2024, 1, D("1.01")),
        ("Ana", "Loja Virtual", "Janeiro", 2025, 1, D("1.01")),
        ("Ana", "Loja Física", "Janeiro", 2025, 2, D(10)),
        ("Ana", "Loja Física", "Dezembro", 2025, 3, D(300)),
    ],
}


def test_extra_variants_logins_and_roles_do_not_duplicate_sales(spark, corner):
    assert rows(grand_total(spark, corner)) == [(7, D("312.01"))]


def test_product_with_two_types_is_counted_twice(spark, tmp_path):
    tables = build_minimal_dataset()
    tables["product_variants"].append((2, "clothing", 3))
    assert rows(grand_total(spark, write_source_tables(tmp_path, **tables))) == [
        (10, D("612.01"))
    ]


def test_grouping_by_month_aggregates_across_years(spark, corner):
    assert rows(cuboid_on_demand(spark, corner, ["month"])) == [
        (1, 4, D("12.01")),
        (12, 3, D(300)),
    ]


def test_sales_map_to_last_employee_role_row(spark, corner):
    cube_df = partial_cube(spark, corner, [["employee"]])
    assert rows(cube_df.select("employee_key", "quantity", "gid")) == [
        (2, 4, 223),
        (3, 3, 223),
    ]


def test_unknown_dimension_raises_value_error(spark, corner):
    with pytest.raises(ValueError, match="unknown dimensions"):
        cuboid_on_demand(spark, corner, ["weekday"])
