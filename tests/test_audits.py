"""Tests for audits and secondary fact tables, using small inputs with hand-computed expected results."""

from datetime import datetime
from decimal import Decimal

from salescube.cubes.other_facts import purchases_cube
from salescube.quality.reconciliation import late_entry_audit
from salescube.quality.suspects import match_returns, misplaced_price_sales
from tests.comparison import rows
from tests.shops import sale, write_source_tables


def test_future_dated_sale_does_not_flag_other_sales_as_late(spark, tmp_path):
    days = [
        "2052-01-30",
        "2025-01-30",
        "2025-01-31",
        "2025-02-01",
        "2025-02-02",
        "2025-02-03",
        "2025-01-20",
    ]
    days += ["2025-02-04", "2025-02-05", "2025-02-06", "2025-02-03"]
    source = write_source_tables(
        tmp_path, sale_records=[sale(n, day, price="2.5") for n, day in enumerate(days)]
    )
    assert rows(late_entry_audit(spark, source, neighbours=4)) == [
        (2025, 1, 3, 1, 12, 1, Decimal("2.5")),
        (2025, 2, 7, 1, 1, 0, 0),
        (2052, 1, 1, 0, 0, 0, 0),
    ]


def test_flags_misplaced_decimal_points_and_all_zero_prices(spark, tmp_path):
    prices = [
        (1, "10"),
        (1, "11"),
        (1, "12"),
        (1, "110"),
        (1, "1.1"),
        (1, "0"),
        (2, "0"),
        (2, "0"),
    ]
    sales = [
        sale(n, product=product, quantity=2, price=price)
        for n, (product, price) in enumerate(prices)
    ]
    assert rows(
        misplaced_price_sales(spark, write_source_tables(tmp_path, sale_records=sales))
    ) == [
        (3, 1, 110, 11, 198),
        (4, 1, Decimal("1.1"), 11, Decimal("-19.8")),
        (5, 1, 0, 11, -22),
        (6, 2, 0, None, None),
        (7, 2, 0, None, None),
    ]


def test_return_matches_latest_prior_purchase_by_same_customer(spark, tmp_path):
    sales = [
        sale(1, "2025-01-01", price="8"),
        sale(2, "2025-01-10", price="9"),
        sale(3, "2025-01-13", quantity=-2, price="10"),
        sale(4, "2025-01-20", price="7"),
        sale(5, "2025-01-25", customer=2, quantity=-1, price="10"),
    ]
    result_df = match_returns(spark, write_source_tables(tmp_path, sale_records=sales))
    assert rows(result_df) == [(3, 2, 3, 20, 2), (5, None, None, 10, None)]


def test_purchase_with_null_date_is_excluded_from_time_groupings_only(spark, tmp_path):
    purchases = [
        (1, 1, 7, datetime(2025, 3, 1), 2, Decimal("1.50")),
        (2, 1, 7, None, 4, Decimal("2.00")),
    ]
    cube_df = purchases_cube(
        spark, write_source_tables(tmp_path, purchases=purchases, products=[(1, 5)])
    )
    assert cube_df.count() == 16
    assert rows(
        cube_df.filter("category_id = 5 AND supplier_id = 7").drop(
            "category_id", "supplier_id"
        )
    ) == [
        (None, None, 3, 2, 6, 11),
        (None, 2025, 2, 1, 2, 3),
        (3, None, 1, 1, 2, 3),
        (3, 2025, 0, 1, 2, 3),
    ]
