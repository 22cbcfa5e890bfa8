"""Tests for change feed validation and for partial, out-of-order, replayed and interrupted merges."""

from datetime import datetime
from decimal import Decimal

import pytest

from salescube.changes import sql
from salescube.changes.aggregates import diff_warehouse_loads, incremental_cube_update
from salescube.changes.feed import QUARANTINE_TABLE, load_sale_feed
from salescube.changes.ledger import merge_sale_feed
from salescube.changes.months import MonthlyPartitions, restate_changed_months
from salescube.changes.upkeep import transform_affected_rows
from salescube.sources.snapshots import Draft, open_snapshot
from salescube.sources.source import open_source
from tests.comparison import (
    assert_matches_sql,
    assert_same_table,
    sort_rows,
    rows,
    sql_rows,
)
from tests.shops import build_minimal_dataset, line, sale, write_source_tables


def test_reject_reason_is_first_failed_validation_rule(spark, tmp_path):
    # These records are intentionally invalid.
    rejected = {
        line(1, "ınsert", sale_id=None): "dml",
        line(2, "DELETE", sale_id=None): "sale_id",
        line(3, ids=(1, None, 1), sold_at="never"): "ids",
        line(4, sold_at="31/12/2025", quantity="x"): "sold_at",
        line(5, quantity="-10000000000", price=None): "quantity",
        line(6, price="99999999.99995"): "unit_price",
        line(7, price="\t1"): "unit_price",
    }
    valid = [
        line(8, " delete", sold_at="junk"),
        line(9, "Update ", 1, " 01/04/2026", "-09999999999", "-0.00005"),
    ]
    source = write_source_tables(tmp_path / "source", sale_feed=[*rejected, *valid] * 2)
    result = rows(load_sale_feed(spark, source, str(tmp_path / "feed")))

    assert result[:7] == [
        (record[0], *[None] * 8, reason) for record, reason in rejected.items()
    ]
    assert result[7:] == [
        (8, "DELETE", 1, *[None] * 7),
        (
            9,
            "UPDATE",
            1,
            1,
            1,
            1,
            datetime(2026, 1, 4),
            -9999999999,
            Decimal("-0.0001"),
            None,
        ),
    ]
    quarantine_df = open_snapshot(spark, str(tmp_path / "feed"))[QUARANTINE_TABLE]
    assert rows(quarantine_df) == sort_rows(
        (*record, reason) for record, reason in rejected.items()
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (merge_sale_feed, sql.MERGE_SALE_FEED),
        (incremental_cube_update, sql.INCREMENTAL_CUBE_UPDATE),
    ],
    ids=["sales table", "cube"],
)
def test_feed_replay_after_partial_load_is_idempotent(
    spark, awkward, tmp_path, job, statement
):
    source = open_source(spark, awkward)
    job(
        spark,
        source.replace(sale_feed=source["sale_feed"].filter("log_id % 2 = 0")),
        str(tmp_path),
    )
    for _ in range(2):
        assert_matches_sql(job(spark, source, str(tmp_path)), awkward, statement)
    rejected_ids = sql_rows(
        awkward,
        f"{sql.FEED_CTES} SELECT log_id FROM judged WHERE reject_reason IS NOT NULL",
    )
    assert rows(
        open_snapshot(spark, str(tmp_path))[QUARANTINE_TABLE].select("log_id")
    ) == sort_rows(rejected_ids)


def test_transforms_only_affected_rows_of_large_table(spark):
    target_df = spark.range(5_000_000).selectExpr("nullif(id, 0) AS key", "1 AS value")
    changes_df = spark.range(3).selectExpr("nullif(id, 0) AS key")
    result_df = transform_affected_rows(
        target_df, changes_df, ["key"], lambda df: df.selectExpr("key", "2 AS value")
    )
    assert rows(result_df.groupBy("value").count()) == [(1, 4_999_997), (2, 3)]


def test_small_incremental_update_is_independent_of_broadcast_threshold(
    spark, frugal, medium_data
):
    results = []
    for session in (spark, frugal):
        source = open_source(session, medium_data)
        sampled_source = source.replace(
            sale_feed=source["sale_feed"].filter("log_id % 1000 = 0")
        )
        results.append(incremental_cube_update(session, sampled_source).toArrow())
    assert_same_table(*results)


@pytest.fixture
def four_months(tmp_path) -> str:
    """Write a source with one sale per month from January to April, plus a change feed.

    January's sale is unchanged, February's gets a no-op update, March's moves to May and April's is deleted.
    """
    sales = [sale(month, f"2025-0{month}-01") for month in (1, 2, 3, 4)]
    feed = [
        line(1, "UPDATE", 2, "2/1/2025"),
        line(2, "UPDATE", 3, "5/1/2025"),
        line(3, "DELETE", 4),
    ]
    return write_source_tables(
        tmp_path / "source",
        **build_minimal_dataset() | {"sale_records": sales, "sale_feed": feed},
    )


@pytest.mark.parametrize(
    "step",
    [
        (MonthlyPartitions, "replace"),
        (MonthlyPartitions, "_nothing"),
        (Draft, "publish"),
    ],
    ids=["before any month", "between months", "after the last month"],
)
def test_retry_after_failure_rewrites_only_changed_partitions(
    spark, four_months, tmp_path, monkeypatch, step
):
    target = str(tmp_path / "sales")
    table_dir = tmp_path / "sales" / "monthly_sales"

    def inject_failure(*_):
        raise InterruptedError

    def get_unchanged_partition_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in table_dir.glob("period=20250[12]/*.parquet")
        }

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(*step, inject_failure)
        restate_changed_months(spark, four_months, target)
    mtimes_before = get_unchanged_partition_mtimes()

    result_df = restate_changed_months(spark, four_months, target).drop(
        "year", "amount_before", "amount_after"
    )
    if step == (MonthlyPartitions, "replace"):
        assert rows(result_df) == [
            (1, 1, 1, False),
            (2, 1, 1, False),
            (3, 1, 0, True),
            (4, 1, 0, True),
            (5, 0, 1, True),
        ]
    assert rows(spark.read.parquet(str(table_dir)).select("sale_id", "period")) == [
        (1, 202501),
        (2, 202502),
        (3, 202505),
    ]
    assert sorted(path.name for path in table_dir.iterdir() if path.is_dir()) == [
        f"period=20250{n}" for n in range(1, 6)
    ]
    assert len(mtimes_before) == 2 and get_unchanged_partition_mtimes() == mtimes_before
    assert not list((tmp_path / "sales" / "restated_months").rglob("*.parquet"))


def test_load_diff_reports_added_and_removed_cells(spark, four_months):
    diff_df = diff_warehouse_loads(spark, four_months).select(
        "month", "change_type", "old_quantity", "new_quantity"
    )
    assert rows(diff_df) == [
        (3, "removed", 1, None),
        (4, "removed", 1, None),
        (5, "added", None, 1),
    ]
