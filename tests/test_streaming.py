"""Tests that streaming results match batch results despite out-of-order data and restarts."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from salescube.changes.ledger import SALES_TABLE, merge_sale_feed
from salescube.changes.sql import FEED_CTES, MERGE_SALE_FEED
from salescube.plans.sql import STAR, build_cube_sql
from salescube.sources.schemas import LOGINS, SALE_FEED, SALE_RECORDS
from salescube.sources.snapshots import Draft, Snapshot, open_snapshot
from salescube.sources.source import open_source
from salescube.streaming.batches import read_file_stream
from salescube.streaming.feed import apply_corrections, load_feed
from salescube.streaming.totals import (
    OFFLINE_MONTHS,
    maintain_category_windows,
    maintain_channel_totals,
    maintain_cube,
)
from salescube.streaming.trips import maintain_trips
from tests.comparison import (
    assert_matches_sql,
    assert_same_table,
    sort_rows,
    rows,
    sql_rows,
)
from tests.shops import build_edge_case_dataset, sale, write_rows

EDGE_CASE_DATASET = build_edge_case_dataset()


@pytest.fixture
def with_crashes(spark, tmp_path, monkeypatch):
    """Return a runner for ``job(*streams, target)`` that streams each table from three randomly ordered files.

    The second micro-batch fails twice: before publishing, then after publishing but before Spark commits it.
    """
    pending_crashes = ["before", "after"]
    original_publish = Draft.publish

    def publish_with_crashes(draft: Draft):
        if draft.notes.get("batch") != 1 or not pending_crashes:
            return original_publish(draft)
        if pending_crashes.pop(0) == "after":
            original_publish(draft)
        raise OSError("planted crash")

    def run(job, *tables):
        for table in tables:
            shuffled_rows = random.Random(9).sample(
                EDGE_CASE_DATASET[table.name], len(EDGE_CASE_DATASET[table.name])
            )
            for part in range(3):
                write_rows(
                    tmp_path / table.name / f"{part}.parquet",
                    table,
                    shuffled_rows[part::3],
                )
        streams = [
            read_file_stream(
                spark, table, str(tmp_path / table.name), files_per_batch=1
            )
            for table in tables
        ]
        while pending_crashes:
            with pytest.raises(StreamingQueryException, match="planted crash"):
                job(*streams, str(tmp_path / "target"))
        return job(*streams, str(tmp_path / "target"))

    monkeypatch.setattr(Draft, "publish", publish_with_crashes)
    return run


def totals(sales, get_group_keys) -> list[tuple]:
    """Aggregate sale count, units and rounded amount for each key returned by ``get_group_keys``."""
    groups = defaultdict(list)
    for row in sales:
        for key in get_group_keys(dict(zip(SALE_RECORDS.columns, row))):
            groups[key].append(row[-2:])
    return sort_rows(
        (
            *key,
            len(group),
            sum(qty for qty, _ in group),
            sum(qty * price for qty, price in group).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            ),
        )
        for key, group in groups.items()
    )


def test_feed_records_are_loaded_exactly_once(with_crashes, awkward):
    outcome_counts = Counter(
        sql_rows(
            awkward,
            f"{FEED_CTES} SELECT logged_at::DATE, if(reject_reason IS NULL, dml, '') FROM judged",
        )
    )
    expected = {
        (
            day,
            *(
                outcome_counts[day, outcome]
                for outcome in ("INSERT", "UPDATE", "DELETE", "")
            ),
        )
        for day, _ in outcome_counts
    }
    assert rows(with_crashes(load_feed, SALE_FEED)) == sort_rows(expected)


def test_corrections_keep_sales_table_and_totals_consistent(
    with_crashes, spark, awkward, tmp_path
):
    initial_df = open_source(spark, awkward)["sale_records"]
    daily_totals_df = with_crashes(
        lambda feed, target: apply_corrections(feed, initial_df, target), SALE_FEED
    )
    assert rows(daily_totals_df) == totals(
        sql_rows(awkward, MERGE_SALE_FEED), lambda record: [(record["sold_at"].date(),)]
    )
    stored_df = SALES_TABLE.read(open_snapshot(spark, str(tmp_path / "target")))
    assert_matches_sql(stored_df.select(SALE_RECORDS.columns), awkward, MERGE_SALE_FEED)


def test_cube(with_crashes, spark, awkward):
    cube_df = with_crashes(
        lambda sales, target: maintain_cube(sales, open_source(spark, awkward), target),
        SALE_RECORDS,
    )
    assert_matches_sql(
        cube_df,
        awkward,
        STAR
        + build_cube_sql(
            "counted", "type_name, category_id, channel_name, month, year"
        ),
    )


def test_category_windows(with_crashes, spark, awkward):
    category_by_product = {
        product[0]: product[1] for product in EDGE_CASE_DATASET["products"]
    }

    def get_window_keys(record: dict) -> list[tuple]:
        window_starts = [
            record["sold_at"].date() - timedelta(days=offset) for offset in range(7)
        ]
        return [
            (category_by_product[record["product_id"]], start)
            for start in window_starts
            if record["product_id"] in category_by_product
        ]

    source = open_source(spark, awkward)
    result = with_crashes(
        lambda sales, target: maintain_category_windows(sales, source, target),
        SALE_RECORDS,
    )
    assert rows(result) == totals(EDGE_CASE_DATASET["sale_records"], get_window_keys)


def test_late_login_reclassifies_earlier_sales_as_online(with_crashes):
    channel_by_customer = defaultdict(
        lambda: "Loja Física",
        {login[1]: "Loja Virtual" for login in EDGE_CASE_DATASET["logins"]},
    )

    def get_channel_month_keys(record: dict) -> list[tuple]:
        return [
            (
                channel_by_customer[record["customer_id"]],
                record["sold_at"].year,
                record["sold_at"].month,
            )
        ]

    assert rows(with_crashes(maintain_channel_totals, SALE_RECORDS, LOGINS)) == totals(
        EDGE_CASE_DATASET["sale_records"], get_channel_month_keys
    )


def test_trips(with_crashes):
    def get_trip_keys(record: dict) -> list[tuple]:
        timestamps = sorted(
            row[4]
            for row in EDGE_CASE_DATASET["sale_records"]
            if row[1] == record["customer_id"]
        )
        start = end = record["sold_at"]
        for earlier, later in zip(reversed(timestamps), timestamps):
            start = (
                min(start, earlier)
                if start - earlier <= timedelta(minutes=30)
                else start
            )
            end = max(end, later) if later - end <= timedelta(minutes=30) else end
        return [(record["customer_id"], start, end)]

    assert rows(with_crashes(maintain_trips, SALE_RECORDS)) == totals(
        EDGE_CASE_DATASET["sale_records"], get_trip_keys
    )


def test_late_sale_merges_trips_that_started_months_apart(large, tmp_path):
    def make_sales(*days: int) -> list[tuple]:
        return [sale(day, datetime(2025, 1, 1) + timedelta(days=day)) for day in days]

    def run() -> list[tuple]:
        sales_stream = read_file_stream(large, SALE_RECORDS, str(tmp_path / "in"))
        trips_df = maintain_trips(
            sales_stream, str(tmp_path / "trips"), gap=timedelta(days=2)
        )
        return rows(trips_df.select("started_at", "sale_count"))

    (tmp_path / "in").mkdir()
    assert run() == []
    write_rows(
        tmp_path / "in" / "first.parquet",
        SALE_RECORDS,
        make_sales(*range(0, 102, 2), 104),
    )
    assert run() == [(datetime(2025, 1, 1), 51), (datetime(2025, 4, 15), 1)]
    write_rows(tmp_path / "in" / "late.parquet", SALE_RECORDS, make_sales(102))
    assert run() == [(datetime(2025, 1, 1), 53)]


def count_parquet_rows(directory: Path) -> int:
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))


def test_small_batches_update_large_trips_table_incrementally(
    spark, frugal, medium_data, tmp_path
):
    def run(session, target: str):
        sales_stream = read_file_stream(session, SALE_RECORDS, str(tmp_path / "in"))
        return maintain_trips(sales_stream, str(tmp_path / target)).toArrow()

    sales = sql_rows(medium_data, "FROM sale_records ORDER BY hash(sale_id)")
    write_rows(tmp_path / "in" / "most.parquet", SALE_RECORDS, sales[40:])
    run(frugal, "stepwise")
    initial_row_count = count_parquet_rows(tmp_path / "stepwise")
    for batch_index, late_sales in enumerate([sales[:30], sales[30:40]]):
        write_rows(
            tmp_path / "in" / f"late-{batch_index}.parquet", SALE_RECORDS, late_sales
        )
        result = run(frugal, "stepwise")
    assert_same_table(result, run(spark, "at once"))
    assert count_parquet_rows(tmp_path / "stepwise") <= initial_row_count + 2 * 40


def test_small_correction_batches_have_low_write_amplification(
    frugal, medium_data, tmp_path
):
    feed_rows = sql_rows(
        medium_data, "FROM sale_feed WHERE sale_id % 40 = 0 ORDER BY log_id"
    )
    for part in range(2):
        write_rows(tmp_path / "in" / f"{part}.parquet", SALE_FEED, feed_rows[part::2])
    source = open_source(frugal, medium_data)
    target = tmp_path / "target"
    apply_corrections(
        read_file_stream(frugal, SALE_FEED, str(tmp_path / "in"), 1),
        source["sale_records"],
        str(target),
    )

    assert (
        count_parquet_rows(target / SALES_TABLE.name) == source["sale_records"].count()
    )
    assert 0 < count_parquet_rows(target / SALES_TABLE.journal) <= 2 * len(feed_rows)
    expected_df = merge_sale_feed(
        frugal, source.replace(sale_feed=source["sale_feed"].filter("sale_id % 40 = 0"))
    )
    assert_same_table(
        SALES_TABLE.read(open_snapshot(frugal, str(target))).drop("period").toArrow(),
        expected_df.toArrow(),
    )


def test_first_login_reads_offline_months_with_partition_pruning(
    frugal, medium_data, tmp_path, monkeypatch
):
    def run() -> list[tuple]:
        streams = (
            read_file_stream(frugal, table, str(tmp_path / table.name))
            for table in (SALE_RECORDS, LOGINS)
        )
        grouped_by_channel = maintain_channel_totals(
            *streams, str(tmp_path / "target")
        ).groupBy("channel_name")
        return rows(grouped_by_channel.sum("sale_count"))

    def read_and_record_count(snapshot: Snapshot, name: str, partitions=None):
        df = original_read(snapshot, name, partitions)
        read_row_counts.extend(
            [df.count()] if name == OFFLINE_MONTHS.name and partitions else []
        )
        return df

    sales = sql_rows(medium_data, "FROM sale_records")
    read_row_counts = []
    original_read = Snapshot.read
    (early_customer_id, early_sale_count), (late_customer_id, late_sale_count) = (
        Counter(row[1] for row in sales).most_common(2)
    )
    write_rows(tmp_path / "sale_records" / "all.parquet", SALE_RECORDS, sales)
    write_rows(
        tmp_path / "logins" / "early.parquet", LOGINS, [("made up", early_customer_id)]
    )
    run()
    initial_row_count = count_parquet_rows(tmp_path / "target")

    write_rows(
        tmp_path / "logins" / "late.parquet",
        LOGINS,
        [("made up too", late_customer_id)],
    )
    monkeypatch.setattr(Snapshot, "read", read_and_record_count)
    assert run() == [
        ("Loja Física", len(sales) - early_sale_count - late_sale_count),
        ("Loja Virtual", early_sale_count + late_sale_count),
    ]
    assert (
        0 < sum(read_row_counts) < initial_row_count / 10
        and count_parquet_rows(tmp_path / "target") < 1.05 * initial_row_count
    )
    offline_df = OFFLINE_MONTHS.read(open_snapshot(frugal, str(tmp_path / "target")))
    assert offline_df.filter(
        f"customer_id IN ({early_customer_id}, {late_customer_id})"
    ).isEmpty()
