"""Tests for reading and writing file sources, snapshots and intermediate tables."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from salescube.operators.constraints import violation_counts
from salescube.reports.standard import sales_by_employee_store, sales_by_type_category
from salescube.runtime.scratch import (
    materialize,
    shared_folder,
    temporary_scope,
    write_table,
)
from salescube.sources.delimited import read_delimited
from salescube.sources.normalised import NORMALISED_TABLES, open_normalised
from salescube.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    LOGINS,
    PRODUCTS,
    SALE_RECORDS,
)
from salescube.sources.snapshots import open_snapshot
from salescube.sources.source import open_source, scan_query, scan_table
from salescube.tables import Table, integer, optional
from salescube.warehouse.dimensions import dim_employee
from tests.comparison import rows
from tests.shops import build_minimal_dataset, write_rows

IDS = Table("ids", (optional(integer("id")),))


@pytest.mark.parametrize(
    ("text", "complaint"),
    [("1\ta\tb", "does not have 2 fields"), ("one\ta", "cannot read one")],
)
def test_read_delimited_raises_on_malformed_records(spark, tmp_path, text, complaint):
    # The input is intentionally malformed.
    (tmp_path / "lines.txt").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_delimited(spark, CATEGORIES, str(tmp_path)).collect()


def test_normalised_source_gives_same_results_and_reports_constraint_violations(
    spark, corner, tmp_path
):
    normalised_data = build_minimal_dataset() | {
        "states": [("PR", "Paraná")],
        "cities": [(1, "PR", "Maringá")],
        "addresses": [(1, "PR", 1), (2, "SP", 1), (2, "SP", 1, None)],
        "roles": [(1, "Clerk"), (2, "Lead")],
        "employee_roles": [(1, 1), (1, 2)],
        "food_items": [(1, 1), (2, 1)],
        "electronics_items": [(1, 3)],
        "clothing_items": [(1, 4)],
    }
    for table in NORMALISED_TABLES.values():
        write_rows(
            tmp_path / f"{table.name}.parquet",
            table,
            normalised_data.get(table.name, []),
        )
    for job in (sales_by_type_category, sales_by_employee_store, dim_employee):
        assert rows(job(spark, open_normalised(spark, tmp_path))) == rows(
            job(spark, corner)
        )
    source = open_source(spark, tmp_path, NORMALISED_TABLES)
    assert rows(violation_counts([NORMALISED_TABLES["addresses"]], source)) == [
        ("addresses", "foreign key", "city_id, state_code", 2),
        ("addresses", "primary key", "address_id", 2),
        ("addresses", "required", "street", 1),
    ]


def test_file_source_supports_column_projection_and_sql_queries(spark, corner):
    source = open_source(spark, corner)
    assert rows(scan_table(source, "stores", ["store_id"])) == [(1,), (2,)]
    count_df = scan_query(
        source, "SELECT count(*) AS n FROM {stores} JOIN {addresses} USING (address_id)"
    )
    assert count_df.first().n == 1


def test_draft_is_isolated_until_published_and_conflicting_publish_fails(
    spark, tmp_path
):
    first_draft, conflicting_draft = (
        open_snapshot(spark, str(tmp_path)).draft() for _ in range(2)
    )
    first_draft.append("numbers", spark.range(2))
    conflicting_draft.append("numbers", spark.range(9))
    assert "numbers" not in open_snapshot(spark, str(tmp_path))
    first_draft.publish()
    with pytest.raises(FileExistsError):
        conflicting_draft.publish()
    assert open_snapshot(spark, str(tmp_path))["numbers"].count() == 2


def test_partition_overwrite_preserves_other_partitions_and_older_versions(
    spark, tmp_path
):
    numbers_df = spark.range(6).selectExpr("id", "CAST(id % 3 AS int) AS part")
    draft = open_snapshot(spark, str(tmp_path)).draft()
    draft.create("numbers", numbers_df.schema, "part")
    draft.append("numbers", numbers_df)
    draft = draft.publish().draft()
    draft.overwrite("numbers", numbers_df.filter("id = 1"), partitions=[1, 2])
    latest = draft.publish()
    previous = open_snapshot(spark, str(tmp_path), version=1)

    assert rows(latest["numbers"]) == [(0, 0), (1, 1), (3, 0)]
    assert latest.partitions("numbers") == [0, 1]
    assert set(latest.read("numbers", [0]).inputFiles()) == set(
        previous.read("numbers", [0]).inputFiles()
    )
    assert previous["numbers"].count() == 6
    assert [directory.rpartition("/")[2] for directory in latest.unused_folders()] == [
        "part=1",
        "part=2",
    ]


def test_compaction_limits_directory_count_and_preserves_rows(spark, tmp_path):
    draft = open_snapshot(spark, str(tmp_path)).draft()
    for number in range(7):
        draft.append("numbers", spark.range(number, number + 1))
        draft.compact(most_folders=4)
        assert len(draft.tables["numbers"].folders) <= 4
    assert rows(draft.publish()["numbers"]) == [(number,) for number in range(7)]


def test_write_table_overwrites_table_but_rejects_non_table_directory(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path / "numbers"))
    assert write_table(spark.range(2), str(tmp_path / "numbers")).count() == 2
    with pytest.raises(FileExistsError, match="it holds numbers"):
        write_table(spark.range(2), str(tmp_path))


def test_open_snapshot_defaults_to_latest_version(spark, tmp_path):
    for version in range(11):
        snapshot = open_snapshot(spark, str(tmp_path))
        assert snapshot.version == version
        snapshot.draft().publish()


def test_materialize_writes_to_shared_directory(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(1)).inputFiles()
    )


def test_materialize_compacts_small_files(spark):
    df = materialize(spark.range(0, 100, numPartitions=100))
    assert (len(df.inputFiles()), df.count()) == (1, 100)


def test_temporary_scope_removes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(1))
    with temporary_scope(spark):
        scoped_path = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert scoped_path.exists()
    assert not scoped_path.exists() and outer_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
