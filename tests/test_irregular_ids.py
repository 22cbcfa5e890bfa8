"""Test large sales loads where even the unmatched IDs and multi-type products exceed the broadcast threshold."""

import duckdb
import pytest

from salescube.jobs import JOBS
from salescube.operators.joins import split_by_keys
from salescube.reports import sql as reports_sql
from salescube.sources.schemas import DATABASE_TABLES
from tests.comparison import rows
from tests.test_large_dimensions import SALE_COPIES, assert_sales_not_shuffled

IRREGULAR_COUNT = 2000


def write_irregular_dataset(corner: str, folder) -> str:
    """Write the minimal dataset plus a hot product key and rare sales with unmatched IDs or two-type products."""
    new_id_expr = "1000000 + 7919 * range"
    sale_overrides = "2000000 + range AS sale_id, 999999 AS employee_id"
    extra_row_specs = {
        "products": [
            ("999999 AS product_id", 1),
            (f"{new_id_expr} AS product_id", IRREGULAR_COUNT),
        ],
        "employees": [("999999 AS employee_id", 1)],
        "product_variants": [
            (
                f"{new_id_expr} AS product_id, {new_id_expr} AS item_id, '{kind}' AS kind",
                IRREGULAR_COUNT,
            )
            for kind in ("food", "clothing")
        ],
        "sale_records": [
            (
                f"{sale_overrides}, if(range < {2 * IRREGULAR_COUNT}, {new_id_expr}, 999999) AS product_id",
                2 * SALE_COPIES,
            ),
            (
                f"3000000 + range AS sale_id, {new_id_expr} AS employee_id, 999999 + range % 2 AS product_id",
                IRREGULAR_COUNT,
            ),
        ],
    }
    for table in DATABASE_TABLES:
        base_query = f"SELECT * FROM '{corner}/{table.name}.parquet'"
        extra_queries = (
            f"SELECT t.* REPLACE ({overrides}) FROM ({base_query} LIMIT 1) t, range({count})"
            for overrides, count in extra_row_specs.get(table.name, [])
        )
        duckdb.sql(" UNION ALL ".join([base_query, *extra_queries])).write_parquet(
            f"{folder}/{table.name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def untidy(corner, tmp_path_factory) -> str:
    return write_irregular_dataset(corner, tmp_path_factory.mktemp("untidy"))


def test_split_by_keys_preserves_rows_and_selects_all_matching_or_null_keys(spark):
    input_df = spark.range(6000).selectExpr(
        "int(nullif(id % 3000, 7)) AS one", "nullif(id % 1000, 8) AS two"
    )
    keys_by_column = {
        "one": spark.range(100, 200).toDF("one"),
        "two": spark.range(0).toDF("two"),
    }
    candidates_df, remaining_df = split_by_keys(input_df, keys_by_column)
    assert rows(candidates_df.union(remaining_df)) == rows(input_df)
    assert remaining_df.filter(
        "one BETWEEN 100 AND 199 OR one IS NULL OR two IS NULL"
    ).isEmpty()
    assert candidates_df.count() < 600


def test_publish_sql_tables(spark, untidy):
    assert_sales_not_shuffled(
        spark, untidy, JOBS["publish_sql_tables"], reports_sql.PUBLISH_SQL_TABLES
    )
