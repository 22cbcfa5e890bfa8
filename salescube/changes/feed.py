"""Validate and parse records from the raw sales change feed."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    struct,
    translate,
    trim,
    when,
)

from salescube.functions.dates import parse_mdy
from salescube.functions.text import NUMBER_PATTERN, is_full_match
from salescube.runtime.actions import union_by_name, together
from salescube.runtime.scratch import materialize, output_folder
from salescube.sources.schemas import SALE_FEED, SALE_RECORDS
from salescube.sources.snapshots import open_snapshot
from salescube.sources.source import SourceLike, open_source

ACCEPTED_TABLE = "accepted_lines"
QUARANTINE_TABLE = "quarantine"

DML_OPERATIONS = ("INSERT", "UPDATE", "DELETE")
SALE_VALUE_COLUMNS = [name for name in SALE_RECORDS.columns if name != "sale_id"]


def normalise_dml() -> Column:
    """Trim and uppercase ``dml``. Only ASCII is uppercased, otherwise "ınsert" would pass validation."""
    return translate(trim(coalesce("dml", lit(""))), ascii_lowercase, ascii_uppercase)


def is_delete() -> Column:
    return normalise_dml() == "DELETE"


def validate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate raw records and add a typed ``sale`` struct and a ``reject_reason`` (null if valid).

    The reason is the first validation rule that the record fails. Malformed strings never raise an error.
    """
    quantity = trim("quantity")
    price = trim("unit_price")
    sale = struct(
        "customer_id",
        "product_id",
        "employee_id",
        parse_mdy(trim("sold_at")).alias("sold_at"),
        when(
            is_full_match(quantity, "-?0*[0-9]{1,10}"), quantity.try_cast("long")
        ).alias("quantity"),
        when(
            is_full_match(price, NUMBER_PATTERN), price.try_cast("decimal(12,4)")
        ).alias("unit_price"),
    )
    reject_reason = (
        when(~normalise_dml().isin(*DML_OPERATIONS), "dml")
        .when(col("sale_id").isNull(), "sale_id")
        .when(is_delete(), None)
        .when(
            expr("customer_id IS NULL OR product_id IS NULL OR employee_id IS NULL"),
            "ids",
        )
        .when(col("sale.sold_at").isNull(), "sold_at")
        .when(col("sale.quantity").isNull(), "quantity")
        .when(col("sale.unit_price").isNull(), "unit_price")
    )
    records = feed.select(SALE_FEED.columns).distinct()
    return records.withColumn("sale", when(~is_delete(), sale)).withColumn(
        "reject_reason", reject_reason
    )


def accepted_lines(validated_feed: DataFrame) -> DataFrame:
    """Return the valid records with typed columns. For deletes, all sale columns except ``sale_id`` are null."""
    valid_records = validated_feed.filter(col("reject_reason").isNull())
    return valid_records.select(
        "log_id", normalise_dml().alias("dml"), "logged_at", "sale_id", "sale.*"
    )


def get_rejected_records(validated_feed: DataFrame) -> DataFrame:
    """Return the invalid records in their raw form, with their ``reject_reason``."""
    return validated_feed.filter(col("reject_reason").isNotNull()).drop("sale")


def get_latest_changes(valid_records: DataFrame) -> DataFrame:
    """Return the record with the highest ``log_id`` for each sale. A null ``sold_at`` marks a delete."""
    latest_values = [max_by(name, "log_id").alias(name) for name in SALE_VALUE_COLUMNS]
    return valid_records.groupBy("sale_id").agg(
        F.max("log_id").alias("log_id"), *latest_values
    )


def get_upserted_sales(changes: DataFrame) -> DataFrame:
    """Return the sales inserted or updated by ``changes``."""
    return changes.filter(col("sold_at").isNotNull()).select(SALE_RECORDS.columns)


def apply_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to ``sales``. Expects at most one change per sale."""
    return union_by_name(
        [sales.join(changes, "sale_id", "left_anti"), get_upserted_sales(changes)]
    )


def load_sale_feed(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Overwrite the accepted and quarantine tables from the feed, and return each record's validation result."""
    validated_feed = materialize(validate_feed(open_source(spark, source)["sale_feed"]))
    draft = open_snapshot(spark, output_folder(spark, target, "feed")).draft()
    together(
        spark,
        lambda: draft.overwrite(ACCEPTED_TABLE, accepted_lines(validated_feed)),
        lambda: draft.overwrite(QUARANTINE_TABLE, get_rejected_records(validated_feed)),
    )
    snapshot = draft.publish()
    return union_by_name(
        [
            snapshot[ACCEPTED_TABLE].drop("logged_at"),
            snapshot[QUARANTINE_TABLE].select("log_id", "reject_reason"),
        ]
    )
