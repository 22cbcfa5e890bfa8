"""Shared Spark helpers for corpus operators: input tables, document keys and intermediate results."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from salescube.operators.joins import lookup_join
from salescube.runtime.scratch import materialize, temporary_scope

DOCUMENT_KEY_SCHEMA = "struct<doc_id: long, digest: long>"
NULL_ID_SENTINEL = (1 << 63) - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of config values saved by in-progress writes. The first entry is the user's original setting.
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_conf_lock = threading.Lock()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet table from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_key() -> Column:
    """Build a key that identifies a document even if its ID is null or duplicated. Keys sort by ID, nulls last."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return struct(doc_id, xxhash64("text")).cast(DOCUMENT_KEY_SCHEMA)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), body)[0]


def with_struct_fields(docs_df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, overwriting any input column of the same name."""
    temp_col = temp_column_name()
    docs_df = docs_df.withColumn(temp_col, struct_col)
    return docs_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in docs_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_document_results(
    docs_df: DataFrame, results_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``results_df`` as a struct column, matching its ``id`` to the document key (null if unmatched)."""
    struct_df = results_df.select(struct(*results_df.columns).alias(output_col))
    join_key = temp_column_name()
    return (
        docs_df.withColumn(join_key, document_key())
        .join(struct_df, col(join_key) == col(output_col)["id"], "left")
        .drop(join_key)
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table in the shared folder and clean up its shuffle files.

    The shuffle files are never read again and can be larger than the corpus.
    """
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's materialized tables on exit. Yield a function that materializes in the outer scope instead."""
    outer_context = copy_context()
    with temporary_scope(spark):
        yield partial(outer_context.run, stored)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    with _cleanup_conf_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_conf_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_cleanup_settings[spark].pop())


def flag_outside_largest_component(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Add ``component`` to (``group``, ``id``) rows and flag those ``outside`` their group's largest component.

    Members of the same component need no comparison, so any pair that could merge components includes
    a flagged row. ``components_df`` holds (node, component); IDs missing from it are treated as singletons.
    """
    labelled_df = members_df.join(components_df.toDF("id", "component"), "id", "left")
    labelled_df = labelled_df.withColumn("component", coalesce("component", "id"))
    sizes_df = labelled_df.groupBy("group", "component").count()
    largest_df = sizes_df.groupBy("group").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    joined_df = lookup_join(
        labelled_df, largest_df, "group", like=members_df, spread_by=["id"]
    )
    return joined_df.withColumn("outside", col("component") != col("largest")).drop(
        "largest"
    )
