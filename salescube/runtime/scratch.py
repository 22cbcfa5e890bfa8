"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from salescube.runtime.files import Folder, TemporaryFolder
from salescube.runtime.sizing import input_bytes

_SPARK_FILES = ("part-", "_SUCCESS", "_temporary")
_MANY_FILES, _TINY_FILE_BYTES = 64, 4096

_application_folders: dict[str, TemporaryFolder] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salescube-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, target: str | None, prefix: str) -> str:
    """Return ``target`` if given, otherwise a unique shared folder path whose name starts with ``prefix``."""
    if target:
        return str(target).rstrip("/")
    return f"{shared_folder(spark)}/salescube/{prefix}-{uuid.uuid4().hex}"


def overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites the whole table at ``path``. Raises if the path holds non-Spark files."""
    allowed_prefixes = (*_SPARK_FILES, *(f"{column}=" for column in partition_by[:1]))
    unexpected = [
        name
        for name in Folder(df.sparkSession, path).names()
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not a table that may be replaced: it holds {unexpected[0]}"
        )
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary table that is kept until the application or :func:`temporary_scope` ends.

    The table truncates lineage and survives executor loss. Unlike a checkpoint, it supports column
    pruning and has an accurate size, which later joins check before broadcasting it. Small results that
    a wide shuffle spreads over many files are compacted, as per-file overhead would inflate that size.
    """
    folder = _scope.get() or _application_folder(df.sparkSession)
    table = write_table(df, f"{folder.path}/{uuid.uuid4().hex}")
    num_files = len(table._jdf.inputFiles())
    if (
        num_files > _MANY_FILES
        and (size_bytes := input_bytes(table)) < num_files * _TINY_FILE_BYTES
    ):
        compacted = table.coalesce(
            math.ceil(size_bytes / (_MANY_FILES * _TINY_FILE_BYTES))
        )
        return write_table(compacted, f"{folder.path}/{uuid.uuid4().hex}")
    return table


@contextmanager
def temporary_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread materialized inside the block. Required for long-running jobs."""
    folder = TemporaryFolder(spark, f"{shared_folder(spark)}/salescube")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(
            spark, f"{shared_folder(spark)}/salescube"
        )
    return _application_folders[app_id]
