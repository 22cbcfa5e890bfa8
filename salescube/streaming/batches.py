"""Exactly-once micro-batch writes to a set of published tables.

Late-arriving sales must never be dropped, so watermarks cannot be used to bound streaming state.
State that grows with the data is therefore stored in the tables rather than on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salescube.runtime.actions import create_literal_df
from salescube.runtime.scratch import temporary_scope
from salescube.sources.snapshots import Draft, Snapshot, open_snapshot
from salescube.tables import Table


def read_file_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def run_batches(
    stream_df: DataFrame,
    target: str,
    process_batch: Callable[[Draft, DataFrame], None],
    every: str | None = None,
) -> Snapshot:
    """Apply each micro-batch to the tables at ``target`` and return the latest snapshot.

    The query ends once all available files are processed, or runs until stopped if ``every`` sets a
    trigger interval (e.g. '1 minute'). The batch ID is committed atomically with the batch's changes,
    so replays after a restart are idempotent. Streaming aggregations emit only their updated rows.
    """
    spark = stream_df.sparkSession

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = open_snapshot(batch_df.sparkSession, target).draft()
        if draft.notes.get("batch", -1) > batch_id:
            raise RuntimeError(
                f"the tables at {target} are ahead of the stream's checkpoint"
            )
        if draft.notes.get("batch") == batch_id:
            # Consume the replayed batch anyway: Spark only saves aggregation state when the batch is read.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_scope(spark):
            process_batch(draft, batch_df)
        draft.compact()
        draft.notes["batch"] = batch_id
        draft.publish()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{target}/_checkpoint"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.foreachBatch(commit_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if "batch" not in open_snapshot(spark, target).notes:
        # No data has arrived yet; commit an empty batch so that the tables exist for readers.
        commit_batch(create_literal_df(spark, [], stream_df.schema), -1)
    return open_snapshot(spark, target)
