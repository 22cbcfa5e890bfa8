"""Incremental table maintenance whose cost scales with the size of the change, not the size of the table."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from salescube.functions.measures import COUNTED_MEASURES, sums
from salescube.runtime.actions import union_by_name
from salescube.runtime.scratch import materialize
from salescube.runtime.sizing import input_bytes, is_small
from salescube.sources.snapshots import Draft, Snapshot

# Integer partition column of maintained tables: a month as yyyymm, a year, or a key bucket.
PERIOD_COLUMN = "period"

# Compact a journal once it exceeds this fraction of its base table's size in bytes.
_JOURNAL_COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class JournalledTable:
    """A merge-on-read table, partitioned by ``period`` and unique on ``key``, with an append-only change journal.

    The journal holds deleted (``sign`` -1) and inserted (1) rows and is applied at read time. It is
    compacted into the base partitions once it exceeds a fixed fraction of their size, which bounds
    write amplification however small the batches are.
    """

    name: str
    key: tuple[str, ...]

    @property
    def journal(self) -> str:
        return f"{self.name}_journal"

    def create(self, draft: Draft, df: DataFrame) -> None:
        """Create the table from ``df``, with an empty journal."""
        draft.create(self.name, df.schema, PERIOD_COLUMN)
        draft.append(self.name, repartition_for_write(df, self.key))
        self._start_journal(draft)

    def read(
        self,
        snapshot: Snapshot,
        periods: Collection[int] | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current rows, optionally pruned to ``periods`` and filtered on their keys by ``narrow``."""
        base_df = narrow(snapshot.read(self.name, periods))
        if not self._has_changes(snapshot):
            return base_df
        journal = snapshot[self.journal]
        changes = net_signed_rows(
            narrow(
                journal
                if periods is None
                else journal.filter(col(PERIOD_COLUMN).isin(*periods))
            )
        )
        return union_by_name(
            [drop_changed_rows(base_df, changes, self.key), get_added_rows(changes)]
        )

    def record(self, draft: Draft, changes: DataFrame) -> DataFrame:
        """Append signed rows to the journal, compact it if needed, and return the rows as written."""
        written_df = draft.append(self.journal, changes)
        if input_bytes(draft[self.journal]) > _JOURNAL_COMPACTION_RATIO * input_bytes(
            draft[self.name]
        ):
            self.fold(draft)
        return written_df

    def fold(self, draft: Draft) -> None:
        """Compact the journal: rewrite the affected partitions, then reset it."""
        if not self._has_changes(draft):
            return
        changes = materialize(net_signed_rows(draft[self.journal]))
        if periods := collect_periods(changes):
            draft.overwrite(
                self.name,
                rebuild_partitions(draft.read(self.name, periods), changes, self.key),
                periods,
            )
        self._start_journal(draft)

    def _has_changes(self, snapshot: Snapshot) -> bool:
        return self.journal in snapshot and bool(snapshot.tables[self.journal].folders)

    def _start_journal(self, draft: Draft) -> None:
        draft.create(
            self.journal, draft.read(self.name, []).withColumn("sign", lit(1)).schema
        )


def net_signed_rows(changes: DataFrame) -> DataFrame:
    """Sum the signs of identical rows and drop those that net to zero."""
    net_changes = changes.groupBy(changes.drop("sign").columns).agg(
        F.sum("sign").cast("int").alias("sign")
    )
    return net_changes.filter(col("sign") != 0)


def difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows deleted (``sign`` -1) and inserted (1) when ``new_df`` replaces ``old_df``."""
    return net_signed_rows(
        union_by_name(
            [old_df.withColumn("sign", lit(-1)), new_df.withColumn("sign", lit(1))]
        )
    )


def get_added_rows(changes: DataFrame) -> DataFrame:
    return changes.filter(col("sign") > 0).drop("sign")


def drop_changed_rows(
    base_df: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    keys_df = changes.select(PERIOD_COLUMN, *key_columns)
    return base_df.join(
        broadcast(keys_df) if is_small(keys_df) else keys_df,
        keys_df.columns,
        "left_anti",
    ).select(base_df.columns)


def rebuild_partitions(
    base_df: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Apply net changes to the base partitions and return the result, ready to write."""
    unchanged_df = drop_changed_rows(base_df, changes, key_columns)
    if is_small(changes):
        # Unchanged rows are already in file order, so they don't need a shuffle.
        return union_by_name(
            [unchanged_df, repartition_for_write(get_added_rows(changes), key_columns)]
        )
    return repartition_for_write(
        union_by_name([unchanged_df, get_added_rows(changes)]), key_columns
    )


def repartition_for_write(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Rebalance to avoid small files and split large partitions, then sort by key to enable data skipping."""
    return df.hint("rebalance", PERIOD_COLUMN).sortWithinPartitions(
        PERIOD_COLUMN, *key_columns
    )


def collect_periods(df: DataFrame) -> list[int]:
    """Collect the sorted, distinct partition values to the driver; the calendar bounds their number."""
    return sorted(row[0] for row in df.select(PERIOD_COLUMN).distinct().collect())


def filter_by_incoming_keys(
    base_df: DataFrame, incoming_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the base rows whose key appears in ``incoming_df``, which may be evaluated more than once.

    IDs increase over time and most changes are recent, so a key range filter lets Parquet statistics skip
    much of a large table. The table is not shuffled as long as the incoming keys are small enough to broadcast.
    """
    if not is_small(base_df):
        base_df = base_df.filter(
            col(join_key).between(
                *incoming_df.agg(F.min(join_key), F.max(join_key)).first()
            )
        )
    keys_df = incoming_df.select(join_key)
    return base_df.join(
        broadcast(keys_df) if is_small(keys_df) else keys_df.distinct(),
        join_key,
        "left_semi",
    )


def transform_affected_rows(
    base_df: DataFrame,
    incoming_df: DataFrame,
    key_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``transform(base_df)``, where ``transform`` must only change rows that match an incoming key.

    When a small batch is applied to a large table, unmatched rows pass through without a shuffle.
    """
    if is_small(base_df) or not is_small(incoming_df):
        return transform(base_df)
    # Join on structs for null-safe equality, since cube cells have null keys.
    incoming_keys = broadcast(
        incoming_df.select(struct(*key_columns).alias("_touched"))
    )
    join_condition = struct(*key_columns) == col("_touched")
    return union_by_name(
        [
            base_df.join(incoming_keys, join_condition, "left_anti"),
            transform(base_df.join(incoming_keys, join_condition, "left_semi")),
        ]
    )


def append_new(
    draft: Draft, table_name: str, df: DataFrame, unique_key: str
) -> DataFrame:
    """Append and return the rows whose unique key is not yet in the table."""
    if table_name in draft:
        df = df.join(
            filter_by_incoming_keys(draft[table_name], df, unique_key),
            unique_key,
            "left_anti",
        )
    return draft.append(table_name, df)


def merge_totals(draft: Draft, table_name: str, delta: DataFrame) -> None:
    """Merge signed counts and exact sums into an aggregate table, dropping cells whose sale count nets to zero.

    All non-measure columns of ``delta`` form the key. If they include ``period``, the table is
    partitioned by it, and only the affected partitions are read and rewritten.
    """
    key_columns = [column for column in delta.columns if column not in COUNTED_MEASURES]

    def sum_by_key(*dfs: DataFrame) -> DataFrame:
        return (
            union_by_name(dfs)
            .groupBy(*key_columns)
            .agg(*sums(COUNTED_MEASURES))
            .filter(col("sale_count") != 0)
        )

    if table_name not in draft:
        draft.create(
            table_name,
            sum_by_key(delta).schema,
            PERIOD_COLUMN if PERIOD_COLUMN in key_columns else None,
        )
        draft.append(table_name, sum_by_key(delta))
    elif PERIOD_COLUMN not in key_columns:
        draft.overwrite(table_name, sum_by_key(draft[table_name], delta))
    else:
        delta = materialize(delta)
        if periods := collect_periods(delta):
            totals = transform_affected_rows(
                draft.read(table_name, periods),
                delta,
                key_columns,
                lambda base_df: sum_by_key(base_df, delta),
            )
            draft.overwrite(table_name, totals, periods)
