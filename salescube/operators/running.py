"""Running totals and ranks that avoid sorting an entire table or hot key in a single task.

Rows are range-partitioned by sort order. Each range evaluates its own window, offset by the totals
of the preceding ranges, which number in the thousands at most. The input is read more than once, so
materialize it first if it is expensive to compute.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from salescube.operators.skew import salt_buckets_per_key, with_range_bucket
from salescube.runtime.scratch import materialize
from salescube.runtime.sizing import is_small

_RANGE = "_range"
_WINDOWS_PER_CHUNK = 32


def running_totals(
    df: DataFrame, order: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add a global cumulative sum column for each named value, including the current row.

    ``order`` is ascending and must be unique; the values must be numeric and non-null.
    """
    bucketed = with_range_bucket(df, order, _RANGE)
    per_range = bucketed.groupBy(_RANGE).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    range_totals = sorted(per_range.collect())
    window = (
        Window.partitionBy(_RANGE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def get_range_offset(name: str) -> Column:
        with decimal.localcontext(prec=38):
            prefix_sums = accumulate(row[name] for row in range_totals)
            offsets = {
                row[_RANGE]: str(offset)
                for row, offset in zip(range_totals[1:], prefix_sums)
            }
        serialized = ",".join(
            offsets.get(range_id, "null")
            for range_id in range(max(offsets, default=0) + 1)
        )
        return get(
            from_json(
                lit(f"[{serialized}]"), ArrayType(per_range.schema[name].dataType)
            ),
            col(_RANGE),
        )

    results = {
        name: _null_safe_add(get_range_offset(name), F.sum(value).over(window))
        for name, value in values.items()
    }
    return bucketed.withColumns(results).drop(_RANGE)


def trailing_medians(
    df: DataFrame, order: Sequence[Column | str], value: str, preceding: int
) -> DataFrame:
    """Add the rolling lower ``median`` of ``value`` over each row and the ``preceding`` rows before it.

    Rows are numbered and split into overlapping chunks, each including the tail of the previous chunk.
    """
    chunk_size = _WINDOWS_PER_CHUNK * (preceding + 1)
    primary_chunk, overlap_chunk = (
        floor((col("_number") + shift) / chunk_size) for shift in (0, preceding)
    )
    numbered = running_totals(df, order, _number=lit(1))
    chunked = numbered.withColumn(
        _RANGE, explode(array_distinct(array(primary_chunk, overlap_chunk)))
    )
    window = Window.partitionBy(_RANGE).orderBy("_number").rowsBetween(-preceding, 0)
    windowed = chunked.withColumn(
        "_values", sort_array(collect_list(value).over(window))
    )
    median = expr("get(_values, int((size(_values) - 1) div 2)) AS median")
    return windowed.filter(col(_RANGE) == primary_chunk).select(*df.columns, median)


def _null_safe_add(one: Column, other: Column) -> Column:
    return coalesce(one, lit(0)) + coalesce(other, lit(0))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or all following rows, excluding the current row."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    later: bool = False

    def over(
        self, keys: Sequence[str], order: Sequence[str], value: Column | None = None
    ) -> Column:
        # Spark recomputes an unbounded following frame for every row, so reverse the sort order instead.
        direction = desc if self.later else asc
        window = (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(self.value if value is None else value).over(window)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over preceding rows, which is zero for the first row."""
    return RunningAggregate(F.sum, _null_safe_add, value)


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over following rows, which is zero for the last row."""
    return RunningAggregate(F.sum, _null_safe_add, value, later=True)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum non-null value over preceding rows."""
    return RunningAggregate(F.max, greatest, value)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum non-null value over following rows."""
    return RunningAggregate(F.min, least, value, later=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, like a window function, but with hot keys split across tasks.

    ``order`` is ascending and must be unique within a key. Null is treated as a regular key value.
    """
    num_salts = None if is_small(df) else salt_buckets_per_key(df, keys)
    if num_salts is None:
        return df.withColumns(
            {
                name: agg.combine(agg.over(keys, order), lit(None))
                for name, agg in aggregates.items()
            }
        )

    is_hot = num_salts > 1
    bucketed = with_range_bucket(df, [*keys, *order], _RANGE, among=is_hot)
    offset_columns = [
        agg.over(keys, [_RANGE], col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    range_offsets = (
        bucketed.filter(is_hot)
        .groupBy(*keys, _RANGE)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            struct(*keys, _RANGE).alias("_piece"),
            struct(*offset_columns).alias("_carried"),
        )
    )
    # Safe to broadcast: one row per hot key and range, so at most twice the number of ranges.
    return (
        bucketed.withColumns(
            {name: agg.over([*keys, _RANGE], order) for name, agg in aggregates.items()}
        )
        .join(broadcast(range_offsets), struct(*keys, _RANGE) == col("_piece"), "left")
        .withColumns(
            {
                name: agg.combine(col(name), col("_carried")[name])
                for name, agg in aggregates.items()
            }
        )
        .drop(_RANGE, "_piece", "_carried")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    counted = with_running_aggregates(df, keys, order, **{name: sum_before(lit(1))})
    return counted.withColumn(name, col(name) + 1)


def counts_below(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """For each key and distinct ``value``, count the key's rows with a smaller value as ``below``."""
    return with_running_aggregates(
        _value_counts(df, keys, value), keys, [value], below=sum_before(col("tally"))
    ).drop("tally")


def medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each key's exact ``median``, using the lower middle value for even counts."""
    frequency = col("tally")
    cumulative = with_running_aggregates(
        _value_counts(df, keys, value),
        keys,
        [value],
        below=sum_before(frequency),
        above=sum_after(frequency),
    )
    lower_half = cumulative.filter(col("below") < frequency + col("above"))
    return lower_half.groupBy(*keys).agg(F.max(value).alias("median"))


def _value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    counts = df.groupBy(*keys, value).agg(count("*").alias("tally"))
    return counts if is_small(df) else materialize(counts)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number as ``place``.

    Spark applies the limit before and after the shuffle, so each task shuffles few rows even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
