"""Detect hot keys and compute range boundaries to split skewed groups across tasks.

Sampling only affects partitioning. The hot keys and boundaries are embedded in the plan as literals,
so a retried task partitions its rows identically, and results never depend on the sample.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from salescube.runtime.sizing import is_small, shuffle_partition_count

# Buckets are hash-partitioned across tasks, so several per task are needed to balance the load.
_PIECES_PER_TASK = 4
_MAX_PIECES = 16_384
_SAMPLE_PER_PIECE = 32
_SEED = 20
_POSITION = "_position"


def salt_buckets_per_key(
    rows: DataFrame, keys: Sequence[str], num_tasks: int = 0
) -> Column | None:
    """Return an expression for each key's number of salt buckets, or None if no key is hot.

    A key is hot if it alone would fill half a task, so hot keys number in the thousands at most.
    Each gets buckets in proportion to its row count, and every other key gets one. Pass ``num_tasks``
    if the task count may exceed the initial number of shuffle partitions.
    """
    return _estimate_salt_buckets(rows, [keys], num_tasks)[0]


class HotKeys:
    """Lazily computes :func:`salt_buckets_per_key` for several columns of a table from a single sample."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._rows = rows
        self._keys = [[column] for column in columns]

    @cached_property
    def _found(self) -> list[Column | None]:
        return _estimate_salt_buckets(self._rows, self._keys)

    def pieces(self, keys: list[str]) -> Column | None:
        return (
            self._found[self._keys.index(keys)]
            if keys in self._keys
            else salt_buckets_per_key(self._rows, keys)
        )


def _estimate_salt_buckets(
    rows: DataFrame, key_lists: Sequence[Sequence[str]], num_tasks: int = 0
) -> list[Column | None]:
    num_buckets = _bucket_count(rows, num_tasks)
    # Cast so that the expression gives the same hashes on a table that stores the keys in narrower types.
    hash_exprs = [
        xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
        for keys in key_lists
    ]
    sample = _sample(
        rows.select(array(*hash_exprs).alias("digests")),
        num_buckets * _SAMPLE_PER_PIECE,
    )
    sampled_keys = sample.select(posexplode("digests")).select(
        struct("pos", "col").alias("key")
    )
    counts = sampled_keys.rollup("key").count().orderBy(desc("count"), "key")
    top_counts = dict(counts.limit(len(hash_exprs) * (num_buckets // 2) + 1).collect())
    sample_size = top_counts.pop(None, 0) / len(hash_exprs)

    hot_keys = [defaultdict(list) for _ in hash_exprs]
    for (index, key_hash), count in top_counts.items():
        buckets_needed = num_buckets * count / sample_size
        if count > 1 and buckets_needed > _PIECES_PER_TASK / 2:
            hot_keys[index][4 ** math.ceil(math.log(buckets_needed, 4) + 1)].append(
                key_hash
            )
    return [
        (
            coalesce(
                *(
                    when(hash_expr.isin(hashes), n)
                    for n, hashes in by_salt_count.items()
                ),
                lit(1),
            )
            if by_salt_count
            else None
        )
        for hash_expr, by_salt_count in zip(hash_exprs, hot_keys)
    ]


def with_range_bucket(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    among: Column | None = None,
) -> DataFrame:
    """Add a 0-based bucket id that splits ``order`` into consecutive ranges of roughly equal row count.

    If ``among`` is given, only rows matching that predicate get a bucket, and the others get null. Rows
    that tie on ``order`` share a bucket, so end ``order`` with a unique column.
    """
    among = lit(True) if among is None else among
    columns = [col(column) if isinstance(column, str) else column for column in order]
    bucketed = rows.withColumn(
        _POSITION,
        struct(*(column.alias(f"column_{i}") for i, column in enumerate(columns))),
    )
    boundaries = _range_boundaries(bucketed.filter(among).select(_POSITION))
    pivot_schema = ArrayType(bucketed.schema[_POSITION].dataType)

    # Binary search with one projection per level, which supports codegen; a lambda would be interpreted.
    bucket_id = col(name)
    bucketed = bucketed.withColumn(name, when(among, 0))
    for stride in (
        1 << level for level in reversed(range(len(boundaries).bit_length()))
    ):
        pivots = from_json(
            lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"), pivot_schema
        )
        above_pivot = when(get(pivots, bucket_id) < col(_POSITION), 1).otherwise(0)
        bucketed = bucketed.withColumn(name, bucket_id * 2 + above_pivot)
    return bucketed.drop(_POSITION)


def _range_boundaries(sort_keys: DataFrame) -> list[str]:
    """Return approximate quantiles of the sort keys as JSON strings, in ascending order and at most one per bucket."""
    parallelism = sort_keys.sparkSession.sparkContext.defaultParallelism
    num_buckets = (
        min(parallelism, _MAX_PIECES)
        if is_small(sort_keys)
        else _bucket_count(sort_keys)
    )
    sample_size = num_buckets * _SAMPLE_PER_PIECE
    sample = (
        _sample(sort_keys, sample_size).orderBy(xxhash64(_POSITION)).limit(sample_size)
    )
    sorted_sample = sample.agg(sort_array(collect_list(_POSITION)).alias("drawn"))
    boundaries_sql = (
        f"filter(drawn, (_, i) -> (i + 1) % ceil(size(drawn) / {num_buckets}) = 0)"
    )
    [(boundaries,)] = sorted_sample.selectExpr(
        f"transform({boundaries_sql}, cut -> to_json(cut))"
    ).collect()
    return boundaries


def _bucket_count(rows: DataFrame, num_tasks: int = 0) -> int:
    return min(
        _PIECES_PER_TASK * max(num_tasks, shuffle_partition_count(rows.sparkSession)),
        _MAX_PIECES,
    )


def _sample(rows: DataFrame, size: int) -> DataFrame:
    if is_small(rows):
        return rows
    return rows.sample(min(1.0, size / max(rows.count(), 1)), seed=_SEED)
