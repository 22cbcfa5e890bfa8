"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from salescube.operators.running import max_before, with_running_aggregates
from salescube.operators.skew import HotKeys, salt_buckets_per_key
from salescube.runtime.scratch import materialize
from salescube.runtime.sizing import is_small, is_broadcast_enabled

_SALT = "_salt"
# Bloom filter sizing, in 64-bit words. At the maximum size, more keys only raise the false positive rate.
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4
_MAX_WORDS = 1 << 21


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | HotKeys | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join a large ``df`` to a lookup ``table`` with few rows per key (inner, left, semi or anti).

    A table that passes the size check is broadcast. Otherwise hot keys are salted with a hash of
    ``spread_by`` (all columns by default), and only the lookup rows for those keys are replicated.
    Hot keys are detected from ``like`` if given: pass a plain table with the same keys, or its known
    hot keys, when ``df`` is streaming or expensive to compute.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_small(table):
        return df.join(broadcast(table), join_keys, how)
    num_salts = (
        like.pieces(join_keys)
        if isinstance(like, HotKeys)
        else salt_buckets_per_key(df if like is None else like, join_keys)
    )
    if num_salts is None:
        return df.join(table, join_keys, how)

    salted = df.withColumn(_SALT, pmod(F.hash(*(spread_by or df.columns)), num_salts))
    replicated = table.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*join_keys, _SALT], how).drop(_SALT)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` to the keys in ``keys_df`` to reduce the shuffle in a later join.

    All matching rows are kept, usually with few false positives, and ``df`` is not shuffled. If the keys
    are too large to broadcast, a bounded-size Bloom filter is used instead, which reads ``keys_df`` twice.
    """
    keys = keys_df.select(key)
    if is_small(keys):
        return df.join(broadcast(keys), key, "left_semi")
    if not is_broadcast_enabled(df.sparkSession):
        return df
    bloom_words, join_condition, might_contain = _bloom_filter(df, keys, key)
    return df.join(broadcast(bloom_words), join_condition & might_contain, "left_semi")


def split_by_keys(
    df: DataFrame, key_tables: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows where any key is null or may be in ``key_tables``, and the rest.

    As in :func:`prefilter_by_keys`, the keys of each ``{key column: table}`` entry are broadcast as a
    bounded-size Bloom filter.
    """
    flagged = df.withColumn("_suspect", lit(False))
    for key, table in key_tables.items():
        bloom_words, join_condition, might_contain = _bloom_filter(df, table, key)
        is_candidate = (
            col("_suspect") | col(key).isNull() | coalesce(might_contain, lit(False))
        )
        flagged = flagged.join(broadcast(bloom_words), join_condition, "left").select(
            *df.columns, is_candidate.alias("_suspect")
        )
    return flagged.filter("_suspect").drop("_suspect"), flagged.filter(
        "NOT _suspect"
    ).drop("_suspect")


def _bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, Column, Column]:
    """Build a Bloom filter and return its words, the key-to-word join condition and the membership predicate."""
    [num_keys] = keys_df.agg(approx_count_distinct(xxhash64(key))).first()
    # Cast to a common type, since equal keys only hash equally if their types match.
    typed_key = col(key).cast(
        df.select(key).union(keys_df.select(key)).schema[key].dataType
    )
    word_index = pmod(
        xxhash64(typed_key), lit(min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS))
    )
    bit_positions = (
        shiftright(F.hash(typed_key), 6 * n).bitwiseAND(63)
        for n in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions),
    )
    bloom_words = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return (
        bloom_words,
        word_index == col("_word"),
        mask.bitwiseAND(bitwise_not("_bits")) == 0,
    )


def with_true_size(table: DataFrame) -> DataFrame:
    """Materialize a narrow projection of large tables if needed, so that :func:`lookup_join` sees its actual size."""
    return (
        materialize(table)
        if is_broadcast_enabled(table.sparkSession) and not is_small(table)
        else table
    )


def star_join(cells: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Join aggregated cells to each dimension in ``{key column: dimension}``.

    Cells with no matching dimension row are dropped. Aggregation has already reduced skew, so keys are not salted.
    """
    for key, dimension in dimensions.items():
        cells = cells.join(
            broadcast(dimension) if is_small(dimension) else dimension, key
        )
    return cells


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_order: tuple[str, str],
    state_order: tuple[str, str],
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time, with nulls if there is none.

    Each order names a time column and an integer tiebreaker that is unique within a key. Among states
    with the same time, the highest tiebreaker is used. Both sides are unioned into one timeline to
    avoid a per-key cross product.
    """
    (event_time, event_id), (state_time, state_id) = event_order, state_order
    state_columns = [
        state_time,
        state_id,
        *(c for c in states.columns if c not in (key, *state_order)),
    ]

    def build_sort_columns(time: str, tiebreaker: str, is_event: bool) -> list:
        return [
            col(time).alias("_time"),
            lit(is_event).alias("_is_event"),
            col(tiebreaker).alias("_id"),
        ]

    timeline = events.select(
        "*", *build_sort_columns(event_time, event_id, True)
    ).unionByName(
        states.select(
            key,
            struct(*state_columns).alias("_state"),
            *build_sort_columns(state_time, state_id, False),
        ),
        allowMissingColumns=True,
    )
    matched = with_running_aggregates(
        timeline,
        [key],
        ["_time", "_is_event", "_id"],
        _latest=max_before(col("_state")),
    )
    return matched.filter("_is_event").select(*events.columns, "_latest.*")
