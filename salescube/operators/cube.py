"""Data cubes in which a null dimension always means "all".

To preserve that meaning, a row with a null dimension is excluded from groupings that use the
dimension and included in all others. Spark's built-in ``cube`` would give it a cell that looks like a
subtotal, and would shuffle one copy of the input per grouping.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from salescube.functions.measures import sums
from salescube.operators.lattice import GID, Lattice
from salescube.operators.skew import salt_buckets_per_key
from salescube.runtime.actions import union_by_name
from salescube.runtime.scratch import materialize
from salescube.runtime.sizing import is_scan, is_small, task_count, task_count_for_bytes

Groupings = Iterable[Iterable[str]]

_BUCKET_COLUMN = "_route"
_BUCKETS_PER_TASK = 64
_MONEY_SCALE = 4
# Approximate hash table bytes per grouping, column and byte of Parquet input.
_MEMORY_PER_VALUE = 0.75
# Approximate hash table bytes per cell and column, doubled because a task holds both partial and final aggregates.
_MEMORY_PER_FIELD = 2 * 16
# Approximate output bytes per grouping and byte of Parquet input.
_STORAGE_RATIO_PER_GROUPING = 0.1
_OUTPUT_BYTES_PER_TASK = 1 << 30


def grand_total(fact: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row with the sum of each measure, or zeros if the fact table is empty."""
    return fact.agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in measures))


def cuboid(
    fact: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate the measures for a single grouping."""
    if not dimensions:
        return grand_total(fact, measures)
    return (
        fact.filter(_all_of(col(name).isNotNull() for name in dimensions))
        .groupBy(*dimensions)
        .agg(*sums(measures))
    )


def cube(
    fact: DataFrame,
    lattice: Lattice,
    measures: Sequence[str],
    groupings: Groupings | None = None,
    clustered: bool = False,
) -> DataFrame:
    """Return dimensions, ``gid`` and summed measures for each non-empty cell of ``groupings`` (default: all).

    Use ``clustered`` for a large cube that will be stored. It range-partitions by dimension value, which
    costs a sampling pass but enables data skipping on lookups. Adjacent ranges are coalesced and
    aggregated sequentially by one task, so the file count scales with the output size.
    """
    return aggregate_cells(
        fact, lattice, lattice.gids(groupings), measures, clustered=clustered
    )


def full_cube(
    fact: DataFrame,
    lattice: Lattice,
    measures: Sequence[str],
    groupings: Groupings | None = None,
    clustered: bool = False,
) -> DataFrame:
    """Like :func:`cube`, but return a grand total of zeros if the fact table is empty."""
    return cube(
        union_by_name([fact, zero_total(fact.sparkSession, measures)]),
        lattice,
        measures,
        groupings,
        clustered,
    )


def zero_total(spark: SparkSession, measures: Sequence[str]) -> DataFrame:
    """Return one row of zeros. It has no dimensions, so it contributes only to the grand total."""
    return spark.range(0, 1, numPartitions=1).select(
        *(lit(0).alias(name) for name in measures)
    )


def aggregate_cells(
    fact: DataFrame,
    lattice: Lattice,
    gids: Sequence[int],
    measures: Sequence[str],
    *,
    extras: Mapping[str, Callable[[str], Column]] | None = None,
    keep_block: Callable[[WindowSpec], Column] | None = None,
    clustered: bool = False,
) -> DataFrame:
    """Aggregate many groupings while shuffling only a few of them.

    Groupings with the same large (high-cardinality) dimensions form a family. Only each family's finest
    grouping is aggregated across the cluster, with map-side combining to reduce skew from hot keys. Its
    cells are then partitioned into blocks by the large dimensions. Each block's size is bounded by the small
    dimensions, and it contains all input for its coarser cells, so these are rolled up without a shuffle.
    Groupings that differ only in a functionally dependent dimension are copied rather than re-aggregated.

    A large fact table is profiled first. If pre-aggregation would not at least halve a family's row count,
    its rows are shuffled directly to their blocks, in one shuffle instead of two; only skewed blocks are
    still pre-aggregated. Such families with a large dimension in common share one copy of each row,
    partitioned by that dimension.

    ``extras`` maps additional columns to aggregate functions, which must support re-aggregating their own
    output. ``keep_block`` takes a window over a block and returns a predicate that can prune the block
    before its cells are built.
    """
    if not gids:
        raise ValueError("a cube needs at least one grouping")
    copies = lattice.copies(gids)
    families = {
        reduce(operator.and_, family): family for family in lattice.families(copies)
    }

    fact, sum_cols, restore_exprs = _split_decimal_measures(
        fact.withColumn(GID, lit(0)), measures
    )
    aggregates = [
        *sums(sum_cols),
        *(agg_func(name).alias(name) for name, agg_func in (extras or {}).items()),
    ]
    keys = [*lattice.dimensions, GID]
    fact = fact.select(*keys, *sum_cols, *(extras or ()))

    def aggregate(df: DataFrame) -> DataFrame:
        group_cols = [*keys, *_bucket_columns(df)]
        return (
            df.groupBy(*group_cols).agg(*aggregates)
            if aggregates
            else df.select(*group_cols).distinct()
        )

    if len(copies) <= 2 * len(families):
        # With so few groupings, shuffling them all once is cheaper than shuffling their families twice.
        cells = aggregate(fan_out(fact, lattice, {0: list(copies)}))
    else:
        partition_cols = lattice.large or lattice.dimensions
        if lattice.large and not is_small(fact):
            blocks = _partition_families(
                fact if is_scan(fact) else materialize(fact),
                lattice,
                families,
                aggregate,
                clustered,
            )
        else:
            finest = aggregate(fan_out(fact, lattice, {0: list(families)}))
            num_tasks = task_count(
                fact, growth=_MEMORY_PER_VALUE * len(copies) * len(finest.columns)
            )
            blocks = _repartition_blocks(finest, num_tasks, partition_cols, clustered)
        blocks = blocks.sortWithinPartitions(
            block_keys := [GID, *partition_cols, *_bucket_columns(blocks)]
        )
        if keep_block and lattice.large:
            blocks = blocks.withColumn(
                "_keep", keep_block(Window.partitionBy(*block_keys))
            ).filter("_keep")
        cells = aggregate(fan_out(blocks, lattice, families)).drop(_BUCKET_COLUMN)
        if clustered:
            # Coalesce to limit the file count: each task writes one file per grouping in its partition.
            cells = cells.coalesce(
                task_count(
                    fact,
                    _STORAGE_RATIO_PER_GROUPING * len(gids),
                    _OUTPUT_BYTES_PER_TASK,
                )
            )

    cells = cells.withColumns(restore_exprs).drop(
        *(name for name in sum_cols if name not in measures)
    )
    return fan_out(cells, lattice, copies).filter(gid_from_nulls(lattice) == col(GID))


def _partition_families(
    fact: DataFrame,
    lattice: Lattice,
    families: Mapping[int, Sequence[int]],
    aggregate: Callable[[DataFrame], DataFrame],
    clustered: bool,
) -> DataFrame:
    """Partition the rows of each family's finest grouping so each block is in one task with memory for its cells.

    Rows may not be fully aggregated yet. Cardinality estimates only select the shuffle strategy;
    every input row is accounted for regardless.
    """
    estimates = (
        approx_count_distinct(xxhash64(lit(0), *lattice.grouped(gid)))
        for gid in families
    )
    row_count, *distinct_counts = fact.agg(count("*"), *estimates).first()
    cardinalities = dict(zip(families, distinct_counts))
    max_cells = sum(
        cardinalities[gid] * len(family) for gid, family in families.items()
    )
    num_tasks = task_count_for_bytes(
        fact.sparkSession, _MEMORY_PER_FIELD * max_cells * len(fact.columns)
    )

    expanded = fan_out(fact, lattice, {0: list(families)})
    sparse_gids = [
        gid for gid, cardinality in cardinalities.items() if 2 * cardinality > row_count
    ]
    if not sparse_gids:
        return _repartition_blocks(
            aggregate(expanded), num_tasks, lattice.large, clustered
        )
    skip_preagg = col(GID).isin(sparse_gids)
    if (
        salt_buckets := salt_buckets_per_key(
            expanded.filter(skip_preagg), lattice.large
        )
    ) is not None:
        skip_preagg &= salt_buckets == 1

    # Rows shared by several families are tagged with a negative gid until after the shuffle.
    shared, target_gids = [], array(GID)
    for tag, (name, gids) in enumerate(
        [] if clustered else _common_dimensions(lattice, sparse_gids), start=1
    ):
        salt_buckets = salt_buckets_per_key(fact, [name], num_tasks)
        not_skewed = lit(True) if salt_buckets is None else salt_buckets == 1
        shared_rows = fan_out(
            fact.filter(not_skewed), lattice, {0: [reduce(operator.and_, gids)]}
        )
        shared.append(
            _with_hash_bucket(shared_rows, [name], num_tasks).withColumn(GID, lit(-tag))
        )
        target_gids = when(col(GID) == -tag, lit(gids)).otherwise(target_gids)
        expanded = expanded.filter(~(col(GID).isin(gids) & not_skewed))
    unshared = union_by_name(
        [aggregate(expanded.filter(~skip_preagg)), expanded.filter(skip_preagg)]
    )
    if not shared:
        return _repartition_blocks(unshared, num_tasks, lattice.large, clustered)
    shuffled = union_by_name(
        [_with_hash_bucket(unshared, lattice.large, num_tasks), *shared]
    ).repartition(num_tasks, _BUCKET_COLUMN)
    return _nullify_ungrouped(
        shuffled.withColumn(GID, explode(target_gids)), lattice, lattice.dimensions
    )


def _common_dimensions(
    lattice: Lattice, gids: Sequence[int]
) -> Iterator[tuple[str, list[int]]]:
    """Yield large dimensions shared by several groupings, with their gids. Each gid is yielded at most once."""
    gids_by_dim = {
        name: [gid for gid in gids if name in lattice.grouped(gid)]
        for name in lattice.large
    }
    # Try functionally dependent dimensions last: their lower cardinality means more keys too large for one task.
    for name in sorted(
        gids_by_dim,
        key=lambda name: (name in lattice.determined_by, -len(gids_by_dim[name])),
    ):
        if len(matching_gids := [gid for gid in gids if gid in gids_by_dim[name]]) > 1:
            gids = [gid for gid in gids if gid not in matching_gids]
            yield name, matching_gids


def _repartition_blocks(
    df: DataFrame, num_tasks: int, keys: Sequence[str], clustered: bool
) -> DataFrame:
    return (
        df.repartitionByRange(num_tasks, *keys)
        if clustered
        else df.repartition(num_tasks, *keys)
    )


def _with_hash_bucket(df: DataFrame, keys: Sequence[str], num_tasks: int) -> DataFrame:
    return df.withColumn(
        _BUCKET_COLUMN, pmod(xxhash64(*keys), lit(_BUCKETS_PER_TASK * num_tasks))
    )


def _bucket_columns(df: DataFrame) -> list[str]:
    """Return the bucket column, if present. It is constant within a cell, and grouping by it avoids a shuffle."""
    return [_BUCKET_COLUMN] if _BUCKET_COLUMN in df.columns else []


def _split_decimal_measures(
    fact: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, list[str], dict[str, Column]]:
    """Split monetary decimals into whole and fractional parts, stored as longs that sum exactly and much faster.

    Returns the fact table, the columns to sum, and expressions that convert the sums back to decimals.
    """
    parts, restore_exprs = {}, {}
    for name in measures:
        data_type = fact.schema[name].dataType
        if isinstance(data_type, DecimalType) and data_type.scale <= _MONEY_SCALE:
            fraction_col = f"_fraction_{name}"
            parts[name] = col(name).cast("long")
            parts[fraction_col] = (
                (col(name) - parts[name]) * 10**data_type.scale
            ).cast("long")
            decimal_sum = col(name) + col(fraction_col) * Decimal(1).scaleb(
                -data_type.scale
            )
            restore_exprs[name] = decimal_sum.cast(DecimalType(38, data_type.scale))
    return (
        fact.withColumns(parts),
        list(dict.fromkeys([*measures, *parts])),
        restore_exprs,
    )


def fan_out(
    cells: DataFrame, lattice: Lattice, targets: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Copy each row to the target groupings for its ``gid``, setting their ungrouped dimensions to null.

    Unlike grouping sets, this preserves partitioning on dimensions that no target sets to null.
    """
    null_mask = reduce(
        operator.or_, (source ^ gid for source, gids in targets.items() for gid in gids)
    )
    if not null_mask:
        return cells
    gids_json = json.dumps(
        [list(targets.get(source, ())) for source in range(max(targets) + 1)]
    )
    expanded = cells.withColumn(
        GID, explode(get(from_json(lit(gids_json), "array<array<int>>"), col(GID)))
    )
    return _nullify_ungrouped(
        expanded, lattice, lattice.grouped(lattice.total - null_mask)
    )


def _nullify_ungrouped(
    cells: DataFrame, lattice: Lattice, dimensions: Sequence[str]
) -> DataFrame:
    return cells.withColumns(
        {
            d: expr(f"if({GID} & {lattice.bits([d])} = 0, `{d}`, NULL)")
            for d in dimensions
        }
    )


def gid_from_nulls(lattice: Lattice) -> Column:
    """Compute a row's gid from which of its dimensions are null."""
    return expr(
        " + ".join(
            f"if(`{name}` IS NULL, {lattice.bits([name])}, 0)"
            for name in lattice.dimensions
        )
    )


def slice_cuboid(
    cells: DataFrame, lattice: Lattice, dimensions: Sequence[str]
) -> DataFrame:
    """Select one grouping from a cube and drop its ungrouped columns.

    Filters on ``gid`` when present, which enables partition pruning, and otherwise on which dimensions are null.
    """
    gid = lattice.gid(dimensions)
    ungrouped = [name for name in lattice.dimensions if name not in dimensions]
    if GID in cells.columns:
        return cells.filter(col(GID) == gid).drop(GID, *ungrouped)
    conditions = [col(name).isNotNull() for name in dimensions] + [
        col(name).isNull() for name in ungrouped
    ]
    return cells.filter(_all_of(conditions)).drop(*ungrouped)


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))
