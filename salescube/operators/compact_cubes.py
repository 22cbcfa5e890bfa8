"""Iceberg and closed cubes, which omit low-support and redundant cells respectively."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    lit,
    shiftleft,
    shiftrightunsigned,
)

from salescube.operators.cube import aggregate_cells
from salescube.operators.lattice import GID, Lattice

_WORD_BITS = 64


def iceberg_cube(
    fact: DataFrame,
    lattice: Lattice,
    measures: Sequence[str],
    count_col: str,
    min_support: int,
) -> DataFrame:
    """Return the cells where ``count_col``, which must be a non-negative measure, is at least ``min_support``.

    Combinations of high-cardinality dimension values below the threshold are pruned before their cells are built.
    """
    cells = aggregate_cells(
        fact,
        lattice,
        lattice.gids(),
        measures,
        keep_block=lambda window: F.sum(count_col).over(window) >= min_support,
    )
    return cells.filter(col(count_col) >= min_support)


def closed_cube(
    fact: DataFrame, lattice: Lattice, measures: Sequence[str]
) -> DataFrame:
    """Return one cell per distinct set of fact rows, keeping only cells with no constant ungrouped dimension.

    A dimension is constant when the bitwise AND and OR of its values match. A null counts as non-constant,
    since no finer cell can contain it. Dimensions must be integers and are bit-packed into 64-bit words
    (usually one or two) to reduce the number of aggregates per cell. ``fact`` is scanned twice.
    """
    words = _pack_dimensions(fact, lattice.dimensions)
    packed, aggregates = {}, {}
    for index, word in enumerate(words):
        for name, agg_func, null_fill in (
            (f"_and_{index}", bit_and, 0),
            (f"_or_{index}", bit_or, -1),
        ):
            packed[name] = reduce(
                Column.bitwiseOR,
                (f.place(coalesce(f.dimension, lit(null_fill))) for f in word),
            )
            aggregates[name] = agg_func
    cells = aggregate_cells(
        fact.withColumns(packed), lattice, lattice.gids(), measures, extras=aggregates
    )

    constant_mask = lit(0)
    for index, word in enumerate(words):
        varying_bits = col(f"_and_{index}").bitwiseXOR(col(f"_or_{index}"))
        for field in word:
            is_constant = varying_bits.bitwiseAND(field.place(lit(-1))) == 0
            constant_mask += is_constant.cast("int") * lattice.bits([field.dimension])
    return cells.filter(constant_mask.bitwiseAND(col(GID)) == 0).drop(*packed)


class _BitField(NamedTuple):
    """Location in a packed word of a dimension's lowest ``width`` bits, which uniquely identify its values."""

    dimension: str
    offset: int
    width: int

    def place(self, value: Column) -> Column:
        unused_bits = _WORD_BITS - self.width
        return shiftrightunsigned(
            shiftleft(value.cast("long"), unused_bits), unused_bits - self.offset
        )


def _pack_dimensions(
    fact: DataFrame, dimensions: Sequence[str]
) -> list[list[_BitField]]:
    ranges = fact.agg(*(array(F.min(name), F.max(name)) for name in dimensions)).first()
    words, used_bits = [], _WORD_BITS
    for name, (min_value, max_value) in zip(dimensions, ranges):
        width = 1 if min_value == max_value else (max_value - min_value).bit_length()
        if used_bits + width > _WORD_BITS:
            words.append([])
            used_bits = 0
        words[-1].append(_BitField(name, used_bits, width))
        used_bits += width
    return words
