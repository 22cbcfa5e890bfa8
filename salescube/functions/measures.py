"""Quantity and amount measures. Amounts are aggregated at full precision and rounded once at the end."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nanvl, try_divide, when
from pyspark.sql.types import DoubleType, FloatType

MEASURES = ("quantity", "amount")
COUNTED_MEASURES = ("sale_count", *MEASURES)

LINE_AMOUNT_TYPE = "decimal(23,4)"
EXACT_TOTAL_TYPE = "decimal(33,4)"
MONEY_TYPE = "decimal(18,2)"

_MAX_STORABLE_MAGNITUDE = 1e16


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def line_amount(
    quantity: Column | str = "quantity", price: Column | str = "unit_price"
) -> Column:
    """Return quantity times price, exact to four decimal places."""
    return (_to_column(quantity) * _to_column(price)).cast(LINE_AMOUNT_TYPE)


def sale_measures() -> list[Column]:
    """Return the ``sale_count``, ``quantity`` and ``amount`` columns for a single sale."""
    return [
        lit(1).cast("long").alias("sale_count"),
        col("quantity"),
        line_amount().alias("amount"),
    ]


def sums(columns: Iterable[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def sale_totals() -> list[Column]:
    """Return expressions that sum :func:`sale_measures`. The input must include ``unit_price``.

    Wide decimals would double the per-row cost, so whole units and ten-thousandths are summed separately
    as integers. This stays exact well beyond the range of ``MONEY_TYPE``.
    """
    scaled_price_sql = "CAST(unit_price * 10000 AS bigint)"
    amount_sql = f"sum(quantity * ({scaled_price_sql} div 10000)) + sum(quantity * ({scaled_price_sql} % 10000)) * 0.0001"
    return [
        *sums(["sale_count", "quantity"]),
        expr(amount_sql).cast(EXACT_TOTAL_TYPE).alias("amount"),
    ]


def exact_total(amount: Column | str) -> Column:
    """Sum an amount without rounding, returning zero for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0)).cast(EXACT_TOTAL_TYPE)


def to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero."""
    return _to_column(amount).cast(MONEY_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null where ``denominator`` is zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def round_measures(df: DataFrame) -> DataFrame:
    """Cast ``quantity`` and ``amount`` to the types used for storage and reporting."""
    return df.withColumns(
        {"quantity": col("quantity").cast("long"), "amount": to_cents("amount")}
    )


def scale_measures(df: DataFrame, factor: Column | int) -> DataFrame:
    """Multiply count, quantity and amount by ``factor``. Use -1 to retract rows from an aggregate."""
    return df.withColumns({name: col(name) * factor for name in COUNTED_MEASURES})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_fields = [
        f for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        {f.name: nanvl(f.name, lit(None).cast(f.dataType)) for f in float_fields}
    )


def cast_measures(df: DataFrame) -> DataFrame:
    """Cast floating-point ``quantity`` and ``amount`` to the warehouse types.

    NaN becomes null. Other values are rounded from their shortest decimal representation, so 1.005 gives 1.01.
    Infinite or out-of-range values become null and set ``overflowed``. No rows are dropped.
    """
    quantity = col("quantity")
    amount = col("amount")

    def is_in_range(value: Column) -> Column:
        return F.abs(value) < _MAX_STORABLE_MAGNITUDE

    return nan_to_null(df).withColumns(
        {
            "quantity": when(
                is_in_range(quantity), quantity.cast("decimal(18,0)").cast("long")
            ),
            "amount": when(is_in_range(amount), to_cents(amount)),
            "overflowed": coalesce(
                ~is_in_range(quantity) | ~is_in_range(amount), lit(False)
            ),
        }
    )
