"""Date expressions over ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    month,
    pmod,
    regexp_replace,
    when,
    year,
)

from salescube.functions.text import is_full_match

_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FRACTION_PATTERN = r"(\.[0-9]{1,6})?"


def parse_mdy(text: Column, fractions: bool = False) -> Column:
    """Parse ``month/day/year``, with optional zero padding and an optional `` HH:mm:ss``.

    Return null for other formats and invalid dates. Set ``fractions`` to also accept microseconds.
    """
    pattern = (
        f"{_DATE_PATTERN}( {_TIME_PATTERN}{_FRACTION_PATTERN if fractions else ''})?"
    )
    return when(
        is_full_match(text, pattern),
        regexp_replace(text, f"^{_DATE_PATTERN}", "$3-$1-$2").try_cast("timestamp_ntz"),
    )


def format_mdy(moment: Column) -> Column:
    """Format a timestamp as ``M/d/yyyy HH:mm:ss``, including microseconds if nonzero."""
    return regexp_replace(
        moment.cast("string"), r"^([0-9]{4})-0?([0-9]+)-0?([0-9]+)", "$2/$3/$1"
    )


def extract_month_and_year(moment: str = "sold_at") -> list[Column]:
    """Extract ``month`` (1 to 12) and ``year`` columns from a timestamp."""
    return [month(moment).alias("month"), year(moment).alias("year")]


def to_month_index() -> Column:
    """Combine the ``year`` and ``month`` columns into an index that increases by one each month."""
    return col("year") * 12 + col("month") - 1


def split_month_index(month_index: Column) -> list[Column]:
    """Split a :func:`to_month_index` value into ``year`` and ``month`` columns."""
    return [
        floor(month_index / 12).cast("int").alias("year"),
        (pmod(month_index, lit(12)) + 1).alias("month"),
    ]


def year_month(moment: Column | str) -> Column:
    """Return the calendar month as a ``yyyymm`` integer, used as the monthly partition key."""
    return year(moment) * 100 + month(moment)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")
