"""String expressions for full regex matching, numeric strings, phone numbers and names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    length,
    lower,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)

NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

_MIN_PHONE_NUMBER_LENGTH = 8


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def whole_digits(value: Column) -> Column:
    """Count the integer digits, ignoring sign and leading zeros. Return null if the value is not a plain number."""
    number = trim(value.cast("string"))
    return when(
        is_full_match(number, NUMBER_PATTERN),
        length(regexp_extract(number, "^-?0*([0-9]+)", 1)),
    )


def phone_number(text: Column) -> Column:
    """Normalise a phone number to digits. Return null if it is too short or a placeholder (one repeated digit)."""
    digits = regexp_replace(text, "[^0-9]", "")
    has_different_digits = replace(digits, substring(digits, 1, 1)) != ""
    return when(
        (length(digits) >= _MIN_PHONE_NUMBER_LENGTH) & has_different_digits, digits
    )


def extract_phone_numbers(*columns: str) -> Column:
    """Return an array of the distinct valid phone numbers in the given columns."""
    return array_distinct(
        array_compact(array(*(phone_number(col(name)) for name in columns)))
    )


def normalise_name(name: Column) -> Column:
    """Strip accents from a name, lowercase it, and collapse and trim whitespace."""

    # Spark has no built-in Unicode decomposition.
    @pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD")

    unaccented = regexp_replace(decompose(name), r"\p{M}", "")
    return trim(regexp_replace(lower(unaccented), r"\s+", " "))
