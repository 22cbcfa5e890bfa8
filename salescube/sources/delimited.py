r"""Read and write tab-separated text in the style of database bulk loaders.

Each record is a single line, so files are splittable. ``\N`` is null, and ``\\``, ``\t``, ``\n`` and
``\r`` are the escape sequences for backslash, tab and line breaks. Timestamps are formatted month first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    raise_error,
    replace,
    size,
    split,
    when,
)
from pyspark.sql.types import StringType, TimestampNTZType

from salescube.functions.dates import format_mdy, parse_mdy
from salescube.runtime.scratch import overwrite_writer
from salescube.tables import Field, Table

_NULL = r"\N"
# A byte order mark is escaped too, as readers drop one at the start of a file.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\ufeff": "\\\ufeff"}
_BACKSLASH, _ESCAPED_BACKSLASH = "\\", r"\\"
# Replaces a literal backslash during unescaping, so that it is not read as the start of an escape sequence.
_BACKSLASH_PLACEHOLDER = r"\s"


def write_delimited(df: DataFrame, table: Table, path: str) -> None:
    """Write ``df`` as tab-separated text, overwriting the files at ``path``."""
    line = concat_ws(
        "\t", *(coalesce(_to_text(field), lit(_NULL)) for field in table.fields)
    )
    overwrite_writer(df.select(line), path).text(path)


def read_delimited(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read tab-separated text using the table's schema. A malformed line fails the job."""
    tokens = split("value", "\t")
    field_count_error = raise_error(
        lit(f"{table.name}: a line does not have {len(table.fields)} fields")
    )
    lines = spark.read.text(path).select(
        when(size(tokens) == len(table.fields), tokens).otherwise(field_count_error)
    )
    raw_records = lines.toDF("cells").select(
        *(
            nullif(col("cells")[i], lit(_NULL)).alias(name)
            for i, name in enumerate(table.columns)
        )
    )
    return raw_records.select(
        *(_from_text(table, field).alias(field.name) for field in table.fields)
    )


def _replace_each(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _to_text(field: Field) -> Column:
    value = col(field.name)
    if isinstance(field.type, StringType):
        return _replace_each(
            value, [(_BACKSLASH, _ESCAPED_BACKSLASH), *_ESCAPES.items()]
        )
    return (
        format_mdy(value)
        if isinstance(field.type, TimestampNTZType)
        else value.cast("string")
    )


def _from_text(table: Table, field: Field) -> Column:
    text = col(field.name)
    if isinstance(field.type, StringType):
        unescape_pairs = [(escape, character) for character, escape in _ESCAPES.items()]
        return _replace_each(
            text,
            [
                (_ESCAPED_BACKSLASH, _BACKSLASH_PLACEHOLDER),
                *unescape_pairs,
                (_BACKSLASH_PLACEHOLDER, _BACKSLASH),
            ],
        )
    value = (
        parse_mdy(text, fractions=True)
        if isinstance(field.type, TimestampNTZType)
        else text.try_cast(field.type)
    )
    parse_error = raise_error(
        concat(lit(f"{table.name}.{field.name}: cannot read "), text)
    )
    return when(text.isNotNull(), coalesce(value, parse_error))
