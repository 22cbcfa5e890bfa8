"""Table definitions: columns, types and the constraints that file formats cannot enforce."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column definition. ``length`` limits its code points and ``digits`` its digits before the decimal point."""

    name: str
    type: DataType
    required: bool = True
    length: int | None = None
    digits: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key whose ``columns`` reference the same-named columns of the ``parent`` table."""

    columns: tuple[str, ...]
    parent: str


@dataclass(frozen=True)
class Table:
    """A table definition: name, fields, primary key and foreign keys."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(f.name, f.type, not f.required) for f in self.fields]
        )

    def select(self, columns: Sequence[str]) -> Table:
        """Return a table definition with only ``columns``, in the given order."""
        unknown_columns = [name for name in columns if name not in self.columns]
        if unknown_columns:
            raise ValueError(f"{self.name} has no column {', '.join(unknown_columns)}")
        fields_by_name = {field.name: field for field in self.fields}
        return Table(self.name, tuple(fields_by_name[name] for name in columns))


def integer(name: str, digits: int | None = None) -> Field:
    return Field(name, LongType(), digits=digits)


def text(name: str, length: int | None = 255) -> Field:
    return Field(name, StringType(), length=length)


def numeric_text(name: str, digits: int) -> Field:
    """Define a string field that is expected to contain a number."""
    return Field(name, StringType(), digits=digits)


def decimal(name: str, precision: int, scale: int) -> Field:
    return Field(name, DecimalType(precision, scale))


def local_time(name: str) -> Field:
    """Define a ``TIMESTAMP_NTZ`` field, which is unaffected by the session time zone."""
    return Field(name, TimestampNTZType())


def optional(field: Field) -> Field:
    return replace(field, required=False)


def parents(**parent_by_column: str) -> tuple[ForeignKey, ...]:
    """Build single-column foreign keys from ``column="parent_table"`` arguments."""
    return tuple(
        ForeignKey((column,), parent) for column, parent in parent_by_column.items()
    )
