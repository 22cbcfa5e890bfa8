"""Report labels for the static dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit, when

# Static dimension members in key order (1-based). Labels are in Portuguese, as used by the business.
TYPE_NAMES = ("Alimento", "Eletro", "Vestuario")
CHANNEL_NAMES = ("Loja Física", "Loja Virtual")
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)

# The variant kind for each product type, in the same order as TYPE_NAMES.
VARIANT_KINDS = ("food", "electronics", "clothing")

IN_STORE, ONLINE = 1, 2

_NAMED_KEYS = {
    "type_key": ("type_name", TYPE_NAMES),
    "channel_key": ("channel_name", CHANNEL_NAMES),
}


def label(key: Column, names: Sequence[str]) -> Column:
    """Look up the name for a 1-based key."""
    return get(lit(list(names)), key.cast("int") - 1)


def type_key_for_kind(kind: Column) -> Column:
    """Return the type key for a variant kind, or null if the kind is unknown."""
    position = array_position(lit(list(VARIANT_KINDS)), kind)
    return when(position > 0, position)


def sales_channel(has_login: Column) -> Column:
    """Return the channel key: online for a customer with a login, otherwise in-store."""
    return when(has_login, ONLINE).otherwise(IN_STORE).cast("long")


def replace_keys_with_names(df: DataFrame) -> DataFrame:
    """Replace ``type_key`` and ``channel_key`` with their names. Apply this after the last shuffle."""

    def to_display_column(column: str) -> Column:
        if column not in _NAMED_KEYS:
            return col(column)
        label_column, labels = _NAMED_KEYS[column]
        return label(col(column), labels).alias(label_column)

    return df.select([to_display_column(column) for column in df.columns])
