"""Generate and look up dense, deterministic surrogate keys for natural keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from salescube.operators.joins import lookup_join
from salescube.operators.running import running_totals


def add_surrogate_keys(
    df: DataFrame, order_by: Sequence[str], surrogate_key: str, after: int = 0
) -> DataFrame:
    """Assign consecutive keys starting at ``after + 1``, regardless of input partitioning or row order."""
    numbered = running_totals(df, order_by, **{surrogate_key: lit(1)})
    return numbered.select(
        (col(surrogate_key) + after).alias(surrogate_key), *df.columns
    )


def get_max_key(dimension: DataFrame, surrogate_key: str) -> int:
    """Return the highest key in use, or 0 for an empty dimension."""
    return dimension.agg(F.max(surrogate_key)).first()[0] or 0


def build_key_map(
    dimension: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Map each natural key to one surrogate key, using the highest if it has several rows."""
    return dimension.groupBy(natural_key).agg(F.max(surrogate_key).alias(surrogate_key))


def lookup_keys(df: DataFrame, key_maps: Mapping[str, DataFrame]) -> DataFrame:
    """Add surrogate keys from ``{natural key column: key map}``. Unmatched rows are kept with a null key."""
    keyed = df
    for natural_key, key_map in key_maps.items():
        keyed = lookup_join(keyed, key_map, natural_key, "left", like=df)
    return keyed
