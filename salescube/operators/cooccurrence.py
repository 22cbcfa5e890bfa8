"""Count frequently co-occurring item pairs in baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from salescube.operators.joins import lookup_join
from salescube.operators.running import top_per_key
from salescube.runtime.actions import union_by_name
from salescube.runtime.scratch import materialize

# Approximate maximum number of a basket's items collected into one row.
_BLOCK_SIZE = 128


def frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return item pairs ``a < b`` whose co-occurrence count, ``together``, is at least ``min_support``.

    The input must contain distinct (``basket``, ``item``) rows. Pairs from regular baskets are generated
    and partially aggregated within each partition before being shuffled. Oversized baskets use a prefix
    filter (Chaudhuri, Ganti and Kaushik, 2006): a pair that occurs in ``min_support`` baskets must occur
    in one outside each item's ``min_support - 1`` largest. Those largest baskets are therefore deferred
    and only checked for candidate pairs found elsewhere, which keeps the counts exact.
    """
    sizes = materialize(
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > _BLOCK_SIZE)
    )
    if sizes.isEmpty():
        return _count_pairs(
            _pairs_within_blocks(_collect_blocks(basket_items, ["basket"]))
        ).filter(col("together") >= min_support)

    with_sizes = materialize(lookup_join(basket_items, sizes, "basket", "left"))
    oversized = with_sizes.filter("size IS NOT NULL")
    largest = top_per_key(
        oversized, ["item"], [desc("size"), "basket"], min_support - 1
    )
    deferred = materialize(largest.select("basket", "item"))
    blocks = _collect_blocks(
        oversized.join(deferred, ["basket", "item"], "left_anti")
        .withColumn("blocks", ceil(col("size") / _BLOCK_SIZE))
        .withColumn("block", pmod(xxhash64("item"), col("blocks"))),
        ["basket", "blocks", "block"],
    )
    regular = _collect_blocks(with_sizes.filter("size IS NULL"), ["basket"])
    candidates = materialize(
        _count_pairs(
            union_by_name(
                [
                    _pairs_within_blocks(regular),
                    _pairs_within_blocks(blocks),
                    _pairs_across_blocks(blocks),
                ]
            )
        )
    )
    totals = union_by_name(
        [
            candidates,
            _count_pairs(
                _recover_deferred_pairs(candidates, deferred, oversized.drop("size"))
            ),
        ]
    ).groupBy("a", "b")
    return totals.agg(F.sum("together").alias("together")).filter(
        col("together") >= min_support
    )


def _collect_blocks(basket_items: DataFrame, keys: list[str]) -> DataFrame:
    return basket_items.groupBy(*keys).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", posexplode("items").alias("position", "a"))
    return exploded.select(
        "a", explode(F.slice("items", col("position") + 2, size("items"))).alias("b")
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate cross-block item pairs, using one join key per block pair to distribute a basket across tasks."""
    left = blocks.selectExpr(
        "basket",
        "block AS i",
        "explode(sequence(block, blocks - 1)) AS j",
        "items AS ones",
    )
    right = blocks.selectExpr(
        "basket", "explode(sequence(0, block)) AS i", "block AS j", "items AS others"
    )
    # Force a sort-merge join: Spark underestimates the size of exploded data and must not broadcast either side.
    block_pairs = left.filter("i < j").hint("merge").join(right, ["basket", "i", "j"])
    pairs = block_pairs.withColumn("one", explode("ones")).withColumn(
        "other", explode("others")
    )
    return pairs.select(
        least("one", "other").alias("a"), greatest("one", "other").alias("b")
    )


def _recover_deferred_pairs(
    candidates: DataFrame, deferred: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and basket that contains both items and was deferred for either."""

    def match_deferred(item_col: str, other_col: str) -> DataFrame:
        joined = lookup_join(
            candidates.select("a", "b"),
            deferred.withColumnRenamed("item", item_col),
            item_col,
        )
        return lookup_join(
            joined,
            basket_items.withColumnRenamed("item", other_col),
            ["basket", other_col],
            "left_semi",
        )

    return union_by_name(
        [match_deferred("a", "b"), match_deferred("b", "a")]
    ).distinct()


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("together"))
