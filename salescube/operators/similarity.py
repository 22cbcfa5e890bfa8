"""An exact edit-distance similarity join that avoids all-pairs comparison within large blocks."""

from __future__ import annotations

import json
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    from_json,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from salescube.operators.joins import lookup_join
from salescube.runtime.actions import union_by_name
from salescube.runtime.scratch import materialize
from salescube.runtime.sizing import repartition_if_small

MAX_EDITS = 2

_SEGMENTS = 6
# Up to this many strings, direct comparison is cheaper than generating signatures.
_SMALL_BUCKET = 32
_TILE_SIZE = 128


def similar_pairs(
    df: DataFrame, key: str, blocking_key: str, text_column: str
) -> DataFrame:
    """Return key pairs ``a < b`` in the same block whose strings are at most two edits apart, with their ``distance``.

    Strings are deduplicated and compared only within the tiles from :func:`candidate_tiles`, so the
    cost scales with the number of matches rather than the block size.
    """
    records = df.select(
        col(key).alias("key"),
        col(blocking_key).alias("block"),
        col(text_column).alias("text"),
    )
    multi_row_blocks = records.groupBy("block").count().filter(col("count") > 1)
    texts = materialize(
        lookup_join(records, multi_row_blocks, "block", "left_semi")
        .drop("key")
        .distinct()
    )
    matches = materialize(_similar_texts(texts))

    left_matches = lookup_join(
        records.toDF("one", "block", "shorter"), matches, ["block", "shorter"]
    )
    pairs = lookup_join(
        left_matches, records.toDF("other", "block", "longer"), ["block", "longer"]
    ).filter("one != other")
    return pairs.selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b", "distance"
    ).distinct()


def _similar_texts(texts: DataFrame) -> DataFrame:
    """Return the ``shorter`` and ``longer`` string of each matching pair in a block, including self-matches."""
    tiles = candidate_tiles(texts)
    shorter = tiles.filter("NOT is_longer").selectExpr(
        "block", "tile", "text AS shorter"
    )
    longer = tiles.filter("is_longer").selectExpr("block", "tile", "text AS longer")
    # Force a sort-merge join: Spark underestimates sizes after an explode and must not broadcast either side.
    candidates = (
        shorter.hint("merge")
        .join(longer, ["block", "tile"])
        .filter("shorter != longer")
        .drop("tile")
    )
    matches = candidates.withColumn(
        "distance", levenshtein("shorter", "longer", MAX_EDITS)
    ).filter(col("distance") >= 0)
    return union_by_name(
        [
            matches.distinct(),
            texts.selectExpr(
                "block", "text AS shorter", "text AS longer", "0 AS distance"
            ),
        ]
    )


def candidate_tiles(texts: DataFrame) -> DataFrame:
    """Assign distinct (block, text) rows to bounded-size tiles, returning (block, tile, text, is_longer).

    Any two matching strings in a block share a tile, in which the longer one is flagged. When a string
    is split into six segments, two edits leave at least four unchanged. The shorter string's signatures
    are what remains after removing any two segments; the longer string's signatures also cover every
    possible length change of those two. Strings that share a signature differ only in the removed
    segments, so oversized buckets are split recursively on that third of each string, until no bucket
    is oversized or the remainder is too short to split.
    """
    sides = explode(lit([False, True])).alias("is_longer")
    bucketed = texts.select(
        "*", sides, col("text").alias("rest"), xxhash64("block").alias("bucket")
    )
    finalized = []
    while True:
        bucketed = materialize(
            lookup_join(bucketed, _candidate_buckets(bucketed), "bucket")
        )
        finalized.append(bucketed.filter("NOT crowded"))
        if bucketed.filter("crowded").isEmpty():
            break
        bucketed = materialize(_split_by_signature(bucketed.filter("crowded")))

    tile_index = pmod(
        xxhash64("text"), expr("if(is_longer, longer_tiles, shorter_tiles)")
    )
    opposite_index = expr(
        "explode(sequence(0L, if(is_longer, shorter_tiles, longer_tiles) - 1)) AS opposite"
    )
    tile_coords = when(col("is_longer"), array("opposite", tile_index)).otherwise(
        array(tile_index, "opposite")
    )
    tile_id = xxhash64("bucket", tile_coords).alias("tile")
    return (
        union_by_name(finalized)
        .select("*", opposite_index)
        .select("block", tile_id, "text", "is_longer")
    )


def _candidate_buckets(bucketed: DataFrame) -> DataFrame:
    """Return the buckets that pair distinct strings, with tile counts per side and a flag for those to split."""
    num_longer = count_if("is_longer")
    num_shorter = count_if(~col("is_longer"))
    is_splittable = F.max(when(~col("is_longer"), length("rest"))) > MAX_EDITS
    buckets = bucketed.groupBy("bucket").agg(
        ceil(num_shorter / _TILE_SIZE).alias("shorter_tiles"),
        ceil(num_longer / _TILE_SIZE).alias("longer_tiles"),
        ((least(num_shorter, num_longer) > _SMALL_BUCKET) & is_splittable).alias(
            "crowded"
        ),
        expr("min(xxhash64(text)) < max(xxhash64(text)) AS varied"),
    )
    return buckets.filter("varied AND shorter_tiles > 0 AND longer_tiles > 0").drop(
        "varied"
    )


def _is_within_edit_budget(length_deltas: tuple[int, int]) -> bool:
    return sum(length_deltas) >= 0 and sum(map(abs, length_deltas)) <= MAX_EDITS


def _alignments_literal(delta_pairs: list[tuple[int, int]]) -> Column:
    alignments = [
        [*segments, *deltas]
        for segments in combinations(range(_SEGMENTS), 2)
        for deltas in delta_pairs
    ]
    return from_json(lit(json.dumps(alignments)), "array<array<int>>")


def _split_by_signature(bucketed: DataFrame) -> DataFrame:
    """Assign each string to a sub-bucket per pair of segments removed from ``rest``; these become the new ``rest``."""
    delta_pairs = [
        d
        for d in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
        if _is_within_edit_budget(d)
    ]
    alignments = when(col("is_longer"), _alignments_literal(delta_pairs)).otherwise(
        _alignments_literal([(0, 0)])
    )
    first, second, first_delta, second_delta = (col("way")[i] for i in range(4))
    shorter_length = length("rest") - first_delta - second_delta

    def get_offset(segment: Column, shift: Column | int) -> Column:
        """Return the offset in this string at which a segment of the shorter string starts."""
        return floor(segment * shorter_length / _SEGMENTS).cast("int") + shift

    total_delta = first_delta + second_delta
    offsets = [
        get_offset(first, 0),
        get_offset(first + 1, first_delta),
        get_offset(second, first_delta),
        get_offset(second + 1, total_delta),
    ]
    bounds = pairwise([lit(0), *offsets, length("rest")])
    parts = [substring("rest", start + 1, end - start) for start, end in bounds]
    bucket = xxhash64(
        "bucket",
        shorter_length,
        get_offset(first, 0),
        get_offset(second, 0),
        *parts[0::2],
    ).alias("bucket")
    is_valid = (
        (shorter_length >= 0) & (offsets[0] <= offsets[1]) & (offsets[2] <= offsets[3])
    )
    aligned = (
        repartition_if_small(bucketed, ["text"])
        .withColumn("way", explode(alignments))
        .filter(is_valid)
    )
    return aligned.select(
        "block", "text", "is_longer", concat(*parts[1::2]).alias("rest"), bucket
    ).distinct()
