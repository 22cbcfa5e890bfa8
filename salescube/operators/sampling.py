"""Stratified sampling with an exact sample size per stratum."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from salescube.operators.joins import lookup_join
from salescube.operators.running import with_row_number
from salescube.runtime.scratch import materialize

_DRAW_RANGE = 2**53


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: str,
    sample_size_fn: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Uniformly sample ``sample_size_fn(n)`` of each stratum's n rows, adding ``population`` and ``sample_size``.

    Each row is scored by hashing the seed and its unique ``key``, so retries and reruns are deterministic.
    The lowest scores are selected. Only rows below a conservative threshold are ranked (Meng, 2013).
    An error is raised if too few pass, which has a probability below 1e-20 per stratum.
    """
    populations = df.groupBy(*strata).agg(count("*").alias("population"))
    sizes = materialize(
        populations.withColumn("sample_size", sample_size_fn(col("population")))
    )
    scored = df.withColumn(
        "lot", pmod(xxhash64(lit(seed), key), lit(_DRAW_RANGE)) / _DRAW_RANGE
    )
    candidates = lookup_join(scored, sizes, strata).filter(
        "lot < (sample_size + 10 * sqrt(sample_size) + 100) / population"
    )
    candidates = materialize(candidates)
    candidate_counts = sizes.dropna(subset=strata).join(
        candidates.groupBy(*strata).count(), strata, "left"
    )
    if not candidate_counts.filter(
        "coalesce(count, 0) < least(sample_size, population)"
    ).isEmpty():
        raise RuntimeError(
            "a stratum has fewer rows on its shortlist than its sample needs; try another seed"
        )
    ranked = with_row_number(candidates, strata, ["lot", key], "position")
    return ranked.filter("position <= sample_size").drop("lot", "position")
