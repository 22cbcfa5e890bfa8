"""Per-key time series operations whose window sizes are bounded by the time range, regardless of key skew."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lead, lit, sequence, when

from salescube.functions.measures import sums


def fill_periods(
    totals: DataFrame,
    keys: Sequence[str],
    period: str,
    measures: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Zero-fill missing integer periods, from each key's first period to the last period across all keys.

    ``totals`` has one row per key and period, and is read twice. If missing periods far outnumber its
    rows, pass ``num_partitions`` to spread the output across that many tasks.
    """
    max_period = totals.agg(F.max(period)).first()[0] or 0
    if num_partitions:
        totals = totals.repartition(num_partitions, *keys)
    next_period = lead(period, 1, max_period + 1).over(
        Window.partitionBy(*keys).orderBy(period)
    )
    intervals = totals.withColumns({"_from": col(period), "_until": next_period - 1})
    is_observed = col(period) == col("_from")
    return (
        intervals.withColumn(period, explode(sequence("_from", "_until")))
        .withColumns(
            {name: when(is_observed, col(name)).otherwise(0) for name in measures}
        )
        .drop("_from", "_until")
    )


def merge_sessions(
    intervals: DataFrame, key: str, gap: timedelta, measures: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (``started_at`` to ``ended_at``) into sessions if they are at most ``gap`` apart.

    Intervals that start in the same time bucket of length ``gap`` always share a session, so they are
    pre-aggregated and the window function processes at most one row per bucket.
    """
    aggregates = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *sums(measures),
    ]
    time_bucket = F.window("started_at", f"{int(gap.total_seconds())} seconds")
    preaggregated = intervals.groupBy(key, time_bucket).agg(*aggregates).drop("window")

    window = Window.partitionBy(key).orderBy("started_at")
    session_expiry = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    flagged = preaggregated.withColumn("opens", col("started_at") > session_expiry)
    sessionized = flagged.withColumn("session", count_if("opens").over(window))
    return sessionized.groupBy(key, "session").agg(*aggregates).drop("session")
