"""Detect anomalous cube cells for drill-down analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from salescube.functions.dates import to_month_index, split_month_index
from salescube.functions.labels import replace_keys_with_names
from salescube.functions.measures import safe_divide, sums, to_cents
from salescube.operators.cube import cube
from salescube.operators.joins import lookup_join, with_true_size
from salescube.operators.lattice import GID
from salescube.operators.timelines import fill_periods
from salescube.plans.sales import counted_sales, natural_lattice
from salescube.runtime.scratch import materialize
from salescube.runtime.sizing import task_count
from salescube.sources.source import SourceLike, open_source

_DIMENSIONS = ("type_key", "category_id", "store_id", "channel_key")
_MEASURES = ("sale_count", "amount", "squares")

# Smooth every cell with a prior of this many chain-average sales, which widens the bounds of sparse cells.
_PRIOR_SALE_COUNT = 2
# Size of the gap-filled monthly series during the sort, in bytes per byte of stored cells.
_FILLED_GROWTH = 80


def unusual_cube_cells(
    spark: SparkSession,
    source: SourceLike,
    threshold: float = 3.5,
    dimensions: Sequence[str] = _DIMENSIONS,
    history_months: int = 12,
) -> DataFrame:
    """Flag the months in which a cell's sales deviate sharply from what its parents and its history predict.

    Every cell in every grouping set of ``dimensions`` is scored monthly from its first sale onwards,
    including months with no sales; only the chain's first month is skipped, as it has no history. A cell's
    baseline is its mean over the preceding ``history_months``. Predictions scale the baseline by chain-wide
    growth, each direct parent's growth, and the median sibling growth under that parent, which is robust to
    a spike in one sibling. ``expected_amount`` is the actual amount clamped to the range of those
    predictions, and ``score`` is the residual in standard deviations.
    """
    history = _with_history(spark, source, list(dimensions), history_months)

    # More predictions can only shrink a residual, so only outliers against chain-wide growth need them.
    # For all other cells, materialize just the columns needed for sibling statistics.
    is_candidate = (
        F.abs(_anomaly_score(col("usual") * col("chain_growth"))) >= threshold
    )
    sibling_columns = (
        *dimensions,
        "period",
        col("amount").cast("double"),
        "usual",
        "sale_square",
    )
    monthly_cells = materialize(
        history.select(
            *sibling_columns,
            when(is_candidate, struct(*history.columns)).alias("suspect"),
        )
    )
    candidates = materialize(
        monthly_cells.filter("suspect.period IS NOT NULL").select("suspect.*")
    )

    def explode_parents(cells: DataFrame) -> DataFrame:
        return cells.withColumn("parent", explode(_parent_cells(dimensions))).filter(
            "parent IS NOT NULL"
        )

    candidate_parents = materialize(
        explode_parents(candidates).select("parent").distinct()
    )
    parent_bounds = materialize(
        _compute_parent_growth_bounds(
            explode_parents(monthly_cells.drop("suspect")), candidate_parents
        )
    )
    cell_bounds = (
        lookup_join(
            explode_parents(candidates.withColumn("cell", struct("*"))).select(
                "cell", "parent"
            ),
            parent_bounds,
            "parent",
        )
        .groupBy("cell")
        .agg(F.min("least").alias("least"), F.max("most").alias("most"))
        .selectExpr(
            "cell.*",
            "least(least, cell.chain_growth) AS least",
            "greatest(most, cell.chain_growth) AS most",
        )
    )
    expected = expr("least(greatest(double(amount), usual * least), usual * most)")
    anomalies = cell_bounds.filter(F.abs(_anomaly_score(expected)) >= threshold).select(
        *dimensions,
        *split_month_index(col("period")),
        "sale_count",
        to_cents("amount").alias("amount"),
        to_cents(expected).alias("expected_amount"),
        F.round(_anomaly_score(expected), 3).alias("score"),
    )
    return replace_keys_with_names(anomalies)


def _with_history(
    spark: SparkSession, source: SourceLike, dimensions: list[str], history_months: int
) -> DataFrame:
    """Return monthly cells with their baseline (``usual``) and spread, plus chain-wide growth and mean squared sale."""
    lattice = natural_lattice([*dimensions, "period"])
    sales = counted_sales(open_source(spark, source)).withColumn(
        "squares", col("amount").cast("double") ** 2
    )
    base_cuboid = sales.groupBy(*dimensions, to_month_index().alias("period")).agg(
        *sums(_MEASURES)
    )
    monthly_groupings = [
        grouping
        for grouping in map(lattice.grouped, lattice.gids())
        if "period" in grouping
    ]
    cells = materialize(cube(base_cuboid, lattice, _MEASURES, monthly_groupings))

    def trailing_window(*keys: str) -> WindowSpec:
        return (
            Window.partitionBy(*keys).orderBy("period").rowsBetween(-history_months, -1)
        )

    amount = col("amount").cast("double")
    is_chain_total = col(GID) == lattice.gid(["period"])
    chain_window = trailing_window(GID)
    chain_stats = fill_periods(
        cells.filter(is_chain_total), [GID], "period", _MEASURES
    ).select(
        "period",
        count("*").over(chain_window).alias("history"),
        _growth_ratio(amount, avg(amount).over(chain_window)).alias("chain_growth"),
        coalesce(
            safe_divide(
                F.sum("squares").over(chain_window),
                F.sum("sale_count").over(chain_window),
            ),
            lit(0.0),
        ).alias("sale_square"),
    )
    gap_filled = fill_periods(
        cells.filter(~is_chain_total),
        dimensions,
        "period",
        _MEASURES,
        task_count(cells, _FILLED_GROWTH),
    )
    # Safe to broadcast: the chain-wide statistics have one row per calendar month.
    series = gap_filled.join(broadcast(chain_stats), "period")

    def trailing_mean(value: Column) -> Column:
        return try_divide(F.sum(value).over(trailing_window(*dimensions)), "history")

    baseline_columns = {
        "usual": greatest(trailing_mean(amount), lit(0.0)),
        "usual_squares": trailing_mean(col("squares")),
    }
    abs_error = when(
        col("history") > 0, F.abs(amount - col("usual") * col("chain_growth"))
    )
    return (
        series.withColumns(baseline_columns)
        .withColumn("swing", trailing_mean(abs_error))
        .filter("history > 0")
        .drop(GID, "history")
    )


def _parent_cells(dimensions: Sequence[str]) -> Column:
    """Build an array of a cell's direct same-month parents, tagged by dimension; null for ungrouped dimensions."""

    def build_parent_key(rollup_dimension: str) -> Column:
        members = [
            when(lit(name != rollup_dimension), col(name)).alias(name)
            for name in dimensions
        ]
        return when(
            col(rollup_dimension).isNotNull(),
            struct(lit(rollup_dimension).alias("along"), "period", *members),
        )

    return array(*map(build_parent_key, dimensions))


def _compute_parent_growth_bounds(
    siblings: DataFrame, candidate_parents: DataFrame
) -> DataFrame:
    """Return the min (``least``) and max (``most``) of each candidate parent's growth and its median child growth.

    Smoothing shrinks a sparse child's ratio towards 1. With two middle ratios, the median is the value nearest 1
    between them. Ratios are first counted in histogram buckets, so only the median buckets need to be shuffled.
    """
    prior_amount = _PRIOR_SALE_COUNT * sqrt("sale_square")
    growth_rate = col("vote") - 1
    ratios = siblings.withColumn(
        "vote", _growth_ratio(col("amount") + prior_amount, col("usual") + prior_amount)
    )
    ratios = ratios.withColumn(
        "band", signum(growth_rate) * ceil(4 * log1p(100 * F.abs(growth_rate)))
    )

    def count_preceding(order_column: str) -> Column:
        return F.sum("votes").over(
            Window.partitionBy("parent").orderBy(order_column)
        ) - col("votes")

    contains_median = expr(
        "votes > 0 AND 2 * below <= voters AND 2 * (below + votes) >= voters"
    )
    buckets = lookup_join(ratios, candidate_parents, "parent", "left_semi").groupBy(
        "parent", "band"
    )
    buckets = buckets.agg(count("vote").alias("votes"), *sums(["amount", "usual"]))
    buckets = buckets.withColumns(
        {
            "below": count_preceding("band"),
            "voters": F.sum("votes").over(Window.partitionBy("parent")),
        }
    )
    parent_stats = materialize(
        buckets.groupBy("parent", "voters").agg(
            F.min(when(contains_median, col("band"))).alias("first_band"),
            F.max(when(contains_median, col("band"))).alias("last_band"),
            F.min(when(contains_median, col("below"))).alias("skipped"),
            _growth_ratio(F.sum("amount"), F.sum("usual")).alias("growth"),
        )
    )

    median_buckets = with_true_size(
        parent_stats.select("parent", "first_band", "last_band")
    )
    median_candidates = lookup_join(ratios, median_buckets, "parent").filter(
        "band BETWEEN first_band AND last_band"
    )
    median_candidates = (
        median_candidates.groupBy("parent", "vote")
        .agg(count("*").alias("votes"))
        .join(parent_stats, "parent")
    )
    middle_ratios = median_candidates.withColumn(
        "below", col("skipped") + count_preceding("vote")
    ).filter(contains_median)
    medians = middle_ratios.groupBy("parent").agg(
        expr("least(greatest(1D, min(vote)), max(vote)) AS median")
    )
    growth_estimates = coalesce("median", lit(1.0)), col("growth")
    parents_with_medians = parent_stats.join(medians, "parent", "left")
    return parents_with_medians.select(
        "parent",
        least(*growth_estimates).alias("least"),
        greatest(*growth_estimates).alias("most"),
    )


def _growth_ratio(amount: Column, baseline: Column) -> Column:
    return when(baseline > 0, amount / baseline).otherwise(1.0)


def _anomaly_score(expected: Column) -> Column:
    """Divide the residual by the larger of the sampling standard deviation and the cell's past mean absolute error.

    The variance estimate includes the current month's sales, so a single large sale is not flagged.
    """
    expected_squares = col("usual_squares") * F.abs(
        _growth_ratio(expected, col("usual"))
    )
    sampling_stddev = sqrt(
        (expected_squares + col("squares")) / 2 + _PRIOR_SALE_COUNT * col("sale_square")
    )
    return safe_divide(col("amount") - expected, greatest(sampling_stddev, "swing"))
