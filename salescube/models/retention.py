"""Estimate each customer's probability of a repeat purchase within a year."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    when,
)

from salescube.functions.dates import start_of_day
from salescube.runtime.actions import create_literal_df, union_by_name
from salescube.runtime.scratch import materialize, output_folder, write_table
from salescube.sources.source import SourceLike, open_source

_FEATURES = (
    "log1p(idle_days)",
    "least(idle_days, 730) / 365",
    "log1p(visits)",
    "log1p(recent_visits)",
    # Estimated number of missed visits, given the customer's historical visit frequency.
    "log1p(idle_days * visits / (active_days + 90))",
    "if(logins > 0, 1, 0)",
)


def predict_customer_return(
    spark: SparkSession, source: SourceLike, target: str | None = None, year: int = 2025
) -> DataFrame:
    """Return the repeat-purchase ``probability`` and ``came_back`` label for ``year`` for each prior buyer.

    The logistic regression is trained on the previous year's outcomes to prevent leakage from ``year``
    onwards. Writes the ``model``, the saved model's ``predictions`` and their ``quality`` to ``target``.
    """
    tables = open_source(spark, source)
    output_dir = output_folder(spark, target, "customer-return")
    sale_dates = tables["sale_records"].select(
        "customer_id", col("sold_at").cast("date").alias("day")
    )
    visits = materialize(sale_dates.distinct())
    _fit(
        customer_features(visits, tables["logins"], year - 1)
    ).write().overwrite().save(f"{output_dir}/model")

    model = LogisticRegressionModel.load(f"{output_dir}/model")
    scored = model.transform(
        _to_ml_input(customer_features(visits, tables["logins"], year))
    )
    probability = F.round(vector_to_array("probability")[1], 6).alias("probability")
    predictions = write_table(
        scored.select("customer_id", "came_back", probability),
        f"{output_dir}/predictions",
    )
    write_table(_evaluate_predictions(predictions), f"{output_dir}/quality")
    return predictions


def customer_features(visits: DataFrame, logins: DataFrame, year: int) -> DataFrame:
    """Build each prior buyer's features as of the start of ``year``, labelled by whether they bought that year."""
    cutoff = date(year, 1, 1)
    prior_visit_date = when(col("day") < cutoff, col("day"))
    visit_stats = visits.groupBy("customer_id").agg(
        datediff(lit(cutoff), F.max(prior_visit_date)).alias("idle_days"),
        datediff(F.max(prior_visit_date), F.min(prior_visit_date)).alias("active_days"),
        count(prior_visit_date).alias("visits"),
        count_if(F.year("day") == year - 1).alias("recent_visits"),
        bool_or(F.year("day") == year).alias("came_back"),
    )
    accounts = logins.filter(col("registered_at") < start_of_day(cutoff)).groupBy(
        "customer_id"
    )
    customers = visit_stats.filter("visits > 0").join(
        accounts.agg(count("*").alias("logins")), "customer_id", "left"
    )
    return customers.select(
        "customer_id", array(*map(expr, _FEATURES)).alias("features"), "came_back"
    )


def _fit(examples: DataFrame) -> LogisticRegressionModel:
    # Add one all-zero example per class so the fit is defined even on very small or single-class training data.
    dummy_rows = [([0.0] * len(_FEATURES), outcome) for outcome in (False, True)]
    dummy_df = create_literal_df(
        examples.sparkSession, dummy_rows, "features array<double>, came_back boolean"
    )
    training_df = materialize(union_by_name([examples.drop("customer_id"), dummy_df]))
    return LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(
        _to_ml_input(training_df)
    )


def _to_ml_input(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("came_back").cast("double"),
        }
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    labelled = predictions.withColumn("label", col("came_back").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = None if predictions.isEmpty() else evaluator.evaluate(labelled)
    return labelled.agg(
        count("*").alias("customers"),
        avg("label").alias("share_came_back"),
        avg("probability").alias("mean_probability"),
        lit(auc).cast("double").alias("area_under_roc"),
    )
