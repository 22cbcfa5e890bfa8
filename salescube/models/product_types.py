"""Predict types for untyped products, whose sales are excluded from reports by type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exp,
    explode,
    get,
    lit,
    log,
    lower,
    size,
    split,
    upper,
    when,
)

from salescube.functions.labels import TYPE_NAMES, label
from salescube.operators.joins import lookup_join
from salescube.plans.sales import typed_variants
from salescube.runtime.scratch import materialize, output_folder, write_table
from salescube.sources.source import Source, SourceLike, open_source

_TYPE_KEYS = range(1, len(TYPE_NAMES) + 1)
_SMOOTHING = 0.2
_HOLDOUT_MODULUS = 5
# Token added to every product, so its counts are the class counts and its weights encode the class priors.
_PRIOR_TOKEN = "*"


def predict_product_type(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Predict every product's type from its name and category.

    Trains on products with exactly one type, holding out a fifth for evaluation. Writes the ``model``,
    the saved model's ``predictions`` and the holdout ``accuracy`` to ``target``.
    """
    tables = open_source(spark, source)
    output_dir = output_folder(spark, target, "product-types")
    products = _with_labels(tables)
    model = write_table(
        train(products.filter("type_key IS NOT NULL AND NOT held_out")),
        f"{output_dir}/model",
    )
    labels = products.select(
        "product_id", label(col("type_key"), TYPE_NAMES).alias("known_type"), "held_out"
    )
    predictions = write_table(
        labels.join(classify(tables["products"], model), "product_id"),
        f"{output_dir}/predictions",
    )
    is_correct = (col("predicted_type") == col("known_type")).cast("int")
    metrics = predictions.filter("held_out").agg(
        count("*").alias("held_out"), avg(is_correct).alias("accuracy")
    )
    write_table(metrics, f"{output_dir}/accuracy")
    return predictions


def train(training_df: DataFrame) -> DataFrame:
    """Fit multinomial naive Bayes. The model is a table of log weights per token, so its vocabulary is unbounded."""
    count_exprs = [
        count_if(col("type_key") == key).alias(f"count_{key}") for key in _TYPE_KEYS
    ]
    token_counts = materialize(
        _tokenize(training_df).groupBy("token").agg(*count_exprs)
    )
    vocab_size, *totals = token_counts.agg(
        count("*"), *(F.sum(f"count_{key}") for key in _TYPE_KEYS)
    ).first()
    weights = []
    for key, total in zip(_TYPE_KEYS, totals):
        denominator = when(col("token") == _PRIOR_TOKEN, 1.0).otherwise(
            (total or 0) + _SMOOTHING * vocab_size
        )
        weights.append(
            log((col(f"count_{key}") + _SMOOTHING) / denominator).alias(f"weight_{key}")
        )
    return token_counts.select("token", *weights)


def classify(products: DataFrame, model: DataFrame) -> DataFrame:
    """Return each product's most likely type and its probability, ignoring out-of-vocabulary tokens."""
    # Decimal sums are order-independent, so identical products get identical predictions.
    log_scores = [
        coalesce(F.sum(col(f"weight_{key}").cast("decimal(12,9)")), lit(0))
        for key in _TYPE_KEYS
    ]
    token_weights = lookup_join(
        _tokenize(products).select("product_id", "token"), model, "token", "left"
    )
    scored = token_weights.groupBy("product_id").agg(
        array(*log_scores).cast("array<double>").alias("scores")
    )
    max_score = array_max("scores")
    return scored.select(
        "product_id",
        label(array_position("scores", max_score), TYPE_NAMES).alias("predicted_type"),
        (1 / sum(exp(col("scores")[key - 1] - max_score) for key in _TYPE_KEYS)).alias(
            "confidence"
        ),
    )


def _with_labels(source: Source) -> DataFrame:
    """Return products with a ``type_key`` label (null unless they have exactly one type) and a ``held_out`` flag."""
    types = (
        typed_variants(source)
        .groupBy("product_id")
        .agg(collect_set("type_key").alias("types"))
    )
    labels = types.filter(size("types") == 1).select(
        "product_id", col("types")[0].alias("type_key")
    )
    is_holdout = col("type_key").isNotNull() & (
        col("product_id") % _HOLDOUT_MODULUS == 0
    )
    return (
        source["products"]
        .join(labels, "product_id", "left")
        .withColumn("held_out", is_holdout)
    )


def _tokenize(products: DataFrame) -> DataFrame:
    """Explode products into tokens: each distinct word of the name, plus first-word, category and prior tokens."""
    words = array_remove(
        split(lower(upper("product_name")), r"[^\p{L}\p{M}\p{N}]+"), ""
    )
    extra_tokens = array(
        concat(lit("first "), get(words, 0)),
        concat(lit("category "), "category_id"),
        lit(_PRIOR_TOKEN),
    )
    return products.withColumn(
        "token", explode(concat(array_distinct(words), array_compact(extra_tokens)))
    )
