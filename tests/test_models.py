"""Evaluate each model on held-out data and check for data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from salescube.models.demand import forecast_category_demand
from salescube.models.product_types import predict_product_type
from salescube.models.recommendations import recommend_products
from salescube.models.retention import predict_customer_return
from salescube.models.segments import segment_customers
from salescube.sources.source import open_source
from tests.comparison import assert_matches_sql, rows, sql_rows
from tests.shops import sale, write_source_tables


def load_source_before_cutoff(spark, folder):
    source = open_source(spark, folder)
    return source.replace(
        sale_records=source["sale_records"].where("year(sold_at) < 2025"),
        logins=source["logins"].where("year(registered_at) < 2025"),
    )


def test_product_types_are_predicted_without_label_leakage(
    spark, medium_data, tmp_path
):
    result_df = predict_product_type(spark, medium_data, str(tmp_path))
    holdout_pdf = result_df.where("held_out").toPandas()
    accuracy = (holdout_pdf.predicted_type == holdout_pdf.known_type).mean()
    assert (
        accuracy >= 0.9
        and (holdout_pdf.product_id % 5 == 0).all()
        and holdout_pdf.confidence.between(0, 1).all()
    )
    assert tuple(spark.read.parquet(f"{tmp_path}/accuracy").first()) == pytest.approx(
        (len(holdout_pdf), accuracy)
    )

    source = open_source(spark, medium_data)
    perturbed_source = source.replace(
        products=source["products"].withColumn(
            "product_name", expr("concat('  ', upper(product_name), ' ')")
        ),
        product_variants=source["product_variants"].withColumn(
            "kind", expr("if(product_id % 5 = 0, 'food', kind)")
        ),
    )
    prediction_cols = ["product_id", "predicted_type", "confidence"]
    assert rows(
        predict_product_type(spark, perturbed_source).select(prediction_cols)
    ) == rows(result_df.select(prediction_cols))


def test_product_type_is_predicted_with_empty_training_set(spark, tmp_path):
    [row] = predict_product_type(
        spark, write_source_tables(tmp_path, products=[(1, 1, "")])
    ).collect()
    assert tuple(row) == (1, None, False, "Alimento", pytest.approx(1 / 3))


def test_forecast_beats_flat_baseline_without_leakage(spark, medium_data, tmp_path):
    result_df = forecast_category_demand(spark, medium_data, str(tmp_path))
    expected_sql = """
        SELECT category_id, m::INT AS month,
               sum(if(year(sold_at) = 2025 AND month(sold_at) = m, quantity, 0))::BIGINT AS actual_quantity,
               sum(if(year(sold_at) = 2024, quantity, 0)) / 12 AS baseline_quantity
        FROM sale_records JOIN products USING (product_id), range(1, 13) months(m)
        GROUP BY category_id, m HAVING min(year(sold_at)) < 2025"""
    assert_matches_sql(result_df.drop("forecast_quantity"), medium_data, expected_sql)
    result_pdf = result_df.toPandas()
    errors = [
        (result_pdf[f"{method}_quantity"] - result_pdf.actual_quantity).abs().sum()
        for method in ("forecast", "baseline")
    ]
    assert errors[0] < 0.85 * errors[1] and (result_pdf.forecast_quantity >= 0).all()
    assert list(spark.read.parquet(f"{tmp_path}/errors").first()) == pytest.approx(
        errors
    )

    pre_cutoff_df = forecast_category_demand(
        spark, load_source_before_cutoff(spark, medium_data)
    )
    assert rows(pre_cutoff_df.drop("actual_quantity")) == rows(
        result_df.drop("actual_quantity")
    )


def test_forecast_error_is_under_half_of_baseline_on_large_dataset(
    spark, big_data, tmp_path
):
    forecast_category_demand(spark, big_data, str(tmp_path))
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert errors.forecast_error < 0.5 * errors.baseline_error


def test_trend_uses_all_years_and_weights_recent_years_higher(spark, tmp_path):
    def forecast(spike_year: int | None) -> float:
        sales = [
            sale(y, f"{y}-01-01", quantity=100 * (y - 2000) + 50 * (y == spike_year))
            for y in range(2017, 2025)
        ]
        source = write_source_tables(
            tmp_path / str(spike_year), sale_records=sales, products=[(1, 1)]
        )
        return (
            forecast_category_demand(spark, source)
            .groupBy()
            .sum("forecast_quantity")
            .first()[0]
        )

    assert forecast(None) == pytest.approx(2500)
    assert 1 < abs(forecast(2017) - 2500) < abs(forecast(2024) - 2500) / 5


def test_retention_model_meets_auc_and_calibration_thresholds_without_leakage(
    spark, medium_data, tmp_path
):
    result_df = predict_customer_return(spark, medium_data, str(tmp_path))
    labels_sql = """SELECT customer_id, bool_or(year(sold_at) = 2025) AS came_back FROM sale_records
                  GROUP BY customer_id HAVING min(year(sold_at)) < 2025"""
    assert_matches_sql(result_df.drop("probability"), medium_data, labels_sql)
    result_pdf = result_df.orderBy("customer_id").toPandas()
    retained_scores, churned_scores = (
        result_pdf.probability[result_pdf.came_back == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(retained_scores[:, None] - churned_scores).mean() + 1) / 2
    assert (
        auc >= 0.8
        and abs(result_pdf.probability.mean() - result_pdf.came_back.mean()) < 0.05
    )
    assert spark.read.parquet(
        f"{tmp_path}/quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.005)

    pre_cutoff_pdf = (
        predict_customer_return(spark, load_source_before_cutoff(spark, medium_data))
        .orderBy("customer_id")
        .toPandas()
    )
    assert pre_cutoff_pdf.probability.tolist() == result_pdf.probability.tolist()


def test_segments_are_compact_and_centroid_distances_are_correct(
    spark, medium_data, tmp_path
):
    result_pdf = (
        segment_customers(spark, medium_data, str(tmp_path))
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    purchases_sql = "SELECT customer_id, category_id FROM sale_records JOIN products USING (product_id) WHERE quantity > 0"
    counts = pd.crosstab(*np.array(sql_rows(medium_data, purchases_sql)).T).loc[
        lambda pdf: pdf.sum(axis=1) >= 10
    ]
    assert result_pdf.sale_count.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result_pdf.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert result_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result_pdf)), result_pdf.segment]
    )
    assert (distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.98
    assert (result_pdf.distance**2).sum() <= 0.55 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    sizes_df = spark.read.parquet(str(tmp_path)).select("segment", "customers")
    assert dict(rows(sizes_df)) == result_pdf.segment.value_counts().to_dict()


def test_segmentation_handles_high_cardinality_categories(spark, tmp_path):
    sales = [sale(n, customer=n % 4, product=11_999 * (n % 2)) for n in range(40)]
    source = write_source_tables(
        tmp_path, sale_records=sales, products=[(n, n) for n in range(12_000)]
    )
    result = rows(segment_customers(spark, source, segments=2))
    assert [row[2] for row in result] in ([0, 1, 0, 1], [1, 0, 1, 0]) and {
        row[3] for row in result
    } == {0}


def test_identical_profiles_share_a_segment(spark, tmp_path):
    sales = [sale(n, customer=n % 3) for n in range(30)]
    result_df = segment_customers(
        spark, write_source_tables(tmp_path, sale_records=sales, products=[(1, 1)])
    )
    assert rows(result_df) == [(customer, 10, 0, 0.0) for customer in range(3)]


@pytest.mark.parametrize("data", ["medium_data", "awkward"])
def test_recommends_top_scoring_unpurchased_products(spark, request, tmp_path, data):
    folder = request.getfixturevalue(data)
    purchases_sql = """SELECT DISTINCT customer_id, product_id, category_id, year(sold_at) >= 2025
                FROM sale_records JOIN products USING (product_id) WHERE quantity > 0"""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    category_by_product = {}
    for customer, product, category, is_holdout in sql_rows(folder, purchases_sql):
        (holdout_purchases if is_holdout else train_purchases)[customer].add(product)
        category_by_product[product] = category
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    category_counts = Counter(
        category_by_product[product] for product in buyer_counts.elements()
    )
    recommendations = defaultdict(list)
    for customer, *recommendation in rows(
        recommend_products(spark, folder, str(tmp_path))
    ):
        recommendations[customer].append(recommendation)

    hits = Counter()
    for customer, products in train_purchases.items():
        customer_category_counts = Counter(
            category_by_product[product] for product in products
        )
        affinity = {
            c: (customer_category_counts[c] + 15 * n / buyer_counts.total())
            / (len(products) + 15)
            for c, n in category_counts.items()
        }
        candidates = {
            product: category_by_product[product]
            for product in set(buyer_counts) - products
        }
        scores = {
            product: affinity[c] * buyer_counts[product] / category_counts[c]
            for product, c in candidates.items()
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [rank for rank, _, _ in recommendations[customer]] == list(
            range(1, len(top_scores) + 1)
        )
        assert [
            scores[product] for _, product, _ in recommendations[customer]
        ] == pytest.approx(top_scores)
        assert [score for _, _, score in recommendations[customer]] == pytest.approx(
            top_scores
        )
        hits["model_hits"] += len(
            holdout_purchases[customer]
            & {product for _, product, _ in recommendations[customer]}
        )
        hits["baseline_hits"] += len(
            holdout_purchases[customer]
            & set(sorted(scores, key=lambda p: (-buyer_counts[p], p))[:10])
        )
    assert spark.read.parquet(f"{tmp_path}/hits").first().asDict() == hits
    assert data == "awkward" or hits["model_hits"] > 1.1 * hits["baseline_hits"]
