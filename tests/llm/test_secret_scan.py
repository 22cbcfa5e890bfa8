"""All keys and passwords in these tests are synthetic."""

import random

import numpy as np
from pyspark.sql.functions import col

from salescube.llm.secret_scan import ENCODINGS, randomness_p_value
from salescube.runtime.actions import create_literal_df


def compute_p_values(spark, tokens: list[tuple[str, str]]) -> np.ndarray:
    tokens_df = create_literal_df(spark, tokens, "token string, alphabet string")
    return np.array(
        tokens_df.select(randomness_p_value(col("token"), col("alphabet"))).collect()
    ).ravel()


def test_rejection_rate_of_random_strings_matches_significance_level(spark):
    rng = random.Random(2)
    tokens = [
        ("".join(rng.choices(a, k=n)), a)
        for a in ENCODINGS.values()
        for n in (20, 40, 200)
        for _ in range(60)
    ]
    p_values = compute_p_values(spark, tokens)
    assert 0.02 < (p_values < 0.05).mean() < 0.07 and (p_values < 0.005).mean() < 0.015


def test_each_randomness_check_detects_a_distinct_pattern(spark):
    skewed = "07f8708f" * 6
    alternating = "08192a3b4c5d6e7f" * 3
    sequential = "0123456789abcdeffedcba9876543210" * 2
    assert (
        compute_p_values(
            spark,
            [(token, ENCODINGS["hex"]) for token in (skewed, alternating, sequential)],
        )
        < 1e-6
    ).all()
