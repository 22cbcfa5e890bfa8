import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from salescube.llm.corpus import read_table
from salescube.llm.crf import forward_backward
from salescube.llm.queries import quality_classifier, fit_quality_model_on_train_split


def test_marginals_match_brute_force_enumeration():
    chains = [[0.3, -2.0, 1.0, 0.1], [-0.7], [4.0, -1.0]]
    transition_penalty = 1.3
    expected_marginals, expected_switches = [], 0.0
    for potentials in chains:
        labellings = np.array(list(product([0, 1], repeat=len(potentials))))
        switch_counts = np.array(
            [sum(a != b for a, b in pairwise(labels)) for labels in labellings]
        )
        weights = np.exp(labellings @ potentials - transition_penalty * switch_counts)
        expected_marginals += list(weights @ labellings / weights.sum())
        expected_switches += weights @ switch_counts / weights.sum()
    marginals, switches = forward_backward(
        np.concatenate(chains), transition_penalty, np.array([0, 0, 0, 0, 2, 3, 3])
    )
    assert (marginals, switches) == (
        pytest.approx(expected_marginals),
        pytest.approx(expected_switches),
    )


def test_held_out_recall_is_high_for_both_classes(spark, medium_data):
    labels_df = read_table(spark, medium_data, "labels")
    result = quality_classifier(spark, medium_data).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in result
                    if row.held_out and row.quality == quality
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, small_data):
    docs_df, labels_df = (
        read_table(spark, small_data, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "quality", expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    assert fit_quality_model_on_train_split(
        docs_df.repartition(3), flipped_df
    ) == fit_quality_model_on_train_split(docs_df, labels_df)
