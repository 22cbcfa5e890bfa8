import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from salescube.llm.corpus import read_table
from salescube.llm.quality_rules import apply_quality_rules

NGRAM_ORDER = 3
DOC_SCHEMA = "doc_id long, lang string, text string"


def extract_ngrams(text: str | None) -> list[bytes]:
    padded = (
        b"\xff" * (NGRAM_ORDER - 1)
        + re.sub("[0-9]", "0", text or "").encode()
        + b"\xfe"
    )
    return [
        padded[start : start + NGRAM_ORDER]
        for start in range(len(padded) - NGRAM_ORDER + 1)
    ]


def reference_kneser_ney(counts: Counter):
    """Return a function mapping an n-gram to its interpolated modified Kneser-Ney probability."""
    if not counts or b"" in counts:
        return lambda ngram: 1 / 256
    lower_order = reference_kneser_ney(Counter(ngram[1:] for ngram in counts))
    count_freq = Counter(counts.values())
    counts_by_context = defaultdict(list)
    discounts = [0.0]
    for k in (1, 2, 3):
        estimate = (
            k
            - (k + 1)
            * count_freq[1]
            / (count_freq[1] + 2 * count_freq[2] or 1)
            * count_freq[k + 1]
            / count_freq[k]
            if count_freq[k]
            else 0
        )
        discounts.append(estimate if 0 < estimate < k else k / 2)
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    def probability(ngram: bytes) -> float:
        if not (context_counts := counts_by_context[ngram[:-1]]):
            return lower_order(ngram[1:])
        backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
        return (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + backoff_mass * lower_order(ngram[1:])
        ) / sum(context_counts)

    return probability


def test_quality_thresholds_keep_good_documents_and_reject_many_bad_ones(
    spark, medium_data
):
    scored_df = apply_quality_rules(read_table(spark, medium_data, "documents")).filter(
        "NOT base_failed"
    )
    labelled_df = scored_df.join(read_table(spark, medium_data, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.7


def test_most_pipe_separated_lists_are_rejected(spark, big_data):
    docs_df = read_table(spark, big_data, "documents")
    pipe_lists_df = docs_df.filter(
        "regexp_count(text, '[|]') >= 10 + regexp_count(text, '[#*$%&<>]')"
    ).select("doc_id")
    low_quality_df = pipe_lists_df.join(
        read_table(spark, big_data, "labels").filter("quality = 0"), "doc_id"
    )
    scored_df = (
        apply_quality_rules(docs_df)
        .filter("NOT base_failed")
        .join(low_quality_df, "doc_id", "left_semi")
    )
    kept_flags = [row.kept for row in scored_df.collect()]
    assert len(kept_flags) > 100 and sum(kept_flags) < len(kept_flags) / 2
