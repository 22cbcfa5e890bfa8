"""Reject documents that are too short, too repetitive, or perplexity outliers for their language.

Unusually high perplexity indicates noise or a different language, while unusually low perplexity
indicates templated or repeated text. Perplexity is checked both per byte and per word, because words
padded with predictable symbols have a normal per-byte perplexity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    octet_length,
    percentile,
    struct,
    xxhash64,
)

from salescube.llm.corpus import stored, with_struct_fields
from salescube.llm.ngram_model import NgramModel, score_texts, train_ngram_model
from salescube.llm.words import WordBatch, build_byte_class_table
from salescube.llm.workers import make_text_udf
from salescube.operators.joins import lookup_join

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_REPEAT_WINDOW = 8
_SYMBOLS = build_byte_class_table(rb"[#*$%&|<>]")
_WORD_CHARS = build_byte_class_table(rb"[^\x20\x09-\x0D\x80-\xBF]")


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the count columns used by heuristic quality rules; all are 0 for a null text.

    Text is split into words on ASCII whitespace. ``word_chars`` counts code points in words, ``n_symbols``
    counts the characters ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words covered by a word 8-gram that repeats within the text.
    """
    return with_struct_fields(
        docs,
        make_text_udf(
            _compute_batch_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
        )("text"),
    )


def iqr_bounds(log_perplexity: Column, iqr_multiplier: float) -> Column:
    """Return an aggregate expression for a group's ``lower`` and ``upper`` outlier bounds.

    The bounds lie ``iqr_multiplier`` interquartile ranges beyond the quartiles. Values are rounded to
    0.1% relative precision so that the quartiles come from a bounded-size histogram that tasks can merge.
    """
    quartiles = percentile(
        exp(F.round(log(greatest(log_perplexity, lit(1e-9))), 3)), [0.25, 0.75]
    )
    q1, q3 = quartiles[0], quartiles[1]
    margin = iqr_multiplier * (q3 - q1) + 0.001 * q3
    return struct((q1 - margin).alias("lower"), (q3 + margin).alias("upper"))


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel | None = None,
    min_words: int = 20,
    max_repeated_percent: int = 30,
    iqr_multiplier: float = 1.5,
    tolerance: float = 1.0,
) -> DataFrame:
    """Evaluate the quality rules for each row, retaining only ``doc_id`` and ``lang`` from the input.

    Returns the counts from :func:`compute_text_metrics`, ``base_failed`` (too few words, or too many
    repeated words), ``kept``, and the log-perplexities ``nats_per_byte`` and ``nats_per_word``, each with
    its language's ``min_`` and ``max_`` bounds. Perplexity is noisy for short texts, so a document is an
    outlier only if it is more than ``tolerance`` standard errors out of bounds. If ``model`` is omitted,
    one is trained on ``docs``. A null ``lang`` is treated as a separate language. Texts with no words are
    excluded when computing the bounds, and fail unless ``min_words`` is 0.
    """
    docs = docs.select("doc_id", col("lang").cast("string"), col("text").cast("string"))
    n_words = col("n_words")
    n_bytes = coalesce(octet_length("text"), lit(0)) + 1
    scores = score_texts(
        compute_text_metrics(docs), model or train_ngram_model(docs, min_count=2)
    )
    scores = stored(
        scores.withColumns({"language": xxhash64("lang"), "size": n_bytes}).drop("text")
    )

    scales = {"byte": lit(1), "word": col("size") / greatest(n_words, lit(1))}
    bound_exprs = (
        iqr_bounds(col("log_perplexity") * scale, iqr_multiplier).alias(unit)
        for unit, scale in scales.items()
    )
    language_bounds = stored(
        scores.filter(n_words > 0).groupBy("language").agg(*bound_exprs)
    )

    within_bounds, perplexity_cols = lit(True), []
    for unit, scale in scales.items():
        value = col("log_perplexity") * scale
        margin = tolerance * col("standard_error") * scale
        bounds = col(unit)
        within_bounds &= value.between(
            bounds["lower"] - margin, bounds["upper"] + margin
        )
        name = f"nats_per_{unit}"
        perplexity_cols += [
            value.alias(name),
            bounds["lower"].alias(f"min_{name}"),
            bounds["upper"].alias(f"max_{name}"),
        ]

    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeated_percent * n_words
    )
    flag_cols = base_failed.alias("base_failed"), (
        ~base_failed & ((n_words == 0) | within_bounds)
    ).alias("kept")
    return lookup_join(scores, language_bounds, "language", "left").select(
        "doc_id", *METRIC_COLUMNS, *flag_cols, "lang", *perplexity_cols
    )


def _compute_batch_metrics(texts: list[bytes]) -> tuple:
    words = WordBatch(texts)
    char_counts, symbol_counts = (
        np.add.reduceat(
            words.bytes_in(byte_class), words.text_starts[:-1], dtype=np.int64
        )
        for byte_class in (_WORD_CHARS, _SYMBOLS)
    )
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    duplicate_line_counts = [len(lines) - len(set(lines)) for lines in lines_per_text]
    return (
        words.counts,
        char_counts,
        symbol_counts,
        duplicate_line_counts,
        words.per_text(words.in_repeated_window(_REPEAT_WINDOW)),
    )
