"""Detect secrets with regex patterns and statistical randomness tests, using only built-in Spark functions.

Regex patterns match well-known credential formats. In addition, every long run of key-like characters
is tested against the null hypothesis that it was drawn at random from the smallest matching encoding.
Identifiers, paths and long words fail the tests and are filtered out, leaving generated keys.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_remove,
    cbrt,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log10,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from salescube.llm.corpus import let, stored

SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_KEY_PATTERN = "[0-9a-f]{24,}"

# Alphabets of common key encodings, smallest first, each with its characters in ASCII order.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64url": "-"
    + string.digits
    + string.ascii_uppercase
    + "_"
    + string.ascii_lowercase,
}

# P-values are rounded up to log-scale buckets so that their histogram has a fixed size.
_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-15


def find_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for each input row, dropping other columns.

    ``spans`` holds (kind, start, end) in code points, end exclusive, sorted by start and then in
    ``SECRET_KINDS`` order; it is empty for null text. A span is ``random`` if it has at least
    ``min_length`` characters, passes the randomness tests, and is not identical to a pattern match.

    The Benjamini-Hochberg procedure controls rejections across the whole corpus: at most
    ``false_discovery_rate`` of the rejected candidates are expected to be truly random. The tests gain
    power with length, so each encoding and each doubling of length has its own threshold.
    """
    if min_length < 2 or not 0 < false_discovery_rate < 1:
        raise ValueError(
            "min_length must be at least 2, and false_discovery_rate between 0 and 1"
        )
    text = coalesce(col("text").cast("string"), lit(""))
    findings = stored(
        docs.select(
            "doc_id",
            _find_pattern_spans(text).alias("certain"),
            _find_candidates(text, min_length).alias("candidates"),
        )
    )
    thresholds = _benjamini_hochberg_thresholds(
        findings.select(inline("candidates")), false_discovery_rate
    )

    def is_random(candidate: Column) -> Column:
        return coalesce(
            candidate.surprise < try_element_at(thresholds, candidate.stratum),
            lit(True),
        )

    def format_span(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span.kind]
        return struct(
            kind.alias("kind"), span.start.alias("start"), span.place.end.alias("end")
        )

    random_spans = array_except(
        F.filter("candidates", is_random)["place"], col("certain.place")
    )
    spans = sort_array(concat("certain", _tag_spans(random_spans, "random")))
    return findings.select("doc_id", transform(spans, format_span).alias("spans"))


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Return the p-value for the null hypothesis that ``token`` is uniformly random over ``alphabet``.

    The three tests are combined with the Bonferroni correction, which does not assume independence.
    """
    values = transform(split(token, ""), lambda symbol: position(symbol, alphabet) - 1)
    alphabet_size = length(alphabet)
    min_p_value = let(
        values,
        lambda v: least(
            _chi_squared_test(v, alphabet_size),
            _runs_test(v, alphabet_size),
            _serial_correlation_test(v, alphabet_size),
        ),
    )
    return least(3 * min_p_value, lit(1.0))


def _chi_squared_test(values: Column, alphabet_size: Column) -> Column:
    """Return Pearson's chi-squared p-value for uniform symbol frequencies (Wilson-Hilferty approximation)."""
    expected = size(values) / alphabet_size
    counts = transform(
        sequence(lit(0), alphabet_size - 1),
        lambda v: size(values) - size(array_remove(values, v)),
    )
    statistic = _array_sum(
        transform(counts, lambda count: (count - expected) ** 2 / expected)
    )
    variance = 2 / (9 * (alphabet_size - 1))
    return _normal_tail(
        (cbrt(statistic / (alphabet_size - 1)) - 1 + variance) / sqrt(variance)
    )


def _runs_test(values: Column, alphabet_size: Column) -> Column:
    """Return the runs test p-value; a random string switches between alphabet halves about half the time."""
    n_transitions = _array_sum(
        _map_adjacent_pairs(
            values,
            lambda a, b: ((2 * a < alphabet_size) != (2 * b < alphabet_size)).cast(
                "double"
            ),
        )
    )
    n_pairs = size(values) - 1
    return 2 * _normal_tail(
        (F.abs(n_transitions - n_pairs / 2) - 0.5) / sqrt(n_pairs / 4)
    )


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    """Return the p-value of the lag-1 autocorrelation, using the uniform distribution's mean and variance."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    cross_product_sum = _array_sum(
        _map_adjacent_pairs(values, lambda a, b: (a - mean) * (b - mean))
    )
    return 2 * _normal_tail(
        F.abs(cross_product_sum) / variance / sqrt(size(values) - 1)
    )


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal tail P(Z > z) to within 0.3% for all z (Börjesson and Sundberg, 1979)."""

    def survival_function(x: Column) -> Column:
        tail_prob = (
            exp(-x * x / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(x) + 0.339 * sqrt(x * x + 5.51))
        )
        return when(x >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, survival_function)


def _find_pattern_spans(text: Column) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match.text, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    assignments = F.filter(_find_matches(text, _ASSIGNMENT_PATTERN), has_long_value)
    matches_by_kind = {
        "assign": assignments,
        "access": _find_matches(text, _ACCESS_KEY_PATTERN),
        "hex": _find_matches(text, _HEX_KEY_PATTERN),
    }
    return concat(
        *(
            _tag_spans(matches["place"], kind)
            for kind, matches in matches_by_kind.items()
        )
    )


def _tag_spans(spans: Column, kind: str) -> Column:
    """Tag spans with ``kind``, returning structs that sort by start and then by kind."""
    kind_index = lit(SECRET_KINDS.index(kind))
    return transform(
        spans,
        lambda span: struct(
            span.start.alias("start"), kind_index.alias("kind"), span.alias("place")
        ),
    )


def _find_candidates(text: Column, min_length: int) -> Column:
    """Return key-like substrings as (place, stratum, surprise), where ``surprise`` is the -log10(p) bucket index."""

    def score_candidate(match: Column, encoding_index: Column) -> Column:
        p_value = randomness_p_value(
            match.text, lit(list(ENCODINGS.values()))[encoding_index]
        )
        p_value_bucket = floor(
            -_STEPS_PER_DECADE * log10(greatest(p_value, lit(_MIN_P_VALUE)))
        )
        stratum = (
            floor(log2(length(match.text) / min_length)) * len(ENCODINGS)
            + encoding_index
        )
        candidate = struct(
            match.place.alias("place"),
            stratum.alias("stratum"),
            p_value_bucket.alias("surprise"),
        )
        return when(encoding_index.isNotNull(), candidate)

    matches = _find_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}")
    return array_compact(
        transform(
            matches,
            lambda match: let(
                _detect_encoding(match.text), lambda e: score_candidate(match, e)
            ),
        )
    )


def _detect_encoding(token: Column) -> Column:
    """Return the index of the smallest encoding whose alphabet covers ``token``, or null if none does.

    Single-case encodings also require a digit; otherwise every long word would be mistaken for a key.
    """
    cases = []
    for index, alphabet in enumerate(ENCODINGS.values()):
        digit_lookahead = (
            "(?=.*[0-9])" if alphabet.isupper() or alphabet.islower() else ""
        )
        cases.append(when(token.rlike(f"^{digit_lookahead}[{alphabet}]+$"), index))
    return coalesce(*cases)


def _benjamini_hochberg_thresholds(
    candidates: DataFrame, false_discovery_rate: float
) -> Column:
    """Return a map from stratum to the minimum ``surprise`` rejected by the Benjamini-Hochberg procedure.

    Strings are shorter than 2^31, so at most 31 strata per encoding are collected to the driver.
    """
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(desc("surprise")))
    p_value = F.pow(10, -col("surprise") / _STEPS_PER_DECADE)
    histogram = candidates.groupBy("stratum", "surprise").count()
    flagged_buckets = histogram.withColumn(
        "dismissed",
        p_value <= false_discovery_rate * rank / F.sum("count").over(stratum_window),
    )
    thresholds = (
        flagged_buckets.filter("dismissed")
        .groupBy("stratum")
        .agg(F.min("surprise"))
        .collect()
    )
    return create_map(*(lit(value) for row in thresholds for value in row)).cast(
        "map<long, long>"
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (text, place), deriving offsets from match and gap lengths."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return zip_with(
            matches,
            when(size(matches) > 0, ends).otherwise(array()),
            build_match_struct,
        )

    def build_match_struct(match: Column, end: Column) -> Column:
        span = struct((end - length(match)).alias("start"), end.alias("end"))
        return struct(match.alias("text"), span.alias("place"))

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array in O(log n) passes; appending one by one would be quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    return let(
        values,
        lambda v: aggregate(sequence(lit(0), floor(log2(size(v)))), v, scan_step),
    )


def _map_adjacent_pairs(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    n_pairs = size(values) - 1
    return zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), combine)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
