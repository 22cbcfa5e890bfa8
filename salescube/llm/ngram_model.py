"""Per-language byte n-gram models with modified Kneser-Ney smoothing, trained on a full corpus with Spark.

Byte-level models need no tokenisation or vocabulary pruning and have no out-of-vocabulary words.
Each n-gram is encoded as a big-endian integer. See Chen and Goodman (1998) for the smoothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    log2,
    shiftleft,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from salescube.llm.corpus import (
    document_key,
    stored,
    temp_column_name,
    with_struct_fields,
)
from salescube.llm.words import splitmix64
from salescube.llm.workers import (
    as_bytes,
    iter_chunks,
    map_batches,
    build_struct_list_array,
    make_text_udf,
)
from salescube.operators.joins import lookup_join
from salescube.runtime.actions import union_by_name

# These two bytes never occur in valid UTF-8.
_BEGIN, _END = b"\xff", b"\xfe"
_DIGIT_NORMALISATION_TABLE = bytes.maketrans(b"123456789", b"000000000")
_UNIFORM_PROBABILITY = 1 / 256

# A slot is a lookup key tagged in its top byte: the order for an n-gram, or _CONTEXT_TAG + order for its context.
_TAG_SHIFT = 56
_CONTEXT_TAG = 8

_SCORE_SUMS_SCHEMA = (
    "n double, total double, squares double, rare array<struct<gram: long>>"
)
_CHUNK_BYTES = 2 << 20
_MAX_PENDING_COUNTS = 1 << 20


@dataclass(frozen=True)
class NgramModel:
    """N-gram probabilities and context backoff weights, stored in ``entries`` as (language, slot, value, uses).

    ``uses`` is the corpus count for highest-order n-grams and null for all other entries.
    """

    order: int
    entries: DataFrame


def train_ngram_model(
    docs: DataFrame, order: int = 4, min_count: int = 1
) -> NgramModel:
    """Train a smoothed n-gram model for each ``lang``, treating null as a separate language.

    Digits are normalised to one symbol, and each text is padded with begin and end markers. N-grams seen
    fewer than ``min_count`` times are pruned, and their probability mass goes to lower orders. Use 2
    when scoring the training corpus itself; otherwise noise unique to a text would look predictable.
    """
    if not 1 <= order < _CONTEXT_TAG:
        raise ValueError(f"order must be between 1 and {_CONTEXT_TAG - 1}")
    texts = docs.select(_language_hash().alias("language"), col("text").cast("string"))
    partial_counts = map_batches(
        texts, partial(_count_ngrams, order), "language long, gram long, count long"
    )
    highest_order_counts = stored(
        partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    )

    # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
    levels = [highest_order_counts.withColumn("order", lit(order))]
    for length in reversed(range(1, order)):
        continuation_counts = (
            levels[-1]
            .groupBy("language", _gram_suffix(col("gram"), length).alias("gram"))
            .count()
        )
        levels.append(continuation_counts.withColumn("order", lit(length)))
    discounted = stored(_discount_counts(union_by_name(levels), min_count))

    entries = []
    lower_order_probs = None
    corpus_count = when(col("order") == order, col("count")).alias("uses")
    for length in range(1, order + 1):
        level = discounted.filter(col("order") == length).withColumn(
            "suffix", _gram_suffix(col("gram"), length - 1)
        )
        level = (
            level.join(lower_order_probs, ["language", "suffix"])
            if lower_order_probs
            else level.withColumn("lower", lit(_UNIFORM_PROBABILITY))
        )
        level = level.withColumn("value", expr("own + backoff * lower"))
        slot, _ = _gram_and_context_slots(col("gram"), length)
        entries.append(
            level.filter("own > 0").select(
                "language", slot.alias("slot"), "value", corpus_count
            )
        )
        lower_order_probs = level.selectExpr(
            "language", "gram AS suffix", "value AS lower"
        )
    context_slot = shiftleft(
        (col("order") + _CONTEXT_TAG).cast("long"), _TAG_SHIFT
    ) + shiftright("gram", 8)
    backoff_weights = discounted.groupBy("language", context_slot.alias("slot")).agg(
        F.max("backoff").alias("value")
    )
    return NgramModel(order, stored(union_by_name([*entries, backoff_weights])))


def _discount_counts(counts: DataFrame, min_count: int) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's ``backoff`` weight."""
    count_of_counts = {k: count_if(col("count") == k) for k in (1, 2, 3, 4)}
    base_discount = try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * base_discount * try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        return when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    discounts = counts.groupBy("language", "order").agg(
        array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )
    # Window partitions stay small: a context has at most 256 continuations.
    context_window = Window.partitionBy("language", "order", shiftright("gram", 8))
    discount = when(col("count") < min_count, col("count")).otherwise(
        expr("discounts[least(count, 3) - 1]")
    )
    context_total = F.sum("count").over(context_window)
    return lookup_join(counts, stored(discounts), ["language", "order"]).select(
        "language",
        "order",
        "gram",
        "count",
        ((col("count") - discount) / context_total).alias("own"),
        (F.sum(discount).over(context_window) / context_total).alias("backoff"),
    )


def score_texts(
    docs: DataFrame, model: NgramModel, max_broadcast_entries: int = 8_000_000
) -> DataFrame:
    """Add ``log_perplexity`` (mean surprisal in nats over a text's bytes and end marker) and its ``standard_error``.

    Up to ``max_broadcast_entries`` entries are broadcast as sorted arrays, at 12 bytes each. For a larger
    model, only the most frequent n-grams are broadcast and each text's remaining n-grams are joined with
    the full model, which gives the same scores. Languages missing from the model use a uniform
    distribution over bytes.
    """
    fits_broadcast = model.entries.count() <= max_broadcast_entries
    entries = (
        model.entries
        if fits_broadcast
        else _select_most_frequent(model.entries, max_broadcast_entries)
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        SortedHashArrays(entries.drop("uses").toArrow())
    )
    sums = make_text_udf(
        partial(_score_batch, broadcast_model, model.order, fits_broadcast),
        _SCORE_SUMS_SCHEMA,
        _CHUNK_BYTES,
    )("text", _language_hash())
    if fits_broadcast:
        return with_struct_fields(docs, _mean_and_standard_error(sums))

    key_col = temp_column_name()
    sums_col = temp_column_name()
    join_key = struct(document_key(), _language_hash().alias("language"))
    partial_sums = stored(
        docs.select(join_key.alias("id"), sums.alias("sums"))
        .select("id", "sums.*")
        .dropDuplicates(["id"])
    )
    rare_grams = partial_sums.select("id", "id.language", inline("rare"))
    surprisals = stored(
        _compute_surprisals(rare_grams.select("language", "gram").distinct(), model)
    )
    rare_scores = lookup_join(rare_grams, surprisals, ["language", "gram"]).selectExpr(
        "id", "value AS total", "value * value AS squares"
    )
    totals = struct(*(F.sum(field).alias(field) for field in ("n", "total", "squares")))
    final_sums = (
        union_by_name([partial_sums, rare_scores])
        .groupBy("id")
        .agg(totals)
        .toDF(key_col, sums_col)
    )
    joined = docs.withColumn(key_col, join_key).join(final_sums, key_col)
    return with_struct_fields(joined, _mean_and_standard_error(col(sums_col))).drop(
        key_col, sums_col
    )


def _select_most_frequent(entries: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent n-grams, using a power-of-two count cutoff."""
    highest_order_entries = entries.filter("uses IS NOT NULL")
    magnitude = floor(log2("uses"))
    histogram = dict(highest_order_entries.groupBy(magnitude).count().collect())
    min_magnitude = next(
        m
        for m in count()
        if sum(size for power, size in histogram.items() if power >= m) <= limit
    )
    return highest_order_entries.filter(magnitude >= min_magnitude)


class SortedHashArrays:
    """A binary-search lookup table from sorted 64-bit hashes of (language, slot) to model values."""

    def __init__(self, entries: pa.Table):
        language, slot = (
            entries[name].to_numpy().view(np.uint64) for name in ("language", "slot")
        )
        hashes = np.append(splitmix64(slot) ^ language, ~np.uint64(0))
        sort_order = np.argsort(hashes)
        self._hashes = hashes[sort_order]
        self._values = np.append(entries["value"].to_numpy(), np.nan).astype(
            np.float32
        )[sort_order]

    def probabilities(
        self, language: np.uint64, grams: np.ndarray, order: int
    ) -> np.ndarray:
        """Return the probability of each n-gram's last byte given its context, backing off if unseen."""
        if order == 0:
            return np.full(len(grams), _UNIFORM_PROBABILITY)
        grams = grams & (1 << 8 * order) - 1
        result = self.listed(language, grams, order)
        if (unseen := np.isnan(result)).any():
            backoff = self._find(
                language, grams[unseen] >> 8 | _CONTEXT_TAG + order << _TAG_SHIFT, 1.0
            )
            result[unseen] = backoff * self.probabilities(
                language, grams[unseen], order - 1
            )
        return result

    def listed(self, language: np.uint64, grams: np.ndarray, order: int) -> np.ndarray:
        """Look up n-gram probabilities without backoff, returning NaN for missing entries."""
        return self._find(language, grams | order << _TAG_SHIFT, np.nan)

    def _find(
        self, language: np.uint64, slots: np.ndarray, default: float
    ) -> np.ndarray:
        hashes = splitmix64(slots) ^ language
        indices = np.searchsorted(self._hashes, hashes)
        return np.where(
            self._hashes[indices] == hashes,
            self._values[indices].astype(np.float64),
            default,
        )


def _score_batch(
    arrays: Broadcast, order: int, whole: bool, texts: list[bytes], languages: pa.Array
) -> tuple:
    """Return each text's n-gram count, surprisal sum and sum of squares, and n-grams the broadcast cannot score."""
    lookup_fn = arrays.value.probabilities if whole else arrays.value.listed
    sums = np.empty((3, len(texts)))
    rare_grams = []
    text_indices = []
    for language, rows in _group_by_language(languages):
        grams, counts = _extract_ngrams([texts[row] for row in rows], order)
        encoded = pa.array(grams).dictionary_encode()
        surprisals = -np.log(
            lookup_fn(language.view(np.uint64), encoded.dictionary.to_numpy(), order)
        )
        surprisals = surprisals[encoded.indices.to_numpy()]
        starts = np.cumsum(counts) - counts
        missing_indices = np.flatnonzero(np.isnan(surprisals))
        surprisals[missing_indices] = 0
        sums[:, rows] = (
            counts,
            np.add.reduceat(surprisals, starts),
            np.add.reduceat(surprisals**2, starts),
        )
        rare_grams.append(grams[missing_indices].view(np.int64))
        text_indices.append(rows[np.searchsorted(starts, missing_indices, "right") - 1])
    rare_grams = np.concatenate(rare_grams)
    text_indices = np.concatenate(text_indices)
    return *sums, build_struct_list_array(
        np.bincount(text_indices, minlength=len(texts)),
        gram=rare_grams[np.argsort(text_indices)],
    )


def _compute_surprisals(grams: DataFrame, model: NgramModel) -> DataFrame:
    """Compute the surprisal (``value``) of each (language, gram) by joining its model entries at every order."""
    slots = [
        slot
        for length in range(1, model.order + 1)
        for slot in _gram_and_context_slots(col("gram"), length)
    ]
    joined = lookup_join(
        grams.withColumn("slot", explode(array(*slots))),
        model.entries,
        ["language", "slot"],
        "left",
    )

    def get_entry_value(tag: int) -> Column:
        return F.max(when(shiftright("slot", _TAG_SHIFT) == tag, col("value")))

    probability = lit(_UNIFORM_PROBABILITY)
    for length in range(1, model.order + 1):
        probability = coalesce(
            get_entry_value(length),
            coalesce(get_entry_value(_CONTEXT_TAG + length), lit(1.0)) * probability,
        )
    return joined.groupBy("language", "gram").agg((-log(probability)).alias("value"))


def _mean_and_standard_error(sums: Column) -> Column:
    mean = sums["total"] / sums["n"]
    variance = greatest(sums["squares"] / sums["n"] - mean * mean, lit(0.0))
    return struct(
        mean.alias("log_perplexity"), sqrt(variance / sums["n"]).alias("standard_error")
    )


def _language_hash() -> Column:
    return xxhash64("lang")


def _gram_suffix(gram: Column, length: int) -> Column:
    return gram.bitwiseAND((1 << 8 * length) - 1)


def _gram_and_context_slots(gram: Column, length: int) -> tuple[Column, Column]:
    """Return the slots for an n-gram's ``length``-byte suffix and for that suffix's context."""
    suffix = _gram_suffix(gram, length)
    return suffix + (length << _TAG_SHIFT), shiftright(suffix, 8) + (
        _CONTEXT_TAG + length << _TAG_SHIFT
    )


def _group_by_language(languages: pa.Array) -> Iterator[tuple[np.int64, np.ndarray]]:
    values = languages.to_numpy()
    return (
        (language, np.flatnonzero(values == language)) for language in np.unique(values)
    )


def _extract_ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end marker, and the n-gram count per text."""
    data = b"".join(_BEGIN * 7 + text + _END for text in texts).translate(
        _DIGIT_NORMALISATION_TABLE
    )
    byte_windows = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(
        np.uint64
    )
    counts = np.array([len(text) + 1 for text in texts])
    valid_mask = np.repeat(
        np.tile([True, False], len(texts)),
        np.column_stack([counts, np.full(len(texts), 7)]).ravel(),
    )
    return byte_windows[valid_mask[:-7]] & (1 << 8 * order) - 1, counts


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[pa.Array]]:
    """Pre-aggregate a task's n-gram counts before the shuffle, flushing whenever the buffer grows large."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(["language", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns(["language", "gram", "count"])

    pending = []
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        texts = as_bytes(chunk["text"])
        for language, rows in _group_by_language(chunk["language"]):
            grams, counts = np.unique(
                _extract_ngrams([texts[row] for row in rows], order)[0],
                return_counts=True,
            )
            columns = {
                "language": np.full(len(grams), language),
                "gram": grams.view(np.int64),
                "count": counts,
            }
            pending.append(pa.table(columns))
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            pending = [merge_counts(pending)]
            if len(pending[0]) > _MAX_PENDING_COUNTS / 2:
                yield from (batch.columns for batch in pending.pop().to_batches())
    if pending:
        yield from (batch.columns for batch in merge_counts(pending).to_batches())
