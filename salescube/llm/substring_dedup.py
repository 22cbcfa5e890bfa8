"""Exact substring deduplication: remove long repeated word sequences, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the corpus is sharded by content.
A window's *anchor* is its minimizer, the smallest fingerprint among its short word n-grams. Consecutive
windows with the same anchor form a *passage*. Identical windows have the same anchor and thus the same
shard, so passages with a unique anchor can be skipped. Each shard indexes its passages, queries the
index with them, and returns the intervals where the matching statistics reach the threshold.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from salescube.llm.corpus import (
    join_document_results,
    document_key,
    let,
    stored,
    temp_column_name,
    with_struct_fields,
)
from salescube.llm.fm_index import TERMINATOR, FMIndex
from salescube.llm.words import WordBatch, interval_mask, merged, concat_ranges
from salescube.llm.workers import (
    as_bytes,
    map_groups,
    map_chunks,
    build_struct_list_array,
    make_text_udf,
)
from salescube.operators.joins import lookup_join

_ANCHOR_WORDS = 8
_SHARD_BYTES = 2 << 20
_PASSAGE_KEY_SCHEMA = "struct<anchor: long, digest: long>"
_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, max_variants: int = 256
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared verbatim. All occurrences are removed, including
    repeats within a document, and a duplicate row counts as a second occurrence. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (code points of ``text``, end exclusive) and ``kept_text`` (the
    remaining words joined by single spaces; empty for null text). To limit skew, an anchor with more
    than ``max_variants`` distinct passages is split across shards, which does not affect the result.
    """
    if min_words < 1 or max_variants < 1:
        raise ValueError("min_words and max_variants must be positive")
    texts = docs.select(
        document_key().alias("id"),
        col("text").cast("string"),
        lit(1).cast("long").alias("copies"),
    )
    repeats = _find_repeated_intervals(
        texts, min_words, min(_ANCHOR_WORDS, min_words), max_variants
    )
    intervals = stored(
        repeats.groupBy("id").agg(
            collect_set(struct("start", "end")).alias("intervals")
        )
    )
    repeats_col = temp_column_name()
    dedup_result = make_text_udf(_remove_intervals, _RESULT_SCHEMA)(
        "text", col(repeats_col)["intervals"]
    )
    return with_struct_fields(
        join_document_results(docs, intervals, repeats_col), dedup_result
    ).drop(repeats_col)


def _find_repeated_intervals(
    texts: DataFrame, window: int, anchor_words: int, max_variants: int
) -> DataFrame:
    """Return word intervals (id, start, end) covering all repeated windows in the (id, text, copies) rows."""
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, copies long, start int, length int, anchor long, digest long, sightings int"
    occurrences = stored(
        map_chunks(texts, partial(_locate, window, anchor_words), schema)
    )
    repeated_anchors = (
        occurrences.groupBy("anchor")
        .agg(expr("sum(copies * sightings) AS total"))
        .filter("total > 1")
    )
    occurrences = stored(
        lookup_join(occurrences, repeated_anchors, "anchor", "left_semi")
    )
    passages = stored(_deduplicate_passages(texts, occurrences, max_variants))

    # Re-shard passages with skewed anchors recursively, using each full window as its own anchor.
    is_skewed = col("crowded") & lit(anchor_words < window)
    shards = passages.filter(~is_skewed).select("id.anchor", "id", "text", "copies")
    repeats = map_groups(
        shards,
        "anchor",
        partial(_find_shard_repeats, window),
        f"id {_PASSAGE_KEY_SCHEMA}, start int, end int",
        _SHARD_BYTES,
    )
    if not passages.filter(is_skewed).isEmpty():
        repeats = repeats.union(
            _find_repeated_intervals(
                passages.filter(is_skewed).drop("crowded"), window, window, max_variants
            )
        )

    relative_intervals = stored(repeats).selectExpr(
        "id.*", "start AS skipped", "end AS reached"
    )
    return lookup_join(
        occurrences, relative_intervals, ["anchor", "digest"]
    ).selectExpr("id", "start + skipped AS start", "start + reached AS end")


def _deduplicate_passages(
    texts: DataFrame, occurrences: DataFrame, max_variants: int
) -> DataFrame:
    """Return (id, text, copies, crowded) for each distinct passage, taking the text from its first occurrence."""
    variants = occurrences.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("id", "start", "length")).alias("first"),
    )
    skewed_anchors = (
        variants.groupBy("anchor").count().filter(col("count") > max_variants)
    )
    passage_spec = struct(
        "anchor",
        "digest",
        "copies",
        "first.start",
        "first.length",
        col("count").isNotNull().alias("crowded"),
    )
    specs_by_text = (
        lookup_join(variants, skewed_anchors, "anchor", "left", like=occurrences)
        .groupBy("first.id")
        .agg(collect_list(passage_spec))
    )

    def extract_passage(spec: Column, words: Column) -> Column:
        key = struct(spec.anchor.alias("anchor"), spec.digest.alias("digest"))
        text = array_join(F.slice(words, spec.start + 1, spec.length), " ")
        return struct(key, text, spec.copies, spec.crowded)

    word_array = regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)
    passages = let(
        word_array,
        lambda words: transform("orders", lambda spec: extract_passage(spec, words)),
    )
    texts_with_specs = texts.join(
        specs_by_text.toDF("id", "orders"), "id"
    ).dropDuplicates(["id"])
    return texts_with_specs.select(
        inline(passages).alias("id", "text", "copies", "crowded")
    )


def _locate(window: int, anchor_words: int, batch: pa.RecordBatch) -> tuple:
    """Split texts into passages of fewer than ``2 * window`` words and return their positions and fingerprints.

    A window can repeat within a single passage, so ``sightings`` counts the anchor's occurrences in it.
    """
    words = WordBatch(as_bytes(batch["text"]))
    ends = np.arange(anchor_words, len(words) + 1)
    ngram_hashes = words.fingerprints(ends - anchor_words, ends).view(np.int64)
    window_starts = words.windows(window)
    anchors = _sliding_minimum(ngram_hashes, window - anchor_words + 1)[window_starts]

    text_indices = words.owners[window_starts]
    window_indices = np.arange(len(window_starts))
    is_run_start = (anchors != np.roll(anchors, 1)) | (
        text_indices != np.roll(text_indices, 1)
    )
    first_windows = np.flatnonzero(
        (window_indices - np.maximum.accumulate(window_indices * is_run_start)) % window
        == 0
    )
    starts = window_starts[first_windows]
    lengths = np.diff(first_windows, append=len(window_starts)) + window - 1
    text_indices = text_indices[first_windows]
    anchors = anchors[first_windows]
    digests = words.fingerprints(starts, starts + lengths).view(np.int64)
    ngram_counts = lengths - anchor_words + 1
    is_anchor = ngram_hashes[concat_ranges(starts, ngram_counts)] == np.repeat(
        anchors, ngram_counts
    )
    anchor_counts = np.add.reduceat(
        is_anchor, np.cumsum(ngram_counts) - ngram_counts, dtype=np.int32
    )
    rows = batch.select(["id", "copies"]).take(text_indices)
    return (
        *rows.columns,
        starts - words.first[text_indices],
        lengths,
        anchors,
        digests,
        anchor_counts,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_shard_repeats(window: int, shard: pa.RecordBatch) -> tuple:
    """Index a shard's passages and return the intervals of at least ``window`` words that repeat within it."""
    words = pc.split_pattern(shard["text"], " ")
    word_counts = words.value_lengths().to_numpy()
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    text = np.insert(symbols, np.cumsum(word_counts), TERMINATOR)
    index = FMIndex(text, np.repeat(shard["copies"].to_numpy() > 1, word_counts + 1))

    # Every passage matches itself, so a repeat requires two occurrences.
    match_lengths = index.matching_statistics(text, occurrences=2)
    starts = np.flatnonzero(match_lengths >= window)
    starts, ends = merged(starts, starts + match_lengths[starts])
    passage_offsets = np.cumsum(word_counts + 1) - word_counts - 1
    passage_indices = np.searchsorted(passage_offsets, starts, "right") - 1
    return (
        shard["id"].take(passage_indices),
        starts - passage_offsets[passage_indices],
        ends - passage_offsets[passage_indices],
    )


def _remove_intervals(texts: list[bytes], intervals: pa.ListArray) -> tuple:
    words = WordBatch(texts)
    text_offsets = np.repeat(
        words.first[:-1], intervals.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = merged(
        *(text_offsets + field.to_numpy() for field in intervals.flatten().flatten())
    )
    is_removed = interval_mask(starts, ends, len(words))
    n_removed = words.per_text(is_removed)

    joined_words, offsets = words.spaced(~is_removed)
    bounds = offsets[np.append(0, np.cumsum(words.counts - n_removed))]
    deduped_texts = [
        joined_words[start:end][:-1].decode(errors="replace")
        for start, end in zip(bounds, bounds[1:])
    ]
    start, end = words.character_spans(starts, ends)
    spans = build_struct_list_array(
        np.bincount(words.owners[starts], minlength=len(texts)), start=start, end=end
    )
    return words.counts, n_removed, spans, deduped_texts
