"""Detect benchmark contamination in documents with a single Aho-Corasick pass over their normalised words."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from salescube.llm.corpus import (
    join_document_results,
    document_key,
    stored,
    temp_column_name,
    with_struct_fields,
)
from salescube.llm.window_filter import WindowBloomFilter
from salescube.llm.words import ALPHANUMERIC, WordBatch, merged
from salescube.llm.workers import as_bytes, build_struct_list_array, make_text_udf
from salescube.runtime.actions import union_by_name

_SPAN_SCHEMA = "struct<first_word: long, end_word: long, start: long, end: long>"
_RESULT_SCHEMA = f"struct<n_words: long, n_hit: long, item_ids: array<string>, hit_spans: array<{_SPAN_SCHEMA}>>"
_MAX_FILTER_BYTES = 128 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    max_benchmark_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``hit_spans`` columns describing overlap with a benchmark.

    ``benchmark`` has an ``item_id`` and text ``fields``, such as a question and an answer. Matching
    ignores ASCII case, ASCII punctuation and whitespace. Every n-gram of ``window`` words in a field is
    a search pattern, and shorter fields are matched whole. Fields that are null or have no words never match.

    ``n_hit`` is the number of words covered by a match. ``hit_spans`` holds the matched spans as word
    indices and as code point offsets into the original text, both end-exclusive. ``item_ids`` holds the
    distinct matched ids, sorted as strings. Items with a null id still produce hits but are not listed.

    An automaton needs on the order of a hundred times the memory of its text, so a benchmark larger than
    ``max_benchmark_bytes`` is sharded. A Bloom filter of at most 128 MB then excludes most documents,
    and only the remaining candidates are scanned once per shard. Sharding does not affect the result.
    """
    result_col = temp_column_name()
    scanned = _with_contamination_scan(
        docs, result_col, benchmark, window, fields, max_benchmark_bytes
    )
    return with_struct_fields(scanned, col(result_col)).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    max_benchmark_bytes: int = 1 << 20,
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match and return the rest unchanged."""
    result_col = temp_column_name()
    scanned = _with_contamination_scan(
        docs, result_col, benchmark, window, fields, max_benchmark_bytes
    )
    return scanned.filter(col(result_col)["n_hit"] == 0).drop(result_col)


def _with_contamination_scan(
    docs: DataFrame,
    result_col: str,
    benchmark: DataFrame,
    window: int,
    fields: Sequence[str],
    shard_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be positive")
    texts = explode(array(*(col(field).cast("string") for field in fields)))
    items = (
        benchmark.select(col("item_id").cast("string"), texts.alias("text"))
        .filter("text != ''")
        .distinct()
    )
    [(total_bytes,)] = items.agg(F.sum(octet_length("text"))).collect()
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)

    def collect_shard(shard: int) -> pa.Table:
        return items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()

    def scan_shard(shard: int, prior_hits: Column) -> Column:
        patterns = broadcast(_BenchmarkPatterns(collect_shard(shard), window))
        return make_text_udf(partial(_scan_batch, patterns), _RESULT_SCHEMA)(
            "text", prior_hits["item_ids"], prior_hits["hit_spans"]
        )

    broadcast = docs.sparkSession.sparkContext.broadcast
    null_result = lit(None).cast(_RESULT_SCHEMA)
    if num_shards == 1:
        return docs.withColumn(result_col, scan_shard(0, null_result))

    items, bloom_filter = stored(items), WindowBloomFilter(
        window, min(total_bytes, _MAX_FILTER_BYTES)
    )
    for shard in range(1, num_shards):
        bloom_filter.add(_words(as_bytes(collect_shard(shard)["text"])))
    is_candidate = make_text_udf(
        partial(_prefilter_batch, broadcast(bloom_filter)), "suspected boolean"
    )("text")["suspected"]
    candidates = stored(
        docs.filter(is_candidate).select(
            document_key().alias("id"), col("text").cast("string")
        )
    )

    def find_shard_hits(shard: int) -> DataFrame:
        return stored(
            candidates.select(
                "id", inline(array(scan_shard(shard, null_result)))
            ).filter("n_hit > 0")
        )

    # Shard 0 is scanned last and merges in the results of the other shards, for which only hits are stored.
    aggregations = [
        flatten(collect_set(field)).alias(field) for field in ("item_ids", "hit_spans")
    ]
    prior_hits = (
        union_by_name(map(find_shard_hits, range(1, num_shards)))
        .groupBy("id")
        .agg(*aggregations)
    )
    return join_document_results(docs, prior_hits, result_col).withColumn(
        result_col, scan_shard(0, col(result_col))
    )


class _BenchmarkPatterns:
    """Benchmark items with an automaton that is built lazily, once per worker."""

    def __init__(self, items: pa.Table, window: int):
        self._ids = items["item_id"].to_pylist()
        self._texts = as_bytes(items["text"])
        self._window = window

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each space-padded n-gram to its word count and the ids of the items containing it."""
        ids_by_pattern = defaultdict(set)
        for item_id, text in zip(self._ids, _words(self._texts).normalised()[0]):
            words = text.split(" ")[1:-1]
            for start in range(max(len(words) - self._window + 1, bool(words))):
                ids_by_pattern[
                    f" {' '.join(words[start : start + self._window])} "
                ].add(item_id)
        automaton = ahocorasick.Automaton()
        for pattern, item_ids in ids_by_pattern.items():
            automaton.add_word(
                pattern, (pattern.count(" ") - 1, tuple(item_ids - {None}))
            )
        automaton.make_automaton()
        return automaton


def _words(texts: list[bytes]) -> WordBatch:
    return WordBatch([text.lower() for text in texts], ALPHANUMERIC)


def _prefilter_batch(windows: Broadcast, texts: list[bytes]) -> list:
    return [windows.value.suspects(_words(texts))]


def _scan_batch(
    patterns: Broadcast,
    texts: list[bytes],
    earlier_items: pa.Array,
    earlier_spans: pa.Array,
) -> tuple:
    automaton = patterns.value.automaton
    words = _words(texts)
    normalised, offsets = words.normalised()
    doc_offsets = np.repeat(
        words.first[:-1], earlier_spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        [doc_offsets + earlier_spans.flatten().field(name).to_numpy()]
        for name in ("first_word", "end_word")
    )
    item_ids_by_doc = [set(item_ids or ()) for item_ids in earlier_items.to_pylist()]
    for text, doc_start, doc_end, item_ids in zip(
        normalised, words.first, words.first[1:], item_ids_by_doc
    ):
        if len(automaton) and (matches := list(automaton.iter(text))):
            ends.append(
                doc_start
                + np.searchsorted(
                    offsets[doc_start:doc_end], [end for end, _ in matches]
                )
            )
            starts.append(ends[-1] - [num_words for _, (num_words, _) in matches])
            item_ids.update(*(ids for _, (_, ids) in matches))

    starts, ends = merged(np.concatenate(starts), np.concatenate(ends))
    doc_indices, (char_starts, char_ends) = words.owners[starts], words.character_spans(
        starts, ends
    )
    doc_offsets = words.first[doc_indices]
    span_counts = np.bincount(doc_indices, minlength=len(texts))
    n_hit = np.bincount(doc_indices, ends - starts, len(texts))
    spans = build_struct_list_array(
        span_counts,
        first_word=starts - doc_offsets,
        end_word=ends - doc_offsets,
        start=char_starts,
        end=char_ends,
    )
    return (
        words.counts,
        n_hit.astype(np.int64),
        list(map(sorted, item_ids_by_doc)),
        spans,
    )
