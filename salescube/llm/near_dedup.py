"""Cluster and deduplicate documents by the Jaccard similarity of their word shingle sets.

Documents with identical shingle sets are collapsed first. Chosen-path trees over the remaining MinHash
sketches generate candidate groups, and pairs within each group are verified against the full sets.
Tasks emit only spanning edges, so output is linear rather than quadratic in the size of a cluster.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from salescube.llm.chosen_path import (
    label_connected_components,
    minhash,
    find_candidate_groups,
)
from salescube.llm.corpus import (
    DOCUMENT_KEY_SCHEMA,
    NULL_ID_SENTINEL,
    document_key,
    stored,
    temp_column_name,
    flag_outside_largest_component,
)
from salescube.llm.words import WordBatch
from salescube.llm.workers import as_bytes, map_groups, run_bounds, make_text_udf
from salescube.operators.graphs import connected_components
from salescube.operators.joins import lookup_join, prefilter_by_keys
from salescube.runtime.sizing import shuffle_partition_count

# Minimum document weight, in shingles, so that a block's weight also bounds its document count.
_MIN_WEIGHT = 2000
_COLUMN_BATCH_SIZE = 4096


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    recall: float = 0.9999,
    leaf_size: int = 250,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle; a text with no words has no shingles and never matches.
    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    There are no false positives, and enough trees are built to find a pair exactly at the threshold
    with probability ``recall``. ``component_id`` is the minimum id in the connected component (null
    only if all its ids are null), and ``kept`` is true when that is the row's own id. Rows with the
    same id but different texts are treated as separate documents.
    """
    labelled = _assign_components(docs, threshold, shingle_words, recall, leaf_size)
    component_id = coalesce(
        nullif("component.doc_id", lit(NULL_ID_SENTINEL)), col("doc_id").cast("long")
    )
    is_kept = coalesce(col("doc_id") == component_id, col("id") == col("component"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    recall: float = 0.9999,
    leaf_size: int = 250,
) -> DataFrame:
    """Return exactly one unchanged row, with the minimum id, per :func:`find_near_duplicates` component.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    key_col = temp_column_name()
    duplicates = _assign_components(
        docs, threshold, shingle_words, recall, leaf_size
    ).filter("id != component")
    duplicates = stored(duplicates.select(col("id").alias(key_col)).distinct())
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(duplicates, key_col, "left_anti")
        .drop(key_col)
    )


def _assign_components(
    docs: DataFrame, threshold: float, shingle_words: int, recall: float, leaf_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, key (``id``) and its component's minimum key (``component``)."""
    if not (
        0.5 <= threshold <= 1 and 0 < recall < 1 and shingle_words > 0 and leaf_size > 1
    ):
        raise ValueError(
            "threshold must be from 0.5 to 1, recall between 0 and 1, and the sizes positive"
        )
    texts = docs.select(
        "doc_id", document_key().alias("id"), col("text").cast("string")
    )
    signature_udf = make_text_udf(
        partial(_compute_signatures, shingle_words),
        "n_shingles long, content binary, sketch binary",
    )
    signatures = stored(
        texts.select("doc_id", "id", signature_udf("text").alias("signed")).select(
            "doc_id", "id", "signed.*"
        )
    )
    representatives = (
        signatures.filter("n_shingles > 0")
        .groupBy("content")
        .agg(F.min(struct("id", "n_shingles", "sketch")))
    )
    distinct_sets = stored(
        representatives.toDF("content", "first").select("content", "first.*")
    )

    members = stored(
        find_candidate_groups(
            distinct_sets.select("id", "sketch"), threshold, recall, leaf_size
        )
    )
    weights = prefilter_by_keys(distinct_sets, members, "id").select(
        "id", greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    )
    verify_fn = partial(
        _verify_tiles, Fraction(threshold).limit_denominator(10_000), shingle_words
    )
    components = _find_verified_components(
        stored(members.join(weights, "id")),
        texts,
        verify_fn,
        leaf_size * _MIN_WEIGHT // 2,
    )

    labels = distinct_sets.join(components.toDF("id", "component"), "id", "left")
    labels = labels.select("content", coalesce("component", "id").alias("component"))
    labelled = lookup_join(signatures.drop("sketch"), labels, "content", "left")
    return labelled.withColumn("component", coalesce("component", "id"))


def _find_verified_components(
    members: DataFrame, texts: DataFrame, verify_fn, block_weight: int
) -> DataFrame:
    """Return the connected components of verified matches within groups, given as (group, id, weight) rows.

    Each group is split into task-sized blocks. The first pass compares every block with the group's
    first block, which resolves a small group and connects most of a large one. The second pass compares
    only the documents outside the group's largest component with every block.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight"))) / block_weight)

    def find_edges(members: DataFrame, is_probe: Column) -> DataFrame:
        probe_block_counts = (
            members.groupBy("group")
            .agg(count_blocks(is_probe).alias("probe_blocks"))
            .filter("probe_blocks > 0")
        )
        probe_block = pmod(xxhash64("id"), "probe_blocks")
        build_tiles = transform(
            _index_range("probe_blocks"),
            lambda probe: xxhash64("group", probe, "block"),
        )
        probe_tiles = transform(
            _index_range("blocks"), lambda block: xxhash64("group", probe_block, block)
        )
        tiles = explode(
            when(is_probe, array_union(build_tiles, probe_tiles)).otherwise(build_tiles)
        )
        tile_members = lookup_join(
            members, probe_block_counts, "group", spread_by=["id"]
        ).select(tiles.alias("tile"), "id", "text")
        return stored(
            map_groups(
                tile_members,
                "tile",
                verify_fn,
                f"id {DOCUMENT_KEY_SCHEMA}, other {DOCUMENT_KEY_SCHEMA}",
            )
        )

    block_assignments = lookup_join(
        members,
        members.groupBy("group").agg(count_blocks(lit(True)).alias("blocks")),
        "group",
    )
    block_assignments = block_assignments.withColumn(
        "block", pmod(xxhash64("id"), "blocks")
    )
    texts = prefilter_by_keys(texts, members, "id")
    # Hash-join on the small members side to avoid sorting the corpus, and deduplicate only the joined rows.
    members = stored(
        texts.drop("doc_id")
        .join(block_assignments.hint("shuffle_hash"), "id")
        .dropDuplicates(["group", "id"])
    )
    components = connected_components(find_edges(members, col("block") == 0))
    large_groups = members.filter("blocks > 1")
    if large_groups.isEmpty():
        return components
    # Repartition because near duplicates compress well on disk, but each row is about to explode into many tiles.
    flagged_members = stored(
        flag_outside_largest_component(large_groups, components)
    ).repartition(shuffle_partition_count(large_groups.sparkSession), "id")
    extra_edges = find_edges(flagged_members, col("outside"))
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.union(extra_edges))
    )


def _index_range(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _build_shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit fingerprints."""
    shingles, counts = WordBatch([text.lower() for text in texts]).shingles(size)
    sorted_shingles = map(np.sort, np.split(shingles, np.cumsum(counts)[:-1]))
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_shingles
    ]


def _compute_signatures(size: int, texts: list[bytes]) -> tuple:
    shingle_sets = _build_shingle_sets(texts, size)
    sketches = [
        minhash(shingles) if len(shingles) else None for shingles in shingle_sets
    ]
    return (
        list(map(len, shingle_sets)),
        list(map(xxhash.xxh3_128_digest, shingle_sets)),
        sketches,
    )


def _verify_tiles(threshold: Fraction, size: int, tiles: pa.RecordBatch) -> tuple:
    """Compare all pairs in each tile and return edges from documents to their local component's minimum key."""
    doc_id, digest = (field.to_numpy() for field in tiles["id"].flatten())
    tiles = tiles.take(np.lexsort((digest, doc_id, tiles["tile"].to_numpy())))
    shingle_sets = _build_shingle_sets(as_bytes(tiles["text"]), size)
    set_sizes = np.array(list(map(len, shingle_sets)))
    roots = np.empty(len(shingle_sets), np.int64)
    for start, end in pairwise(run_bounds(tiles["tile"].to_numpy())):
        intersection_sizes = _compute_intersection_sizes(shingle_sets[start:end])
        union_sizes = (
            set_sizes[start:end, None] + set_sizes[start:end] - intersection_sizes
        )
        roots[start:end] = start + label_connected_components(
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
    duplicate_rows = np.flatnonzero(roots != np.arange(len(shingle_sets)))
    return tiles["id"].take(duplicate_rows), tiles["id"].take(roots[duplicate_rows])


def _compute_intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of the shared shingles."""
    set_sizes = list(map(len, shingle_sets))
    shingles = np.concatenate(shingle_sets)
    sort_order = np.argsort(shingles)
    doc_frequencies = np.diff(run_bounds(shingles[sort_order]))
    rows = np.repeat(np.arange(len(shingle_sets)), set_sizes)[sort_order][
        np.repeat(doc_frequencies > 1, doc_frequencies)
    ]
    doc_frequencies = doc_frequencies[doc_frequencies > 1]
    columns = np.repeat(np.arange(len(doc_frequencies)), doc_frequencies)

    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for batch_start in range(0, len(doc_frequencies), _COLUMN_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (
                len(shingle_sets),
                min(_COLUMN_BATCH_SIZE, len(doc_frequencies) - batch_start),
            ),
            np.float32,
        )
        incidence[rows[batch_slice], columns[batch_slice] - batch_start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, set_sizes)
    return intersection_sizes
