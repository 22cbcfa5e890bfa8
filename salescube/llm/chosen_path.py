"""Chosen-path trees (Christiani, Pagh and Sivertsen, 2018) for generating set similarity join candidates.

Every tree starts with all documents in its root. A node samples a few positions of the MinHash
sketch and routes each document to one child per position, keyed by its MinHash token at that position.
A node samples 1 / threshold positions on average, so a pair at the threshold shares one child in
expectation, while less similar pairs are quickly separated.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from salescube.llm.corpus import DOCUMENT_KEY_SCHEMA, stored, workspace
from salescube.llm.words import concat_ranges, splitmix64
from salescube.llm.workers import map_batches, map_groups, map_chunks, run_bounds
from salescube.operators.joins import lookup_join, prefilter_by_keys
from salescube.operators.skew import salt_buckets_per_key
from salescube.runtime.actions import union_by_name

SKETCH_SIZE = 128

# Documents are routed independently, so node sizes only need to be computed every few levels.
_FIRST_LEVELS, _FURTHER_LEVELS = 3, 5
# The maximum tree depth is enough to separate a whole corpus of documents with this similarity.
_BACKGROUND_SIMILARITY = 0.4
_SKETCH_MISS_PROBABILITY = 1e-7
_NODE_SAMPLE_SIZE = 64
# Maximum number of document IDs in one row of a node's posting list.
_MAX_POSTING_LIST_SIZE = 4096
# A node is dense if every document's mean similarity to the others reaches this fraction of the threshold.
_DENSE_NODE_SIMILARITY = 0.8
_MULTIPLIERS = (
    splitmix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLE_BATCH_SIZE = 2048


def minhash(shingles: np.ndarray) -> bytes:
    """Compute the MinHash sketch of a non-empty set of 64-bit hashes, with one 16-bit token per permutation."""
    hashes = shingles.astype(np.uint32)[:, None]
    offsets = range(0, len(hashes), _SHINGLE_BATCH_SIZE)
    min_hashes = np.min(
        [
            (hashes[i : i + _SHINGLE_BATCH_SIZE] * _MULTIPLIERS).min(axis=0)
            for i in offsets
        ],
        axis=0,
    )
    return (min_hashes ^ min_hashes >> 16).astype("<u2").tobytes()


def compute_num_trees(threshold: float, recall: float, depth: int) -> int:
    """Return the number of trees of ``depth`` levels needed to reach ``recall`` for a pair at the threshold.

    All trees use the same sketches, so they are only conditionally independent given the pair's matching token
    count. The miss probability is averaged over that count; leaves always discard pairs with too few matches.
    """
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    match_rates, miss_probs = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE, np.zeros(
        SKETCH_SIZE + 1
    )
    for _ in range(depth):
        branch_miss_probs = 1 - match_rates * (1 - miss_probs)
        miss_probs = branch_miss_probs**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss_probs
        )
    miss_probs[: _min_matching_tokens(threshold, recall)] = 1
    match_count_probs = _match_count_probabilities(threshold)
    return next(
        num_trees
        for num_trees in count(1)
        if np.dot(match_count_probs, miss_probs**num_trees) <= 1 - recall
    )


def find_candidate_groups(
    sketches_df: DataFrame, threshold: float, recall: float, leaf_size: int
) -> DataFrame:
    """Group similar documents from materialized (id, sketch) rows, returning (group, id) rows.

    A node with at most ``leaf_size`` documents is a leaf, and its sketches are compared pairwise. Larger nodes
    are split unless they are dense (splitting would only replicate their documents) or have reached the
    maximum depth, which is logarithmic in the corpus size. Those nodes are emitted whole. The same documents
    collide in many trees, so overlapping groups are merged.

    Deep trees miss more pairs, so more of them are needed. A few shallow trees are built over the whole
    corpus, and deep trees only over the documents left in nodes that still need splitting. Each pass
    gets half of the false negative rate that ``recall`` allows.
    """
    recall = (1 + recall) / 2
    is_leaf = col("size") <= leaf_size
    nodes_df = _build_initial_nodes(
        sketches_df, threshold, compute_num_trees(threshold, recall, _FIRST_LEVELS)
    )
    heterogeneous_df = _find_heterogeneous_nodes(
        nodes_df.filter(~is_leaf), sketches_df, threshold
    )
    if not heterogeneous_df.isEmpty():
        flagged_df = stored(lookup_join(nodes_df, heterogeneous_df, "node", "left"))
        pending_df = stored(
            _with_sketches(
                _explode_members(flagged_df.filter("mixed")).distinct(), sketches_df
            )
        )
        nodes_df = union_by_name(
            [
                flagged_df.filter("mixed IS NULL"),
                _build_deep_nodes(pending_df, threshold, recall, leaf_size),
            ]
        )

    oversized_members_df = stored(
        _explode_members(nodes_df.filter(~is_leaf), "leader").distinct()
    )
    leaf_members_df = _with_sketches(
        _get_leaf_members(nodes_df.filter(is_leaf), oversized_members_df), sketches_df
    ).withColumn("rank", xxhash64("id"))
    compare = partial(_compare_sketches, _min_matching_tokens(threshold, recall))
    matches_df = map_groups(
        leaf_members_df, "leaf", compare, f"leader long, id {DOCUMENT_KEY_SCHEMA}"
    )
    return _merge_overlapping_groups(
        stored(matches_df.union(oversized_members_df).distinct())
    )


def _get_leaf_members(leaves: DataFrame, oversized_members_df: DataFrame) -> DataFrame:
    """Return (leaf, id) rows for distinct leaves, skipping those already covered by a single oversized node."""
    assignments_df = stored(
        oversized_members_df.groupBy("id").agg(F.min("leader").alias("home"))
    )
    distinct_leaves_df = leaves.select(sort_array("ids").alias("ids")).distinct()
    postings_df = stored(
        distinct_leaves_df.selectExpr(
            "xxhash64(ids) AS leaf", "ids", "ids[0] AS id"
        ).join(assignments_df, "id", "left")
    )
    # Only the oversized node assigned to a leaf's first document can cover the whole leaf.
    unmatched_df = _explode_members(
        postings_df.filter("home IS NOT NULL"), "leaf", "home"
    ).join(assignments_df, ["id", "home"], "left_anti")
    return _explode_members(
        union_by_name(
            [
                postings_df.filter("home IS NULL"),
                postings_df.join(unmatched_df, "leaf", "left_semi"),
            ]
        ),
        "leaf",
    )


def _explode_members(postings_df: DataFrame, *columns: str) -> DataFrame:
    """Explode ``ids`` into one row per ``id``, keeping the given columns."""
    return postings_df.select(*columns, explode("ids").alias("id"))


def _with_sketches(df: DataFrame, sketches_df: DataFrame) -> DataFrame:
    """Join sketches on ``id``, prefiltering them to avoid shuffling the rest of the corpus."""
    df = stored(df)
    return df.join(prefilter_by_keys(sketches_df, df, "id"), "id")


def _build_deep_nodes(
    sketches_df: DataFrame, threshold: float, recall: float, leaf_size: int
) -> DataFrame:
    """Build trees deep enough to separate the given documents and return their terminal nodes."""
    required_depth = math.log(
        max(sketches_df.count() / leaf_size, 1), 1 / _BACKGROUND_SIMILARITY
    )
    num_rounds = max(1, math.ceil((required_depth - _FIRST_LEVELS) / _FURTHER_LEVELS))
    num_trees = compute_num_trees(
        threshold, recall, _FIRST_LEVELS + num_rounds * _FURTHER_LEVELS
    )
    nodes_df = _build_initial_nodes(sketches_df, threshold, num_trees)
    terminal_dfs = []
    for _ in range(num_rounds):
        heterogeneous_df = _find_heterogeneous_nodes(
            nodes_df.filter(col("size") > leaf_size), sketches_df, threshold
        )
        if heterogeneous_df.isEmpty():
            break
        flagged_df = stored(lookup_join(nodes_df, heterogeneous_df, "node", "left"))
        terminal_dfs.append(flagged_df.filter("mixed IS NULL"))
        frontier_df = (
            _explode_members(flagged_df.filter("mixed"), "node")
            .groupBy("id")
            .agg(collect_list("node").alias("nodes"))
        )
        nodes_df = _expand_frontier(
            frontier_df.join(sketches_df, "id"), threshold, _FURTHER_LEVELS
        )
    return union_by_name([*terminal_dfs, nodes_df])


def _build_initial_nodes(
    sketches_df: DataFrame, threshold: float, num_trees: int
) -> DataFrame:
    roots_df = sketches_df.withColumn(
        "nodes", sequence(lit(1).cast("long"), lit(num_trees))
    )
    return _expand_frontier(roots_df, threshold, _FIRST_LEVELS)


def _expand_frontier(
    frontier_df: DataFrame, threshold: float, levels: int
) -> DataFrame:
    """Descend by ``levels`` and return the nodes with multiple documents as (node, ids, size, leader).

    Posting lists are built in the shuffle that groups paths by node, so later stages process a row per node
    instead of per path. A very large node spans several rows, each with the size and leader of the whole node.
    """
    descend = partial(_descend, threshold, levels)
    with workspace(frontier_df.sparkSession) as materialize_result:
        paths_df = stored(
            map_chunks(
                frontier_df.select("id", "sketch", "nodes"),
                descend,
                f"node long, id {DOCUMENT_KEY_SCHEMA}",
                "sketch",
            )
        )
        postings_df = stored(_build_posting_lists(paths_df))
        node_stats_df = postings_df.groupBy("node").agg(
            F.sum(size("ids")).alias("size"), F.min("least").alias("leader")
        )
        return materialize_result(
            lookup_join(
                postings_df,
                node_stats_df.filter("size > 1"),
                "node",
                spread_by=["least"],
            ).drop("least")
        )


def _build_posting_lists(paths: DataFrame) -> DataFrame:
    """Build (node, ids) rows with the minimum ID hash in ``least``. Hot nodes are salted across tasks."""
    salt_buckets = salt_buckets_per_key(paths, ["node"])
    with_buckets_df = paths.withColumn(
        "pieces", lit(1) if salt_buckets is None else salt_buckets
    )
    partitioned_df = with_buckets_df.repartition(
        "node", pmod(xxhash64("id"), "pieces")
    ).sortWithinPartitions("node")
    postings_df = map_batches(
        partitioned_df,
        partial(map, _group_paths_by_node),
        f"node long, ids array<{DOCUMENT_KEY_SCHEMA}>",
    )
    return postings_df.withColumn(
        "least", array_min(transform("ids", lambda key: xxhash64(key)))
    )


def _group_paths_by_node(paths: pa.RecordBatch) -> tuple:
    """Collect the document IDs of each node from sorted paths, dropping nodes known to be singletons."""
    nodes = paths["node"].to_numpy()
    node_bounds = run_bounds(nodes)
    keep_mask = np.repeat(np.diff(node_bounds) > 1, np.diff(node_bounds)) | (
        paths["pieces"].to_numpy() > 1
    )
    # The first and last nodes may span batch boundaries.
    keep_mask[:1] = keep_mask[-1:] = True
    offsets = np.union1d(
        node_bounds, np.arange(0, len(nodes), _MAX_POSTING_LIST_SIZE)
    ).astype(np.int32)
    keep_indices = np.flatnonzero(keep_mask[offsets[:-1]])
    return nodes[offsets[keep_indices]], pa.ListArray.from_arrays(
        offsets, paths["id"]
    ).take(keep_indices)


def _find_heterogeneous_nodes(
    nodes_df: DataFrame, sketches_df: DataFrame, threshold: float
) -> DataFrame:
    """Find nodes whose sample contains a dissimilar document. Sampling only decides which nodes to split."""
    sampled_ids = F.filter(
        "ids", lambda key: pmod(xxhash64("node", key), "size") < _NODE_SAMPLE_SIZE
    )
    sample_df = _with_sketches(
        _explode_members(nodes_df.withColumn("ids", sampled_ids), "node"), sketches_df
    )
    flag_samples = partial(
        _flag_heterogeneous_samples, _DENSE_NODE_SIMILARITY * threshold
    )
    return stored(
        map_groups(
            sample_df.select("node", "sketch"),
            "node",
            flag_samples,
            "node long, mixed boolean",
        ).filter("mixed")
    )


def _flag_heterogeneous_samples(
    least_similarity: float, samples: pa.RecordBatch
) -> tuple:
    bounds = run_bounds(samples["node"].to_numpy())
    node_sketches = np.split(_decode_sketches(samples), bounds[1:-1])
    min_similarities = np.array(
        [
            (tokens[:, None] == tokens).mean(axis=(1, 2)).min()
            for tokens in node_sketches
        ]
    )
    return samples["node"].take(bounds[:-1]), min_similarities < least_similarity


def _merge_overlapping_groups(members_df: DataFrame) -> DataFrame:
    """Relabel each group of distinct (leader, id) rows with the minimum leader of any of its members."""
    min_leaders_df = members_df.groupBy("id").agg(F.min("leader").alias("followed"))
    group_ids_df = (
        members_df.join(min_leaders_df, "id")
        .groupBy("leader")
        .agg(F.min("followed").alias("group"))
    )
    return (
        lookup_join(members_df, group_ids_df, "leader").select("group", "id").distinct()
    )


def _descend(threshold: float, levels: int, batch: pa.RecordBatch) -> tuple:
    """Route documents down from their current nodes. The sampled positions depend only on the node ID."""
    tokens = _decode_sketches(batch)
    row_indices = np.repeat(
        np.arange(len(batch)), batch["nodes"].value_lengths().to_numpy()
    )
    nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
    for _ in range(levels):
        node_hashes = splitmix64(nodes)
        fanouts = (1 / threshold + node_hashes / 2.0**64).astype(np.int64)
        row_indices = np.repeat(row_indices, fanouts)
        branch_hashes = splitmix64(
            np.repeat(node_hashes, fanouts)
            + concat_ranges(np.ones_like(fanouts), fanouts).view(np.uint64)
        )
        nodes = branch_hashes ^ tokens[row_indices, branch_hashes % SKETCH_SIZE]
    return nodes.view(np.int64), batch["id"].take(row_indices)


def _match_count_probabilities(threshold: float) -> list[float]:
    """Return the binomial distribution of the matching token count for a pair at the threshold."""
    return [
        math.comb(SKETCH_SIZE, matches)
        * threshold**matches
        * (1 - threshold) ** (SKETCH_SIZE - matches)
        for matches in range(SKETCH_SIZE + 1)
    ]


def _min_matching_tokens(threshold: float, recall: float) -> int:
    """Return the matching token cutoff that a pair at the threshold falls below with negligible probability."""
    max_miss_prob = min(_SKETCH_MISS_PROBABILITY, (1 - recall) / 2)
    return sum(
        cdf <= max_miss_prob
        for cdf in accumulate(_match_count_probabilities(threshold))
    )


def _compare_sketches(least: int, leaves: pa.RecordBatch) -> tuple:
    """Split each leaf into connected components of similar sketches, dropping singletons."""
    tokens = _decode_sketches(leaves)
    leaf_ids = leaves["leaf"].to_numpy()
    ranks = leaves["rank"].to_numpy()
    components = np.empty(len(leaves), np.int64)
    for start, end in pairwise(run_bounds(leaf_ids)):
        match_counts = (tokens[start:end, None] == tokens[start:end]).sum(
            axis=2, dtype=np.uint8
        )
        components[start:end] = start + label_connected_components(
            match_counts >= least
        )
    leaders = ranks.copy()
    np.minimum.at(leaders, components, ranks)
    row_indices = np.flatnonzero(np.bincount(components)[components] > 1)
    return leaders[components[row_indices]], leaves["id"].take(row_indices)


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each vertex with the smallest index in its component. ``adjacency`` must be symmetric and reflexive."""
    labels = adjacency.argmax(axis=1)
    while (
        labels.any()
        and (
            (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
            != labels
        ).any()
    ):
        labels = min_labels[min_labels]
    return labels


def _decode_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["sketch"].to_pylist()), "<u2").reshape(
        -1, SKETCH_SIZE
    )
