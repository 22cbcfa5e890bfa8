import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from salescube.llm import chosen_path
from salescube.llm.chosen_path import SKETCH_SIZE, _descend, compute_num_trees
from salescube.llm.corpus import DOCUMENT_KEY_SCHEMA
from salescube.llm.near_dedup import drop_near_duplicates
from salescube.runtime.actions import create_literal_df
from tests.comparison import sort_rows, rows


def test_num_trees_increases_with_recall_depth_and_lower_threshold():
    configs = [
        (1.0, 0.9, 8),
        (0.75, 0.9, 8),
        (0.75, 0.9999, 8),
        (0.75, 0.9999, 13),
        (0.5, 0.9999, 13),
    ]
    tree_counts = [compute_num_trees(*config) for config in configs]
    assert tree_counts[0] == 1 and tree_counts == sorted(set(tree_counts))


def test_deep_trees_sharing_one_sketch_meet_target_recall():
    rng = np.random.default_rng(17)
    n_pairs = 4000
    depth = 18
    recall = 0.99
    left = rng.integers(1 << 16, size=(n_pairs, SKETCH_SIZE), dtype=np.uint16)
    right = left ^ (rng.random(left.shape) >= 0.75)
    # Each pair gets its own trees, so only its two documents can collide in a node.
    ids = np.repeat(np.arange(n_pairs), compute_num_trees(0.75, recall, depth))
    nodes = np.arange(len(ids)) + 1

    def get_child_nodes(sketches):
        frontier = pa.ListArray.from_arrays(
            np.searchsorted(ids, np.arange(n_pairs + 1)), nodes
        )
        batch = pa.record_batch(
            {
                "id": np.arange(n_pairs),
                "sketch": [row.tobytes() for row in sketches],
                "nodes": frontier,
            }
        )
        return _descend(0.75, 1, batch)

    for _ in range(depth):
        (left_nodes, pair_ids), (right_nodes, _) = get_child_nodes(
            left
        ), get_child_nodes(right)
        nodes, ids = (
            left_nodes[left_nodes == right_nodes],
            pair_ids.to_numpy()[left_nodes == right_nodes],
        )
    misses = n_pairs - len(set(ids))
    expected_misses = n_pairs * (1 - recall)
    assert misses <= expected_misses + 3 * expected_misses**0.5


def test_keeps_exactly_one_row_per_cluster(spark):
    data = [
        (2, "a b"),
        (1, "A  B"),
        (1, "A  B"),
        (None, "a b"),
        (1, "other"),
        (None, "alone"),
        (3, None),
        (4, ""),
    ]
    docs_df = create_literal_df(spark, data, "doc_id long, text string")
    assert rows(drop_near_duplicates(docs_df)) == [
        (None, "alone"),
        (1, "A  B"),
        (1, "other"),
        (3, None),
        (4, ""),
    ]


@pytest.mark.parametrize(
    ("tasks", "batch"),
    [(8, 10_000), (200, 10_000), (8, 97)],
    ids=["whole", "hot", "cut"],
)
def test_expand_frontier_packs_duplicates_into_few_rows_without_losing_documents(
    spark, tasks, batch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", tasks)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    tokens = np.random.default_rng(24).integers(
        1 << 16, size=(300, SKETCH_SIZE), dtype=np.uint16
    )
    # One large cluster, 100 duplicate pairs, and singletons for the rest.
    sketches = [
        tokens[n].tobytes() for n in [*[0] * 5000, *range(1, 101), *range(1, 300)]
    ]
    data = [
        ({"doc_id": n, "digest": 0}, sketch, [1, 2, 3])
        for n, sketch in enumerate(sketches)
    ]
    frontier_df = create_literal_df(
        session, data, f"id {DOCUMENT_KEY_SCHEMA}, sketch binary, nodes array<long>"
    )
    child_nodes, ids = _descend(
        0.75, 3, frontier_df.toArrow().combine_chunks().to_batches()[0]
    )
    node_sizes = Counter(child_nodes.tolist())
    node_doc_pairs = zip(child_nodes.tolist(), ids.field("doc_id").to_pylist())
    expected = [
        (node, doc_id, node_sizes[node])
        for node, doc_id in node_doc_pairs
        if node_sizes[node] > 1
    ]

    nodes_df = chosen_path._expand_frontier(frontier_df, 0.75, 3)
    assert nodes_df.count() < len(expected) / 10
    assert rows(
        nodes_df.selectExpr("node", "explode(ids.doc_id)", "size")
    ) == sort_rows(expected)
