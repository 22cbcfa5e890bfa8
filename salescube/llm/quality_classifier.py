"""Score document quality by labelling lines as good or bad with a conditional random field (CRF).

A line's label depends on its own features and on the features and labels of the adjacent lines.
A document's score is the expected fraction of its bytes that are in good lines. Scores depend only
on the text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from salescube.llm.corpus import stored, with_struct_fields
from salescube.llm.crf import ChainModel, ChainBatch, fit
from salescube.llm.words import WordBatch, build_byte_class_table, duplicate_mask
from salescube.llm.workers import build_struct_list_array, make_text_udf

DEFAULT_THRESHOLD = 0.3

_RESULT_SCHEMA = (
    "score double, lines array<struct<start: long, end: long, good: double>>"
)
_SENTENCE_END = build_byte_class_table(rb"""[.?!"]""")
# Uppercase letters, digits, prose punctuation, other ASCII symbols, and non-ASCII bytes.
_BYTE_CLASSES = [
    build_byte_class_table(pattern)
    for pattern in (
        rb"[A-Z]",
        rb"[0-9]",
        rb"""[.,;:?'"()-]""",
        rb"[!#$%&*+/<=>@[\\\]^_`{|}~]",
        rb"[\x80-\xFF]",
    )
]
_SHORT_WORD, _LONG_WORD, _REPEAT_WINDOW = 3, 20, 4
_NUM_LINE_FEATURES = len(_BYTE_CLASSES) + 10


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
    max_lines_per_doc: int = 2_000,
) -> ChainModel:
    """Train the CRF on ``labels``, which has columns ``doc_id`` and ``quality`` (1 good, 0 bad).

    Training runs in memory on a deterministic pseudo-random sample of whole documents, limited to
    ``max_documents`` ids and ``max_lines`` lines in total. Documents with more than ``max_lines_per_doc``
    lines are skipped. Null labels and labels with no matching document are ignored, and multiple labels
    for one id are averaged. If there are no labels, every line scores 0.5.
    """
    mean_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    sampled_labels = (
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    sample = with_struct_fields(
        sample,
        make_text_udf(_extract_training_features, "n_lines long, table binary")("text"),
    )
    sample = stored(
        sample.select(
            xxhash64("doc_id", "text").alias("draw"), "quality", "n_lines", "table"
        )
    )

    cumulative_lines = F.sum("n_lines").over(Window.orderBy("draw"))
    eligible_docs = sample.filter(
        col("n_lines").between(1, max_lines_per_doc)
    ).withColumn("so_far", cumulative_lines)
    training_rows = (
        eligible_docs.filter(col("so_far") <= max_lines).toArrow().sort_by("draw")
    )
    line_features = np.frombuffer(
        b"".join(training_rows["table"].to_pylist()), np.float32
    ).reshape(-1, _NUM_LINE_FEATURES)
    return fit(
        _build_chains(line_features, training_rows["n_lines"].to_numpy()),
        training_rows["quality"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Add a ``score`` between 0 and 1 and a ``lines`` array with (start, end, good) for each non-blank line.

    ``start`` and ``end`` are code point offsets into ``text``, and ``good`` is the marginal probability
    that the line is good. A text with no words scores 0.
    """
    return with_struct_fields(docs, _score_column(model))


def drop_low_quality(
    docs: DataFrame, model: ChainModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(_score_column(model)["score"] >= threshold)


def _score_column(model: ChainModel) -> Column:
    return make_text_udf(partial(_score_batch, model), _RESULT_SCHEMA)("text")


def _score_batch(model: ChainModel, texts: list[bytes]) -> tuple:
    words = WordBatch(texts)
    line_bounds, line_counts = _find_line_boundaries(words)
    chains = _build_chains(_describe(words, line_bounds), line_counts)
    marginals = model.marginals(chains)
    start, end = words.character_spans(line_bounds[:-1], line_bounds[1:])
    return np.minimum(chains.weighted_means(marginals), 1.0), build_struct_list_array(
        line_counts, start=start, end=end, good=marginals
    )


def _extract_training_features(texts: list[bytes]) -> tuple:
    words = WordBatch(texts)
    line_bounds, line_counts = _find_line_boundaries(words)
    return line_counts, [
        features.tobytes()
        for features in np.split(
            _describe(words, line_bounds), np.cumsum(line_counts)[:-1]
        )
    ]


def _find_line_boundaries(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return line boundaries as word indices (each start, then the final end) and non-blank line counts per text."""
    line_feeds = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    line_bounds = np.unique(np.searchsorted(words.starts, line_feeds))
    return line_bounds, np.diff(np.searchsorted(line_bounds, words.first))


def _describe(words: WordBatch, line_bounds: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per line: its size in bytes, followed by its features."""
    first_word_idx = line_bounds[:-1]
    n_words = np.diff(line_bounds)
    starts = words.starts[first_word_idx]
    ends = words.ends[line_bounds[1:] - 1]
    line_sizes = ends - starts
    word_lengths = words.ends - words.starts
    repeats_previous = words.hashes == np.roll(words.hashes, 1)
    repeats_previous[first_word_idx] = False

    def average_per_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, first_word_idx, dtype=np.int64) / n_words

    columns = [
        line_sizes,
        *(
            np.sqrt(
                np.add.reduceat(words.bytes_in(byte_class), starts, dtype=np.int32)
                / line_sizes
            )
            for byte_class in _BYTE_CLASSES
        ),
        np.log(line_sizes) / 5 - 1,
        1 / np.sqrt(n_words),
        np.log(average_per_line(word_lengths) / 5),
        average_per_line(word_lengths <= _SHORT_WORD),
        average_per_line(word_lengths >= _LONG_WORD),
        average_per_line(repeats_previous),
        average_per_line(words.in_repeated_window(_REPEAT_WINDOW)),
        duplicate_mask(
            words.fingerprints(first_word_idx, line_bounds[1:])
            + words.owners[first_word_idx].view(np.uint64)
        ),
        words.bytes_in(_SENTENCE_END)[ends - 1],
    ]
    return np.column_stack(columns).astype(np.float32)


def _build_chains(line_features: np.ndarray, line_counts: np.ndarray) -> ChainBatch:
    """Concatenate the bias term and features of each line and its neighbours, zero-padding at text boundaries."""
    text_indices = np.repeat(np.arange(len(line_counts)), line_counts)
    features = np.zeros((len(line_features), 3, _NUM_LINE_FEATURES))
    features[:, 0] = line_features
    features[:, 0, 0] = 1
    lines_with_next = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    features[lines_with_next + 1, 1], features[lines_with_next, 2] = (
        features[lines_with_next, 0],
        features[lines_with_next + 1, 0],
    )
    return ChainBatch(
        features.reshape(-1, 3 * _NUM_LINE_FEATURES),
        line_features[:, 0].astype(np.float64),
        text_indices,
        len(line_counts),
    )
