"""Bin-pack tokenised documents into fixed-length sequences, splitting only documents that are too long.

Pieces are hash-partitioned into pools, each packed by one task using best-two-fit (Friesen and Langston,
1991). Each pool is a random sample of the corpus, so packing it independently wastes about one sequence.
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    inline_outer,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from salescube.llm.corpus import stored
from salescube.llm.tokenizer import encoder_for, broadcast_vocabulary
from salescube.llm.workers import (
    map_groups,
    build_struct_list_array,
    run_bounds,
    make_text_udf,
)

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, token_ids: binary>>"
)
_POOL_BITS = 32


def tokenise_into_pieces(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and return one row per piece, dropping other columns.

    Each row has ``doc_id``, a zero-based ``piece`` index, the ``start`` and ``length`` of its tokens in
    the document, and ``token_ids`` as little-endian unsigned 32-bit integers. Only documents longer than
    ``capacity`` are split, and only the first piece may be short. A null text yields just ``end_id``.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    split_udf = make_text_udf(
        partial(
            _split_batch,
            broadcast_vocabulary(docs.sparkSession, vocabulary),
            capacity,
            end_id,
        ),
        _PIECES_SCHEMA,
    )
    return docs.select("doc_id", inline_outer(split_udf("text")["pieces"]))


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, pool_size: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling each sequence contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are
    passed through, and a task holds about ``pool_size`` full rows in memory. Duplicate rows are packed
    separately, and ties between pieces of equal length are broken by a hash of ``doc_id`` and ``piece``.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    n_pools = max(1, math.ceil(pieces.count() / pool_size))
    # Salt the hash with the row index in the stored file so that duplicate rows are spread across pools.
    salted_hash = xxhash64(
        "doc_id", "piece", pieces.metadataColumn("_metadata")["row_index"]
    )
    pooled = pieces.select(
        struct("*").alias("row"), pmod(salted_hash, lit(n_pools)).alias("pool")
    )
    pooled = pooled.withColumn("tiebreak", xxhash64("row.doc_id", "row.piece"))
    output_schema = (
        f"row struct<{pieces.schema.toDDL()}>, sequence_id long, offset long"
    )
    return map_groups(
        pooled, "pool", partial(_pack_pools, capacity), output_schema
    ).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's ``token_ids``, ``doc_ids`` and ``offsets`` from packed pieces with ``token_ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


class _RemainingLengths:
    """A multiset of the piece lengths that have not been packed yet."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.counts = np.bincount(lengths, minlength=capacity + 1)
        self.lengths = np.flatnonzero(self.counts).tolist()

    def take(self, length: int) -> int:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.lengths.remove(length)
        return length

    def put_back(self, length: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += 1

    def tightest_pair(self, free_space: int, current_length: int) -> tuple[int, ...]:
        """Return the two lengths that best fill ``free_space``, or ``()`` unless their sum exceeds ``current_length``.

        Ties are broken in favour of the most balanced pair.
        """
        lengths = np.flatnonzero(self.counts[:free_space])
        smaller_idx = np.arange(np.searchsorted(lengths, free_space // 2, "right"))[
            ::-1
        ]
        larger_idx = (
            np.searchsorted(lengths, free_space - lengths[smaller_idx], "right") - 1
        )
        sums = (lengths[smaller_idx] + lengths[larger_idx]) * (
            (larger_idx > smaller_idx) | (self.counts[lengths[smaller_idx]] > 1)
        )
        if sums.max(initial=0) <= current_length:
            return ()
        return int(lengths[larger_idx[sums.argmax()]]), int(
            lengths[smaller_idx[sums.argmax()]]
        )


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack ``lengths`` into bins of size ``capacity`` and return the lengths in each bin.

    Each bin is filled greedily with the longest piece that fits until none does. Its shortest piece is
    then swapped for the best-fitting pair of unpacked pieces, if that leaves less free space.
    """
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every length must be from 1 to {capacity}")
    unpacked = _RemainingLengths(lengths, capacity)
    bins = []
    while unpacked.lengths:
        current_bin, free_space = [], capacity
        while n_candidates := bisect_right(unpacked.lengths, free_space):
            current_bin.append(unpacked.take(unpacked.lengths[n_candidates - 1]))
            free_space -= current_bin[-1]
        if (
            free_space
            and len(current_bin) > 1
            and (
                pair := unpacked.tightest_pair(
                    free_space + current_bin[-1], current_bin[-1]
                )
            )
        ):
            unpacked.put_back(current_bin.pop())
            current_bin.extend(map(unpacked.take, pair))
        bins.append(current_bin)
    return bins


def _split_batch(
    vocabulary: Broadcast, capacity: int, end_id: int, texts: list[bytes]
) -> list:
    encoder = encoder_for(vocabulary.value)
    pieces = []
    piece_counts = []
    for text in texts:
        ids = np.append(encoder.ids(text), np.uint32(end_id)).astype("<u4", copy=False)
        split_points = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        pieces += [
            (index, start, end - start, ids[start:end].tobytes())
            for index, (start, end) in enumerate(pairwise(split_points))
        ]
        piece_counts.append(len(split_points) - 1)
    piece, start, length, token_ids = zip(*pieces)
    return [
        build_struct_list_array(
            np.array(piece_counts),
            piece=piece,
            start=start,
            length=length,
            token_ids=token_ids,
        )
    ]


def _pack_pools(capacity: int, pools: pa.RecordBatch) -> tuple:
    pool_ids = pools["pool"].to_numpy()
    lengths = pools["row"].field("length").to_numpy()
    sort_order = np.lexsort((pools["tiebreak"].to_numpy(), lengths, pool_ids))
    sequence_ids, offsets = np.empty((2, len(sort_order)), np.int64)
    for start, end in pairwise(run_bounds(pool_ids)):
        bins = best_two_fit(lengths[start:end], capacity)
        slot_lengths = np.concatenate(bins)
        slots_per_bin = list(map(len, bins))
        bin_ids = np.repeat(np.arange(len(bins)), slots_per_bin)
        slot_starts = np.cumsum(slot_lengths) - slot_lengths
        # Match pieces to bin slots by sorting both by length.
        slot_order = np.argsort(slot_lengths, kind="stable")
        sequence_ids[sort_order[start:end]] = (pool_ids[start] << _POOL_BITS | bin_ids)[
            slot_order
        ]
        offsets[sort_order[start:end]] = (
            slot_starts - slot_starts[np.searchsorted(bin_ids, bin_ids)]
        )[slot_order]
    return pools["row"], sequence_ids, offsets
