"""Pack tokenized documents into fixed-length sequences using sum-of-squares bin packing.

Open sequences are counted by remaining capacity (their gap), and each piece is placed to minimize the sum of the
squared counts (Csirik et al., "On the sum-of-squares algorithm for bin packing"). This keeps gaps of all sizes
available, so later pieces usually find an exact fit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from curbcast.llm.batches import RaggedArray, lengths_to_offsets, slice_text_batches
from curbcast.llm.byte_bpe import ByteBpeEncoder, read_tokenizer_definition
from curbcast.llm.documents import document_id, unique_column_name, sanitized_text
from curbcast.sources.scratch import materialize_lookup, materialize

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2

_SLICE_BYTES = 12 * 1024**2


def _cut(
    doc_ids: pa.Array, tokens: RaggedArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    token_ids = np.insert(tokens.values, tokens.offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(tokens.offsets).astype(np.int64) + 1
    piece_counts = (doc_lengths - 1) // capacity + 1
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
    stop = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(stop - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": RaggedArray(token_ids, lengths_to_offsets(stop - start)).to_binary(),
        }
    )


def chunk_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = END_OF_DOCUMENT,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`, and `ids` as
    little-endian unsigned 32-bit integers. Only a document's first piece can be shorter than `capacity`. Null or
    empty text yields one piece containing `eos_id`. Every row is processed, including those with duplicate or
    null ids. Other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            encoder = encoder or ByteBpeEncoder(tokenizer_broadcast.value)
            yield _cut(
                batch["doc_id"],
                encoder.encode_all(RaggedArray.from_binary(batch["text"])),
                capacity,
                eos_id,
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(document_id(), sanitized_text()).mapInArrow(
        tokenize_and_chunk, schema
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack pieces in order and return each one's sequence (identified by its first piece's index) and offset.

    Ties go to the smallest gap. A new sequence is opened only if no open one has room: the input is finite,
    so sequences opened just to provide more gap sizes would be left underfilled.
    """
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares from adding or removing a sequence with each gap. Full sequences are excluded.
    add_cost = np.ones(capacity + 1)
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost[0], remove_cost[capacity] = 0, 2 * len(lengths)

    def update_costs(gap: int) -> None:
        count = len(sequences_by_gap[gap])
        add_cost[gap], remove_cost[gap] = 2 * count + 1, (
            1 - 2 * count if count else np.inf
        )

    sequence_ids, offsets = [], []
    for piece_idx, length in enumerate(lengths):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap, sequence_id = new_gap + length, piece_idx
        if gap < capacity:
            sequence_id = sequences_by_gap[gap].pop()
            update_costs(gap)
        if new_gap:
            sequences_by_gap[new_gap].append(sequence_id)
            update_costs(new_gap)
        sequence_ids.append(sequence_id)
        offsets.append(capacity - gap)
    return sequence_ids, offsets


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, so that pieces in a sequence are contiguous from 0.

    Every `length` must be between 1 and `capacity`. Full pieces form their own sequences and are never shuffled.
    The rest are hash-partitioned into shards of about `shard_pieces` and packed longest first. Packing shuffles
    lengths rather than tokens, so task memory is independent of the corpus. Duplicate rows are packed separately.
    All columns are preserved, except that existing `sequence_id` and `offset` columns are overwritten.
    """
    row_id_column = unique_column_name(pieces, "row")
    placement_column = unique_column_name(pieces, "place")
    indexed_pieces = materialize(
        pieces.withColumn(row_id_column, monotonically_increasing_id()), "pieces"
    )
    length = col("length")
    n_partial, n_full, n_total = indexed_pieces.agg(
        count_if(length.between(1, capacity - 1)),
        count_if(length == capacity),
        F.count("*"),
    ).first()
    if n_partial + n_full < n_total:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("row", "ascending")])
        first_piece_indices, offsets = pack_sum_of_squares(
            shard["length"].to_pylist(), capacity
        )
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": shard["row"].take(first_piece_indices),
                "offset": offsets,
            }
        )

    partial_pieces = indexed_pieces.filter(length < capacity)
    shard_id = pmod(
        xxhash64(row_id_column), lit(max(1, ceil(n_partial / shard_pieces)))
    )
    placements = (
        partial_pieces.select(
            col(row_id_column).alias("row"),
            length.alias("length"),
            shard_id.alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "row long, sequence_id long, offset long")
    )
    placements = materialize_lookup(placements, "places").select(
        struct("*").alias(placement_column)
    )
    packed = partial_pieces.join(
        placements, col(row_id_column) == col(placement_column)["row"]
    )
    packed = packed.withColumns(
        {name: col(placement_column)[name] for name in ("sequence_id", "offset")}
    ).drop(placement_column)
    full_pieces = indexed_pieces.filter(length == capacity).withColumns(
        {"sequence_id": col(row_id_column), "offset": lit(0).cast("long")}
    )
    return packed.union(full_pieces).drop(row_id_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id`, with concatenated `ids`, `doc_ids` and `lengths`."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate(
                "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
            ).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
