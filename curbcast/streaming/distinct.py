"""Streaming deduplication that tolerates skew from heavily duplicated rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from curbcast.functions.digests import row_digest

# Approximate uncompressed size of each block. Larger blocks compress better but use more memory.
BLOCK_BYTES = 48 * 1024**2

_PACKED_SCHEMA = "_digest binary, _block binary, _place int, _rows binary"


def deduplicate_stream(
    stream: DataFrame, order_by: Sequence[str] = (), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Drop duplicate rows, no matter how late they arrive. The state store holds 32 bytes per row and per block.

    Wide rows shuffled individually take many times their size on disk. Each task therefore packs its rows into
    compressed blocks, and `dropDuplicates` runs on row references: a digest, a block ID and an index in the block.
    The remaining references are then grouped with their block to extract their rows. Sorting each block by
    `order_by` clusters equal values of those columns, which also reduces the size of downstream output files.

    Unlike in batch mode, `dropDuplicates` on a stream shuffles every duplicate to the one task that holds its
    state, so each block is deduplicated locally first. A block's own digest is the hash of its row digests:
    it is dropped only if another block has the same rows in the same order.
    """

    def pack_block(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        row_indices = pa.table(
            {"digest": rows["_digest"], "place": np.arange(len(rows))}
        )
        rows = rows.take(
            row_indices.group_by("digest", use_threads=False)
            .aggregate([("place", "min")])["place_min"]
            .sort()
        )
        if order_by:
            rows = rows.sort_by([(column, "ascending") for column in order_by])
        digests = rows["_digest"].combine_chunks()
        row_count = len(rows)
        sink = pa.BufferOutputStream()
        pq.write_table(rows.drop_columns("_digest"), sink, compression="zstd")
        binary_type = digests.type
        column_names = ["_digest", "_block", "_place", "_rows"]
        block_id = pa.array(
            [hashlib.sha256(b"".join(digests.to_numpy(zero_copy_only=False))).digest()],
            binary_type,
        )
        row_refs = [
            digests,
            pa.repeat(block_id[0], row_count),
            np.arange(row_count, dtype=np.int32),
            pa.nulls(row_count, binary_type),
        ]
        block_record = [
            block_id,
            block_id,
            pa.nulls(1, pa.int32()),
            pa.array([sink.getvalue().to_pybytes()], binary_type),
        ]
        yield from (
            pa.record_batch(columns, column_names)
            for columns in (row_refs, block_record)
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= block_bytes:
                yield from pack_block(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from pack_block(buffer)

    def unpack_block(block: pa.Table) -> pa.Table:
        (payload,) = block["_rows"].drop_null()
        rows = pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(
            use_threads=False
        )
        return rows.take(block["_place"].drop_null().sort())

    blocks = stream.withColumn("_digest", row_digest(stream)).mapInArrow(
        pack_partition, _PACKED_SCHEMA
    )
    return (
        blocks.dropDuplicates(["_digest"])
        .drop("_digest")
        .groupBy("_block")
        .applyInArrow(unpack_block, stream.schema)
    )
