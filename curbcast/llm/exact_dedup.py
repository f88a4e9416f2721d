"""Find exact duplicates using Grace hashing.

Records are spilled to shared scratch space and partitioned into buckets by the leading bits of their hash.
Buckets that fit in memory are deduplicated in an open-addressing hash table that compares full contents, so a
hash collision never merges different texts. Oversized buckets are spilled again and repartitioned on more bits.

Duplicates share a hash, so additional bits cannot split them. Records are therefore also pre-aggregated before
each spill, which shrinks a duplicate group at every level without ever collecting it in a single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil, inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curbcast.llm.batches import iter_string_bytes
from curbcast.llm.documents import WHITE_SPACE, document_id, sanitized_text
from curbcast.session import get_fixed_partition_count
from curbcast.sources.scratch import broadcast_if_small, materialize, short_lived_tables

BUCKET_BYTES = 32 * 1024**2

# Approximate limit on the spilled bytes one task sorts into buckets. Larger spills use more tasks.
_TASK_BYTES = 256 * 1024**2
_HASH_BITS = 60
# Hash table memory overhead per record (excluding its content) and per member.
_RECORD_BYTES, _MEMBER_BYTES = 400, 40

_RECORD_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "content": pa.binary(),
        "keep_id": pa.int64(),
        "keep_length": pa.int64(),
        "group_size": pa.int64(),
        "members": pa.list_(pa.int64()),
    }
)


@dataclass
class DedupRecord:
    """A group of rows with identical content. `members` lists the merged document or record ids, survivor first."""

    digest: bytes
    content: bytes
    keep_id: int | None
    keep_length: int
    group_size: int
    members: list[int | None]

    def precedence(self) -> tuple[int, float]:
        """Return the sort key for choosing a survivor: longest original text, then smallest id with nulls last."""
        return -self.keep_length, inf if self.keep_id is None else self.keep_id

    def absorb(self, copy: DedupRecord) -> None:
        """Merge a record with the same content into this one."""
        offset = len(self.members)
        self.members += copy.members
        self.group_size += copy.group_size
        if copy.precedence() < self.precedence():
            self.keep_id, self.keep_length = copy.keep_id, copy.keep_length
            self.members[0], self.members[offset] = (
                self.members[offset],
                self.members[0],
            )


class ContentHashTable:
    """An open-addressing hash table with linear probing that holds one record per distinct content."""

    def __init__(self) -> None:
        self.records: list[DedupRecord] = []
        self.n_bytes = 0
        self._slots: list[DedupRecord | None] = [None] * 16

    def _slot_of(self, record: DedupRecord) -> int:
        # Use the trailing digest bytes, since records in a bucket share the leading ones.
        slot = int.from_bytes(record.digest[-8:], "big") % len(self._slots)
        while (entry := self._slots[slot]) and (
            entry.digest != record.digest or entry.content != record.content
        ):
            slot = (slot + 1) % len(self._slots)
        return slot

    def add(self, record: DedupRecord, max_bytes: float = inf) -> bool:
        """Add a record, or return False if it would exceed `max_bytes`. The first record and one duplicate always fit."""
        slot = self._slot_of(record)
        entry = self._slots[slot]
        added_bytes = _MEMBER_BYTES if entry else _RECORD_BYTES + len(record.content)
        if (
            self.records
            and self.n_bytes + added_bytes > max_bytes
            and not (entry and len(entry.members) == 1)
        ):
            return False
        self.n_bytes += added_bytes
        if entry:
            entry.absorb(record)
            return True
        self._slots[slot] = record
        self.records.append(record)
        if 2 * len(self.records) > len(self._slots):
            self._slots = [None] * (4 * len(self._slots))
            for existing in self.records:
                self._slots[self._slot_of(existing)] = existing
        return True

    def to_batch(self) -> pa.RecordBatch:
        """Convert the records to an Arrow batch."""
        return pa.RecordBatch.from_pylist(list(map(vars, self.records)), _RECORD_SCHEMA)


def _merge_duplicates(
    records: Iterable[DedupRecord], max_bytes: float
) -> Iterator[pa.RecordBatch]:
    table = ContentHashTable()
    for record in records:
        if not table.add(record, max_bytes):
            yield table.to_batch()
            table = ContentHashTable()
            table.add(record)
    yield table.to_batch()


def _documents_to_records(batches: Iterator[pa.RecordBatch]) -> Iterator[DedupRecord]:
    for batch in batches:
        ids = batch["doc_id"].to_pylist()
        lengths = batch["length"].to_pylist()
        for doc_id, length, text in zip(ids, lengths, iter_string_bytes(batch["text"])):
            content = text.translate(None, WHITE_SPACE.encode())
            yield DedupRecord(
                hashlib.sha256(content).digest(), content, doc_id, length, 1, [doc_id]
            )


def _fold_groups(spill: DataFrame, n_tasks: int, *keys: str) -> DataFrame:
    """Deduplicate each group by content, listing the merged spill record ids as each output record's members."""
    fields = _RECORD_SCHEMA.names[:-1]

    def deduplicate_group(group: pa.Table) -> pa.Table:
        rows = zip(*(group[name].to_pylist() for name in (*fields, "record")))
        return pa.Table.from_batches(
            _merge_duplicates(
                (DedupRecord(*values, [record_id]) for *values, record_id in rows), inf
            )
        )

    # Groups are few and similar in size, so assign them round-robin; hash partitioning would cause skew.
    task_id = (
        pmod(sum(col(key) % n_tasks for key in keys), lit(n_tasks))
        .cast("int")
        .alias("task")
    )
    partitioned = spill.select(task_id, *keys, *fields, "record").repartitionById(
        n_tasks, "task"
    )
    return partitioned.groupBy("task", *keys).applyInArrow(
        deduplicate_group, from_arrow_schema(_RECORD_SCHEMA)
    )


def _bucket(bits: int) -> Column:
    """Return the bucket id: the digest's leading bits, or a rehash of the full digest once those are exhausted."""
    if bits > _HASH_BITS:
        return xxhash64("digest", lit(bits))
    prefix = conv(substring(F.hex("digest"), 1, _HASH_BITS // 4), 16, 10).cast("long")
    return shiftright(prefix, _HASH_BITS - bits)


def _explode_members(records: DataFrame) -> DataFrame:
    """Propagate each record's result to its members. Only the first member can be marked `kept`."""
    members = records.select("*", posexplode("members").alias("place", "member"))
    is_kept = col("kept") & (col("place") == 0)
    return members.select(
        "member", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


@dataclass(frozen=True)
class _GraceHashDeduplicator:
    store: Callable[[DataFrame], DataFrame]
    bucket_bytes: int

    def resolve(
        self, records: DataFrame, used_bits: int = 0, max_parent_bytes: int = 0
    ) -> DataFrame:
        """Spill and deduplicate records that need partitioning beyond `used_bits`. Return one result per member."""
        size = octet_length("content").cast("long") + _RECORD_BYTES
        spill = self.store(
            records.withColumns({"record": monotonically_increasing_id(), "size": size})
        )
        spill_bytes = spill.agg(F.sum("size")).first()[0] or 0
        n_tasks = max(
            get_fixed_partition_count(spill.sparkSession),
            ceil(spill_bytes / _TASK_BYTES),
        )
        bytes_to_split = max_parent_bytes or spill_bytes
        min_bits = (4 * n_tasks).bit_length()
        bits = max(
            used_bits + (2 * bytes_to_split // self.bucket_bytes).bit_length(), min_bits
        )

        bucketed = spill.withColumn("bucket", _bucket(bits))
        bucket_stats = bucketed.groupBy("bucket").agg(
            F.sum("size").alias("total"), count("*").alias("records")
        )
        # Keep at least two records per salt value on average, so duplicates can still be merged.
        n_salts = least(
            F.ceil(col("total") / self.bucket_bytes), floor(col("records") / 2)
        )
        oversized = self.store(
            bucket_stats.select("bucket", "total", n_salts.alias("parts")).where(
                "parts > 1"
            )
        )
        max_size = oversized.agg(F.max("total")).first()[0]
        oversized = broadcast_if_small(oversized)

        deduplicated = _fold_groups(
            bucketed.join(oversized, "bucket", "left_anti"), n_tasks, "bucket"
        )
        results = _explode_members(deduplicated.withColumn("kept", lit(True)))
        if max_size:
            salt = pmod(xxhash64("record", lit(bits)), "parts")
            salted = bucketed.join(oversized, "bucket").withColumn("part", salt)
            results = results.union(
                self.resolve(
                    _fold_groups(salted, n_tasks, "bucket", "part"), bits, max_size
                )
            )
        results = self.store(
            results.drop("digest").withColumnRenamed("member", "record")
        )
        return _explode_members(
            spill.select("record", "members", "digest").join(results, "record")
        )


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group documents whose full texts are identical after removing ASCII whitespace.

    Returns one row per row of `docs`: `doc_id`; `keep_id`, the id of the group's row with the most characters in
    its original text (smallest id on ties); `group_size`; `kept`; and `digest`, the SHA-256 of the compared content.

    Null, empty and whitespace-only texts form one group. Exactly one row per group is kept, even if rows are
    identical, and null ids rank last in ties. A bucket exceeds `bucket_bytes` only if it has three records or
    fewer. Other columns are ignored.
    """

    def preaggregate_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_duplicates(_documents_to_records(batches), bucket_bytes)

    texts = docs.select(document_id(), sanitized_text()).withColumn(
        "length", F.length("text")
    )
    with short_lived_tables(docs.sparkSession, "spill") as store:
        records = texts.mapInArrow(
            preaggregate_documents, from_arrow_schema(_RECORD_SCHEMA)
        )
        results = _GraceHashDeduplicator(store, bucket_bytes).resolve(records)
        return materialize(
            results.withColumnRenamed("member", "doc_id"), "exact-duplicates"
        )
