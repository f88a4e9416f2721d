"""Find near-duplicate documents by the Hamming distance between their SimHash fingerprints.

The search is meet-in-the-middle: two fingerprints are within a given distance if and only if some bit-flipped
variant lies halfway between them. Each fingerprint emits all variants within half the distance, and matching
variants produce the edges.

Variants are partitioned by a hash that is linear under XOR, so the thousands of variants of one fingerprint map
to a few dozen cells. They are shuffled as one row per fingerprint and cell, which the receiving task expands.
Only skewed cells are shuffled as one row per variant, so that they can be split evenly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from itertools import combinations, repeat
from math import comb
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from curbcast.llm.batches import (
    RaggedArray,
    iter_string_bytes,
    lengths_to_offsets,
    iter_word_blocks,
)
from curbcast.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_spanning_stars,
)
from curbcast.llm.documents import document_key, unique_column_name, sanitized_text
from curbcast.sources.scratch import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    short_lived_tables,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
MAX_VARIANTS_PER_BATCH = 2_000_000

_BITS = 64
_MIN_CELL_BITS, _MAX_CELL_BITS = 9, 32


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(_BITS, np.int64), 0, []
    for block in iter_word_blocks(text.lower()):
        words = words[max(len(words) - shingle_words + 1, 0) :] + block
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of each row's full `text`: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than `shingle_words` is
    hashed as a single shingle. Null texts and texts without words have a fingerprint of zero.
    """

    @arrow_udf("long")
    def simhash_fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in iter_string_bytes(texts)
            ],
            pa.uint64(),
        ).view(pa.int64())

    return simhash_fingerprint(sanitized_text())


def _long_array_literal(values: Iterable[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _xor_fold_to_cell(value: Column, cell_bits: int) -> Column:
    """XOR-fold a value to `cell_bits` bits. Flipping input bit i flips output bit i mod `cell_bits`."""
    chunks = (shiftrightunsigned(value, shift) for shift in range(0, _BITS, cell_bits))
    return reduce(lambda left, right: left.bitwiseXOR(right), chunks).bitwiseAND(
        2**cell_bits - 1
    )


def _hamming_ball(radius: int, cell_bits: int) -> tuple[list[int], RaggedArray]:
    """Enumerate all masks that flip up to `radius` bits. Return their cell XOR deltas and the masks for each delta."""
    masks_by_delta = defaultdict(list)
    for n_flips in range(radius + 1):
        for bits in combinations(range(_BITS), n_flips):
            masks_by_delta[
                reduce(xor, (1 << bit % cell_bits for bit in bits), 0)
            ].append(sum(1 << bit for bit in bits))
    flat_masks = np.array(
        [mask for group in masks_by_delta.values() for mask in group], np.uint64
    ).view(np.int64)
    return list(masks_by_delta), RaggedArray(
        flat_masks, lengths_to_offsets(list(map(len, masks_by_delta.values())))
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _collisions(
    owners: np.ndarray, variants: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Connect the source fingerprints (`owners`) that share a variant to the one nearest to that variant.

    If the variant is halfway between two matching fingerprints, the nearest one is within `max_distance` of both.
    This preserves connectivity with at most one edge per emitted variant instead of one per pair.
    """
    sorted_variants = np.sort(variants)
    shared_variants = sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    is_shared = pc.is_in(variants, pa.array(shared_variants)).to_numpy(
        zero_copy_only=False
    )
    owners = owners[is_shared]
    variants = variants[is_shared]
    order = np.lexsort((_hamming_distance(owners, variants), variants))
    owners, variants = owners[order], variants[order]
    nearest = owners[np.searchsorted(variants, variants)]
    is_within_distance = _hamming_distance(owners, nearest) <= max_distance
    return build_spanning_stars(owners[is_within_distance], nearest[is_within_distance])


def _explode_probe_cells(df: DataFrame, cell_deltas: list[int]) -> DataFrame:
    """Explode each row into one row per `cell` probed from its `home` cell, with the delta's index as `step_no`."""
    exploded = df.select(
        "*", posexplode(_long_array_literal(cell_deltas)).alias("step_no", "step")
    )
    return exploded.withColumn("cell", col("home").bitwiseXOR(col("step"))).drop(
        "home", "step"
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    batch_size: int = MAX_VARIANTS_PER_BATCH,
) -> DataFrame:
    """Return edges (node, other) with the same connected components as all fingerprint pairs within `max_distance`.

    The input must be materialized and have distinct `fingerprint` values. The number of cells grows with the input,
    but a large group of near-duplicates can still cause skew. Variants are therefore counted per cell up front, and
    a cell with more than `batch_size` variants is split by a regular hash of the variant.
    """
    radius = (max_distance + 1) // 2
    n_variants = fingerprints.count() * sum(
        comb(_BITS, n_flips) for n_flips in range(radius + 1)
    )
    cell_bits = min(
        max((2 * n_variants // batch_size).bit_length(), _MIN_CELL_BITS), _MAX_CELL_BITS
    )
    cell_deltas, masks = _hamming_ball(radius, cell_bits)
    mask_start, mask_end = (
        _long_array_literal(bounds)[col("step_no")]
        for bounds in (masks.offsets[:-1], masks.offsets[1:])
    )

    home_cells = fingerprints.select(
        "fingerprint", _xor_fold_to_cell(col("fingerprint"), cell_bits).alias("home")
    )
    n_splits = ceil(F.sum(col("count") * (mask_end - mask_start)) / batch_size).alias(
        "parts"
    )
    skewed_cells = (
        _explode_probe_cells(home_cells.groupBy("home").count(), cell_deltas)
        .groupBy("cell")
        .agg(n_splits)
        .filter("parts > 1")
    )
    skewed_cells = materialize_lookup(skewed_cells, "crowded-cells")
    probes = _explode_probe_cells(home_cells, cell_deltas)
    variant = col("fingerprint").bitwiseXOR(
        _long_array_literal(masks.values)[col("mask_no")]
    )
    skewed_probes = (
        probes.join(skewed_cells, "cell")
        .withColumn(
            "mask_no", explode(sequence(mask_start, mask_end - 1).cast("array<int>"))
        )
        .withColumns(
            {
                "step_no": col("mask_no") + len(cell_deltas),
                "part": pmod(xxhash64(variant), "parts"),
            }
        )
        .drop("mask_no", "parts")
    )
    # Indexed by `step_no`: the masks for each cell delta, followed by one entry per mask for the skewed probes.
    mask_lookup = RaggedArray(
        np.tile(masks.values, 2),
        lengths_to_offsets([*np.diff(masks.offsets), *[1] * len(masks.values)]),
    )

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        flip_masks = mask_lookup.take(cell["step_no"].to_numpy())
        owners = np.repeat(cell["fingerprint"].to_numpy(), np.diff(flip_masks.offsets))
        return pa.table(_collisions(owners, owners ^ flip_masks.values, max_distance))

    all_probes = probes.join(skewed_cells, "cell", "left_anti").unionByName(
        skewed_probes, allowMissingColumns=True
    )
    return all_probes.groupBy("cell", "part").applyInArrow(find_cell_edges, EDGE_SCHEMA)


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(
            document_key().alias("key"), simhash(shingle_words).alias("fingerprint")
        ),
        "simhash",
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint in a multi-row group to the group's smallest document key, as column `first`."""
    with short_lived_tables(fingerprints.sparkSession, "fingerprints") as store:
        distinct = store(
            fingerprints.groupBy("fingerprint").agg(
                F.min("key").alias("key"), count("*").alias("rows")
            )
        )
        labels = broadcast_if_small(
            find_connected_components(find_hamming_edges(distinct, max_distance))
        ).toDF("fingerprint", "label")
        grouped = store(
            distinct.join(labels, "fingerprint", "left")
            .filter(col("label").isNotNull() | (col("rows") > 1))
            .select(
                "fingerprint", "key", coalesce("label", "fingerprint").alias("label")
            )
        )
        canonical_keys = broadcast_if_small(
            store(grouped.groupBy("label").agg(F.min("key").alias("first")))
        )
        return materialize_lookup(
            grouped.join(canonical_keys, "label").select("fingerprint", "first"),
            "near-duplicates",
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, the SimHash `fingerprint` and `component_id` for each row of `docs`.

    `component_id` is the smallest id reachable through fingerprints that differ in at most `max_distance` bits.
    Texts are read once and never shuffled, and fingerprints are deduplicated before variants are generated. Null
    and empty texts are matched like any other, and duplicate rows are preserved. `component_id` is null only if
    every id in the component is null. Other columns are ignored.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    return fingerprints.join(
        _group_fingerprints(fingerprints, max_distance), "fingerprint", "left"
    ).select(
        "key.doc_id",
        "fingerprint",
        coalesce("first.doc_id", "key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per `find_near_duplicate_groups` group, preserving all columns."""
    fingerprints = _fingerprint_documents(docs, shingle_words)
    decision_col = unique_column_name(docs, "verdict")
    members = fingerprints.join(
        _group_fingerprints(fingerprints, max_distance), "fingerprint"
    )
    decisions = members.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    decisions = materialize_lookup(
        decisions.filter("NOT stays OR count > 1").drop("count"),
        "near-duplicate-verdicts",
    )
    decisions = decisions.select(struct("*").alias(decision_col))
    join_condition = document_key() == col(decision_col)["key"]
    unique_docs = docs.join(decisions, join_condition, "left_anti")
    duplicate_keys = decisions.filter(col(decision_col)["stays"])
    if duplicate_keys.isEmpty():
        return unique_docs
    first_row = first(struct(docs["*"])).alias("copy")
    return unique_docs.union(
        docs.join(duplicate_keys, join_condition)
        .groupBy(decision_col)
        .agg(first_row)
        .select("copy.*")
    )
