"""Count document tokens and update the counts incrementally after edits, without re-encoding the full text.

A document is split into leaves of a few pre-tokens, at pre-token boundaries that hold in any context. Segment
trees over the leaves' character and token counts are stored alongside the text. An edit locates the affected
leaves through the character sums, re-encodes only those leaves, and propagates the new sums to the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise
from math import ceil
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curbcast.llm.batches import RaggedArray, slice_text_batches
from curbcast.llm.byte_bpe import ByteBpeEncoder, read_tokenizer_definition
from curbcast.llm.documents import document_id, sanitized_text
from curbcast.sources.scratch import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    short_lived_tables,
)

LEAF_LENGTH = 96

# Edits may grow leaves to this multiple of LEAF_LENGTH before more leaves are added to the tree.
_MAX_STRETCH = 4
_SLICE_BYTES = 6 * 1024**2

_EDIT_ORDER = ("edit_no", "start", "length", "replacement")
_EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"
_TREE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "n_tokens_before": pa.int64(),
        "n_chars_reencoded": pa.int64(),
        "char_sums": pa.list_(pa.int32()),
        "token_sums": pa.list_(pa.int32()),
    }
)


def _build_segment_tree(leaves: list[int]) -> list[int]:
    """Build a list-backed segment tree: node 1 is the root, and node i has children 2i and 2i + 1."""
    level = leaves + [0] * (2 ** max(len(leaves) - 1, 0).bit_length() - len(leaves))
    tree = level
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        tree = level + tree
    return [0, *tree]


class TokenTree:
    """One document's text with its segment trees of character and token counts."""

    def __init__(
        self,
        encoder: ByteBpeEncoder,
        text: str,
        char_sums: list[int],
        token_sums: list[int],
    ):
        self._encoder = encoder
        self.char_sums = char_sums
        self.token_sums = token_sums
        bounds = accumulate(char_sums[len(char_sums) // 2 :], initial=0)
        self._leaves = [text[start:stop] for start, stop in pairwise(bounds)]
        self.n_tokens_before = self.n_tokens
        self.n_chars_reencoded = 0

    @property
    def text(self) -> str:
        """The current text, with all edits applied."""
        return "".join(self._leaves)

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the text."""
        return self.token_sums[1]

    def replace(self, start: int, length: int, replacement: str) -> None:
        """Replace `length` characters starting at `start`. The span is clamped to the bounds of the text."""
        start, stop = (
            min(max(bound, 0), self.char_sums[1])
            for bound in (start, start + max(length, 0))
        )
        # A leaf boundary depends on the next two characters, so start at a boundary where both are unchanged.
        first, offset = self._leaf_at(max(start - 2, 0))
        last, _ = self._leaf_at(max(stop - 1, 0))
        region = "".join(self._leaves[first : last + 1])
        n_slots = last - first + 1
        region = region[: start - offset] + replacement + region[stop - offset :]
        self.n_chars_reencoded += len(region)

        target_length = ceil(len(region) / n_slots)
        leaves = self._cut(
            region,
            (
                target_length
                if 0 < target_length <= _MAX_STRETCH * LEAF_LENGTH
                else LEAF_LENGTH
            ),
        )
        leaves += [""] * (n_slots - len(leaves))
        self._leaves[first : last + 1] = leaves
        self._update(self.char_sums, first, last, list(map(len, leaves)))
        self._update(
            self.token_sums,
            first,
            last,
            [len(self._encoder.encode(leaf)) for leaf in leaves],
        )
        if len(leaves) > n_slots:
            self._leaves = [leaf for leaf in self._leaves if leaf]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `position`."""
        sums, node, start = self.char_sums, 1, 0
        while node < len(sums) // 2:
            node *= 2
            if position >= start + sums[node] and sums[node + 1]:
                node, start = node + 1, start + sums[node]
        return node - len(sums) // 2, start

    def _cut(self, region: str, min_length: int) -> list[str]:
        boundaries = [0]
        space_pos = region.find(" ", min_length)
        while space_pos >= 0:
            if self._encoder.starts_word(region, space_pos):
                boundaries.append(space_pos)
            space_pos = region.find(
                " ", max(space_pos + 1, boundaries[-1] + min_length)
            )
        return [
            region[start:stop] for start, stop in pairwise([*boundaries, len(region)])
        ]

    @staticmethod
    def _update(sums: list[int], first: int, last: int, counts: list[int]) -> None:
        """Update a range of leaves and their ancestors. If `counts` doesn't fit, rebuild without empty leaves."""
        width = len(sums) // 2
        first, last, fits = first + width, last + width, len(counts) == last - first + 1
        sums[first : last + 1] = counts
        if not fits:
            sums[:] = _build_segment_tree([count for count in sums[width:] if count])
            return
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]


def _build_text_trees(
    encoder: ByteBpeEncoder, texts: pa.Array
) -> Iterator[tuple[list[int], list[int]]]:
    """Build each text's character and token trees, starting a leaf at the first word in every `LEAF_LENGTH` bytes."""
    text_bytes = RaggedArray.from_binary(texts)
    word_starts = np.flatnonzero(encoder.word_starts(text_bytes))
    text_start = np.repeat(
        text_bytes.offsets[:-1],
        np.diff(np.searchsorted(word_starts, text_bytes.offsets)),
    )
    chunk_index = (word_starts - text_start) // LEAF_LENGTH
    is_first_in_chunk = (np.diff(chunk_index, prepend=0) != 0) | (
        np.diff(text_start, prepend=0) != 0
    )
    is_boundary = np.zeros(len(text_bytes.values), np.bool_)
    is_boundary[word_starts[is_first_in_chunk & (chunk_index > 0)]] = True
    leaves, offsets = text_bytes.split(is_boundary)
    char_counts = (
        pc.utf8_length(leaves.to_binary().view(pa.string())).to_numpy().tolist()
    )
    token_counts = np.diff(encoder.encode_all(leaves).offsets).tolist()
    return (
        (
            _build_segment_tree(char_counts[start:stop]),
            _build_segment_tree(token_counts[start:stop]),
        )
        for start, stop in pairwise(offsets.tolist())
    )


def _apply_row_edits(df: DataFrame, tokenizer_path: str | None) -> DataFrame:
    """Apply each row's `edits` to its segment trees, building the trees first if `df` has none."""
    definition = df.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )
    has_trees = "char_sums" in df.columns

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            encoder = encoder or ByteBpeEncoder(definition.value)
            if has_trees:
                sums = zip(
                    batch["char_sums"].to_pylist(), batch["token_sums"].to_pylist()
                )
            else:
                sums = _build_text_trees(encoder, batch["text"])
            trees = [
                TokenTree(encoder, text, *doc_sums)
                for text, doc_sums in zip(batch["text"].to_pylist(), sums)
            ]
            for tree, edits in zip(trees, batch["edits"].to_pylist()):
                for edit in edits or ():
                    if edit and edit["start"] is not None:
                        tree.replace(
                            edit["start"],
                            edit["length"] or 0,
                            edit["replacement"] or "",
                        )
            columns = {
                name: [getattr(tree, name) for tree in trees]
                for name in _TREE_SCHEMA.names[1:]
            }
            if has_trees:
                columns["n_tokens_before"] = batch["n_tokens_before"]
                columns["n_chars_reencoded"] = (
                    batch["n_chars_reencoded"].to_numpy() + columns["n_chars_reencoded"]
                )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **columns}, schema=_TREE_SCHEMA
            )

    return df.mapInArrow(edit_batches, from_arrow_schema(_TREE_SCHEMA))


def count_tokens(
    docs: DataFrame, edits: Column | None = None, tokenizer_path: str | None = None
) -> DataFrame:
    """Build each document's segment trees with a byte-level BPE tokenizer and apply its `edits`, without a shuffle.

    `edits` is an array of (start, length, replacement) with zero-based character offsets, each relative to the result
    of the previous edit. Edits with a null start are skipped; a null length or replacement is treated as empty.

    Returns one row per row of `docs`: `doc_id`, the edited `text`, its `n_tokens`, the pre-edit `n_tokens_before`,
    `n_chars_reencoded`, and the trees `char_sums` and `token_sums`. Persist the result for `apply_edits`. A null text
    is treated as empty and has no tokens. Null ids and duplicate rows pass through, and other columns are ignored.
    """
    edits = lit(None) if edits is None else edits
    return _apply_row_edits(
        docs.select(
            document_id(), sanitized_text(), edits.cast(_EDITS_TYPE).alias("edits")
        ),
        tokenizer_path,
    )


def _apply_some(
    trees: DataFrame, edit_log: DataFrame, tokenizer_path: str | None
) -> DataFrame:
    sorted_edits = array_sort(collect_list(struct(*_EDIT_ORDER)))
    edits = (
        transform(sorted_edits, lambda edit: edit.dropFields("edit_no"))
        .cast(_EDITS_TYPE)
        .alias("edits")
    )
    edits_by_doc = materialize_lookup(edit_log.groupBy("doc_id").agg(edits), "edits")
    edited = _apply_row_edits(trees.join(edits_by_doc, "doc_id"), tokenizer_path)
    return edited.unionByName(trees.join(edits_by_doc, "doc_id", "left_anti"))


def _apply_edits_in_batches(
    trees: DataFrame, edit_log: DataFrame, n_partitions: int, tokenizer_path: str | None
) -> DataFrame:
    """Range-partition the log in edit order and apply one partition of each document's edits per pass."""
    with short_lived_tables(trees.sparkSession, "edit-turns") as store:
        partitioned = edit_log.repartitionByRange(
            n_partitions, "doc_id", *_EDIT_ORDER, "row"
        )
        partitioned = store(partitioned.withColumn("range", spark_partition_id()))
        doc_bounds = store(
            partitioned.groupBy("doc_id").agg(
                F.min("range").alias("first"), F.max("range").alias("last")
            )
        )
        n_passes = doc_bounds.agg(F.max(col("last") - col("first") + 1)).first()[0]
        partitioned = partitioned.join(broadcast_if_small(doc_bounds), "doc_id")
        for pass_index in range(n_passes):
            trees = _apply_some(
                store(trees),
                partitioned.where(col("range") == col("first") + pass_index),
                tokenizer_path,
            )
        return materialize(trees, "token-trees")


def apply_edits(
    trees: DataFrame,
    edit_log: DataFrame,
    tokenizer_path: str | None = None,
    edits_at_once: int = 100_000,
) -> DataFrame:
    """Apply an edit log to a persisted result of `count_tokens`. Unedited documents bypass the Python workers.

    `edit_log` has `doc_id`, `edit_no`, `start`, `length` and `replacement`. Edits are sorted by those columns and
    applied, duplicates included, to every row with a matching id. Edits with null or unknown ids are ignored.
    Skewed documents, those with more than `edits_at_once` edits, are processed separately in passes of about that
    size. This way no task sorts or holds a skewed document's full log, and the extra passes don't rewrite other
    documents.
    """
    edit_log = edit_log.select(document_id(), *_EDIT_ORDER).where(
        col("doc_id").isNotNull()
    )
    initial_metrics = {"n_tokens_before": col("n_tokens"), "n_chars_reencoded": lit(0)}
    trees = trees.withColumns(initial_metrics).select(*_TREE_SCHEMA.names)
    with short_lived_tables(trees.sparkSession, "edit-log") as store:
        # Unique row ids allow duplicates of one edit to be spread across range partitions.
        edit_log = store(edit_log.withColumn("row", monotonically_increasing_id()))
        skewed_docs = materialize_lookup(
            edit_log.groupBy("doc_id").count().where(col("count") > edits_at_once),
            "busy-documents",
        )
        n_skewed_edits = skewed_docs.agg(F.sum("count")).first()[0]
        if not n_skewed_edits:
            return _apply_some(trees, edit_log, tokenizer_path)
        regular_trees, regular_log = (
            df.join(skewed_docs, "doc_id", "left_anti") for df in (trees, edit_log)
        )
        skewed_trees, skewed_log = (
            df.join(skewed_docs, "doc_id", "left_semi") for df in (trees, edit_log)
        )
        skewed_trees = _apply_edits_in_batches(
            skewed_trees,
            skewed_log,
            ceil(n_skewed_edits / edits_at_once),
            tokenizer_path,
        )
        return _apply_some(regular_trees, regular_log, tokenizer_path).unionByName(
            skewed_trees
        )
