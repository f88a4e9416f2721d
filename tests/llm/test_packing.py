"""Test the byte-level BPE encoder against `tokenizers`, and packing against the sum-of-squares rule."""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm import queries
from curbcast.llm.batches import RaggedArray
from curbcast.llm.byte_bpe import ByteBpeEncoder, read_tokenizer_definition
from curbcast.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    pack_sum_of_squares,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXT,
    collect_multiset,
    make_documents_df,
    preserves_extra_columns,
)


@pytest.fixture(scope="module")
def encoder(tokenizer_folder) -> ByteBpeEncoder:
    return ByteBpeEncoder(read_tokenizer_definition())


def reference_pieces(rows, token_ids, capacity: int):
    for doc_id, text in rows:
        ids = [*token_ids(text), 2]
        stops = sorted(range(len(ids), 0, -capacity))
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, piece, start, stop - start, np.array(
                ids[start:stop], "<u4"
            ).tobytes()


def count_gapless_sequences(packed_rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXT, max_size=6))
def test_encoder_matches_tokenizers_library(encoder, token_ids, texts):
    encoded = encoder.encode_all(
        RaggedArray.from_binary(pa.array(["skipped", *texts])[1:])
    )
    assert encoded.to_lists().to_pylist() == list(map(token_ids, texts))


def test_encoder_handles_very_long_whitespace_run(encoder):
    assert (
        encoder.encode(" " * 1_100_000).tolist()
        == encoder.encode(" ").tolist() * 1_100_000
    )


def test_rejects_tokenizer_with_normalizer(tokenizer_folder, tmp_path):
    path = tmp_path / "lower_case.json"
    path.write_text(
        json.dumps(
            json.loads(read_tokenizer_definition())
            | {"normalizer": {"type": "Lowercase"}}
        )
    )
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(str(path))


@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(lengths):
    free_space: dict[int, int] = {}

    def placement_cost(sequence_id: int, length: int) -> int:
        gap_counts = Counter(
            (free_space | {sequence_id: free_space[sequence_id] - length}).values()
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    for length, sequence_id, offset in zip(lengths, *pack_sum_of_squares(lengths, 12)):
        if costs := [
            placement_cost(candidate_id, length)
            for candidate_id, gap in free_space.items()
            if gap >= length
        ]:
            assert placement_cost(sequence_id, length) == min(costs)
        assert offset == 12 - free_space.get(sequence_id, 12) <= 12 - length
        free_space[sequence_id] = 12 - offset - length


def test_query_packs_all_tokens_with_low_padding(spark, corpus, texts, token_ids):
    packed_rows = queries.packed_pieces(spark, corpus).collect()
    expected = Counter(
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(texts.items(), token_ids, 1024)
    )
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
            for row in packed_rows
        )
        == expected
    )
    assert (
        count_gapless_sequences(packed_rows, 1024)
        <= 1.005 * sum(row.length for row in packed_rows) / 1024
    )


def test_sharded_packing_and_assembly_preserve_tokens_of_edge_case_rows(
    spark, token_ids
):
    rows = EDGE_CASE_ROWS + [
        (100 + n, "a" + " a" * n) for n in (*range(40), 509, 510, 511, 1022)
    ]
    packed_df = pack_pieces(
        chunk_documents(make_documents_df(spark, rows), 512), 512, shard_pieces=12
    )
    assert collect_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(reference_pieces(rows, token_ids, 512))
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(pieces, 512) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )


def test_packing_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces_df = make_documents_df(
        spark, [(3, "x"), (3, "x"), (6, None)]
    ).withColumnRenamed("doc_id", "length")
    packed_rows = pack_pieces(pieces_df, 6).collect()
    assert count_gapless_sequences(packed_rows, 6) == 2 and preserves_extra_columns(
        packed_rows
    )
    with pytest.raises(ValueError, match="length"):
        pack_pieces(pieces_df, 5)


def test_handles_empty_input(spark, tokenizer_folder):
    assert pack_pieces(chunk_documents(make_documents_df(spark, []))).collect() == []
