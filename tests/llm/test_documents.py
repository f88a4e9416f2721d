"""Tests for the text handling and batching shared by all document operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from curbcast.llm import queries
from curbcast.llm.batches import RaggedArray, slice_text_batches


@pytest.mark.parametrize(
    "query", [queries.sentencepiece_ids, queries.packed_pieces, queries.license_notices]
)
def test_invalid_utf8_is_treated_as_replacement_character(
    spark, tokenizer_folder, tmp_path, query
):
    # The first text is deliberately invalid UTF-8.
    for name, text in (
        ("broken", b"MIT License \xff."),
        ("mended", "MIT License \ufffd.".encode()),
    ):
        df = spark.createDataFrame([(1, text)], "doc_id long, text binary")
        df.selectExpr("doc_id", "string(text) AS text").write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    assert (
        query(spark, f"{tmp_path}/broken").collect()
        == query(spark, f"{tmp_path}/mended").collect()
    )


@given(st.lists(st.text(max_size=30)), st.integers(1, 50))
def test_slices_preserve_rows_and_have_bounded_size(texts, max_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [
        rows["text"].to_pylist() for rows in slice_text_batches([batch], max_bytes)
    ]
    assert sum(slices, []) == texts
    assert all(len("".join(rows[1:]).encode()) <= max_bytes for rows in slices)


@given(st.lists(st.binary(max_size=8)))
def test_ragged_array_split_merge_round_trip(rows):
    ragged = RaggedArray.from_binary(
        pa.array([b"skipped", *rows], pa.large_binary())[1:]
    )
    parts, offsets = ragged.split(ragged.values % 3 == 0)
    assert (np.diff(parts.offsets) > 0).all() and parts.merge(
        offsets
    ).to_binary().to_pylist() == rows
