"""Test Viterbi encoding against brute-force segmentation and SentencePiece, and check that round trips are lossless."""

from __future__ import annotations

import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm import queries, unigram
from curbcast.llm.double_array import DoubleArrayTrie
from curbcast.llm.unigram import UnigramModel, decode_documents, encode_documents
from curbcast.llm.vocabularies import SENTENCEPIECE_FILE
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXT,
    collect_multiset,
    make_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def model(tokenizer_folder) -> UnigramModel:
    return UnigramModel.from_file()


def serialize_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece unigram model to protobuf, with byte fallback and no normalization."""

    def encode_field(tag: int, payload: bytes) -> bytes:
        return bytes([tag, len(payload)]) + payload

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        ("<unk>", 0, unknown_type),
        *((f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [(piece, score, normal_type) for piece, score in scores.items()]
    piece_messages = (
        encode_field(10, piece.encode())
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for piece, score, piece_type in pieces
    )
    byte_fallback_on = b"\x98\x02\x01"
    keep_extra_spaces = b"\x20\x00"
    spec_fields = encode_field(18, byte_fallback_on) + encode_field(
        26, keep_extra_spaces
    )
    return (
        b"".join(encode_field(10, message) for message in piece_messages) + spec_fields
    )


@given(
    st.dictionaries(st.binary(min_size=1, max_size=4), st.integers(0, 99)),
    st.binary(max_size=3),
)
def test_trie_prefix_search_matches_brute_force(entries, suffix):
    trie = DoubleArrayTrie.build(entries)
    for text in (suffix, *(key + suffix for key in entries)):
        assert trie.prefixes(text, 0) == sorted(
            (len(key), value) for key, value in entries.items() if text.startswith(key)
        )


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abé▁", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("abé ", max_size=10),
)
def test_both_viterbi_implementations_find_optimal_segmentation(scores, text):
    scores = dict.fromkeys("abé▁", -4) | scores
    pieces = {
        piece: (256 + i, score) for i, (piece, score) in enumerate(scores.items())
    }

    def list_segmentations(remaining: str) -> list[list[str]]:
        prefixes = [piece for piece in scores if remaining.startswith(piece)]
        return (
            [
                [prefix, *tail]
                for prefix in prefixes
                for tail in list_segmentations(remaining[len(prefix) :])
            ]
            if remaining
            else [[]]
        )

    escaped_text = f" {text}".replace(" ", "▁") if text else ""
    best = max(
        list_segmentations(escaped_text),
        key=lambda segments: (sum(map(scores.get, segments)), list(map(len, segments))),
    )
    for lockstep_bytes in (0, 96):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(unigram, "_LOCKSTEP_BYTES", lockstep_bytes)
            ids = UnigramModel(pieces, range(256)).encode(pa.array([text])).values
        assert ids.tolist() == [pieces[piece][0] for piece in best]


def test_model_loaded_from_file_matches_sentencepiece(tmp_path):
    rng = random.Random(0)
    source = generate_text(0, 300).replace(" ", "▁")
    pieces = {*source, *(source[i : i + rng.randint(2, 7)] for i in range(len(source)))}
    path = tmp_path / "unigram.model"
    path.write_bytes(
        serialize_unigram_model(
            {piece: rng.uniform(-9, -3) for piece in sorted(pieces)}
        )
    )
    texts = [
        generate_text(seed, 12) + rng.choice(["", " Z語", "  x "])
        for seed in range(200)
    ]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    model = UnigramModel.from_file(str(path))
    ids = model.encode(pa.array(texts))
    # Ignore order: permutations of the same pieces tie on score, and SentencePiece's tie-breaking depends on rounding.
    assert list(map(sorted, ids.to_lists().to_pylist())) == list(map(sorted, expected))
    assert model.decode(ids).to_pylist() == texts


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT, max_size=5))
def test_round_trip_is_lossless(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_query_returns_ids_decodable_by_sentencepiece(
    spark, corpus, texts, tokenizer_folder
):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_folder / SENTENCEPIECE_FILE)
    )
    rows = queries.sentencepiece_ids(spark, corpus).collect()
    assert {row.doc_id: processor.decode(row.ids) for row in rows} == texts
    assert all(
        row.round_trip and row.n_byte_pieces == sum(map(processor.is_byte, row.ids))
        for row in rows[:50]
    )
    assert sum(row.n_pieces for row in rows) <= 1.05 * sum(
        map(len, processor.encode(list(texts.values())))
    )


def test_round_trips_edge_case_rows_and_very_long_word(spark, model):
    rows = [*EDGE_CASE_ROWS, (30, "a" * 200_000), (31, " ▁marker ")]
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, rows), model), model
    )
    assert collect_multiset(decoded_df, "doc_id", "text") == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_invalid_ids_decode_to_empty_string_or_replacement_character(spark):
    rows = [(ids, "old") for ids in (None, [], [None, -5, 999, 65], [255])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "ids array<int>, text string"),
        UnigramModel({}, range(256)),
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", "A", "\ufffd"]


def test_handles_empty_input(spark, model):
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )
