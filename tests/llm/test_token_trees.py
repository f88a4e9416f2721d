"""Test incrementally updated token counts against a full re-encoding of the edited text."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm import token_trees
from curbcast.llm.byte_bpe import ByteBpeEncoder, read_tokenizer_definition
from curbcast.llm.queries import read_table
from curbcast.llm.token_trees import TokenTree, apply_edits, count_tokens
from curbcast.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXT,
    collect_multiset,
    make_documents_df,
    generate_text,
)

EDIT_LOG_SCHEMA = (
    "doc_id long, edit_no int, start long, length long, replacement string"
)


@pytest.fixture(scope="module")
def encoder(tokenizer_folder) -> ByteBpeEncoder:
    return ByteBpeEncoder(read_tokenizer_definition())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(EDGE_CASE_TEXT).map(" ".join),
    st.lists(
        st.tuples(
            st.floats(0, 1),
            st.integers(0, 12),
            st.lists(EDGE_CASE_TEXT, max_size=4).map(" ".join),
        )
    ),
)
def test_edits_keep_token_counts_and_tree_sums_exact(encoder, token_ids, text, edits):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_trees, "LEAF_LENGTH", 3)
        _, sums, _ = token_trees._build_text_trees(
            encoder, pa.array(["one before ", text, "one after"])
        )
        tree = TokenTree(encoder, text, *sums)
        assert tree.n_tokens == len(token_ids(text))
        for start_fraction, length, replacement in edits:
            start = round(start_fraction * len(text))
            tree.replace(start, length, replacement)
            text = text[:start] + replacement + text[start + length :]
            assert (tree.text, tree.char_sums[1], tree.n_tokens) == (
                text,
                len(text),
                len(token_ids(text)),
            )
    for sums in (tree.char_sums, tree.token_sums):
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_materialized_trees_update_incrementally_across_two_edit_logs(
    spark, corpus, texts, token_ids
):
    rng, texts = random.Random(1), dict(texts)
    trees_df = materialize(
        count_tokens(read_table(spark, corpus, "documents")), "trees"
    )
    for _ in range(2):
        edits = []
        for edit_no, doc_id in enumerate(rng.choices(list(texts), k=600)):
            text = texts[doc_id]
            replacement = rng.choice(["", " ", "'s", "new words\n"])
            start = rng.randint(0, len(text))
            length = rng.randint(0, 30)
            texts[doc_id] = text[:start] + replacement + text[start + length :]
            edits.append((doc_id, edit_no, start, length, replacement))
        trees_df = materialize(
            apply_edits(trees_df, spark.createDataFrame(edits[::-1], EDIT_LOG_SCHEMA)),
            "trees",
        )
    rows = trees_df.collect()
    assert {row.doc_id: row.text for row in rows} == texts
    assert all(row.n_tokens == len(token_ids(row.text)) for row in rows)
    assert (
        0
        < sum(row.n_chars_reencoded for row in rows)
        < 600 * 2 * token_trees.LEAF_LENGTH
    )


def test_handles_edge_case_rows_and_edits_across_multiple_batches(spark, token_ids):
    edits = [(1, 0, 5, 5, "was null"), (None, 0, 0, 1, "x"), (99, 0, 0, 1, "x")]
    edits += [
        (4, 0, None, 1, "x"),
        (4, 1, -3, 4, None),
        (4, 2, 50, None, " !"),
        (4, 2, 50, None, " !"),
    ]
    initial_df = materialize(
        count_tokens(make_documents_df(spark, EDGE_CASE_ROWS)), "trees"
    )
    updated_df = apply_edits(
        initial_df, spark.createDataFrame(edits, EDIT_LOG_SCHEMA), edits_at_once=3
    )
    edited_rows = [
        (doc_id, {1: "was null", 4: "ne ! !"}.get(doc_id, text or ""), text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = Counter(
        (doc_id, new_text, len(token_ids(new_text)), len(token_ids(old_text)))
        for doc_id, new_text, old_text in edited_rows
    )
    assert (
        collect_multiset(updated_df, "doc_id", "text", "n_tokens", "n_tokens_before")
        == expected
    )


def test_heavily_edited_documents_are_processed_in_separate_small_batches(
    spark, token_ids, monkeypatch
):
    texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(30)}
    edits = [(doc_id, 0, 3, 2, " new ") for doc_id in range(10, 30)]
    edits += [
        (1, edit_no, 7 * edit_no % 300, 2, f" {edit_no}") for edit_no in range(110)
    ] + [(2, 0, 0, 0, "a ")] * 90
    initial_df = materialize(
        count_tokens(make_documents_df(spark, list(texts.items()))), "trees"
    )
    batch_sizes = []
    original_apply = token_trees._apply_some

    def record_and_apply(trees_df, edits_df, tokenizer_path):
        batch_sizes.append((trees_df.count(), edits_df.count()))
        return original_apply(trees_df, edits_df, tokenizer_path)

    monkeypatch.setattr(token_trees, "_apply_some", record_and_apply)
    updated_df = apply_edits(
        initial_df,
        spark.createDataFrame(edits[::-1], EDIT_LOG_SCHEMA),
        edits_at_once=50,
    )
    for doc_id, _, start, length, replacement in edits:
        texts[doc_id] = (
            texts[doc_id][:start] + replacement + texts[doc_id][start + length :]
        )
    assert collect_multiset(updated_df, "doc_id", "text", "n_tokens") == Counter(
        (doc_id, text, len(token_ids(text))) for doc_id, text in texts.items()
    )
    *hot_key_batches, regular_batch = batch_sizes
    assert regular_batch == (28, 20) and all(
        n_trees == 2 and n_edits < 110 for n_trees, n_edits in hot_key_batches
    )


def test_handles_empty_inputs_and_null_text(spark, tokenizer_folder):
    assert (
        apply_edits(
            count_tokens(make_documents_df(spark, [])),
            spark.createDataFrame([], EDIT_LOG_SCHEMA),
        ).collect()
        == []
    )
    assert collect_multiset(
        count_tokens(make_documents_df(spark, [(1, None)])), "n_tokens"
    ) == Counter([(0,)])
