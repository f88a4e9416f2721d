"""Test winnowing-based line deduplication against a brute-force reference."""

from __future__ import annotations

import random
import re

import pytest

from curbcast.llm import line_dedup, queries
from curbcast.llm.documents import WHITE_SPACE
from curbcast.llm.line_dedup import (
    LINE_FEEDS,
    MIN_CHARS,
    MIN_LINES,
    SENTENCE_ENDS,
    delete_repeated_runs,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_extra_columns,
    generate_text,
)


def split_sentences(text: str) -> list[str]:
    return re.findall(r"\n|[^\n]*?(?:[.!?] |[。！？])|[^\n]+", text)


def reference_deduplicate_lines(
    texts: dict[int, str], min_lines: int, min_chars: int, by_sentence: bool = False
) -> dict[int, tuple[str, list[int]]]:
    seen = set()
    results = {}
    separator = "" if by_sentence else "\n"
    for doc_id, text in sorted(texts.items()):
        lines, deleted = (
            split_sentences(text) if by_sentence else text.split("\n")
        ), set()
        non_blank = [
            (line_no, line.strip(WHITE_SPACE))
            for line_no, line in enumerate(lines)
            if line.strip(WHITE_SPACE)
        ]
        for start in range(len(non_blank)):
            for stop in range(start + 1, len(non_blank) + 1):
                line_numbers, run = zip(*non_blank[start:stop])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    deleted.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(run)
        results[doc_id] = separator.join(
            line for n, line in enumerate(lines) if n not in deleted
        ), sorted(deleted)
    return results


def collect_by_doc_id(deduped_df) -> dict:
    return {row.doc_id: (row.text, row.deleted_lines) for row in deduped_df.collect()}


def test_query_removes_only_later_occurrences_of_repeated_runs(spark, corpus, texts):
    expected = reference_deduplicate_lines(texts, MIN_LINES, MIN_CHARS)
    assert collect_by_doc_id(queries.deduplicate_lines(spark, corpus)) == expected
    assert 0 < sum(bool(deleted) for _, deleted in expected.values()) < len(texts) / 2


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 99), (3, 20), (5, 1000)])
def test_matches_reference_on_random_lines_with_partial_matches(
    spark, min_lines, min_chars
):
    rng = random.Random(min_lines)
    line_pool = ["", " ", "a", "a\r", " b", "c", "d", "e" * 9, "f" * 12, "g" * 25]
    texts = {
        doc_id: "\n".join(rng.choices(line_pool, k=rng.randint(1, 25)))
        for doc_id in range(120)
    }
    deduped_df = delete_repeated_runs(
        make_documents_df(spark, list(texts.items())),
        min_lines,
        min_chars,
        "deleted_lines",
    )
    assert collect_by_doc_id(deduped_df) == reference_deduplicate_lines(
        texts, min_lines, min_chars
    )


def test_removes_shortest_duplicate_passage_over_fifty_words(spark):
    passage = "a " * 25 + "b\n" + "c " * 24 + "d"
    deduped_df = delete_repeated_runs(
        make_documents_df(
            spark, [(n, f"head {n}\n{passage}\ntail {n}") for n in (1, 2)]
        )
    )
    assert {row.text for row in deduped_df.collect()} == {
        f"head 1\n{passage}\ntail 1",
        "head 2\ntail 2",
    }


def test_sentence_splitting_finds_duplicate_passage_within_line(spark):
    passage = "".join(f"{generate_text(seed, 12)}. " for seed in range(5))
    docs_df = make_documents_df(
        spark,
        [
            (n, f"Title {n}\nOwn start {n}. {passage}Own end {n}.\nFoot {n}")
            for n in (1, 2)
        ],
    )
    texts = dict(docs_df.select("doc_id", "text").collect())
    assert (
        dict(delete_repeated_runs(docs_df).select("doc_id", "text").collect()) == texts
    )
    deduped_df = delete_repeated_runs(docs_df, breaks=SENTENCE_ENDS).select(
        "doc_id", "text"
    )
    assert dict(deduped_df.collect()) == {
        1: texts[1],
        2: "Title 2\nOwn start 2. Own end 2.\nFoot 2",
    }


def test_matches_reference_on_random_sentences_with_partial_matches(spark):
    rng = random.Random(0)
    fragments = ["\n", " ", "a. ", "b! ", "c?", "3.5", "語。", "😀. ", "g" * 25 + ". "]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        for doc_id in range(120)
    }
    docs_df = make_documents_df(spark, [*texts.items(), (120, None)])
    deduped_df = delete_repeated_runs(docs_df, 3, 20, "deleted_lines", SENTENCE_ENDS)
    assert collect_by_doc_id(deduped_df) == {
        **reference_deduplicate_lines(texts, 3, 20, by_sentence=True),
        120: (None, []),
    }


def test_handles_edge_case_rows_and_document_with_many_lines(spark):
    long_text = "\n".join(map(str, range(60_000)))
    deduped_rows = delete_repeated_runs(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, (30, f"{long_text}\nend\n{long_text}")]
        )
    ).collect()
    expected = [
        (None, "") if row == (None, generate_text(2, 60)) else row
        for row in EDGE_CASE_ROWS
    ] + [(30, f"{long_text}\nend")]
    assert sorted(repr((row.doc_id, row.text)) for row in deduped_rows) == sorted(
        map(repr, expected)
    )
    assert preserves_extra_columns(deduped_rows)


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    deduped_df = delete_repeated_runs(docs_df)
    assert (deduped_df.columns, deduped_df.collect()) == (docs_df.columns, [])


def test_winnowing_plan_has_one_split_and_no_python_udf_or_shuffle(spark, corpus):
    docs_df = queries.read_table(spark, corpus, "documents")
    fingerprints_df = line_dedup._winnow_fingerprints(
        docs_df, MIN_LINES, MIN_CHARS, LINE_FEEDS
    )
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1 and "Python" not in plan and "Exchange" not in plan
