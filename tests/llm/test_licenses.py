"""Test seeded fuzzy search against brute-force edit distances over all word spans. Misspelled notices are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from curbcast.llm import queries
from curbcast.llm.licenses import (
    LICENSE_NAMES,
    NOTICES,
    Notice,
    NoticeFinder,
    find_notices,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df


def reference_tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_base_result(text: str | None) -> tuple:
    words = reference_tokenize(text)
    names = [(phrase.split(), label) for phrase, label, _ in LICENSE_NAMES]
    matches = [
        (pos, label)
        for pos in range(len(words))
        for name, label in names
        if words[pos : pos + len(name)] == name
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_query_finds_all_exact_matches(spark, texts, tmp_path):
    edge_cases = [
        "MIT_license, mit\n\nLICENSE mit license",
        "permit license; mit licenses",
        "émit license Apache-License",
    ]
    rows = [
        *texts.items(),
        *EDGE_CASE_ROWS,
        *((7, text) for text in edge_cases),
        (8, "GNU Lesser General  Public License"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.license_notices(spark, str(tmp_path)).collect()
    assert sorted(repr(tuple(row[:6])) for row in actual) == sorted(
        repr((doc_id, *reference_base_result(text))) for doc_id, text in rows
    )
    for row in actual:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (row.score == 1 if row.n_base else 0 <= row.score <= 1) and (
            row.score > 0
        ) == bool(row.labels)


def test_match_offsets_index_original_text(spark):
    text = "Café 😀: the GNU Genral  Public\nLicence (v3). ALL RIGHTS RESERVED!"
    (row,) = find_notices(make_documents_df(spark, [(1, text)])).collect()
    assert [
        (match.label, match.edits, match.word, text[match.start : match.end])
        for match in row.matches
    ] == [
        ("gpl", 2, 4, "Genral  Public\nLicence"),
        ("proprietary", 0, 8, "ALL RIGHTS RESERVED"),
    ]


@pytest.mark.parametrize(
    "notice",
    [notice for notice in NOTICES if len(notice.phrase) < 25],
    ids=lambda n: n.phrase,
)
def test_notice_matches_iff_span_is_within_max_edits(notice):
    rng = random.Random(notice.phrase)
    finder = NoticeFinder([notice])
    for _ in range(80):
        mutated = notice.phrase
        for _ in range(rng.randint(0, notice.max_edits + 2)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(["", "e", " ", "é"])
                + mutated[pos + rng.randint(0, 1) :]
            )
        text = (
            rng.choice(["", "a ", "some "]) + mutated + rng.choice(["", " e", " more"])
        )
        words = reference_tokenize(text)
        spans = (
            " ".join(words[start:stop])
            for stop in range(len(words) + 1)
            for start in range(stop)
        )
        min_distance = min(edit_distance(span, notice.phrase) for span in spans)
        reported_edits = min(
            (edits for _, _, edits, *_ in finder.scan(text.encode())[1]), default=None
        )
        assert reported_edits == (
            min_distance if min_distance <= notice.max_edits else None
        ), text


def test_notice_length_must_exceed_max_edits():
    with pytest.raises(ValueError, match="edits"):
        NoticeFinder([Notice("cc", "cc", 2)])


def test_empty_input_returns_no_rows(spark):
    assert find_notices(make_documents_df(spark, [])).collect() == []
