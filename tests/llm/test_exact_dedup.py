"""Test Grace hash deduplication against a simple group-by reference implementation."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from curbcast.llm import exact_dedup, queries, statements
from curbcast.llm.exact_dedup import ContentHashTable, DedupRecord, exact_duplicates
from tests.compare import assert_same_rows, run_statement
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
)


def reference_duplicate_groups(rows: list[tuple]) -> Counter:
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        content = re.sub("[\x20\x09-\x0d]", "", text or "")
        groups[content].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    for content, members in groups.items():
        ids = [member[-1] for member in sorted(members, key=lambda member: member[:3])]
        digest = hashlib.sha256(content.encode()).digest()
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return expected


def test_query_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.find_exact_duplicates(spark, corpus),
        run_statement(statements.EXACT_DUPLICATES_SQL, corpus),
    )


def test_handles_edge_cases_and_ties(spark):
    rows = EDGE_CASE_ROWS + [
        (20, "a b"),
        (21, "ab\n"),
        (22, "ab"),
        (23, "a\xa0b"),
        (24, "A b"),
        (25, "😀"),
        (26, "😀 "),
    ]
    assert collect_multiset(
        exact_duplicates(make_documents_df(spark, rows)), "*"
    ) == reference_duplicate_groups(rows)


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_splits_oversized_buckets_until_they_fit(spark, monkeypatch):
    bucket_bits = []
    original_bucket = exact_dedup._bucket
    monkeypatch.setattr(
        exact_dedup,
        "_bucket",
        lambda bits: bucket_bits.append(bits) or original_bucket(bits),
    )
    rows = [
        (n, generate_text(0 if n % 3 == 0 else n % 200, 40) + " " * (n % 7))
        for n in range(600)
    ]
    rows += [(n, generate_text(5, 2000)) for n in range(600, 609)]
    assert collect_multiset(
        exact_duplicates(make_documents_df(spark, rows), bucket_bytes=3000), "*"
    ) == reference_duplicate_groups(rows)
    assert len(bucket_bits) > 1 and bucket_bits == sorted(set(bucket_bits))


def test_task_count_scales_with_spill_size(spark, monkeypatch):
    task_counts = []
    original_fold = exact_dedup._fold_groups
    monkeypatch.setattr(
        exact_dedup,
        "_fold_groups",
        lambda spill, n, *keys: task_counts.append(n) or original_fold(spill, n, *keys),
    )
    monkeypatch.setattr(exact_dedup, "_TASK_BYTES", 10_000)
    rows = [(n, f"{n % 200:0600}") for n in range(250)]
    assert collect_multiset(
        exact_duplicates(make_documents_df(spark, rows, partitions=1)), "*"
    ) == reference_duplicate_groups(rows)
    assert task_counts == [20]


def test_hash_collisions_do_not_merge_different_contents():
    table = ContentHashTable()
    for doc_id in range(100):
        table.add(
            DedupRecord(b"the same", str(doc_id % 40).encode(), doc_id, 1, 1, [doc_id])
        )
    assert [record.members for record in table.records] == [
        list(range(first_id, 100, 40)) for first_id in range(40)
    ]
