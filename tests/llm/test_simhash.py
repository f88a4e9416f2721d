"""Test SimHash fingerprints, Hamming ball hashing and connected components against reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from curbcast.llm import queries, simhash
from curbcast.llm.components import EDGE_SCHEMA, find_connected_components
from curbcast.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    preserves_extra_columns,
    generate_text,
    reference_connected_components,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_components(fingerprints, max_distance: int) -> dict[int, int]:
    pairs = combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(fingerprints, 4)
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        (row[0], fingerprint, min_doc_ids.get(components[fingerprint]))
        for row, fingerprint in zip(rows, fingerprints)
    ]


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def test_query_matches_all_pairs_reference(spark, corpus, texts):
    expected = Counter(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_groups(list(texts.items()))
    )
    assert (
        collect_multiset(
            queries.simhash_components(spark, corpus),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark):
    text = generate_text(9, 400)
    rows = EDGE_CASE_ROWS + [
        (100 + n, f"{text} {n}".upper() if n % 2 else f"{n} {text}") for n in range(40)
    ]
    expected = Counter(
        (doc_id, signed(value), component_id)
        for doc_id, value, component_id in reference_groups(rows)
    )
    docs_df = make_documents_df(spark, rows)
    assert collect_multiset(find_near_duplicate_groups(docs_df), "*") == expected

    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        [1, 4, 5, 6, 6, None, -7, 2**62, 100, 101]
    )
    assert preserves_extra_columns(deduped_rows) and all(
        (row.doc_id, row.text) in rows for row in deduped_rows
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("distance", "at_once"), [(0, 10**6), (1, 10**6), (3, 10**6), (4, 10**6), (4, 2000)]
)
def test_ball_hashing_matches_all_pairs_components_with_bounded_group_size(
    spark, monkeypatch, distance, at_once
):
    original_collisions = simhash._collisions

    def find_collisions_with_size_limit(owners, variants, max_distance):
        if len(variants) > 1.25 * at_once:
            raise MemoryError(f"{len(variants)} variants met in one group")
        return original_collisions(owners, variants, max_distance)

    monkeypatch.setattr(simhash, "_collisions", find_collisions_with_size_limit)
    rng, fingerprints = random.Random(distance), {0, 2**63, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints.add(value)
    fingerprints = sorted(
        map(
            signed,
            fingerprints
            | {sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(300)},
        )
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, distance, at_once).collect()
    assert reference_connected_components(fingerprints, edges) == reference_components(
        fingerprints, distance
    )


def test_finds_components_of_long_chain_and_star_across_partitions(spark, with_setting):
    with_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(n, 5000) for n in range(1000, 1400)]
        + [(-1, -2), (-2, -1), (-9, -9)]
    )
    labels = dict(
        find_connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )
    assert labels.keys() == expected.keys()
    assert (
        len({(labels[node], expected[node]) for node in labels})
        == len(set(labels.values()))
        == 3
    )
