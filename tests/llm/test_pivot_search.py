"""Test pivot index search against brute-force k-nearest-neighbor search."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from curbcast.llm import queries, statements
from curbcast.llm.pivot_search import Shard, build_index, quantize, top_k
from tests.compare import assert_same_rows, run_statement
from tests.llm.corpora import collect_multiset


def make_vectors_df(spark, rows: list[tuple]):
    conflicting_columns = {
        name: lit("own")
        for name in ("shard", "pivot", "square", "key", "floor", "query")
    }
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumns(
        conflicting_columns
    )


def search(
    spark, rows: list[tuple], query_rows: list[tuple], k: int, values: int = 2_000_000
) -> Counter:
    index = build_index(
        make_vectors_df(spark, rows), n_pivots=8, sample_size=200, shard_values=values
    )
    return collect_multiset(
        top_k(
            index,
            make_vectors_df(spark, query_rows).withColumnRenamed("vec_id", "query_id"),
            k,
            values // 10,
        ),
        "*",
    )


def brute_force_knn(rows: list[tuple], query_rows: list[tuple], k: int) -> Counter:
    expected = Counter()
    for query_id, query in query_rows:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )
    return expected


def generate_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return 200 * np.eye(8, dtype=int)[np.arange(n_rows) % 8] + rng.integers(
        -9, 10, (n_rows, 8)
    )


def test_query_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.nearest_embeddings(spark, corpus),
        run_statement(statements.NEAREST_EMBEDDINGS_SQL, corpus),
    )


@pytest.mark.parametrize(
    "shape", ["clusters and a hot vector", "uneven lengths and ties"]
)
def test_search_is_exact_across_many_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(1)
    if shape == "clusters and a hot vector":
        matrix = generate_clustered_vectors(900)
        matrix[::3] = matrix[0]
    else:
        matrix = rng.integers(-2, 3, (900, 3)) * rng.choice([1, 1, 5, 40], (900, 1))
    rows = list(enumerate(matrix.tolist()))
    assert search(spark, rows, rows[::7], 5, values=400) == brute_force_knn(
        rows, rows[::7], 5
    )


def test_section_count_does_not_grow_with_shard_count(spark):
    rows = list(enumerate(generate_clustered_vectors(1000).tolist()))
    index = build_index(
        make_vectors_df(spark, rows), n_pivots=8, shard_values=200, max_sections=6
    )
    assert len(index.sections) < 6 + 8 < index.rows.select("shard").distinct().count()
    queries_df = make_vectors_df(spark, rows[::7]).withColumnRenamed(
        "vec_id", "query_id"
    )
    assert collect_multiset(top_k(index, queries_df, 5), "*") == brute_force_knn(
        rows, rows[::7], 5
    )


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [3, -1]),
        (1, [3, -1]),
        (2, []),
        (3, [0, 0, 7]),
        (4, [-5]),
        (5, [2**31 + 1, 1]),
        (6, [2**31 + 3, 2]),
    ]
    invalid_rows = [(None, [1, 1]), (7, None), (8, [1, None]), (9, [2**62, 0])]
    query_rows = [*valid_rows, (10, [1, 1, 1, 1000])]
    assert search(
        spark, valid_rows + invalid_rows, query_rows + invalid_rows, 9
    ) == brute_force_knn(valid_rows, query_rows, 9)


def test_handles_empty_inputs(spark):
    assert (
        search(spark, [], [(1, [1])], 3)
        == search(spark, [(1, [1])], [], 3)
        == Counter()
    )


def test_quantize_floors_and_returns_null_for_non_finite_or_overflowing_values(spark):
    vector = lit([0.999, -0.001, float("nan"), float("-inf"), 1e30, None]).cast(
        "array<float>"
    )
    assert spark.range(1).select(quantize(vector, 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_bounds_prune_most_vectors_in_clustered_data(spark):
    matrix = generate_clustered_vectors(4000)
    index = build_index(
        make_vectors_df(spark, list(enumerate(matrix.tolist()))), n_pivots=16
    )
    shard = Shard(index.rows.toArrow(), index.pivots)
    query_ids = np.arange(0, 400, 8)
    shard.search(matrix[query_ids], query_ids, np.zeros(len(query_ids), np.int64), 5)
    assert 0 < shard.n_scored <= len(query_ids) * len(matrix) / 8
