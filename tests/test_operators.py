"""Tests for generic operators against brute-force results on small random inputs with nulls, ties and key skew."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor
from pytest import approx

from curbcast.operators.combine import join_null_safe
from curbcast.operators.factors import fit_factors
from curbcast.operators.kmeans import k_means
from curbcast.operators.markov import compute_expected_rewards, compute_steady_state
from curbcast.operators.nearest import KeyGrid, nearest_join, nearest_per_group
from curbcast.operators.polygons import COORDINATE, find_adjacent_shapes, locate_points
from curbcast.operators.quantiles import exact_quantiles
from curbcast.operators.regression import fit_linear
from curbcast.operators.sequences import summarize_sequences
from curbcast.operators.sessions import merge_intervals
from curbcast.operators.smoothing import (
    Axis,
    kernel_errors,
    kernel_predictions,
    smooth_over_graph,
)
from curbcast.sources import scratch
from tests.samples import make_df, make_multipolygon, square, collect_sorted_tuples

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch) -> None:
    """Runs a test once as it is, and once with every lookup table too large to broadcast."""
    if request.param == "shuffle":
        monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)


def nearest_tag(key: float | None, candidates: list[tuple]) -> int | None:
    scored = [
        (abs(candidate_key - key), candidate_key, tag)
        for candidate_key, tag in candidates
        if key is not None and candidate_key is not None
    ]
    return min(scored)[2] if scored else None


def test_nearest_join(spark, chance, either_join):
    def generate_key() -> float | None:
        return chance.choice(
            [None, 5.0, 5.0, chance.randrange(-40, 40), chance.randrange(-900, 900)]
        )

    left = [
        (row_id, chance.choice(["a", "a", "b", "alone", None]), generate_key())
        for row_id in range(400)
    ]
    right = [
        (chance.choice(["a", "b", None]), generate_key(), tag) for tag in range(90)
    ]
    joined_df = nearest_join(
        make_df(spark, "number int, team string, key double", left),
        make_df(spark, "team string, key double, tag int", right),
        on="key",
        by=["team"],
        cell=lambda value: floor(value / 10),
    )
    assert collect_sorted_tuples(joined_df, "number", "tag") == [
        (
            row_id,
            nearest_tag(
                key, [row[1:] for row in right if team is not None and row[0] == team]
            ),
        )
        for row_id, team, key in left
    ]


def test_nearest_per_group(spark, chance):
    left = [
        (row_id, chance.choice("ab"), chance.randrange(-80, 80) / 2)
        for row_id in range(200)
    ]
    right = [
        (team, series, chance.randrange(-35, 35), tag)
        for team, series in itertools.product("ab", range(3))
        for tag in range(1 + 15 * series)
    ]
    joined_df = nearest_per_group(
        make_df(spark, "number int, team string, key double", left),
        make_df(spark, "team string, series int, other double, tag int", right),
        "key",
        "other",
        KeyGrid(width=7, first=-3, last=2),
        by=["team"],
        per=["series"],
        prefer=["tag"],
        empty_groups=make_df(spark, "team string, series int", [("a", 3), ("b", 3)]),
    )
    assert collect_sorted_tuples(joined_df, "number", "series", "tag") == [
        (
            row_id,
            series,
            nearest_tag(key, [row[2:] for row in right if row[:2] == (team, series)]),
        )
        for row_id, team, key in left
        for series in range(4)
    ]


@few_examples
@given(
    st.lists(
        st.sampled_from([0.0, -0.0, 1.0, 1.00001, 5e-324]) | st.floats(-1e9, 1e9),
        min_size=1,
        max_size=200,
    )
)
def test_exact_quantiles(spark, values):
    groups = {None: values, "hot": values + [values[0]] * 100}
    rows = [
        (group, value)
        for group, group_values in groups.items()
        for value in [*group_values, None]
    ] + [("empty", None)]
    quantiles = {
        "least": 0.0,
        "q05": 0.05,
        "median": 0.5,
        "q999": 0.999,
        "greatest": 1.0,
    }
    actual = collect_sorted_tuples(
        exact_quantiles(
            make_df(spark, "team string, value double", rows),
            ["team"],
            "value",
            quantiles,
        )
    )
    assert {row[0]: row[1:] for row in actual} == {
        group: approx(
            (len(group_values), *np.quantile(group_values, list(quantiles.values()))),
            rel=1e-9,
            abs=1e-6,
        )
        for group, group_values in groups.items()
    }


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-150, 150), st.sampled_from([0, 1, 5, 10, 45])),
        min_size=8,
        max_size=40,
    )
)
def test_merge_intervals(spark, spans):
    expected: list[list[int]] = []
    for start, length in sorted(spans):
        if not expected or start > expected[-1][1] + 10:
            expected.append([start, start, 0])
        expected[-1][1:] = max(expected[-1][1], start + length), expected[-1][2] + 1

    def sessionize(df):
        return merge_intervals(df, ["cab"], gap=10, totals=["n"])

    def make_intervals_df(batch):
        return make_df(
            spark,
            "cab string, begins int, ends int, n bigint",
            [("A", b, b + d, 1) for b, d in batch],
        )

    with_late_rows_df = sessionize(
        sessionize(make_intervals_df(spans[::2])).unionByName(
            make_intervals_df(spans[1::2])
        )
    )
    assert collect_sorted_tuples(with_late_rows_df, "begins", "ends", "n") == [
        tuple(session) for session in expected
    ]


def test_summarize_sequences_merges_groups_across_partitions(
    spark, chance, with_setting
):
    with_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (chance.choice("aaaaabc"), position, chance.randrange(2), chance.randrange(100))
        for position in range(600)
    ]
    df = make_df(
        spark,
        "team string, at int, state int, value int",
        chance.sample(rows, len(rows)),
    )
    expected = []
    for team in "abc":
        states, values = zip(*[row[2:] for row in rows if row[0] == team])
        transition_count = sum(
            prev_state != next_state
            for prev_state, next_state in itertools.pairwise(states)
        )
        expected.append(
            (
                team,
                len(states),
                transition_count,
                values[0],
                values[-1],
                min(values),
                max(values),
            )
        )
    assert (
        collect_sorted_tuples(
            summarize_sequences(df, ["team"], ["at"], "state", "value")
        )
        == expected
    )


def test_null_safe_full_join_coalesces_join_keys(spark):
    left_df = make_df(spark, "key int, a int", [(None, 1), (1, 2)])
    right_df = make_df(spark, "key int, b int", [(None, 3), (2, 4)])
    assert collect_sorted_tuples(
        join_null_safe(left_df, right_df, ["key"], "full")
    ) == [(None, 1, 3), (1, 2, None), (2, None, 4)]


class TestPolygons:
    @pytest.fixture
    def outlines(self, spark):
        shapes = [
            (1, make_multipolygon([square(0, 0, 3), square(1, 1)], [square(10, 10)])),
            (2, make_multipolygon([[(3, 0), (3.3, 0), (3, 3)]])),
            (3, make_multipolygon([square(-1, -1)])),
        ]
        return make_df(spark, "shape int, geometry string", shapes)

    def test_locate_points(self, spark, outlines):
        cases = {
            "inside": (0.5, 0.5, [1]),
            "level with the hole's edge": (0.5, 1, [1]),
            "in the hole": (1.5, 1.5, []),
            "on the hole's ring": (1.5, 2, [1]),
            "in the exclave": (10.5, 10.5, [1]),
            "on a shared border": (3, 1, [1, 2]),
            "on a shared corner": (0, 0, [1, 3]),
            "exactly on a slanted edge": (3.1, 2, [2]),
            "just beyond it": (3.100000000001, 2, []),
            "level with a tip": (3.2, 3, []),
        }
        points_df = make_df(
            spark,
            "name string, x double, y double",
            [(name, x, y) for name, (x, y, _) in cases.items()],
        )
        points_df = points_df.withColumns(
            {axis: col(axis).cast(COORDINATE) for axis in "xy"}
        )
        expected = sorted(
            (name, shape_id)
            for name, (_, _, shape_ids) in cases.items()
            for shape_id in shape_ids
        )
        assert (
            collect_sorted_tuples(
                locate_points(points_df, outlines, band_height=0.7), "name", "shape"
            )
            == expected
        )

    def test_shapes_sharing_only_one_vertex_are_not_adjacent(self, outlines):
        assert collect_sorted_tuples(find_adjacent_shapes(outlines)) == [(1, 2), (2, 1)]


@pytest.mark.parametrize("penalty", [0.0, 2.0])
def test_fit_linear(spark, chance, penalty):
    data = np.array(
        [
            [
                chance.random(),
                chance.uniform(0, 9000),
                chance.random(),
                chance.randint(1, 4),
            ]
            for _ in range(50)
        ]
    )
    df = make_df(spark, "a double, b double, y double, w double", data.tolist())
    design_matrix = np.column_stack([np.ones(len(data)), data[:, :2]])
    weighted_transpose = design_matrix.T * data[:, 3]
    expected = np.linalg.solve(
        weighted_transpose @ design_matrix + np.diag([0, penalty, penalty]),
        weighted_transpose @ data[:, 2],
    )
    assert fit_linear(
        df, [], ["a", "b"], "y", "w", penalty
    ).first().coefficients == approx(list(expected))


def test_fit_linear_returns_null_for_singular_systems(spark):
    collinear = [("collinear", a / 10, 3 * a + 7, a * a) for a in range(9)]
    constant = [("constant", 0.1, b, b) for b in range(9)]
    df = make_df(
        spark,
        "team string, a double, b double, y double",
        [*collinear, *constant, ("single", 1, 2, 3)],
    )
    assert (
        collect_sorted_tuples(fit_linear(df, ["team"], ["a", "b"], "y"), "coefficients")
        == [(None,)] * 3
    )


def test_fit_factors_recovers_product_and_treats_unseen_keys_as_neutral(spark):
    train_df = make_df(
        spark,
        "a int, b int, y double",
        [(a, b, a * b) for a in (1, 3) for b in (1, 2, 6)] * 500,
    )
    model = fit_factors(train_df, ["y"], [["a"], ["b"]])
    test_df = make_df(spark, "a int, b int", [(3, 6), (9, 6), (9, 9)])
    assert collect_sorted_tuples(model.predict(test_df)) == [
        approx(row, rel=0.01) for row in [(3, 6, 18), (9, 6, 12), (9, 9, 6)]
    ]


def test_fit_factors_drops_noise_only_term(spark):
    df = make_df(spark, "a int, y double", [(1, 0), (1, 9), (2, 1), (2, 9), (2, None)])
    assert fit_factors(df, ["y"], [["a"]]).terms == []


def test_k_means_has_no_more_clusters_than_distinct_vectors(spark):
    df = make_df(
        spark,
        "vector array<double>, w int",
        [([0.1, 1 / 3], 1)] * 3 + [([1.0, 0.0], 1)],
    )
    assert collect_sorted_tuples(k_means(df, 4, "w"), "cluster", "distance") == [
        approx((0, 0))
    ] * 3 + [approx((1, 0))]


def test_steady_state(spark, either_join):
    counts = np.array([[1, 3, 0], [2, 0, 2], [0, 0, 0]])
    transitions = [
        (10 * source, 10 * target, int(n))
        for (source, target), n in np.ndenumerate(counts)
        if n
    ]
    visits = np.linalg.solve(np.eye(3) - 0.3 * (counts / 4).T, np.ones(3))
    steady_state_df = compute_steady_state(
        make_df(spark, "source int, target int, count bigint", transitions), 0.3
    )
    assert collect_sorted_tuples(steady_state_df) == [
        approx((10 * state, probability))
        for state, probability in enumerate(visits / visits.sum())
    ]


def test_steady_state_is_empty_without_transitions(spark):
    steady_state_df = compute_steady_state(
        make_df(spark, "source int, target int, count bigint", []), 0.85
    )
    assert (steady_state_df.dtypes, steady_state_df.collect()) == (
        [("state", "int"), ("share", "double")],
        [],
    )


def test_expected_rewards(spark, either_join):
    reward_matrix = np.arange(15.0).reshape(5, 3) ** 2
    transition_matrix = np.array([[0.25, 0.75, 0], [0, 0, 1], [0, 0, 1]])
    transitions_df = make_df(
        spark,
        "source int, target int, count bigint",
        [(0, 0, 1), (0, 1, 3), (1, 2, 2), (2, 9, 5)],
    )
    rewards_df = make_df(
        spark,
        "step int, state int, reward double",
        [(*index, value) for index, value in np.ndenumerate(reward_matrix)],
    )
    expected = []
    for step in range(5):
        horizon_rewards = reward_matrix[step : step + 3]
        values = sum(
            np.linalg.matrix_power(transition_matrix, k) @ reward
            for k, reward in enumerate(horizon_rewards)
        )
        expected += [
            approx((step, state, len(horizon_rewards), value))
            for state, value in enumerate(values)
        ]
    assert (
        collect_sorted_tuples(
            compute_expected_rewards(rewards_df, transitions_df, horizon=3)
        )
        == expected
    )


def test_smoothing_long_path_graph_with_only_endpoints_weighted(spark):
    length = 60
    endpoint_values = {0: 0.0, length - 1: length + 1.0}
    path_nodes = [
        (
            0,
            n,
            [m for m in (n - 1, n + 1) if 0 <= m < length],
            endpoint_values.get(n),
            int(n in endpoint_values),
        )
        for n in range(length)
    ]
    disconnected_nodes = [
        (0, 100, [101], None, 0),
        (0, 101, [100], None, 0),
        (0, 102, [], 7.0, 3),
        (1, 0, [], None, 0),
    ]
    nodes_df = make_df(
        spark,
        "step int, node int, neighbours array<int>, value double, weight int",
        path_nodes + disconnected_nodes,
    )
    smoothed = [
        row[-1]
        for row in collect_sorted_tuples(
            smooth_over_graph(nodes_df, ["step"]), "step", "node", "smoothed"
        )
    ]
    assert smoothed == approx([*range(1, length + 1), None, None, 7, None])


class TestKernelMeans:
    axes = (Axis("hour", period=24), Axis("warmth"))
    columns = "team int, hour int, warmth double, count int, total double"

    @pytest.fixture
    def known(self, chance):
        return [
            (
                0,
                chance.randrange(24),
                chance.randrange(5),
                chance.randint(1, 3),
                chance.random(),
            )
            for _ in range(40)
        ]

    @staticmethod
    def mean(observations, weights, hour, temperature) -> float:
        distances = [
            (min((h - hour) % 24, (hour - h) % 24), abs(t - temperature))
            for _, h, t, _, _ in observations
        ]
        kernel = [math.exp(-np.dot(weights, distance)) for distance in distances]
        return np.dot(kernel, [row[4] for row in observations]) / np.dot(
            kernel, [row[3] for row in observations]
        )

    def test_predictions(self, spark, known):
        cells_df = make_df(spark, self.columns, [*known, (0, 23, 9, 0, 0)]).selectExpr(
            "*", "array(0.5D, 2D) AS weights"
        )
        actual = collect_sorted_tuples(
            kernel_predictions(cells_df, ["team"], self.axes), "predicted"
        )
        assert actual == [approx((self.mean(known, (0.5, 2), 23, 9),))]

    def test_errors(self, spark, known):
        rows = [(*row, 0, 0, 0) for row in known] + [
            (0, 1, 2, 0, 0, 2, 3 + 5, 9 + 25),
            (1, 1, 2, 0, 0, 1, 1, 1),
        ]
        cells_df = make_df(
            spark,
            f"{self.columns}, test_count int, test_total double, test_squares double",
            rows,
        )
        errors = kernel_errors(cells_df, ["team"], self.axes, [0, 0.5, 2]).collect()
        assert len(errors) == 9
        for row in errors:
            mean = self.mean(known, row.weights, 1, 2)
            assert row.squared_error == approx((3 - mean) ** 2 + (5 - mean) ** 2)
