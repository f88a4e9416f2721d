"""Markov chains over an edge list with columns `source`, `target` and a positive `count`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr

from curbcast.operators.combine import repartition_across_cores
from curbcast.sources.scratch import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    short_lived_tables,
)

_TOLERANCE = 1e-12
_PASSES_PER_JOB = 8


def compute_transition_probabilities(edges: DataFrame) -> DataFrame:
    """Return each edge's transition probability, `chance`: its count divided by its source's outgoing total."""
    outgoing_totals = edges.groupBy("source").agg(F.sum("count").alias("leaving"))
    return edges.join(outgoing_totals, "source").selectExpr(
        "source", "target", "count / leaving AS chance"
    )


def compute_steady_state(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the stationary probability, `share`, of each `state` by power iteration to a tolerance.

    The random walk follows an edge with probability `damping`, which must be below 1. Otherwise, and from
    dangling states, it teleports to a uniformly random state. `edges` should be materialized.

    Each iteration is one join and one aggregation. Every few iterations the distribution is materialized to
    truncate its lineage, and normalized to sum to 1.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (state, has_links)"
    )
    states = endpoints.groupBy("state").agg(bool_or("has_links").alias("has_links"))
    # Zero-probability self-loops preserve each state's row, `has_links` and previous share across an iteration.
    self_loops = states.selectExpr(
        "state AS source", "state AS target", "0D AS chance", "has_links"
    )
    transitions = compute_transition_probabilities(edges).unionByName(
        self_loops, allowMissingColumns=True
    )
    summary_exprs = (
        "count(*)",
        "sum(share)",
        "sum(if(has_links, share, 0))",
        "sum(abs(share - before))",
    )
    with short_lived_tables(edges.sparkSession, "steady-state") as materialize_temp:
        transitions = broadcast_if_small(materialize_temp(transitions))
        distribution = materialize_temp(
            states.selectExpr("*", "1D AS share", "0D AS before")
        )
        while True:
            n_states, total_mass, non_dangling_mass, delta = distribution.selectExpr(
                *summary_exprs
            ).first()
            distribution = distribution.select(
                "state", (col("share") / total_mass).alias("share")
            )
            if not n_states or delta <= _TOLERANCE:
                return materialize(distribution, "shares")
            teleport_prob = (1 - damping * non_dangling_mass / total_mass) / n_states
            for _ in range(_PASSES_PER_JOB):
                distribution = (
                    transitions.join(
                        distribution.selectExpr("state AS source", "share"), "source"
                    )
                    .groupBy(col("target").alias("state"))
                    .agg(
                        (damping * expr("sum(share * chance)") + teleport_prob).alias(
                            "share"
                        ),
                        expr("max(if(source = target, share, NULL)) AS before"),
                        bool_or("has_links").alias("has_links"),
                    )
                )
            distribution = materialize_temp(distribution)


def compute_expected_rewards(
    rewards: DataFrame, edges: DataFrame, horizon: int
) -> DataFrame:
    """Compute the number of `steps` and the `expected` reward of a random walk from each `step` and `state`.

    `rewards` must have a `reward` for every state at every step from 0 on, and should be materialized. A walk
    ends after `horizon` steps or at the last available step. Edges to states outside `rewards` are ignored, and
    states without outgoing edges are absorbing.

    Uses backward induction, with one join against the transitions per step. Walks stay partitioned by starting
    step, so a single shuffle suffices as long as the transitions are small enough to broadcast.
    """
    states = rewards.filter("step = 0").select("state")
    valid_edges = edges.join(states.toDF("source"), "source", "semi").join(
        states.toDF("target"), "target", "semi"
    )
    transitions = materialize_lookup(
        states.toDF("source")
        .join(compute_transition_probabilities(valid_edges), "source", "left")
        .selectExpr(
            "source",
            "coalesce(target, source) AS state",
            "coalesce(chance, 1) AS chance",
        ),
        "chances",
    )
    reward_lookup = broadcast_if_small(
        rewards.selectExpr("step AS reached", "state", "reward")
    )

    walks = repartition_across_cores(rewards, "step").selectExpr(
        "step", "state", "0 AS steps", "0D AS expected"
    )
    for step_offset in reversed(range(horizon)):
        walks = (
            walks.withColumn("reached", col("step") + step_offset)
            .join(reward_lookup, ["reached", "state"], "left")
            .selectExpr(
                "step",
                "state",
                "steps + nvl2(reward, 1, 0) AS steps",
                "expected + nvl(reward, 0) AS expected",
            )
        )
        if step_offset > 0:
            walks = (
                walks.join(transitions, "state")
                .groupBy("step", col("source").alias("state"))
                .agg(
                    expr("max(steps) AS steps"),
                    expr("sum(chance * expected) AS expected"),
                )
            )
    return walks
