"""Learn a distance metric between hours as an alternative to the heuristic similarity key.

The key prioritizes rain, then hour, weekday and temperature, and selects a single bucket. Here all of an area's
historical hours contribute, weighted by exp(-distance), where the distance is a weighted sum of the
differences in hour, weekday, temperature bin and rain class. A weight of 0 ignores a feature, and a large
weight effectively requires an exact match. The weights are tuned on prediction error in a later period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    percentile,
    sequence,
    struct,
    when,
)

from curbcast.functions.bins import similarity_key
from curbcast.functions.clock import explode_hours, epoch_seconds
from curbcast.model import BUCKET
from curbcast.operators.nearest import nearest_per_group
from curbcast.operators.smoothing import Axis, kernel_errors, kernel_predictions
from curbcast.plans.forecast import KEY_GRID
from curbcast.plans.history import AREA_BUCKET
from curbcast.sources.scratch import materialize

CANDIDATE_WEIGHTS = (0.0, 0.15, 0.5, 1.5, 10.0)
# Fallback weights for hour, weekday, temperature and rain when there is too little history for tuning.
DEFAULT_WEIGHTS = (0.5, 0.15, 0.15, 0.5)
LEARNED_MEASURES = ("rides", "d_hr_cab")

_AXES = (
    Axis("hour", period=24),
    Axis("day", period=7),
    Axis("temperature"),
    Axis("rain"),
)
_WEATHER_STEPS = ("trnd / 10 AS temperature", "ceil(prnd) + floor(prnd) AS rain")
_SERIES_KEYS = ("test_period", "measure", "comm_pick")
_EARLY, _TUNING, _HOLDOUT = range(3)


def compute_period_sums(facts: DataFrame) -> DataFrame:
    """Materialize the count, sum and sum of squares of each measure per area bucket and period.

    The early, tuning and holdout periods each contain a third of the recorded hours, regardless of their dates.
    """
    facts = materialize(
        facts.select("startrnd", *AREA_BUCKET, "reports", *LEARNED_MEASURES),
        "area-facts",
    )
    start = epoch_seconds("startrnd")
    hours = facts.select(start.alias("start")).distinct()
    early_end, tuning_end = hours.agg(
        percentile("start", 1 / 3), percentile("start", 2 / 3)
    ).first()
    period = (
        when(start <= early_end, _EARLY)
        .when(start <= tuning_end, _TUNING)
        .otherwise(_HOLDOUT)
    )
    unpivoted = facts.withColumn("period", period).unpivot(
        [*AREA_BUCKET, "period", "reports"], list(LEARNED_MEASURES), "measure", "value"
    )
    period_sums = (
        unpivoted.dropna(subset=["comm_pick", "value"])
        .groupBy("measure", *AREA_BUCKET, "period")
        .agg(
            expr("sum(reports) AS count"),
            expr("sum(value * reports) AS total"),
            expr("sum(value * value * reports) AS squares"),
        )
    )
    return materialize(period_sums, "period-sums")


def _build_backtest_cells(period_sums: DataFrame) -> DataFrame:
    """Aggregate each bucket's sums before (train) and within (test) the tuning and holdout periods."""
    stat_names = ("count", "total", "squares")
    train_aggs = [
        expr(f"sum(if(period < test_period, {name}, 0)) AS {name}")
        for name in stat_names
    ]
    test_aggs = [
        expr(f"sum(if(period = test_period, {name}, 0)) AS test_{name}")
        for name in stat_names
    ]
    return (
        period_sums.selectExpr(
            "*", f"explode(array({_TUNING}, {_HOLDOUT})) AS test_period"
        )
        .filter("period <= test_period")
        .groupBy(*_SERIES_KEYS, *BUCKET)
        .agg(*train_aggs, *test_aggs)
    )


def _compute_baseline_errors(cells: DataFrame) -> DataFrame:
    """Compute the holdout RMSE of the heuristic similarity key as a baseline."""
    holdout_cells = cells.filter(col("test_period") == _HOLDOUT).withColumn(
        "crit", similarity_key()
    )
    train = holdout_cells.filter("count > 0").selectExpr(
        *_SERIES_KEYS, "crit AS past_crit", "total / count AS mean"
    )
    matched = nearest_per_group(
        holdout_cells.filter("test_count > 0"),
        train,
        "crit",
        "past_crit",
        KEY_GRID,
        by=_SERIES_KEYS,
    )
    squared_error = "greatest(sum(test_squares - 2 * mean * test_total + mean * mean * test_count), 0)"
    return matched.groupBy("measure").agg(
        expr(f"sqrt({squared_error} / sum(test_count)) AS key_holdout_rmse")
    )


def _grid_search_weights(
    cells: DataFrame, candidate_weights: Sequence[float]
) -> DataFrame:
    """Evaluate every weight combination on each area's buckets and select the best per measure by total error.

    If no area has both early and tuning hours for a measure, it gets the default weights and no scores.
    """
    scores = []
    for name, period in (("tuning", _TUNING), ("holdout", _HOLDOUT)):
        hours = f"sum(if(test_period = {period}, test_count, 0))"
        error = f"sum(if(test_period = {period}, squared_error, 0))"
        scores.append(expr(f"bigint({hours}) AS {name}_hours"))
        scores.append(expr(f"sqrt(try_divide({error}, {hours})) AS {name}_rmse"))
    errors = kernel_errors(
        cells.selectExpr("*", *_WEATHER_STEPS), _SERIES_KEYS, _AXES, candidate_weights
    )
    scored = (
        errors.groupBy("measure", "weights").agg(*scores).filter("tuning_hours > 0")
    )
    best = min_by(
        struct(*scored.columns[1:]), struct(F.round("tuning_rmse", 9), "weights")
    )
    tuned = (
        scored.groupBy("measure").agg(best.alias("best")).select("measure", "best.*")
    )
    measures = cells.sparkSession.range(1).select(
        explode(lit(list(LEARNED_MEASURES))).alias("measure")
    )
    weights = coalesce("weights", lit(list(DEFAULT_WEIGHTS)))
    selected_weights = measures.join(tuned, "measure", "left").withColumn(
        "weights", weights
    )
    return selected_weights.fillna(0, subset=["tuning_hours", "holdout_hours"])


def learn_weights(
    period_sums: DataFrame, candidate_weights: Sequence[float] = CANDIDATE_WEIGHTS
) -> DataFrame:
    """Return the weights with the lowest tuning error per measure, with their tuning and holdout scores.

    The holdout period is not used for selection. `key_holdout_rmse` is the heuristic key's holdout error.
    """
    cells = _build_backtest_cells(period_sums)
    weight_exprs = [
        f"weights[{index}] AS {axis.column}_weight" for index, axis in enumerate(_AXES)
    ]
    score_columns = [
        "tuning_hours",
        "tuning_rmse",
        "holdout_hours",
        "holdout_rmse",
        "key_holdout_rmse",
    ]
    with_baseline = _grid_search_weights(cells, candidate_weights).join(
        _compute_baseline_errors(cells), "measure", "left"
    )
    return with_baseline.selectExpr("measure", *weight_exprs, *score_columns)


def compute_weighted_forecast(
    points: DataFrame,
    period_sums: DataFrame,
    candidate_weights: Sequence[float] = CANDIDATE_WEIGHTS,
) -> DataFrame:
    """Predict each area's rides and income at each point of one forecast from its full history and learned weights.

    The points must use the same bins as the history, and area ids must be integers. As in the standard forecast,
    every id between the minimum and maximum gets rows, with nulls if it has no history.
    """
    tuning_cells = _build_backtest_cells(period_sums).filter(
        col("test_period") == _TUNING
    )
    weights = _grid_search_weights(tuning_cells, candidate_weights).select(
        "measure", "weights"
    )
    series_keys = ["measure", "comm_pick"]
    area_ids = period_sums.agg(
        sequence(F.min("comm_pick"), F.max("comm_pick")).alias("ids")
    )
    grid = (
        area_ids.selectExpr("explode(ids) AS comm_pick")
        .withColumn("hour", explode_hours())
        .join(points.select("step", "time", *BUCKET), "hour")
    )
    measure = explode(lit(list(LEARNED_MEASURES)))
    query_cells = grid.selectExpr(
        "step", *AREA_BUCKET, "0L AS count", "0D AS total"
    ).withColumn("measure", measure)
    cells = query_cells.unionByName(
        period_sums.select(*series_keys, *BUCKET, "count", "total"),
        allowMissingColumns=True,
    )
    predictions = (
        kernel_predictions(
            cells.selectExpr("*", *_WEATHER_STEPS).join(weights, "measure"),
            series_keys,
            _AXES,
        )
        .groupBy("step", "comm_pick")
        .agg(
            *[
                expr(f"max(if(measure = '{name}', predicted, NULL)) AS {name}")
                for name in LEARNED_MEASURES
            ]
        )
    )
    return grid.join(predictions, ["step", "comm_pick"], "left").select(
        "step", "comm_pick", "time", *LEARNED_MEASURES
    )
