"""Forecast each session's next lap by exponential smoothing of its valid laps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    transform,
)

from laplake.sources.scratch import store_and_measure

WEIGHTS_PCT = tuple(range(10, 101, 10))


def next_lap_forecast(
    laps: DataFrame, weights_pct: Sequence[int] = WEIGHTS_PCT
) -> DataFrame:
    """Return one forecast per session, using the weight with the lowest error across all sessions.

    `laps` is the output of `get_valid_laps`, with at most 256 rows per session. All smoothing
    weights are evaluated in a single pass, and ties go to the smallest.
    """
    weights = sorted(weights_pct)
    lap_times = sort_array(collect_list(struct("lap_num", "lap_time_ms")))[
        "lap_time_ms"
    ]
    trials = transform(
        lit(weights), lambda weight: _exponential_smoothing(col("times"), weight / 100)
    )
    sessions = (
        laps.groupBy("session_uid")
        .agg(count("*").alias("laps"), lap_times.cast("array<double>").alias("times"))
        .select("session_uid", "laps", trials.alias("trials"))
    )
    error_exprs = (
        expr(f"coalesce(sum(trials[{i}].squared_error), 0)")
        for i in range(len(weights))
    )
    sessions, total_errors = store_and_measure(sessions, array(*error_exprs))
    best_index = total_errors.index(min(total_errors))
    return sessions.select(
        "session_uid",
        "laps",
        lit(weights[best_index]).alias("weight_pct"),
        col("trials")[best_index]["forecast"].alias("forecast_ms"),
    )


def _exponential_smoothing(lap_times: Column, alpha: Column) -> Column:
    """Return a struct of the next forecast and the sum of squared one-step-ahead errors."""

    def make_state(forecast: Column, squared_error: Column) -> Column:
        return struct(forecast.alias("forecast"), squared_error.alias("squared_error"))

    def update_state(acc: Column, lap_time: Column) -> Column:
        error = lap_time - acc["forecast"]
        return make_state(
            acc["forecast"] + alpha * error, acc["squared_error"] + error * error
        )

    return aggregate(lap_times, make_state(lap_times[0], lit(0.0)), update_state)
