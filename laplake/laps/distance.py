"""Resample laps onto a common distance grid so that unevenly sampled laps can be compared."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
)

from laplake.frames.silver import LAP_KEYS
from laplake.functions.columns import ColumnOrName
from laplake.functions.numbers import as_double, as_percent
from laplake.laps.timing import TIMING_INPUTS, aggregate_laps, best_lap_value

# Longer than any track. Caps the grid so that one corrupt distance can't make it unbounded.
MAX_MARK_M = 10_000

TRACE_INPUTS = ("lap_num", "lap_distance_m", "lap_ms", "speed", "throttle", "brake")
DELTA_INPUTS = (*TIMING_INPUTS, "lap_distance_m", "lap_ms")


def resample(
    frames: DataFrame,
    channels: Mapping[str, ColumnOrName],
    step_m: int = 50,
    last_mark_m: int = MAX_MARK_M,
    lap_columns: Sequence[str] = (),
) -> DataFrame:
    """Linearly interpolate channels of clean frames at every `mark_m` in a lap's distance range.

    `gap_m` is the distance between the two frames used. If several frames share a distance, the
    latest is used. `lap_columns` are constant within a lap and are passed through.

    Only the first and last frame of a grid cell can be nearest to a mark, so each lap is
    pre-aggregated to one row per cell before windowing, regardless of its sampling rate.
    """
    group_keys = [*LAP_KEYS, *lap_columns]
    distance = as_double("lap_distance_m")
    frame_id = col("overall_frame_id")
    values = [as_double(channel).alias(name) for name, channel in channels.items()]
    cell = floor(least(distance, lit(last_mark_m)) / step_m).cast("int")
    cells = frames.groupBy(*group_keys, cell.alias("cell")).agg(
        F.min(struct(distance.alias("at"), -frame_id, *values)).alias("first"),
        F.max(struct(distance.alias("at"), frame_id, *values)).alias("last"),
    )

    # Each cell emits its own mark and the marks of any empty cells directly before it.
    lap_window = Window.partitionBy(*LAP_KEYS).orderBy("cell")
    mark_indices = sequence(coalesce(lag("cell").over(lap_window) + 1, "cell"), "cell")
    marks = cells.select(
        *group_keys,
        lag("last").over(lap_window).alias("below"),
        col("first").alias("above"),
        mark_indices.alias("served"),
    ).withColumn("mark", explode("served"))

    lower = col("below")
    upper = col("above")
    mark_m = col("mark") * step_m
    is_exact = upper["at"] == mark_m
    gap_m = when(is_exact, 0).otherwise(upper["at"] - lower["at"])

    def interpolate(name: str) -> Column:
        fraction = (mark_m - lower["at"]) / gap_m
        interpolated = lower[name] + (upper[name] - lower[name]) * fraction
        return when(is_exact, upper[name]).otherwise(interpolated).alias(name)

    return marks.where(is_exact | lower.isNotNull()).select(
        *group_keys,
        mark_m.alias("mark_m"),
        *map(interpolate, channels),
        gap_m.alias("gap_m"),
    )


def build_distance_traces(frames: DataFrame, step_m: int = 50) -> DataFrame:
    """Resample each lap's elapsed time, speed, throttle and brake every `step_m` metres."""
    channels = {
        "elapsed_ms": "lap_ms",
        "speed": "speed",
        "throttle_pct": as_percent("throttle"),
        "brake_pct": as_percent("brake"),
    }
    return resample(frames, channels, step_m).drop("gap_m")


def delta_to_best_lap(frames: DataFrame, step_m: int = 50) -> DataFrame:
    """Compute each lap's time delta to its session's best lap at every mark that both cover.

    `frames` is read twice, so it should be materialized. After resampling, a session has at most
    256 laps of one row per mark, so it is no longer a hot key.
    """
    best_lap_num = best_lap_value("lap_num").alias("best_lap_num")
    best_laps = aggregate_laps(frames).groupBy("session_uid").agg(best_lap_num)
    is_best = col("lap_num") == col("best_lap_num")
    mark_window = Window.partitionBy("session_uid", "mark_m")
    return (
        resample(frames, {"elapsed_ms": "lap_ms"}, step_m)
        .join(best_laps, "session_uid")
        .withColumn(
            "best_elapsed_ms", F.max(when(is_best, col("elapsed_ms"))).over(mark_window)
        )
        .where(~is_best & col("best_elapsed_ms").isNotNull())
        .select(*LAP_KEYS, "mark_m", "best_lap_num", "elapsed_ms", "best_elapsed_ms")
        .withColumn("delta_ms", col("elapsed_ms") - col("best_elapsed_ms"))
    )
