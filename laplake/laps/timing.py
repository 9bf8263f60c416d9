"""Official lap times and the metrics derived from them: sectors, stints and leaderboards.

The game reports a lap's time only during the next lap. A lap is *timed* if the last clean frame
of the next lap reports a positive time. It is *valid* if it is also never flagged and never in
the pit lane. A session's *best lap* is its fastest valid lap, with ties going to the earliest.

Lap numbers are one byte, so a window over a session's laps holds at most 256 rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lead,
    least,
    max_by,
    min_by,
    regr_slope,
    row_number,
    struct,
    when,
)

from laplake.frames.silver import LAP_KEYS
from laplake.functions.clocks import clock
from laplake.packets.layouts import WHEELS, wheel_columns

TIMING_INPUTS = ("lap_num", "last_lap_ms", "lap_invalid", "pit_status")
SECTOR_INPUTS = (*TIMING_INPUTS, "sector1_ms", "sector1_sc", "sector2_ms", "sector2_sc")
STINT_INPUTS = (*TIMING_INPUTS, "pit_stops", *wheel_columns("tyre_surface_temp"))


def aggregate_laps(frames: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate clean frames to one row per lap with `lap_time_ms`, `is_valid` and `aggregates`."""
    laps = frames.groupBy(*LAP_KEYS).agg(*timing_aggregates(), *aggregates)
    lap_window = Window.partitionBy("session_uid").orderBy("lap_num")
    reported_ms = lead("last_lap_ms").over(lap_window)
    has_next_lap = lead("lap_num").over(lap_window) == col("lap_num") + 1
    return (
        laps.withColumn(
            "lap_time_ms", when(has_next_lap & (reported_ms > 0), reported_ms)
        )
        .withColumn(
            "is_valid", expr("lap_time_ms IS NOT NULL AND lap_invalid + pit_status = 0")
        )
        .drop("overall_frame_id", "last_lap_ms", "lap_invalid", "pit_status")
    )


def timing_aggregates() -> list[Column]:
    """Return the timing aggregates, which can also pre-aggregate frames for `aggregate_laps`."""
    return [
        F.max("overall_frame_id").alias("overall_frame_id"),
        max_by("last_lap_ms", "overall_frame_id").alias("last_lap_ms"),
        F.max("lap_invalid").alias("lap_invalid"),
        F.max("pit_status").alias("pit_status"),
    ]


def get_valid_laps(frames: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the output of `aggregate_laps`, filtered to valid laps."""
    return aggregate_laps(frames, *aggregates).where("is_valid").drop("is_valid")


def best_lap_value(column: str) -> Column:
    """Aggregate a session's `aggregate_laps` rows to the best lap's `column`, or null if none."""
    return min_by(column, when(col("is_valid"), struct("lap_time_ms", "lap_num")))


def sector_times(frames: DataFrame) -> DataFrame:
    """Compute each valid lap's three sector times and the sum of its session's best sectors."""

    def sector_ms(sector: int) -> Column:
        minutes = col(f"sector{sector}_sc").cast("long")
        millis = col(f"sector{sector}_ms")
        return max_by(minutes * 60_000 + millis, "overall_frame_id")

    sectors = ["first_sector_ms", "second_sector_ms", "third_sector_ms"]
    ideal_ms = sum(
        F.min(sector).over(Window.partitionBy("session_uid")) for sector in sectors
    )
    return (
        get_valid_laps(
            frames, sector_ms(1).alias(sectors[0]), sector_ms(2).alias(sectors[1])
        )
        .withColumn(sectors[2], col("lap_time_ms") - col(sectors[0]) - col(sectors[1]))
        .where(least(*sectors) > 0)
        .select(*LAP_KEYS, "lap_time_ms", *sectors, ideal_ms.alias("ideal_lap_ms"))
    )


def fastest_laps(frames: DataFrame, tracks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each track's `top_n` sessions by best lap. `tracks` maps sessions to `track_m`."""
    best_laps = (
        aggregate_laps(frames)
        .where("is_valid")
        .groupBy("session_uid")
        .agg(
            best_lap_value("lap_num").alias("lap_num"),
            F.min("lap_time_ms").alias("lap_time_ms"),
        )
    )
    # Spark pushes the row-number limit down to each task before the window's shuffle.
    window = Window.partitionBy("track_m").orderBy("lap_time_ms", "session_uid")
    return (
        best_laps.join(tracks, "session_uid")
        .select(
            "track_m",
            row_number().over(window).alias("place"),
            *LAP_KEYS,
            "lap_time_ms",
        )
        .where(col("place") <= top_n)
        .withColumn("lap_clock", clock("lap_time_ms"))
    )


def compute_stint_pace(frames: DataFrame) -> DataFrame:
    """Compute mean lap time, lap time slope and mean tyre temperature per stint.

    A stint is a run between pit stops. Only valid laps are included.
    """
    laps = get_valid_laps(
        frames,
        F.min("pit_stops").alias("stint"),
        F.sum(sum(map(col, wheel_columns("tyre_surface_temp")))).alias("degrees"),
        (count("*") * len(WHEELS)).alias("readings"),
    )
    return laps.groupBy("session_uid", "stint").agg(
        count("*").alias("laps"),
        F.min("lap_num").alias("first_lap"),
        avg("lap_time_ms").alias("mean_lap_ms"),
        regr_slope("lap_time_ms", "lap_num").alias("slope_ms_per_lap"),
        (F.sum("degrees") / F.sum("readings")).alias("mean_tyre_temp"),
    )


def audit_lap_targets(
    silver: DataFrame, frames: DataFrame, tolerance_ms: int = 1000
) -> DataFrame:
    """Compare each lap's gold label (its maximum sampled `lap_ms`) with its official time."""
    targets = silver.groupBy(*LAP_KEYS).agg(F.max("lap_ms").alias("target_ms"))
    reported = aggregate_laps(frames).select(
        *LAP_KEYS, col("lap_time_ms").alias("reported_ms")
    )
    error = col("target_ms") - col("reported_ms")
    verdict = (
        when(error.isNull(), "untimed")
        .when(F.abs(error) <= tolerance_ms, "close")
        .otherwise("off")
    )
    joined = targets.join(reported, list(LAP_KEYS), "left")
    return joined.withColumns({"error_ms": error, "verdict": verdict})
