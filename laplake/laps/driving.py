"""Driving metrics from clean frames: lap summaries, braking zones, pit visits and gear usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, max_by, min_by, when

from laplake.frames.silver import LAP_KEYS
from laplake.functions.clocks import clock
from laplake.functions.numbers import as_percent, percent_true
from laplake.laps.timing import TIMING_INPUTS, aggregate_laps
from laplake.operators.sequences import number_runs, with_previous

SUMMARY_INPUTS = (*TIMING_INPUTS, "speed", "throttle", "brake", "drs", "gear")
BRAKING_INPUTS = ("lap_num", "lap_distance_m", "speed", "brake")
PIT_INPUTS = (
    "lap_num",
    "session_ms",
    "pit_status",
    "pit_lane_ms",
    "pit_stop_ms",
    "car_position",
)
GEAR_INPUTS = ("session_ms", "gear", "rpm")


def summarize_laps(frames: DataFrame) -> DataFrame:
    """Return one row per lap with its time, validity, speed, pedal usage and gear changes."""
    metrics = {
        "top_speed": F.max("speed"),
        "mean_speed": avg("speed"),
        "full_throttle_pct": percent_true(col("throttle") >= 1),
        "braking_pct": percent_true(col("brake") > 0),
        "drs_pct": percent_true(col("drs") != 0),
        "gear_changes": count_if(col("gear") != col("previous_gear")),
    }
    return aggregate_laps(
        with_previous(frames, LAP_KEYS, "overall_frame_id", previous_gear="gear"),
        count("*").alias("frames"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ).select(*LAP_KEYS, "frames", "lap_time_ms", "is_valid", *metrics)


def braking_zones(frames: DataFrame) -> DataFrame:
    """Return one row per run of consecutive braking frames in a lap, with location and speeds."""
    labelled = frames.withColumn("braking", when(col("brake") > 0, True))
    return (
        number_runs(labelled, LAP_KEYS, "overall_frame_id", "braking", "zone_no")
        .groupBy(*LAP_KEYS, "zone_no")
        .agg(
            count("*").alias("frames"),
            min_by("lap_distance_m", "overall_frame_id").alias("start_m"),
            max_by("lap_distance_m", "overall_frame_id").alias("end_m"),
            min_by("speed", "overall_frame_id").alias("entry_speed"),
            F.min("speed").alias("min_speed"),
            as_percent(F.max("brake")).alias("peak_brake_pct"),
        )
    )


def pit_visits(frames: DataFrame) -> DataFrame:
    """Return one row per run of consecutive pit lane frames, which may span the start line.

    `lane_ms` and `stopped_ms` are the maximum values of the game's own pit timers.
    """
    order_col = "overall_frame_id"
    labelled = frames.withColumn("in_pits", when(col("pit_status") > 0, True))
    places_lost = max_by("car_position", order_col) - min_by("car_position", order_col)
    return (
        number_runs(labelled, ["session_uid"], order_col, "in_pits", "visit_no")
        .groupBy("session_uid", "visit_no")
        .agg(
            count("*").alias("frames"),
            min_by("lap_num", order_col).alias("in_lap"),
            max_by("lap_num", order_col).alias("out_lap"),
            clock(min_by("session_ms", order_col)).alias("entry_clock"),
            F.max("pit_lane_ms").alias("lane_ms"),
            F.max("pit_stop_ms").alias("stopped_ms"),
            places_lost.alias("places_lost"),
        )
    )


def gear_usage(frames: DataFrame, max_frame_ms: int = 5000) -> DataFrame:
    """Compute total time and time-weighted mean RPM per session and gear.

    A frame's duration is the time until the next frame. Durations that are negative (a rewind) or
    longer than `max_frame_ms` (a dropout) are excluded.
    """
    duration = col("next_ms") - col("session_ms")
    gear_totals = (
        with_previous(
            frames, ["session_uid"], -col("overall_frame_id"), next_ms="session_ms"
        )
        .where(duration.between(1, max_frame_ms))
        .groupBy("session_uid", "gear")
        .agg(
            F.sum(duration).alias("time_ms"), F.sum(duration * col("rpm")).alias("revs")
        )
    )
    session_time = F.sum("time_ms").over(Window.partitionBy("session_uid"))
    return gear_totals.select(
        "session_uid",
        "gear",
        "time_ms",
        (col("time_ms") * 100 / session_time).alias("time_pct"),
        (col("revs") / col("time_ms")).alias("mean_rpm"),
    )
