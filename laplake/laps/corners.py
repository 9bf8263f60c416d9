"""Detect each track's corners from telemetry and compute per-lap corner times."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    signum,
    struct,
    when,
)

from laplake.frames.silver import LAP_KEYS
from laplake.functions.numbers import as_double, ms_per_metre
from laplake.laps.distance import resample
from laplake.operators.lookup import join_lookup
from laplake.packets.layouts import LONGEST_TRACK_M
from laplake.packets.sensors import is_plausible
from laplake.sources.scratch import checkpoint, materialize

CORNER_INPUTS = (
    "lap_num",
    "lap_ms",
    "last_lap_ms",
    "lap_distance_m",
    "speed",
    "steer",
    "pit_status",
)


@dataclass(frozen=True)
class CornerThresholds:
    """Corner detection thresholds. Steering ranges from -1 (full left) to 1 (full right)."""

    cell_m: int = 20
    """Grid cell size along the track."""
    edge_steer: float = 0.05
    """Minimum mean steering magnitude, in one direction, for a corner to continue."""
    peak_steer: float = 0.12
    """Minimum peak of the mean steering magnitude. Gentler turns are discarded."""
    max_gap_m: int = 60
    """Longest unsampled gap allowed within a corner. A longer gap splits it."""


def filter_racing_frames(frames: DataFrame) -> DataFrame:
    """Keep on-track frames with plausible speed and steering. Needs clean frames with `track_m`."""
    on_track = (col("pit_status") == 0) & (col("lap_distance_m") < col("track_m"))
    return frames.where(on_track & is_plausible(["speed", "steer"]))


def discover_corners(
    frames: DataFrame, thresholds: CornerThresholds = CornerThresholds()
) -> DataFrame:
    """Return one row per track and corner, given the output of `filter_racing_frames`.

    Corners are numbered from the start line. The apex is where mean speed is lowest, and
    `typical_ms` is the time through the corner at mean speed. A corner that crosses or begins on
    the start line is numbered last, and its distance marks extend past the track length.
    """
    track_window = Window.partitionBy("track_m")
    cell_window = track_window.orderBy("cell")
    steer_sign = signum("steer")
    gap_m = (col("cell") - lag("cell").over(cell_window) - 1) * thresholds.cell_m
    is_turning = F.abs("steer") >= thresholds.edge_steer
    previous_sign = lag(when(is_turning, steer_sign)).over(cell_window)
    is_same_turn = (previous_sign == steer_sign) & (gap_m <= thresholds.max_gap_m)
    turns = (
        _build_track_profile(frames, thresholds.cell_m)
        .withColumn("starts", when(is_same_turn, 0).otherwise(1))
        .withColumn("turn", F.sum("starts").over(cell_window))
        .withColumn("first_cell", F.min("cell").over(track_window))
        .withColumn("last_cell", F.max("cell").over(track_window))
        .where(is_turning)
    )

    # Handle wraparound: shift a turn that begins at the start line by one track length, and merge
    # it with the last turn if that one continues across the line.
    turn_cell = struct("cell", "turn", steer_sign.alias("side"))
    first = F.min(turn_cell).over(track_window)
    last = F.max(turn_cell).over(track_window)
    gap_at_line_m = (
        col("track_m") + (first["cell"] - last["cell"] - 1) * thresholds.cell_m
    )
    at_both_ends = (first["cell"] == col("first_cell")) & (
        last["cell"] == col("last_cell")
    )
    should_merge = (
        at_both_ends
        & (first["side"] == last["side"])
        & (gap_at_line_m <= thresholds.max_gap_m)
    )
    is_first_of_several = (col("turn") == first["turn"]) & (
        first["turn"] < last["turn"]
    )
    should_shift = is_first_of_several & (should_merge | (first["cell"] == 0))
    turns = turns.withColumns(
        {
            "from_m": col("cell") * thresholds.cell_m
            + when(should_shift, col("track_m")).otherwise(0),
            "turn": when(
                should_shift, last["turn"] + (~should_merge).cast("int")
            ).otherwise(col("turn")),
        }
    )

    # Snap entry and exit to the resampling grid. Entry is clamped to mark 1 because no lap has a
    # frame before mark 0 to interpolate from.
    entry_mark = greatest(floor(F.min("from_m") / thresholds.cell_m), lit(1))
    entry_m = entry_mark.cast("int") * thresholds.cell_m
    exit_m = (ceil(F.max("from_m") / thresholds.cell_m) + 1).cast(
        "int"
    ) * thresholds.cell_m
    apex_m = min_by("from_m", struct("speed", "from_m")) + thresholds.cell_m // 2
    pace = avg(ms_per_metre("speed"))
    corners = turns.groupBy("track_m", "turn").agg(
        when(F.max(steer_sign) > 0, "right").otherwise("left").alias("direction"),
        entry_m.alias("entry_m"),
        greatest(least(apex_m, exit_m), entry_m).alias("apex_m"),
        exit_m.alias("exit_m"),
        F.max(F.abs("steer")).alias("peak_steer"),
        F.min("speed").alias("typical_apex_speed"),
        (pace * (exit_m - entry_m)).alias("typical_ms"),
    )
    corner_no = row_number().over(Window.partitionBy("track_m").orderBy("turn"))
    return corners.where(
        (col("peak_steer") >= thresholds.peak_steer) & (col("exit_m") > col("entry_m"))
    ).select("track_m", corner_no.alias("corner_no"), *corners.columns[2:])


def compute_corner_times(
    frames: DataFrame,
    corners: DataFrame,
    thresholds: CornerThresholds = CornerThresholds(),
) -> DataFrame:
    """Return one row per lap and corner, where the lap's frames cover both entry and exit.

    Times and speeds are interpolated by distance. `longest_gap_m` is the largest gap between the
    frames used. If it exceeds the corner's length, `spans_dropout` is set and the row's values are
    estimates, not measurements. `frames` should be materialized `filter_racing_frames` output.
    """
    corners = checkpoint(corners)
    wraparound_tracks = corners.where("exit_m >= track_m").select("track_m")
    next_lap_frames = frames.where("last_lap_ms > 0")
    wraparound_frames = join_lookup(
        next_lap_frames, wraparound_tracks, ["track_m"], "left_semi"
    )
    previous_lap_extension = wraparound_frames.withColumns(
        {
            "lap_num": col("lap_num") - 1,
            "lap_ms": col("lap_ms") + col("last_lap_ms"),
            "lap_distance_m": as_double("lap_distance_m") + col("track_m"),
        }
    )
    frames = frames.unionByName(previous_lap_extension)
    channels = {"elapsed_ms": "lap_ms", "speed": "speed"}
    traces = resample(
        frames, channels, thresholds.cell_m, 2 * LONGEST_TRACK_M, ["track_m"]
    )
    mark_m = explode(sequence("entry_m", "exit_m", lit(thresholds.cell_m)))
    corner_traces = join_lookup(
        traces, corners.withColumn("mark_m", mark_m), ["track_m", "mark_m"]
    )

    def value_at(mark: str, channel: str) -> Column:
        return F.max(when(col("mark_m") == col(mark), col(channel)))

    return (
        corner_traces.groupBy(*corners.columns, *LAP_KEYS)
        .agg(
            (
                value_at("exit_m", "elapsed_ms") - value_at("entry_m", "elapsed_ms")
            ).alias("corner_ms"),
            value_at("entry_m", "speed").alias("entry_speed"),
            F.min("speed").alias("min_speed"),
            value_at("exit_m", "speed").alias("exit_speed"),
            F.max("gap_m").alias("longest_gap_m"),
        )
        .where(col("corner_ms").isNotNull())
        .withColumn("loss_ms", col("corner_ms") - col("typical_ms"))
        .withColumn(
            "spans_dropout", col("longest_gap_m") > col("exit_m") - col("entry_m")
        )
    )


def build_corner_report(
    frames: DataFrame, thresholds: CornerThresholds = CornerThresholds()
) -> DataFrame:
    """Detect corners in clean frames with `track_m` and compute corner times for the same laps."""
    racing_frames = materialize(filter_racing_frames(frames))
    return compute_corner_times(
        racing_frames, discover_corners(racing_frames, thresholds), thresholds
    )


def _build_track_profile(frames: DataFrame, cell_m: int) -> DataFrame:
    """Compute mean steering and speed per track and grid cell.

    Laps are weighted equally within a cell, so densely sampled sessions and stationary cars don't
    bias the result. A track has at most 65,536 / `cell_m` cells, which bounds the size of
    downstream window partitions.
    """
    cell = floor(as_double("lap_distance_m") / cell_m).cast("int").alias("cell")
    means = [avg("steer").alias("steer"), avg("speed").alias("speed")]
    per_lap = frames.groupBy("track_m", cell, *LAP_KEYS).agg(*means)
    return per_lap.groupBy("track_m", "cell").agg(*means)
