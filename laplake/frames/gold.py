"""Gold layer: model features derived from silver rows, labelled with the lap time."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from laplake.frames.silver import LAP_KEYS, is_on_lap, build_silver_from_capture
from laplake.functions.clocks import clock
from laplake.functions.numbers import as_double, as_percent, lap_progress, ms_to_seconds
from laplake.operators.lookup import with_group_aggregates
from laplake.packets.layouts import wheel_columns
from laplake.sources.scratch import materialize

# Length in metres of the track used in most sessions.
DEFAULT_TRACK_M = 5793

GOLD_COLUMNS = (
    "session_uid",
    "lap_num",
    "speed",
    "throttle_pct",
    "steer",
    "brake_pct",
    "gear",
    "rpm",
    "drs",
    "rev_lights_pct",
    "engine_temp",
    "lap_s",
    "lap_distance_m",
    "lap_progress_pct",
    "lap_clock",
    "target_lap_s",
)
SESSION_COLUMNS = (*GOLD_COLUMNS[:-1], "session_clock", "target_lap_s")
COMPACT_COLUMNS = (
    "session_uid",
    "speed",
    "brake_pct",
    "throttle_pct",
    "session_clock",
    "lap_num",
    "lap_s",
    "lap_progress_pct",
)
WHEEL_CHANNELS = ("brake_temp", "tyre_surface_temp", "tyre_inner_temp", "tyre_pressure")

# Maps each derived column to its silver source columns. Other columns pass through unchanged.
_SOURCE_COLUMNS = {
    "throttle_pct": ("throttle",),
    "brake_pct": ("brake",),
    "lap_s": ("lap_ms",),
    "lap_progress_pct": ("lap_distance_m",),
    "lap_clock": ("lap_ms",),
    "target_lap_s": (*LAP_KEYS, "lap_ms"),
}


def get_silver_input_columns(columns: Iterable[str] = GOLD_COLUMNS) -> list[str]:
    """Return the silver columns required to build the given gold columns."""
    return list(
        dict.fromkeys(
            source for name in columns for source in _SOURCE_COLUMNS.get(name, [name])
        )
    )


def build_gold_features(
    silver_df: DataFrame,
    columns: Sequence[str] = GOLD_COLUMNS,
    track_m: Column | float = DEFAULT_TRACK_M,
) -> DataFrame:
    """Derive gold columns. If the label has to be computed, `silver_df` should be materialized."""
    if "target_lap_s" in columns and "target_lap_s" not in silver_df.columns:
        silver_df = with_lap_target(silver_df)
    derived_exprs = {
        "throttle_pct": as_percent("throttle"),
        "brake_pct": as_percent("brake"),
        "lap_s": ms_to_seconds("lap_ms"),
        "lap_progress_pct": lap_progress("lap_distance_m", track_m),
        "lap_clock": clock("lap_ms"),
    }
    return silver_df.select(
        [derived_exprs[c].alias(c) if c in derived_exprs else c for c in columns]
    )


def prepare_frames_for_sort(silver_df: DataFrame) -> DataFrame:
    """Add `lap_s` and the label to materialized silver rows.

    Sort the result before calling `build_gold_features` to avoid shuffling the clock strings.
    """
    return with_lap_target(silver_df).withColumn("lap_s", ms_to_seconds("lap_ms"))


def build_gold_from_capture(
    capture_df: DataFrame,
    columns: Sequence[str] = GOLD_COLUMNS,
    track_m: float = DEFAULT_TRACK_M,
) -> DataFrame:
    """Build gold rows from a capture, staging the required silver columns in a scratch table."""
    silver_df = materialize(
        build_silver_from_capture(capture_df, get_silver_input_columns(columns))
    )
    return build_gold_features(silver_df, columns, track_m)


def with_lap_target(frames: DataFrame) -> DataFrame:
    """Label each frame with `target_lap_s`, the maximum elapsed time observed in its lap.

    This slightly underestimates the official lap time. Incomplete laps are also labelled.
    """
    return with_group_aggregates(
        frames, LAP_KEYS, ms_to_seconds(F.max("lap_ms")).alias("target_lap_s")
    )


def filter_by_session(df: DataFrame, session_uid: str | int | None) -> DataFrame:
    """Filter to one session, or return all rows if `session_uid` is None.

    IDs are compared as strings because large IDs lose precision in a numeric comparison.
    """
    return (
        df if session_uid is None else df.where(col("session_uid") == str(session_uid))
    )


def filter_by_lap(df: DataFrame, lap_num: int) -> DataFrame:
    """Filter to one lap number across all sessions."""
    return df.where(col("lap_num") == lap_num)


def build_session_features(
    silver_df: DataFrame,
    session_uid: str | int,
    track_m: Column | float = DEFAULT_TRACK_M,
) -> DataFrame:
    """Build one session's gold rows, including `session_clock`, for analysis across laps."""
    return build_gold_features(
        filter_by_session(silver_df, session_uid), SESSION_COLUMNS, track_m
    )


def compact_features(
    silver_df: DataFrame, track_m: Column | float = DEFAULT_TRACK_M
) -> DataFrame:
    """Build unlabelled features: speed, pedal inputs, session time, lap time and lap progress."""
    return build_gold_features(silver_df.where(is_on_lap()), COMPACT_COLUMNS, track_m)


def with_wheel_means(
    frames: DataFrame, channels: Sequence[str] = WHEEL_CHANNELS
) -> DataFrame:
    """Add `avg_<channel>`, the mean over the four wheels, for each per-wheel channel."""

    def wheel_mean(channel: str) -> Column:
        first, *rest = map(as_double, wheel_columns(channel))
        return sum(rest, first) / (len(rest) + 1)

    return frames.withColumns(
        {f"avg_{channel}": wheel_mean(channel) for channel in channels}
    )
