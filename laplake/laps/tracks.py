"""Track length inference and per-track profiles. Packets identify a track only by its length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    least,
    lit,
    median,
    struct,
)

from laplake.frames.gold import DEFAULT_TRACK_M
from laplake.frames.silver import LAP_KEYS
from laplake.functions.numbers import as_double, as_percent, lap_progress
from laplake.operators.lookup import join_lookup
from laplake.packets.decoding import decode_packets
from laplake.packets.layouts import SESSION_SETTING
from laplake.sources.scratch import materialize

PROFILE_INPUTS = ("lap_num", "lap_distance_m", "speed", "throttle", "brake")


def infer_track_lengths(capture: DataFrame) -> DataFrame:
    """Infer each session's `track_m` as its most frequent length, with ties going to the longest.

    The mode is used because individual packets can carry a stale length, or 0 for unknown.
    """
    settings = decode_packets(
        capture, [SESSION_SETTING], ["session_uid", "track_length_m"], "drop"
    )
    counts = (
        settings.where("track_length_m > 0")
        .groupBy("session_uid", "track_length_m")
        .count()
    )
    modal_length = F.max(struct("count", "track_length_m"))["track_length_m"]
    return counts.groupBy("session_uid").agg(modal_length.alias("track_m"))


def with_track_length(
    df: DataFrame, tracks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `track_m` to each row. The default inner join drops sessions with an unknown track."""
    return join_lookup(df, tracks, ["session_uid"], how)


def with_lap_progress(
    df: DataFrame, tracks: DataFrame, default_track_m: int = DEFAULT_TRACK_M
) -> DataFrame:
    """Add `track_m`, `track_known` and `lap_progress_pct`. Unknown tracks use `default_track_m`."""
    track_m = coalesce("track_m", lit(default_track_m))
    return with_track_length(df, tracks, "left").select(
        *df.columns,
        track_m.alias("track_m"),
        col("track_m").isNotNull().alias("track_known"),
        lap_progress("lap_distance_m", track_m).alias("lap_progress_pct"),
    )


def build_progress_profile(frames: DataFrame, tracks: DataFrame) -> DataFrame:
    """Aggregate speed and pedal use per track and 1% progress bin, across all sessions."""
    bin_keys = ["track_m", "progress_pct"]
    progress = least(as_double("lap_distance_m") * 100 / col("track_m"), lit(99))
    binned = materialize(
        with_track_length(frames, tracks).select(
            *LAP_KEYS,
            "track_m",
            floor(progress).cast("int").alias("progress_pct"),
            "speed",
            "throttle",
            "brake",
        )
    )
    # Speeds are 16-bit, so the median's aggregation buffer stays small even on the busiest track.
    metrics = {
        "median_speed": median("speed"),
        "mean_speed": avg("speed"),
        "mean_throttle_pct": avg(as_percent("throttle")),
        "mean_brake_pct": avg(as_percent("brake")),
    }
    bin_stats = binned.groupBy(*bin_keys).agg(
        count("*").alias("frames"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    lap_counts = binned.groupBy(*bin_keys).agg(count_distinct(*LAP_KEYS).alias("laps"))
    return bin_stats.join(lap_counts, bin_keys).select(
        *bin_keys, "frames", "laps", *metrics
    )
