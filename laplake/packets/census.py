"""Counts and summary statistics for profiling a packet capture."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from laplake.functions.text import to_text_map
from laplake.packets.decoding import packet_headers
from laplake.packets.screening import good_packets, header_byte

# The header fields that describe the game and its players rather than one packet.
CENSUS_FIELDS = (
    "packet_format",
    "game_year",
    "game_major",
    "game_minor",
    "packet_version",
    "player_car_index",
    "secondary_player_index",
)

# An HLL sketch with 2^15 buckets takes 16 KiB and has a standard error of 0.6%.
SKETCH_BITS = 15


def count_lines(capture: DataFrame) -> DataFrame:
    """Return a single row with the number of captured lines, valid or invalid."""
    return capture.agg(count("*").alias("packets"))


def packets_per_type(capture: DataFrame) -> DataFrame:
    """Count valid packets per type, ordered by type."""
    return (
        good_packets(capture)
        .groupBy(header_byte("packet_id").alias("packet_id"))
        .agg(count("*").alias("packets"))
        .orderBy("packet_id")
    )


def packets_per_session(packets: DataFrame) -> DataFrame:
    """Count decoded packets per session."""
    return packets.groupBy("session_uid").agg(count("*").alias("packets"))


def distinct_sessions(packets: DataFrame) -> DataFrame:
    """Return the distinct session IDs in the decoded packets."""
    return packets.select("session_uid").distinct()


def header_census(
    capture: DataFrame, fields: Sequence[str] = CENSUS_FIELDS
) -> DataFrame:
    """Count packets and distinct sessions for each value of each header field."""
    # These fields rarely change within a session, so pre-aggregating leaves few maps to build.
    header_counts = (
        packet_headers(capture, ["session_uid", *fields])
        .groupBy("session_uid", *fields)
        .agg(count("*").alias("packets"))
    )
    field_entry = explode(to_text_map(*fields)).alias("field_name", "field_value")
    return (
        header_counts.select("session_uid", "packets", field_entry)
        .groupBy("field_name", "field_value")
        .agg(
            F.sum("packets").alias("packets"),
            count_distinct("session_uid").alias("sessions"),
        )
    )


def channel_quantiles(
    telemetry: DataFrame,
    channels: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles of each channel per rig, using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = [
        percentile_approx(name, fractions, round(1 / rank_error)) for name in channels
    ]
    rig_stats = telemetry.groupBy("rig_id").agg(
        count("*").alias("samples"),
        map_from_arrays(lit(list(channels)), array(*estimates)).alias("channels"),
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        rig_stats.select("*", explode("channels").alias("channel", "estimates"))
        .select("*", explode(percentile_map).alias("pct", "estimate"))
        .select("rig_id", "channel", "pct", "samples", "estimate")
    )


def daily_frame_sketches(capture: DataFrame) -> DataFrame:
    """Return the valid packet count and a mergeable HLL sketch of frames per landing day."""
    frame_hash = xxhash64("session_uid", "overall_frame_id")
    return (
        packet_headers(capture, ["landed_at", "session_uid", "overall_frame_id"])
        .groupBy(col("landed_at").cast("date").alias("landed_day"))
        .agg(
            count("*").alias("packets"),
            hll_sketch_agg(frame_hash, SKETCH_BITS).alias("frames"),
        )
    )


def frames_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct frame counts using only the daily sketches.

    A day may have several sketches, for instance one per load.
    """
    daily_sketches = sketches.groupBy("landed_day").agg(
        F.sum("packets").alias("packets"), hll_union_agg("frames").alias("frames")
    )
    # This window is unpartitioned, but its input has only one row per calendar day.
    cumulative_sketch = hll_union_agg("frames").over(Window.orderBy("landed_day"))
    return daily_sketches.select(
        "landed_day",
        "packets",
        hll_sketch_estimate("frames").alias("frames_day"),
        hll_sketch_estimate(cumulative_sketch).alias("frames_to_date"),
    )
