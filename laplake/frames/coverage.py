"""Measure frame join coverage and fan-out from packet counts, without running the join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from laplake.frames.silver import FRAME_KEYS, apply_partitioned_by_frame, is_on_lap
from laplake.sources.scratch import ensure_materialized

COVERAGE_INPUTS = (*FRAME_KEYS, "lap_distance_m")
DUPLICATE_KEY_INPUTS = (
    "session_uid",
    "packet_id",
    "frame_id",
    "overall_frame_id",
    "capture_id",
)


def find_matched_sessions(packets_df: DataFrame) -> DataFrame:
    """Return sessions where some frame has both telemetry and a lap state past the start line."""
    matched_df = _count_packets_per_frame(packets_df).where(
        "telemetry > 0 AND on_lap > 0"
    )
    return matched_df.select("session_uid").distinct()


def compute_join_coverage(packets_df: DataFrame) -> DataFrame:
    """Count matched frames, unmatched frames and join output rows per session."""
    telemetry_count = col("telemetry")
    lap_count = col("laps")
    return (
        _count_packets_per_frame(packets_df)
        .groupBy("session_uid")
        .agg(
            count_if(lap_count == 0).alias("telemetry_only_frames"),
            count_if(telemetry_count == 0).alias("lap_only_frames"),
            count_if((telemetry_count > 0) & (lap_count > 0)).alias("matched_frames"),
            F.sum(telemetry_count * lap_count).alias("joined_rows"),
            F.sum(telemetry_count * col("on_lap")).alias("silver_rows"),
        )
    )


def find_duplicate_keys(packets_df: DataFrame) -> DataFrame:
    """Return frames with multiple packets of the same type, and the most likely `cause`."""
    return apply_partitioned_by_frame(
        ensure_materialized(packets_df), lambda df, _hot_keys: _count_duplicates(df)
    )


def _count_duplicates(packets_df: DataFrame) -> DataFrame:
    group_keys = ["session_uid", "packet_id", "frame_id"]
    # Each capture ID belongs to one overall frame, so the distinct counts can be summed.
    overall_frame_counts_df = packets_df.groupBy(*group_keys, "overall_frame_id").agg(
        count("*").alias("packets"), count_distinct("capture_id").alias("capture_ids")
    )
    cause = (
        when(col("overall_frames") > 1, "rewind")
        .when(col("capture_ids") > 1, "heard_twice")
        .otherwise("stored_twice")
    )
    return (
        overall_frame_counts_df.groupBy(*group_keys)
        .agg(
            F.sum("packets").alias("packets"),
            F.sum("capture_ids").alias("capture_ids"),
            count("*").alias("overall_frames"),
        )
        .where(col("packets") > 1)
        .withColumn("cause", cause)
    )


def _count_packets_per_frame(packets_df: DataFrame) -> DataFrame:
    is_telemetry = col("is_telemetry")
    return packets_df.groupBy(*FRAME_KEYS).agg(
        count_if(is_telemetry).alias("telemetry"),
        count_if(~is_telemetry).alias("laps"),
        count_if(is_on_lap()).alias("on_lap"),
    )
