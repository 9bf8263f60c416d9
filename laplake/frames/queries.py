"""Ready-made frame queries over a data folder that holds `packet_capture.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from laplake.frames import clean, coverage, explore, gold, silver
from laplake.frames.silver import LAP_KEYS
from laplake.operators.profiling import numeric_profile
from laplake.packets.decoding import frame_packets
from laplake.packets.layouts import wheel_columns
from laplake.sources.lake import publish_view
from laplake.sources.scratch import materialize
from laplake.sources.tables import packet_capture


def compact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a compact feature set for plotting and publish it as the `compact_features` view."""
    silver_df = _load_silver(
        spark, data_dir, gold.get_silver_input_columns(gold.COMPACT_COLUMNS)
    )
    return publish_view(gold.compact_features(silver_df), "compact_features")


def wheel_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each silver row's brake and tyre readings over the four wheels."""
    per_wheel_columns = [
        name for channel in gold.WHEEL_CHANNELS for name in wheel_columns(channel)
    ]
    silver_df = _load_silver(
        spark, data_dir, ["session_uid", "frame_id", "lap_num", *per_wheel_columns]
    )
    return gold.with_wheel_means(silver_df).drop(*per_wheel_columns)


def laps_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct laps per session in silver."""
    return explore.laps_per_session(_load_weighted_silver(spark, data_dir, LAP_KEYS))


def samples_per_second(
    spark: SparkSession, data_dir: str, session_uid: str | None = None
) -> DataFrame:
    """Count the samples in each second of each lap, optionally filtered to one session."""
    silver_df = gold.filter_by_session(
        _load_weighted_silver(spark, data_dir, [*LAP_KEYS, "lap_ms"]), session_uid
    )
    return explore.count_samples_per_second(silver_df, weight="copies")


def downsample_laps(
    spark: SparkSession, data_dir: str, every_ms: int = 1000
) -> DataFrame:
    """Downsample each lap to one distance reading per interval (one second by default)."""
    columns = [*LAP_KEYS, "lap_ms", "frame_id", "lap_distance_m"]
    return explore.downsample_laps(
        _load_weighted_silver(spark, data_dir, columns), every_ms
    )


def gold_in_lap_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gold rows, sorted and ranked by session, lap and lap time."""
    columns = [*explore.LAP_ORDER, "lap_clock", "speed", "target_lap_s"]
    silver_df = materialize(
        _load_silver(spark, data_dir, gold.get_silver_input_columns(columns))
    )
    ranked_df = explore.rank_by_lap_order(silver_df)
    return gold.build_gold_features(ranked_df, ["sort_rank", *columns])


def session_timeline(
    spark: SparkSession, data_dir: str, session_uid: str | None = None
) -> DataFrame:
    """Return gold rows ordered by session time across laps, optionally filtered to one session."""
    silver_df = gold.filter_by_session(
        _load_silver(spark, data_dir, explore.TIMELINE_INPUTS), session_uid
    )
    return explore.build_session_timelines(materialize(silver_df))


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric silver columns' range and cardinality to spot dead or misparsed channels."""
    return numeric_profile(_load_silver(spark, data_dir, silver.SILVER_COLUMNS))


def matched_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that have at least one silver row."""
    return coverage.find_matched_sessions(
        _packets(spark, data_dir, coverage.COVERAGE_INPUTS)
    )


def frame_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unmatched frames and row fan-out of the silver join for each session."""
    return coverage.compute_join_coverage(
        _packets(spark, data_dir, coverage.COVERAGE_INPUTS)
    )


def repeated_frame_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys caused by rewinds, duplicate delivery or duplicate writes."""
    return coverage.find_duplicate_keys(
        _packets(spark, data_dir, coverage.DUPLICATE_KEY_INPUTS)
    )


def clean_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated row per frame, with the capture IDs of its two source packets."""
    lineage_columns = [
        "telemetry_capture_id",
        "lap_capture_id",
        "frame_id",
        "session_ms",
    ]
    state_columns = ["lap_num", "lap_ms", "lap_distance_m", "lap_invalid", "pit_status"]
    columns = [*lineage_columns, "speed", "throttle", "brake", *state_columns]
    return clean.build_clean_frames_from_capture(
        packet_capture(spark, data_dir), columns
    )


def frames_without_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean frames not superseded by a rewind, with labels computed from those frames only."""
    value_columns = ["lap_num", "lap_ms", "lap_distance_m", "speed"]
    frames_df = clean.build_clean_frames_from_capture(
        packet_capture(spark, data_dir), ["frame_id", *value_columns]
    )
    filtered_df = materialize(clean.drop_rewound_frames(materialize(frames_df)))
    return gold.with_lap_target(filtered_df).select(
        "session_uid", "frame_id", "overall_frame_id", *value_columns, "target_lap_s"
    )


def rewind_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rewind with the state before and after it and the time rolled back."""
    return clean.detect_rewinds(_packets(spark, data_dir, clean.REWIND_INPUTS))


def telemetry_with_latest_lap_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join deduplicated telemetry to the latest lap state, tolerating lost lap packets."""
    telemetry_columns = ["capture_id", *clean.CLEAN_KEYS, "speed"]
    packets_df = _packets(
        spark, data_dir, [*telemetry_columns, "lap_num", "lap_ms", "lap_distance_m"]
    )
    telemetry_df, laps_df = silver.split_by_type(materialize(packets_df.distinct()))
    return clean.with_latest_lap_state(telemetry_df, laps_df)


def _load_silver(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return silver.build_silver_from_capture(packet_capture(spark, data_dir), columns)


def _load_weighted_silver(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    join_inputs = silver.decode_join_inputs(packet_capture(spark, data_dir), columns)
    return silver.build_weighted_silver_frames(*join_inputs, columns)


def _packets(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    return frame_packets(packet_capture(spark, data_dir), columns)
