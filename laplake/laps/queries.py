"""Ready-made lap and track queries over a data folder that holds `packet_capture.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from laplake.frames import clean, silver
from laplake.laps import (
    alignment,
    corners,
    distance,
    driving,
    incidents,
    seasonality,
    timing,
    tracks,
)
from laplake.packets.decoding import frame_packets
from laplake.sources.scratch import materialize
from laplake.sources.tables import packet_capture


def lap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap's time, validity, speed, pedal usage and gear changes."""
    return driving.summarize_laps(
        _load_clean_frames(spark, data_dir, driving.SUMMARY_INPUTS)
    )


def braking_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap's braking zones with their location, peak brake input and speeds."""
    return driving.braking_zones(
        _load_clean_frames(spark, data_dir, driving.BRAKING_INPUTS)
    )


def pit_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's pit lane visits with the time spent and positions lost."""
    return driving.pit_visits(
        _load_frames_without_rewinds(spark, data_dir, driving.PIT_INPUTS)
    )


def gear_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's gear usage, weighted by frame duration because sampling is uneven."""
    return driving.gear_usage(_load_clean_frames(spark, data_dir, driving.GEAR_INPUTS))


def sector_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector times of valid laps, along with their session's ideal lap."""
    return timing.sector_times(
        _load_clean_frames(spark, data_dir, timing.SECTOR_INPUTS)
    )


def fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest sessions on each track."""
    frames = _load_clean_frames(spark, data_dir, timing.TIMING_INPUTS)
    return timing.fastest_laps(frames, _load_track_lengths(spark, data_dir))


def stint_pace_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap time trend between pit stops, along with tyre temperature."""
    return timing.compute_stint_pace(
        _load_clean_frames(spark, data_dir, timing.STINT_INPUTS)
    )


def lap_target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the gold labels against the lap times reported by the game."""
    columns = clean.get_clean_input_columns(
        [*timing.TIMING_INPUTS, "frame_id", "lap_ms"]
    )
    packets = materialize(frame_packets(packet_capture(spark, data_dir), columns))
    join_inputs = silver.split_by_type(packets)
    silver_frames = silver.build_weighted_silver_frames(
        *join_inputs, [*silver.LAP_KEYS, "lap_ms"]
    )
    return timing.audit_lap_targets(
        silver_frames, clean.clean_frames(packets, timing.TIMING_INPUTS)
    )


def lap_progress_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's lap progress, based on its session's inferred track length."""
    columns = ["session_uid", "frame_id", "lap_num", "lap_distance_m"]
    silver_frames = silver.build_silver_from_capture(
        packet_capture(spark, data_dir), columns
    )
    return tracks.with_lap_progress(silver_frames, _load_track_lengths(spark, data_dir))


def track_progress_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical speed and pedal trace of each track."""
    frames = _load_clean_frames(spark, data_dir, tracks.PROFILE_INPUTS)
    return tracks.build_progress_profile(frames, _load_track_lengths(spark, data_dir))


def lap_distance_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap's elapsed time, speed and pedal inputs, resampled every 50 metres."""
    return distance.build_distance_traces(
        _load_clean_frames(spark, data_dir, distance.TRACE_INPUTS)
    )


def delta_to_best_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap's time delta to its session's best lap, by distance."""
    return distance.delta_to_best_lap(
        materialize(_load_clean_frames(spark, data_dir, distance.DELTA_INPUTS))
    )


def lap_trace_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DTW distance between the speed traces of each lap and its session's best lap."""
    return alignment.align_speed_traces(
        _load_clean_frames(spark, data_dir, alignment.ALIGNMENT_INPUTS)
    )


def speed_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's speed autocorrelation at lags of 1-180 s. It peaks at the lap time."""
    columns = seasonality.AUTOCORRELATION_INPUTS
    join_inputs = silver.decode_join_inputs(packet_capture(spark, data_dir), columns)
    return seasonality.speed_autocorrelation(
        silver.build_weighted_silver_frames(*join_inputs, columns)
    )


def speed_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's actual speed and the speed expected from lap pace and track location."""
    frames = materialize(
        _load_clean_frames(spark, data_dir, seasonality.DECOMPOSITION_INPUTS)
    )
    return seasonality.compute_seasonal_decomposition(frames)


def track_corner_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap's time and speeds through the corners detected on its track.

    Tracks are identified by length, so sessions that never report one produce no rows.
    """
    frames = _load_frames_without_rewinds(spark, data_dir, corners.CORNER_INPUTS)
    return corners.build_corner_report(
        tracks.with_track_length(frames, _load_track_lengths(spark, data_dir))
    )


def driving_incident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap's spins, off-track excursions and sensor faults."""
    capture = packet_capture(spark, data_dir)
    frames = clean.build_clean_frames_from_capture(
        capture, incidents.INCIDENT_INPUTS, keep_sensor_faults=True
    )
    return incidents.detect_incidents(
        tracks.with_track_length(frames, _load_track_lengths(spark, data_dir), "left")
    )


def _load_clean_frames(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return clean.build_clean_frames_from_capture(
        packet_capture(spark, data_dir), columns
    )


def _load_frames_without_rewinds(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load clean frames and drop rewound ones, so repeated attempts at a section aren't mixed."""
    return clean.drop_rewound_frames(
        materialize(_load_clean_frames(spark, data_dir, ["frame_id", *columns]))
    )


def _load_track_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.infer_track_lengths(packet_capture(spark, data_dir))
