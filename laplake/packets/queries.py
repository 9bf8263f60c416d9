"""Ready-made packet queries over a data folder that holds `packet_capture.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from laplake.packets import census, decoding, sensors
from laplake.packets.layouts import (
    HEADER,
    LAP_STATE,
    SESSION_SETTING,
    TELEMETRY,
    Layout,
)
from laplake.packets.screening import good_packets
from laplake.sources.lake import Lake, preview, publish_view
from laplake.sources.tables import packet_capture

_PACKET_ID_COLUMNS = ("capture_id", "session_uid", "frame_id")
_CONTROL_CHANNELS = ("speed", "throttle", "steer", "brake", "gear", "rpm")


def decode_packet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid packet's header and payload, and publish the `packet_headers` view."""
    columns = ["capture_id", "payload", *HEADER.names]
    headers = decoding.packet_headers(packet_capture(spark, data_dir), columns)
    return publish_view(headers, "packet_headers")


def decode_car_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode control, engine, temperature and tyre data, and publish the `car_telemetry` view."""
    return publish_view(
        decoding.car_telemetry(packet_capture(spark, data_dir)), "car_telemetry"
    )


def decode_lap_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode times, distances, pit state and penalties, and publish the `lap_states` view."""
    return publish_view(
        decoding.lap_states(packet_capture(spark, data_dir)), "lap_states"
    )


def decode_custom_layout(
    spark: SparkSession, data_dir: str, layout: Layout = SESSION_SETTING
) -> DataFrame:
    """Decode packets with a caller-supplied layout; truncated packets get null layout fields."""
    columns = [*_PACKET_ID_COLUMNS, *layout.names]
    return decoding.decode_packets(
        packet_capture(spark, data_dir), [layout], columns, "null"
    )


def decode_player_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the main channels of the player's car, which may not be a packet's first record."""
    columns = [
        *_PACKET_ID_COLUMNS,
        "player_car_index",
        *_CONTROL_CHANNELS,
        "drs",
        "engine_temp",
    ]
    return decoding.player_records(packet_capture(spark, data_dir), TELEMETRY, columns)


def decode_all_car_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the lap state of all cars, with one row per lap packet and car."""
    state_cols = [
        "car_position",
        "lap_num",
        "lap_ms",
        "last_lap_ms",
        "lap_distance_m",
        "pit_status",
    ]
    columns = [*_PACKET_ID_COLUMNS, "car_index", "player_car_index", *state_cols]
    cars = decoding.car_records(packet_capture(spark, data_dir), LAP_STATE, columns)
    is_player = col("car_index") == col("player_car_index")
    return cars.select(
        *_PACKET_ID_COLUMNS, "car_index", is_player.alias("is_player"), *state_cols
    )


def decode_telemetry_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode telemetry with the layout matching each packet version, to avoid misreading fields."""
    return sensors.telemetry_by_version(packet_capture(spark, data_dir))


def telemetry_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five telemetry packets, raw and decoded, for checking a layout manually."""
    telemetry = good_packets(packet_capture(spark, data_dir), [TELEMETRY.packet_id])
    preview_df = preview(
        telemetry.select("capture_id", "payload"), order_by=["capture_id"]
    )
    return decoding.car_telemetry(
        preview_df,
        ["capture_id", "payload", "session_uid", "frame_id", *_CONTROL_CHANNELS],
    )


def packet_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in the capture."""
    return census.count_lines(packet_capture(spark, data_dir))


def packet_type_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid packets per type."""
    return census.packets_per_type(packet_capture(spark, data_dir))


def header_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packets and sessions for each format, game version and player slot."""
    return census.header_census(packet_capture(spark, data_dir))


def telemetry_packets_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count telemetry packets per session."""
    telemetry = decoding.car_telemetry(packet_capture(spark, data_dir), ["session_uid"])
    return census.packets_per_session(telemetry)


def lap_packet_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions with at least one lap state packet."""
    laps = decoding.lap_states(packet_capture(spark, data_dir), ["session_uid"])
    return census.distinct_sessions(laps)


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed, RPM and temperature percentiles per rig, to compare rigs cheaply."""
    channels = ["speed", "rpm", "engine_temp", "brake_temp_1", "tyre_surface_temp_1"]
    telemetry = decoding.car_telemetry(
        packet_capture(spark, data_dir), ["rig_id", *channels]
    )
    return census.channel_quantiles(telemetry, channels)


def approx_daily_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct frames from a persisted table of daily sketches."""
    sketches = census.daily_frame_sketches(packet_capture(spark, data_dir))
    stored_sketches = Lake.scratch(spark).replace(
        sketches, "daily_frames", "reports/daily_frames"
    )
    return census.frames_to_date(stored_sketches)


def telemetry_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions and channels with out-of-range sensor values."""
    columns = ["session_uid", "overall_frame_id", *sensors.PLAUSIBLE_RANGES]
    telemetry = decoding.car_telemetry(packet_capture(spark, data_dir), columns)
    return sensors.range_failures(telemetry, sensors.PLAUSIBLE_RANGES)


def telemetry_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare telemetry plausibility with and without the skipped byte, per packet version."""
    return sensors.layout_plausibility(packet_capture(spark, data_dir))


def capture_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than five seconds in each session's telemetry."""
    columns = ["session_uid", "session_time_s"]
    return sensors.find_dropouts(
        decoding.car_telemetry(packet_capture(spark, data_dir), columns)
    )
