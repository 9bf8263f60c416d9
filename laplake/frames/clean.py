"""Build clean frames: telemetry joined with lap state, deduplicated to one row per frame.

The join key includes `overall_frame_id`, which keeps increasing through a rewind, so it is unique
within a session and reflects the true event order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, when

from laplake.frames.silver import is_on_lap
from laplake.functions.clocks import to_session_ms
from laplake.functions.numbers import all_finite
from laplake.operators.lookup import join_skewed
from laplake.operators.sequences import with_preceding_aggregate, with_previous
from laplake.packets.decoding import frame_packets
from laplake.packets.layouts import LAP_STATE, TELEMETRY

CLEAN_KEYS = ("session_uid", "overall_frame_id")
_REWIND_STATE_COLUMNS = ("frame_id", "session_ms", "lap_num", "lap_distance_m", "speed")
REWIND_INPUTS = (
    *CLEAN_KEYS,
    "capture_id",
    "session_time_s",
    "frame_id",
    *_REWIND_STATE_COLUMNS[2:],
)

_DERIVED_COLUMNS = ("telemetry_capture_id", "lap_capture_id", "session_ms")


def build_clean_frames_from_capture(
    capture_df: DataFrame, columns: Sequence[str], keep_sensor_faults: bool = False
) -> DataFrame:
    """Build clean frames with the key columns and `columns` in a single scan of the capture."""
    return clean_frames(
        frame_packets(capture_df, get_clean_input_columns(columns)),
        columns,
        keep_sensor_faults,
    )


def get_clean_input_columns(columns: Sequence[str]) -> list[str]:
    """Return the packet columns required to build the given clean-frame columns."""
    validated_columns = [
        "session_time_s",
        *TELEMETRY.float_names,
        *LAP_STATE.float_names,
    ]
    passthrough_columns = [name for name in columns if name not in _DERIVED_COLUMNS]
    return list(
        dict.fromkeys(
            [*CLEAN_KEYS, "capture_id", *validated_columns, *passthrough_columns]
        )
    )


def clean_frames(
    packets_df: DataFrame, columns: Sequence[str], keep_sensor_faults: bool = False
) -> DataFrame:
    """Pair each frame's first-captured telemetry packet with its first-captured lap packet.

    A pair is kept if its session time is valid, all its floats are finite and the car is past the
    start line. `columns` may contain packet fields (header fields come from the telemetry packet),
    `session_ms`, `telemetry_capture_id` or `lap_capture_id`. `keep_sensor_faults` allows
    non-finite floats in the telemetry packet.

    Uses an aggregation instead of a join, so partial aggregation merges a frame's two packets and
    any duplicates before the shuffle.
    """
    is_telemetry = col("is_telemetry")
    sensor_columns = () if keep_sensor_faults else TELEMETRY.float_names
    is_valid_telemetry = to_session_ms().isNotNull() & all_finite(sensor_columns)
    is_valid_lap = is_on_lap() & all_finite(LAP_STATE.float_names)
    flagged_df = packets_df.withColumns(
        {
            "telemetry_capture_id": when(is_telemetry, col("capture_id")),
            "lap_capture_id": when(~is_telemetry, col("capture_id")),
            "session_ms": to_session_ms(),
            "_sound": when(is_telemetry, is_valid_telemetry).otherwise(is_valid_lap),
        }
    )

    def first_captured(name: str) -> Column:
        is_lap_column = name in (*LAP_STATE.names, "lap_capture_id")
        return min_by(
            name, "lap_capture_id" if is_lap_column else "telemetry_capture_id"
        ).alias(name)

    is_valid_pair = min_by("_sound", "telemetry_capture_id") & min_by(
        "_sound", "lap_capture_id"
    )
    agg_exprs = [
        first_captured(name)
        for name in dict.fromkeys(columns)
        if name not in CLEAN_KEYS
    ]
    pairs_df = flagged_df.groupBy(*CLEAN_KEYS).agg(
        is_valid_pair.alias("_sound"), *agg_exprs
    )
    return pairs_df.where("_sound").drop("_sound")


def drop_rewound_frames(frames_df: DataFrame) -> DataFrame:
    """Drop clean frames that were superseded by a rewind.

    A frame is superseded if a later frame in its session has an equal or lower `frame_id`.
    `frames_df` is scanned twice, so it should be materialized.
    """
    reverse_order = -col("overall_frame_id")
    annotated_df = with_preceding_aggregate(
        frames_df, ["session_uid"], reverse_order, F.min, "frame_id", "_lowest_later"
    )
    return annotated_df.where("_lowest_later IS NULL OR _lowest_later > frame_id").drop(
        "_lowest_later"
    )


def detect_rewinds(packets_df: DataFrame) -> DataFrame:
    """Return one row per rewind, with the number of frames and the time it rolled back.

    `packets_df` is the output of `frame_packets` with the `REWIND_INPUTS` columns.

    A rewind decreases `frame_id` while `overall_frame_id` keeps increasing, so the offset between
    them grows by `undone_frames`. Every packet header carries this offset, so detection also works
    with sparse sampling and before the start line.

    Each row describes the first frame received after the rewind, and the `from_` columns describe
    the last frame before it. Values from a lost packet are null. `undone_ms` is the decrease in
    session time between the two frames, and is negative if more time elapsed in the gap than was
    rewound. Multiple rewinds within one gap are reported as one.
    """

    def first_non_null(name: str) -> Column:
        return min_by(name, when(col(name).isNotNull(), col("capture_id"))).alias(name)

    timed_df = packets_df.withColumn("session_ms", to_session_ms())
    frames_df = timed_df.groupBy(*CLEAN_KEYS).agg(
        *map(first_non_null, _REWIND_STATE_COLUMNS)
    )
    frame_offset = col("overall_frame_id") - col("frame_id")
    lag_columns = {f"from_{name}": name for name in _REWIND_STATE_COLUMNS}
    return (
        with_previous(
            frames_df,
            ["session_uid"],
            "overall_frame_id",
            was_behind=frame_offset,
            **lag_columns,
        )
        .where(frame_offset > col("was_behind"))
        .select(
            *CLEAN_KEYS,
            *lag_columns,
            *_REWIND_STATE_COLUMNS,
            (col("from_session_ms") - col("session_ms")).alias("undone_ms"),
            (frame_offset - col("was_behind")).alias("undone_frames"),
        )
    )


def with_latest_lap_state(telemetry_df: DataFrame, laps_df: DataFrame) -> DataFrame:
    """As-of join each telemetry row to the latest lap state at or before its `overall_frame_id`.

    `frames_behind` is the age of that state in frames. The as-of lookup runs over distinct frames,
    and telemetry is then added with a salted join to avoid skew from frames with many packets.
    `telemetry_df` is scanned twice, so it should be materialized.
    """
    state_columns = [name for name in laps_df.columns if name in LAP_STATE.names]
    frames_df = (
        laps_df.unionByName(telemetry_df.select(*CLEAN_KEYS), allowMissingColumns=True)
        .groupBy(*CLEAN_KEYS)
        .agg(
            *(
                min_by(name, "capture_id").alias(name)
                for name in ["capture_id", *state_columns]
            )
        )
    )
    # overall_frame_id is the first struct field, so max() returns the latest state.
    current_state = when(
        col("capture_id").isNotNull(), struct("overall_frame_id", *state_columns)
    )
    states_df = with_preceding_aggregate(
        frames_df, ["session_uid"], "overall_frame_id", F.max, current_state, "_earlier"
    )
    states_df = states_df.select(
        *CLEAN_KEYS, coalesce(current_state, "_earlier").alias("_state")
    )
    frames_behind = col("overall_frame_id") - col("_state.overall_frame_id")
    return join_skewed(
        telemetry_df, states_df, ["overall_frame_id", "session_uid"], "left"
    ).select(
        *telemetry_df.columns,
        frames_behind.alias("frames_behind"),
        *(f"_state.{name}" for name in state_columns),
    )
