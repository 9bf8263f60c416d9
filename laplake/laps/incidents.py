"""Detect incidents that make a lap a poor training example: spins, excursions, sensor faults."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    lag,
    least,
    lit,
    max_by,
    min_by,
    percentile,
    rint,
    struct,
    when,
)

from laplake.frames.silver import LAP_KEYS
from laplake.functions.numbers import as_double, as_percent, ms_per_metre
from laplake.operators.lookup import join_lookup, with_group_aggregates
from laplake.operators.sequences import with_preceding_aggregate, with_previous
from laplake.packets.layouts import LONGEST_TRACK_M, wheel_columns
from laplake.packets.sensors import PLAUSIBLE_RANGES, is_plausible
from laplake.sources.scratch import checkpoint, materialize

INCIDENT_INPUTS = (
    "lap_num",
    "lap_ms",
    "lap_distance_m",
    "lap_invalid",
    "pit_status",
    "safety_car_delta",
    *PLAUSIBLE_RANGES,
    *wheel_columns("wheel_surface"),
)

_ORDER_COLUMN = "overall_frame_id"
_LOCATION_KEYS = ("venue", "cell")


@dataclass(frozen=True)
class IncidentThresholds:
    """Thresholds for how far a frame must deviate from the baseline to count as an incident."""

    cell_m: int = 25
    """Grid cell size for the driving baseline."""
    min_laps: int = 3
    """Minimum laps in a cell to use their median as the baseline; otherwise the fastest is used."""
    slow_share: float = 0.55
    """An abnormally slow frame must be below this fraction of the cell's baseline speed."""
    slow_spreads: float = 2.0
    """An abnormally slow frame must also be over this many interquartile ranges below baseline."""
    steer_gap: float = 0.6
    """Steering is abnormal if it deviates from the cell's baseline by more than this."""
    track_surfaces: tuple[int, ...] = (0, 1)
    """Surface codes that count as on track: tarmac and kerb."""
    wheels_off: int = 3
    """Minimum number of wheels on another surface for the car to count as off track."""
    start_m: int = 200
    """Distance into lap 1 within which low speed is expected after a standing start."""


def detect_incidents(
    frames: DataFrame, thresholds: IncidentThresholds = IncidentThresholds()
) -> DataFrame:
    """Return one row per incident, given clean frames with `track_m` (null for unknown tracks).

    An incident is a run of consecutive abnormal frames. Its `kind` is one of:

    - `sensor_fault`: a channel reports an implausible value, or NaN if the frames were cleaned with
      `keep_sensor_faults`. These frames don't split a surrounding spin.
    - `spin`: the car is far slower than the baseline for that location, reverses, or deviates far
      from the baseline steering. Pit lane, safety car and standing start frames are exempt.
      Adjacent off-track frames are merged into the spin.
    - `off_track`: the car leaves the track without spinning.
    - `unsampled`: the game invalidates a lap that has no off-track frame, so the excursion
      occurred between two frames. Only this kind relies on the game's flag.
    - `not_judged`: all of a lap's frames at locations that no other lap covers. A spin there
      would go undetected.

    The baseline is computed per track from all its laps. A session on an unknown track is
    compared with its own laps. `time_lost_ms` is the time lost against the baseline from the last
    frame before a spin or an excursion to the first one after; a short cut can make it negative.
    `game_flagged` indicates whether the game had invalidated the lap.
    """
    labelled = materialize(
        _label_frames(materialize(_check_frames(frames, thresholds)), thresholds)
    )
    is_faulty = col("faulty_channel").isNotNull()
    is_driving_anomaly = col("is_spinning") | col("is_off_track")
    frames_by_cause = {
        "driving": _find_abnormal_runs(
            labelled.where(is_driving_anomaly | ~is_faulty), is_driving_anomaly
        ),
        "sensor_fault": _find_abnormal_runs(labelled, is_faulty),
        "unsampled": labelled.where("is_unsampled"),
        "not_judged": labelled.where("is_unjudged"),
    }
    incident_frames = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (df.withColumn("cause", lit(cause)) for cause, df in frames_by_cause.items()),
    )

    def mask_trailing(name: str) -> Column:
        return when(~col("follows_run").eqNullSafe(True), col(name))

    is_driving = col("cause") == "driving"
    kind = when(~is_driving, col("cause")).when(
        bool_or(mask_trailing("is_spinning")), "spin"
    )
    incidents = incident_frames.groupBy(*LAP_KEYS, "cause", "run").agg(
        kind.otherwise("off_track").alias("kind"),
        count(mask_trailing(_ORDER_COLUMN)).alias("frames"),
        F.min(mask_trailing(_ORDER_COLUMN)).alias("first_overall_frame_id"),
        F.max(mask_trailing(_ORDER_COLUMN)).alias("last_overall_frame_id"),
        min_by("lap_distance_m", mask_trailing(_ORDER_COLUMN)).alias("start_m"),
        max_by("lap_distance_m", mask_trailing(_ORDER_COLUMN)).alias("end_m"),
        (F.max(mask_trailing("lap_ms")) - F.min(mask_trailing("lap_ms"))).alias(
            "duration_ms"
        ),
        avg(mask_trailing("speed")).alias("mean_speed"),
        avg(mask_trailing("normal_speed")).alias("normal_speed"),
        when(is_driving, F.sum("step_loss_ms")).alias("time_lost_ms"),
        when(~is_driving, F.min(mask_trailing("faulty_channel"))).alias(
            "faulty_channel"
        ),
        bool_or(mask_trailing("is_off_track")).alias("left_track"),
        (F.max(mask_trailing("lap_invalid")) > 0).alias("game_flagged"),
    )
    # Incidents with different causes can start on the same frame, so break ties by cause.
    cause_no = array_position(lit([*frames_by_cause]), col("cause"))
    sort_key = col("first_overall_frame_id") * len(frames_by_cause) + cause_no
    ranked = with_preceding_aggregate(
        checkpoint(incidents), LAP_KEYS, sort_key, F.sum, lit(1), "earlier"
    )
    incident_no = (coalesce("earlier", lit(0)) + 1).cast("int").alias("incident_no")
    return ranked.select(
        *LAP_KEYS, incident_no, *incidents.drop(*LAP_KEYS, "cause", "run").columns
    )


def _find_abnormal_runs(frames: DataFrame, is_abnormal: Column) -> DataFrame:
    """Return each run of consecutive abnormal frames, plus the trailing frame that follows it.

    `run` is the ID of the run's first frame. `step_loss_ms` is the time lost since the previous
    frame, or null across a rewind.
    """
    lag_columns = {
        "was_abnormal": is_abnormal,
        "previous_delay_ms": "delay_ms",
        "previous_ms": "lap_ms",
    }
    was_abnormal = col("was_abnormal").eqNullSafe(True)
    run_frames = materialize(
        with_previous(frames, LAP_KEYS, _ORDER_COLUMN, **lag_columns)
        .where(is_abnormal | was_abnormal)
        .select(
            *frames.columns,
            when(~was_abnormal, col(_ORDER_COLUMN)).alias("opens"),
            (~is_abnormal).alias("follows_run"),
            expr(
                "if(lap_ms >= previous_ms, delay_ms - previous_delay_ms, NULL) AS step_loss_ms"
            ),
        )
    )
    with_run_start = with_preceding_aggregate(
        run_frames, LAP_KEYS, _ORDER_COLUMN, F.max, "opens", "opened"
    )
    return with_run_start.withColumn("run", coalesce("opens", "opened"))


def _label_frames(
    checked_frames: DataFrame, thresholds: IncidentThresholds
) -> DataFrame:
    """Label each frame against the driving baseline. `delay_ms` is its delay to a baseline lap."""
    first_invalid_frame = F.min(when(col("lap_invalid") > 0, col(_ORDER_COLUMN)))
    unexplained_frame = when(
        (first_invalid_frame > F.min(_ORDER_COLUMN)) & ~bool_or("is_off_track"),
        first_invalid_frame,
    )
    with_baseline = join_lookup(
        with_group_aggregates(
            checked_frames, LAP_KEYS, unexplained_frame.alias("unexplained_frame")
        ),
        _compute_driving_baseline(checked_frames, thresholds),
        _LOCATION_KEYS,
        "left",
    )

    speed_deficit = col("normal_speed") - col("speed")
    is_slow = (col("speed") < col("normal_speed") * thresholds.slow_share) & (
        speed_deficit > col("speed_spread") * thresholds.slow_spreads
    )
    is_steer_outlier = F.abs(col("steer") - col("normal_steer")) > thresholds.steer_gap
    has_baseline = coalesce("laps", lit(0)) > 1
    is_eligible = col("is_racing") & col("faulty_channel").isNull()
    is_spinning = is_eligible & (
        has_baseline & (is_slow | is_steer_outlier) | col("is_reversing")
    )
    centre_offset_m = (
        as_double("lap_distance_m") - (col("cell") + 0.5) * thresholds.cell_m
    )
    baseline_ms = col("normal_ms") + centre_offset_m * ms_per_metre("normal_speed")
    return with_baseline.select(
        *LAP_KEYS,
        *(_ORDER_COLUMN, "lap_ms", "lap_distance_m", "lap_invalid"),
        *("speed", "normal_speed", "faulty_channel", "is_off_track"),
        is_spinning.alias("is_spinning"),
        (is_eligible & ~has_baseline & ~col("is_off_track")).alias("is_unjudged"),
        col(_ORDER_COLUMN).eqNullSafe(col("unexplained_frame")).alias("is_unsampled"),
        (col("lap_ms") - baseline_ms).alias("delay_ms"),
    )


def _compute_driving_baseline(
    checked_frames: DataFrame, thresholds: IncidentThresholds
) -> DataFrame:
    """Compute each location's lap count and baseline speed, speed IQR, steering and elapsed time.

    Laps are weighted equally at each location; otherwise a spinning car, which records more frames
    there, would dominate the baseline. Rounding leaves at most 401 distinct values per channel,
    which bounds the memory used by the exact percentiles.
    """
    per_lap = (
        checked_frames.where(
            "is_racing AND NOT is_off_track AND faulty_channel IS NULL"
        )
        .groupBy(*_LOCATION_KEYS, *LAP_KEYS)
        .agg(
            rint(avg("speed")).cast("int").alias("speed"),
            rint(avg(as_percent("steer"))).cast("int").alias("steer_pct"),
        )
    )
    has_enough_laps = count("*") >= thresholds.min_laps
    fastest = F.max(struct("speed", "steer_pct"))
    q1, median, q3 = (percentile("speed", [0.25, 0.5, 0.75])[i] for i in range(3))
    steer_pct = when(has_enough_laps, F.median("steer_pct")).otherwise(
        fastest["steer_pct"]
    )
    baseline = per_lap.groupBy(*_LOCATION_KEYS).agg(
        count("*").alias("laps"),
        when(has_enough_laps, median).otherwise(fastest["speed"]).alias("normal_speed"),
        when(has_enough_laps, q3 - q1).otherwise(0).alias("speed_spread"),
        (steer_pct / 100).alias("normal_steer"),
    )
    cell_window = Window.partitionBy("venue").orderBy("cell")
    step_m = (col("cell") - lag("cell").over(cell_window)) * thresholds.cell_m
    step_speed = (col("normal_speed") + lag("normal_speed").over(cell_window)) / 2
    step_ms = coalesce(step_m * ms_per_metre(step_speed), lit(0))
    with_step_ms = baseline.withColumn("normal_ms", step_ms)
    return with_step_ms.withColumn("normal_ms", F.sum("normal_ms").over(cell_window))


def _check_frames(frames: DataFrame, thresholds: IncidentThresholds) -> DataFrame:
    """Derive each frame's location keys and the row-level flags that depend on no other frame."""
    venue = coalesce(
        concat(lit("track "), col("track_m").cast("string")), "session_uid"
    )
    distance = least(
        as_double("lap_distance_m"), coalesce("track_m", lit(LONGEST_TRACK_M))
    )
    is_standing_start = (col("lap_num") <= 1) & (distance < thresholds.start_m)
    is_racing = (
        (col("pit_status") == 0) & (col("safety_car_delta") == 0) & ~is_standing_start
    )
    wheels_off = sum(
        (~col(wheel).isin(*thresholds.track_surfaces)).cast("int")
        for wheel in wheel_columns("wheel_surface")
    )
    return frames.select(
        *LAP_KEYS,
        *(
            "overall_frame_id",
            "lap_ms",
            "lap_distance_m",
            "lap_invalid",
            "speed",
            "steer",
        ),
        venue.alias("venue"),
        floor(distance / thresholds.cell_m).cast("int").alias("cell"),
        is_racing.alias("is_racing"),
        ((col("gear") < 0) & (col("speed") > 0)).alias("is_reversing"),
        (wheels_off >= thresholds.wheels_off).alias("is_off_track"),
        _first_faulty_channel().alias("faulty_channel"),
    )


def _first_faulty_channel() -> Column:
    """Return the name of the first channel with an implausible value, or null if there is none.

    If several tyre pressures are implausible at once, the packet has the contiguous layout and its
    later fields were decoded incorrectly. That is not a sensor fault, so those fields are skipped.
    """
    pressure_columns = wheel_columns("tyre_pressure")
    is_layout_mismatch = (
        sum((~is_plausible([name])).cast("int") for name in pressure_columns) > 1
    )
    faults = []
    for name in PLAUSIBLE_RANGES:
        is_exempt = (
            is_layout_mismatch
            if name in ("engine_temp", *pressure_columns)
            else lit(False)
        )
        faults.append(when(~is_plausible([name]) & ~is_exempt, name))
    return coalesce(*faults)
