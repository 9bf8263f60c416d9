"""Features for the lap-time models, and train/test splits grouped by session."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    substring,
    when,
)

from laplake.frames.clean import CLEAN_KEYS
from laplake.frames.gold import build_gold_from_capture
from laplake.frames.silver import LAP_KEYS
from laplake.functions.numbers import all_finite, as_percent, integer_divide
from laplake.operators.lookup import join_skewed
from laplake.operators.sequences import with_previous
from laplake.sources.scratch import materialize_step

FEATURES = (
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
)
LABEL = "target_lap_s"
EXAMPLE_COLUMNS = (*LAP_KEYS, *FEATURES, LABEL)
ROLLING_INPUTS = ("lap_num", "lap_ms", "speed", "throttle", "brake")

FOLDS = 5


def select_examples(gold: DataFrame) -> DataFrame:
    """Select the gold rows whose features are all finite as training examples."""
    return gold.select(*EXAMPLE_COLUMNS).where(all_finite(FEATURES))


def examples_from_capture(capture: DataFrame) -> DataFrame:
    """Build examples from a capture, materialized because every model makes several passes."""
    return materialize_step(
        capture.sparkSession,
        lambda: select_examples(build_gold_from_capture(capture, EXAMPLE_COLUMNS)),
    )


def fold_id() -> Column:
    """Return a row's fold, derived from its session id.

    Frames of one lap share their label, so splitting a session would leak it into the test set.
    """
    return substring("session_uid", -1, 1).cast("int") % FOLDS


def is_held_out() -> Column:
    """Return whether a row belongs to the test fold (one fifth of the sessions)."""
    return fold_id() == 0


def rolling_features(frames: DataFrame, window_ms: int = 5000) -> DataFrame:
    """Compute rolling features over each clean frame's trailing `window_ms`, bounds inclusive.

    A sliding window would put a whole lap in one task and rescan the window for every row. Instead,
    lap time is split into buckets of one window's length. Each window is then a prefix of its own
    bucket plus a suffix of the previous one, and both are running aggregates. Frames are
    pre-aggregated per millisecond, which bounds the bucket size. `frames` is read twice, so it
    should be materialized.
    """
    sum_exprs = {
        "frames": lit(1),
        "speeds": col("speed"),
        "throttles": as_percent("throttle"),
    }
    per_ms = (
        frames.groupBy(*LAP_KEYS, "lap_ms")
        .agg(
            F.max("brake").alias("brake"),
            *(F.sum(c).alias(name) for name, c in sum_exprs.items()),
        )
        .withColumn("is_own", explode(lit([True, False])))
        .withColumn(
            "span", integer_divide("lap_ms", window_ms) + (~col("is_own")).cast("int")
        )
        .withColumn("offset", col("lap_ms") % window_ms)
    )
    bucket_window = Window.partitionBy("span", *LAP_KEYS)

    def partial_aggregates(agg_fn, name: str) -> tuple[Column, Column]:
        current = when(col("is_own"), col(name))
        previous = when(~col("is_own"), col(name))
        return (
            agg_fn(current).over(bucket_window.orderBy("offset")),
            agg_fn(previous).over(bucket_window.orderBy(desc("offset"))),
        )

    def rolling_sum(name: str) -> Column:
        current, previous = partial_aggregates(F.sum, name)
        return current + coalesce(previous, lit(0))

    rolling_stats = per_ms.select(
        *LAP_KEYS,
        "lap_ms",
        "is_own",
        *(rolling_sum(name).alias(name) for name in sum_exprs),
        as_percent(greatest(*partial_aggregates(F.max, "brake"))).alias(
            "max_brake_pct"
        ),
    ).where("is_own")

    # A frozen lap clock puts many frames on a single join key, which skews this join.
    base_frames = frames.select(*CLEAN_KEYS, "lap_num", "lap_ms", "speed")
    enriched = join_skewed(base_frames, rolling_stats, ["lap_ms", *LAP_KEYS])
    return with_previous(
        enriched, LAP_KEYS, "overall_frame_id", previous_speed="speed"
    ).select(
        *CLEAN_KEYS,
        "lap_num",
        col("frames").alias("window_frames"),
        (col("speeds") / col("frames")).alias("mean_speed"),
        (col("throttles") / col("frames")).alias("mean_throttle_pct"),
        "max_brake_pct",
        (col("speed") - col("previous_speed")).alias("speed_change"),
    )
