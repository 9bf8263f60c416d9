"""Exploratory views of silver and gold data: sorting, downsampling and sampling rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id, struct

from laplake.frames.gold import (
    build_gold_features,
    get_silver_input_columns,
    with_lap_target,
)
from laplake.frames.silver import LAP_KEYS
from laplake.functions.clocks import clock, format_seconds_as_clock, to_session_ms
from laplake.functions.numbers import ms_to_seconds, integer_divide
from laplake.operators.ranking import sort_and_rank

LAP_ORDER = (*LAP_KEYS, "lap_s")
_TIMELINE_COLUMNS = (
    "lap_num",
    "lap_clock",
    "speed",
    "throttle_pct",
    "brake_pct",
    "target_lap_s",
)
TIMELINE_INPUTS = tuple(
    get_silver_input_columns(["session_time_s", *_TIMELINE_COLUMNS])
)


def sort_by_lap_order(df: DataFrame) -> DataFrame:
    """Sort rows by session ID (as a string), lap number and lap time."""
    # Salt the sort key with the partition ID so a heavily skewed key can be split across tasks.
    salted_df = df.withColumn("_source", spark_partition_id())
    return salted_df.orderBy(*LAP_ORDER, "_source").drop("_source")


def rank_by_lap_order(silver_df: DataFrame) -> DataFrame:
    """Sort materialized silver rows in lap order, adding `lap_s`, the label and `sort_rank`."""
    timed_df = silver_df.withColumn("lap_s", ms_to_seconds("lap_ms"))
    return sort_and_rank(timed_df, [], LAP_ORDER, "sort_rank", with_lap_target)


def build_session_timelines(silver_df: DataFrame) -> DataFrame:
    """Build gold features from materialized silver, ranked by session time within each session."""
    timed_df = silver_df.select(*TIMELINE_INPUTS).withColumn("_ms", to_session_ms())
    ranked_df = sort_and_rank(
        timed_df, ["session_uid"], ["_ms"], "timeline_rank", with_lap_target
    )
    columns = ["session_uid", "timeline_rank", "session_clock", *_TIMELINE_COLUMNS]
    return build_gold_features(
        ranked_df.withColumn("session_clock", clock("_ms")), columns
    )


def laps_per_session(silver_df: DataFrame) -> DataFrame:
    """Count the distinct laps in each session."""
    return silver_df.groupBy("session_uid").agg(count_distinct("lap_num").alias("laps"))


def count_samples_per_second(
    silver_df: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count rows per lap and whole second of lap time, sorted by session, lap and second.

    Seconds with no samples are omitted. `weight` names a column holding the number of rows that
    each input row represents.
    """
    return (
        silver_df.groupBy(*LAP_KEYS, integer_divide("lap_ms", 1000).alias("second"))
        .agg((F.sum(weight) if weight else count("*")).alias("samples"))
        .orderBy(*LAP_KEYS, "second")
        .select(
            *LAP_KEYS,
            format_seconds_as_clock("second").alias("clock_second"),
            "samples"
        )
    )


def downsample_laps(silver_df: DataFrame, every_ms: int = 1000) -> DataFrame:
    """Keep the earliest distance reading per lap and interval, indexed by `lap_second`."""
    if every_ms < 1:
        raise ValueError("every_ms must be at least 1")
    return (
        silver_df.groupBy(
            *LAP_KEYS, integer_divide("lap_ms", every_ms).alias("lap_second")
        )
        .agg(F.min(struct("lap_ms", "frame_id", "lap_distance_m")).alias("earliest"))
        .select(*LAP_KEYS, "lap_second", "earliest.*")
        .withColumn("lap_clock", clock("lap_ms"))
    )
