"""Read-only queries on the named tables of an existing lake. The raw capture is never read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from laplake.frames import explore, gold
from laplake.frames.silver import LAP_KEYS
from laplake.functions.clocks import clock, to_session_ms
from laplake.functions.numbers import integer_divide
from laplake.plans.telemetry import FOLDERS, GOLD, SILVER
from laplake.sources import files
from laplake.sources.lake import Lake

Session = str | int | None


def open_lake(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    database: str | None = None,
    locations: Mapping[str, str] | None = None,
) -> Lake:
    """Register the telemetry tables written by an earlier run so that they can be read by name."""
    lake = Lake(spark, root, fmt, database, locations)
    existing_tables = [
        name
        for name in FOLDERS
        if files.exists(spark, lake.location(name, FOLDERS[name]))
    ]
    if not existing_tables:
        raise FileNotFoundError(f"no telemetry tables lie in {lake.root}")
    for name in existing_tables:
        lake.attach(name, FOLDERS[name])
    return lake


def compact_features(lake: Lake, session_uid: Session = None) -> DataFrame:
    """Return speed, pedal inputs, times and lap progress for plotting."""
    return gold.compact_features(
        gold.filter_by_session(lake.table(SILVER), session_uid)
    )


def lap_slice(lake: Lake, lap_num: int, session_uid: Session = None) -> DataFrame:
    """Return the gold rows for one lap number."""
    return gold.filter_by_lap(
        gold.filter_by_session(lake.table(GOLD), session_uid), lap_num
    )


def laps_per_session(lake: Lake, session_uid: Session = None) -> DataFrame:
    """Count the laps per session in the silver table."""
    return explore.laps_per_session(
        gold.filter_by_session(lake.table(SILVER), session_uid)
    )


def samples_per_second(lake: Lake, session_uid: Session = None) -> DataFrame:
    """Count the samples in each second of every lap."""
    return explore.count_samples_per_second(
        gold.filter_by_session(lake.table(SILVER), session_uid)
    )


def timeline(lake: Lake, session_uid: Session = None) -> DataFrame:
    """Return each session's labelled frames as a time series over session time."""
    return explore.build_session_timelines(
        gold.filter_by_session(lake.table(SILVER), session_uid)
    )


def lap_overview(lake: Lake, session_uid: Session = None) -> DataFrame:
    """Return each lap's label, session time range and sampling statistics."""
    labels = (
        gold.filter_by_session(lake.table(GOLD), session_uid)
        .groupBy(*LAP_KEYS)
        .agg(count("*").alias("gold_rows"), F.max("target_lap_s").alias("target_lap_s"))
    )
    per_second_stats = (
        gold.filter_by_session(lake.table(SILVER), session_uid)
        .groupBy(*LAP_KEYS, integer_divide("lap_ms", 1000).alias("second"))
        .agg(
            count("*").alias("samples"),
            F.min(to_session_ms()).alias("first_ms"),
            F.max(to_session_ms()).alias("last_ms"),
        )
    )
    sampling_aggs = {
        "first_clock": clock(F.min("first_ms")),
        "last_clock": clock(F.max("last_ms")),
        "sampled_seconds": count("*"),
        "empty_seconds": F.max("second") - F.min("second") + 1 - count("*"),
        "min_samples": F.min("samples"),
        "max_samples": F.max("samples"),
    }
    lap_stats = per_second_stats.groupBy(*LAP_KEYS).agg(
        *(expr.alias(name) for name, expr in sampling_aggs.items())
    )
    # Lap numbers are 8-bit, so each window partition has at most 256 rows.
    session_laps = (
        count("*").over(Window.partitionBy("session_uid")).alias("session_laps")
    )
    return labels.join(lap_stats, list(LAP_KEYS)).select(
        *labels.columns, session_laps, *sampling_aggs
    )
