"""Entry points that run the telemetry jobs on a data directory.

Tables are written to a scratch lake unless a lake is passed in. Queries that only read silver or
gold reuse those tables if the given lake already has them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from laplake.frames.gold import DEFAULT_TRACK_M
from laplake.frames.silver import LAP_KEYS
from laplake.plans import incremental, stored, telemetry
from laplake.sources.lake import Lake
from laplake.sources.loads import LOAD_COLUMN, split_by_load
from laplake.sources.scratch import create_scratch_folder
from laplake.sources.tables import packet_capture

# The long session used by default for seasonality analysis.
STUDY_SESSION = "17406128359920471803"


def capture_quarantine(
    spark: SparkSession, data_dir: str, strict: bool = False, lake: Lake | None = None
) -> DataFrame:
    """Build and return the quarantine table of undecodable rows and their rejection reasons."""
    lake = lake or Lake.scratch(spark)
    telemetry.quarantine_bad_rows(lake, packet_capture(spark, data_dir), strict)
    return lake.table(telemetry.QUARANTINE).drop("captured_at", "landed_at")


def silver_to_gold(
    spark: SparkSession,
    data_dir: str,
    track_m: float = DEFAULT_TRACK_M,
    lake: Lake | None = None,
) -> DataFrame:
    """Build and return the gold table: each matched frame's features, labelled with its lap time."""
    return telemetry.build_gold(_lake_with_silver(spark, data_dir, lake), track_m)


def gold_lap_slice(
    spark: SparkSession, data_dir: str, lap_num: int = 9, lake: Lake | None = None
) -> DataFrame:
    """Return the gold rows for one lap number across all sessions."""
    return stored.lap_slice(_lake_with_gold(spark, data_dir, lake), lap_num)


def session_features(
    spark: SparkSession,
    data_dir: str,
    session_uid: str = STUDY_SESSION,
    lake: Lake | None = None,
) -> DataFrame:
    """Return one session's gold features and session time from a view over the silver table."""
    return telemetry.publish_session(
        _lake_with_silver(spark, data_dir, lake), session_uid
    )


def stored_lake_exploration(
    spark: SparkSession,
    data_dir: str,
    session_uid: str | None = None,
    lake: Lake | None = None,
) -> DataFrame:
    """Return each lap's label, session time range and sampling rate from the stored tables."""
    return stored.lap_overview(_lake_with_gold(spark, data_dir, lake), session_uid)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a silver table week by week and return each pair with the week that completed it."""
    columns = [
        "session_uid",
        "frame_id",
        "speed",
        "lap_num",
        "lap_ms",
        "lap_distance_m",
    ]
    silver = incremental.IncrementalSilver(
        spark, create_scratch_folder(spark, "silver"), columns
    )
    for capture, load_id in incremental.weekly_loads(packet_capture(spark, data_dir)):
        silver.apply(capture, load_id)
    load_week = incremental.load_week_start(col(LOAD_COLUMN)).alias("load_week")
    return silver.read().select(*incremental.PAIR_ID_COLUMNS, load_week, *columns)


def gold_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a gold table week by week and summarize its laps. Each must end up with one label."""
    gold = incremental.IncrementalGold(spark, create_scratch_folder(spark, "gold"))
    for silver, load_id in split_by_load(
        incremental.silver_by_week(packet_capture(spark, data_dir))
    ):
        gold.apply(silver, load_id)
    return (
        gold.read()
        .groupBy(*LAP_KEYS)
        .agg(
            count("*").alias("gold_rows"),
            F.min("target_lap_s").alias("min_target_s"),
            F.max("target_lap_s").alias("max_target_s"),
            incremental.load_week_start(F.min(LOAD_COLUMN)).alias("first_week"),
            incremental.load_week_start(F.max(LOAD_COLUMN)).alias("last_week"),
        )
    )


def _lake_with_silver(spark: SparkSession, data_dir: str, lake: Lake | None) -> Lake:
    lake = lake or Lake.scratch(spark)
    if not lake.has(telemetry.SILVER):
        telemetry.build_silver(lake, packet_capture(spark, data_dir))
    return lake


def _lake_with_gold(spark: SparkSession, data_dir: str, lake: Lake | None) -> Lake:
    lake = _lake_with_silver(spark, data_dir, lake)
    if not lake.has(telemetry.GOLD):
        telemetry.build_gold(lake)
    return lake
