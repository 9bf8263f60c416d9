"""Streaming jobs that monitor the recording rigs."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from laplake.packets.layouts import LAP_STATE, TELEMETRY
from laplake.packets.screening import has_type, validate_packets
from laplake.sources.loads import UpsertTable
from laplake.sources.scratch import checkpoint
from laplake.streaming.job import StreamJob


class PacketRate(StreamJob):
    """Counts records per rig and minute: total, by packet type, invalid and late-arriving."""

    SCHEMA = """
        rig_id long, minute_start timestamp_ntz, line_count long, telemetry_packets long,
        lap_packets long, bad_lines long, late_lines long
    """
    KEYS = ("rig_id", "minute_start")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        late_after_s: int = 600,
        fmt: str = "parquet",
    ):
        super().__init__(spark, root, fmt)
        self.late_after = datetime.timedelta(seconds=late_after_s)
        self._table = UpsertTable(spark, root, self.SCHEMA, self.KEYS, fmt)

    def apply(self, capture_df: DataFrame, batch_id: int) -> None:
        is_valid = col("reason").isNull()
        is_late = col("landed_at") > col("captured_at") + lit(self.late_after)
        updates_df = (
            validate_packets(capture_df)
            .groupBy(
                "rig_id",
                F.window("captured_at", "1 minute")["start"].alias("minute_start"),
            )
            .agg(
                count("*").alias("line_count"),
                count_if(is_valid & has_type(TELEMETRY.packet_id)).alias(
                    "telemetry_packets"
                ),
                count_if(is_valid & has_type(LAP_STATE.packet_id)).alias("lap_packets"),
                count_if(~is_valid).alias("bad_lines"),
                count_if(is_late).alias("late_lines"),
            )
        )
        self._table.merge(checkpoint(updates_df), batch_id, self._combine)

    def read(self) -> DataFrame:
        return self._table.read()

    def _combine(self, df: DataFrame) -> DataFrame:
        count_columns = [name for name in df.columns if name not in self.KEYS]
        return df.groupBy(*self.KEYS).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )


class RigActivity(StreamJob):
    """Tracks each rig's continuous recording periods. A late record can extend one or merge two.

    Stored periods are split at midnight, so groups stay bounded even for a rig that never stops and
    a batch rewrites only the affected rig and day keys. `read` merges periods across midnight.
    """

    SCHEMA = """
        rig_id long, started_at timestamp_ntz, ended_at timestamp_ntz, line_count long, day date
    """
    KEYS = ("rig_id", "day")

    def __init__(
        self, spark: SparkSession, root: str, max_gap_s: int = 10, fmt: str = "parquet"
    ):
        super().__init__(spark, root, fmt)
        self.max_gap_s = max_gap_s
        self._max_gap = lit(datetime.timedelta(seconds=max_gap_s))
        self._table = UpsertTable(spark, root, self.SCHEMA, self.KEYS, fmt)

    def apply(self, capture_df: DataFrame, batch_id: int) -> None:
        # Records in the same tumbling window of `max_gap_s` seconds always belong to one period.
        time_window = F.window("captured_at", f"{self.max_gap_s} seconds").alias("slot")
        day = col("captured_at").cast("date").alias("day")
        intervals_df = capture_df.groupBy("rig_id", day, time_window).agg(
            F.min("captured_at").alias("started_at"),
            F.max("captured_at").alias("ended_at"),
            count("*").alias("line_count"),
        )
        updates_df = checkpoint(intervals_df.drop("slot"))
        self._table.merge(updates_df, batch_id, lambda df: self._join_up(df, self.KEYS))

    def read(self) -> DataFrame:
        periods_df = self._table.read()
        is_near_midnight = (
            (col("started_at") - self._max_gap).cast("date") < col("day")
        ) | ((col("ended_at") + self._max_gap).cast("date") > col("day"))
        overnight_df = self._join_up(periods_df.where(is_near_midnight), ["rig_id"])
        return periods_df.where(~is_near_midnight).drop("day").unionByName(overnight_df)

    def _join_up(self, intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge each key's intervals that overlap or are at most `max_gap_s` seconds apart."""
        window = Window.partitionBy(*keys).orderBy("started_at")
        prev_max_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_period = when(
            col("started_at") <= prev_max_end + self._max_gap, 0
        ).otherwise(1)
        return (
            intervals_df.withColumn("starts", is_new_period)
            .withColumn("period", F.sum("starts").over(window))
            .groupBy(*keys, "period")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("line_count").alias("line_count"),
            )
            .drop("period")
        )
