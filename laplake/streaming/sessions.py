"""Streaming jobs that maintain each session's lap labels and latest state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, lit, struct, when

from laplake.frames.silver import LAP_KEYS, is_on_lap
from laplake.functions.numbers import ms_to_seconds
from laplake.packets.decoding import frame_packets, lap_states
from laplake.sources.loads import UpsertTable
from laplake.sources.scratch import checkpoint
from laplake.streaming.job import StreamJob


class LapTargets(StreamJob):
    """Tracks each lap's packet count and maximum elapsed time, and whether a later lap has started."""

    SCHEMA = """
        session_uid string, lap_num int, packets long, target_lap_s double, is_closed boolean
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        super().__init__(spark, root, fmt)
        # Keyed by session, because a new lap also closes the session's earlier laps.
        self._table = UpsertTable(spark, root, self.SCHEMA, ["session_uid"], fmt)

    def apply(self, capture_df: DataFrame, batch_id: int) -> None:
        updates_df = (
            lap_states(capture_df, [*LAP_KEYS, "lap_ms", "lap_distance_m"])
            .where(is_on_lap())
            .groupBy(*LAP_KEYS)
            .agg(
                count("*").alias("packets"),
                ms_to_seconds(F.max("lap_ms")).alias("target_lap_s"),
            )
            .withColumn("is_closed", lit(False))
        )
        self._table.merge(checkpoint(updates_df), batch_id, self._combine)

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        laps_df = df.groupBy(*LAP_KEYS).agg(
            F.sum("packets").alias("packets"),
            F.max("target_lap_s").alias("target_lap_s"),
        )
        has_later_lap = col("lap_num") < F.max("lap_num").over(
            Window.partitionBy("session_uid")
        )
        return laps_df.withColumn("is_closed", has_later_lap)


class SessionState(StreamJob):
    """Tracks each session's latest telemetry and lap state, regardless of arrival order."""

    SCHEMA = """
        session_uid string,
        telemetry_frame long, speed int, gear int, engine_temp int, telemetry_capture_id long,
        lap_frame long, lap_num int, lap_ms long, car_position int, lap_capture_id long
    """
    TELEMETRY_CHANNELS = ("speed", "gear", "engine_temp")
    LAP_CHANNELS = ("lap_num", "lap_ms", "car_position")

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        super().__init__(spark, root, fmt)
        self._table = UpsertTable(spark, root, self.SCHEMA, ["session_uid"], fmt)

    def apply(self, capture_df: DataFrame, batch_id: int) -> None:
        channels = [*self.TELEMETRY_CHANNELS, *self.LAP_CHANNELS]
        columns = ["session_uid", "overall_frame_id", "capture_id", *channels]
        # Map each packet to a state row with nulls in the other packet type's columns.
        states_df = frame_packets(capture_df, columns).selectExpr(
            "session_uid",
            "if(is_telemetry, overall_frame_id, NULL) AS telemetry_frame",
            "if(is_telemetry, capture_id, NULL) AS telemetry_capture_id",
            "if(is_telemetry, NULL, overall_frame_id) AS lap_frame",
            "if(is_telemetry, NULL, capture_id) AS lap_capture_id",
            *channels,
        )
        updates_df = self._combine(states_df)
        self._table.merge(checkpoint(updates_df), batch_id, self._combine)

    def read(self) -> DataFrame:
        return self._table.read().drop("telemetry_capture_id", "lap_capture_id")

    def _combine(self, states_df: DataFrame) -> DataFrame:
        def get_latest_state(packet_type: str, channels: Sequence[str]) -> Column:
            frame = col(f"{packet_type}_frame")
            capture_id = col(f"{packet_type}_capture_id")
            # Invert the ID so that `max` breaks ties within a frame by earliest capture.
            state = struct(
                frame, bitwise_not(capture_id).alias("order"), capture_id, *channels
            )
            return F.max(when(frame.isNotNull(), state)).alias(packet_type)

        sessions_df = states_df.groupBy("session_uid").agg(
            get_latest_state("telemetry", self.TELEMETRY_CHANNELS),
            get_latest_state("lap", self.LAP_CHANNELS),
        )
        return sessions_df.select("session_uid", "telemetry.*", "lap.*").drop("order")
