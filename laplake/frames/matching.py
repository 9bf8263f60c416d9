"""Incrementally join telemetry and lap packets as new capture loads arrive."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from laplake.frames.silver import (
    apply_partitioned_by_frame,
    is_on_lap,
    get_required_packet_fields,
    build_silver_frames,
    split_by_type,
)
from laplake.functions.numbers import integer_divide
from laplake.operators.lookup import join_lookup
from laplake.packets.decoding import frame_packets
from laplake.packets.layouts import HEADER, LAP_STATE, TELEMETRY
from laplake.sources.loads import LOAD_COLUMN, AppendTable, KeyIndex, collect_load_ids
from laplake.sources.scratch import checkpoint

PAIR_ID_COLUMNS = ("telemetry_capture_id", "lap_capture_id")

# A segment covers about one minute of a session.
FRAMES_PER_SEGMENT = 4096
_SEGMENT_KEYS = ["session_uid", "segment"]


def build_storage_schema(columns: Iterable[str]) -> StructType:
    """Build a table schema for the given packet fields, silver columns and capture IDs."""
    column_types = {
        **{
            f.name: f.data_type
            for layout in (HEADER, TELEMETRY, LAP_STATE)
            for f in layout.fields
        },
        **dict.fromkeys(("capture_id", *PAIR_ID_COLUMNS, "segment"), LongType()),
        "session_clock": StringType(),
        "is_telemetry": BooleanType(),
    }
    return StructType([StructField(name, column_types[name]) for name in columns])


class FrameMatcher:
    """Builds silver rows incrementally, with no limit on how late a matching packet can arrive.

    Decoded packets are stored under `root`, with an index of the session segments in each load. A
    new load is decoded once and joined only against stored packets from the same segments, so its
    cost doesn't grow with session length. `columns` may contain silver columns or
    `PAIR_ID_COLUMNS`. With `once_per_line`, packets are deduplicated by capture ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Sequence[str],
        once_per_line: bool = False,
        fmt: str = "parquet",
    ):
        self.columns = list(columns)
        self.once_per_line = once_per_line
        telemetry_fields, lap_fields = get_required_packet_fields(
            c for c in columns if c not in PAIR_ID_COLUMNS
        )
        self._fields = list(
            dict.fromkeys(["capture_id", *telemetry_fields, *lap_fields])
        )
        packet_schema = build_storage_schema([*self._fields, "is_telemetry", "segment"])
        self._packets = AppendTable(spark, f"{root}/packets", packet_schema, fmt)
        self._index = KeyIndex(
            spark, f"{root}/segments", build_storage_schema(_SEGMENT_KEYS), fmt
        )

    def match(self, capture_df: DataFrame, load_id: int) -> DataFrame:
        """Ingest a load and return the packet pairs whose later packet belongs to it.

        Any load can be replayed, but a new load's ID must be higher than all previous IDs.
        """
        pairs_df = apply_partitioned_by_frame(
            self.take_in(capture_df, load_id), self._pairs
        )
        return pairs_df.where(greatest("telemetry_load", "lap_load") == load_id).select(
            *self.columns
        )

    def _pairs(self, packets_df: DataFrame, hot_keys_df: DataFrame | None) -> DataFrame:
        if self.once_per_line:
            packets_df = packets_df.groupBy(*self._fields, "is_telemetry").agg(
                F.min(LOAD_COLUMN).alias(LOAD_COLUMN)
            )
        telemetry_df, laps_df = (
            df.withColumnsRenamed(
                {"capture_id": f"{prefix}_capture_id", LOAD_COLUMN: f"{prefix}_load"}
            )
            for prefix, df in zip(("telemetry", "lap"), split_by_type(packets_df))
        )
        return build_silver_frames(
            telemetry_df,
            laps_df,
            [*self.columns, "telemetry_load", "lap_load"],
            hot_keys_df,
        )

    def take_in(self, capture_df: DataFrame, load_id: int) -> DataFrame:
        """Store a load's packets and return them with earlier packets from the same segments."""
        last_load_id = self._index.last_load()
        if (
            last_load_id is not None
            and load_id < last_load_id
            and not self._packets.has(load_id)
        ):
            raise ValueError(
                f"load {load_id} is new, but later loads have been matched without it"
            )
        decoded_df = (
            frame_packets(capture_df, self._fields)
            .where(col("is_telemetry") | is_on_lap())
            .withColumn("segment", integer_divide("frame_id", FRAMES_PER_SEGMENT))
        )
        packets_df = self._packets.append(decoded_df, load_id)
        segments_df = checkpoint(packets_df.select(_SEGMENT_KEYS).distinct())
        prior_load_ids = []
        if last_load_id is not None:
            prior_load_ids = collect_load_ids(
                self._index.entries_for(segments_df).where(col(LOAD_COLUMN) < load_id)
            )
        self._index.add(segments_df, load_id)
        if prior_load_ids == []:
            return packets_df
        prior_packets_df = self._packets.read(prior_load_ids).where(
            col(LOAD_COLUMN) < load_id
        )
        return packets_df.unionByName(
            join_lookup(prior_packets_df, segments_df, _SEGMENT_KEYS, "left_semi")
        )
