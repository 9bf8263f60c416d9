"""Streaming jobs that build silver rows and score them with a lap-time model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from laplake.frames.gold import build_gold_features, get_silver_input_columns
from laplake.frames.matching import FrameMatcher, build_storage_schema
from laplake.frames.silver import SILVER_COLUMNS
from laplake.models.features import FEATURES
from laplake.models.linear import LinearModel
from laplake.sources.loads import LOAD_COLUMN, AppendTable
from laplake.streaming.job import StreamJob


class SilverStream(StreamJob):
    """Appends each silver row once both of its packets arrive. Invalid payloads are skipped."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Sequence[str] = SILVER_COLUMNS,
        fmt: str = "parquet",
    ):
        super().__init__(spark, root, fmt)
        self._matcher = FrameMatcher(spark, root, columns, fmt=fmt)
        self._table = AppendTable(
            spark, f"{root}/rows", build_storage_schema(columns), fmt
        )

    def apply(self, capture_df: DataFrame, batch_id: int) -> None:
        self._table.append(self._matcher.match(capture_df, batch_id), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().drop(LOAD_COLUMN)


class LapTimeScoring(StreamJob):
    """Scores each silver row with a saved linear model and appends the predicted current lap time."""

    SHOWN = ("session_uid", "frame_id", "lap_num", "lap_ms", "speed")

    def __init__(
        self, spark: SparkSession, root: str, model_path: str, fmt: str = "parquet"
    ):
        super().__init__(spark, root, fmt)
        self.model = LinearModel.load(spark, model_path)
        self._columns = list(dict.fromkeys([*self.SHOWN, *FEATURES]))
        self._matcher = FrameMatcher(
            spark, root, get_silver_input_columns(self._columns), fmt=fmt
        )
        schema = build_storage_schema(self.SHOWN).add("predicted_lap_s", DoubleType())
        self._table = AppendTable(spark, f"{root}/rows", schema, fmt)

    def apply(self, capture_df: DataFrame, batch_id: int) -> None:
        features_df = build_gold_features(
            self._matcher.match(capture_df, batch_id), self._columns
        )
        self._table.append(
            features_df.withColumn("predicted_lap_s", self.model.prediction()), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(LOAD_COLUMN)
