"""Base class for streaming jobs, which keep a checkpoint and an output table under one root.

Packets can arrive days late and none may be dropped, so no watermark could ever evict state.
Spark's state store would grow without bound and keep a hot key in a single partition. Instead, the
jobs keep state in their own tables and apply each micro-batch as a numbered load.
"""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from laplake.sources.capture import PARQUET_CODEC, CORRUPT_RECORD_COLUMN
from laplake.sources.loads import AppendTable
from laplake.sources.scratch import materialize, scratch_scope, store_and_measure


class StreamJob(ABC):
    """A streaming job over capture records. Restarting with the same root resumes the job."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        quarantine_schema = StructType.fromDDL(
            f"{CORRUPT_RECORD_COLUMN} string, reason string"
        )
        self._quarantine = AppendTable(
            spark, f"{root}/quarantine", quarantine_schema, fmt
        )

    @abstractmethod
    def apply(self, capture_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, since Spark replays interrupted batches."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def quarantined(self) -> DataFrame:
        """Return the records quarantined as malformed JSON, each with the `load` it arrived in."""
        return self._quarantine.read()

    def start(self, capture_df: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start a query with a processing-time trigger that runs until stopped."""
        return self._writer(capture_df).trigger(processingTime=every).start()

    def catch_up(self, capture_df: DataFrame) -> None:
        """Process all currently available data in the stream, then stop."""
        self._writer(capture_df).trigger(availableNow=True).start().awaitTermination()

    def _writer(self, capture_df: DataFrame):
        writer = capture_df.writeStream.option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return writer.foreachBatch(self._take)

    def _take(self, df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            if CORRUPT_RECORD_COLUMN in df.columns:
                materialize_fn = partial(materialize, compression=PARQUET_CODEC)
                df, corrupt_count = store_and_measure(
                    df, count(CORRUPT_RECORD_COLUMN), materialize_fn
                )
                if corrupt_count:
                    corrupt_df = df.selectExpr(
                        CORRUPT_RECORD_COLUMN, "'not_json' AS reason"
                    ).dropna()
                    self._quarantine.append(corrupt_df, batch_id)
                df = df.where(f"{CORRUPT_RECORD_COLUMN} IS NULL").drop(
                    CORRUPT_RECORD_COLUMN
                )
            self.apply(df, batch_id)
