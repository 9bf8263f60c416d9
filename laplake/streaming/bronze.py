"""Streaming ingestion of capture records into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.types import StructType

from laplake.sources.capture import capture_schema
from laplake.sources.loads import LOAD_COLUMN, AppendTable, KeyIndex, collect_load_ids
from laplake.sources.scratch import ensure_materialized, store_and_measure
from laplake.streaming.job import StreamJob

# The 10-minute time bucket of `landed_at`, counted from the Unix epoch.
_LANDING_SLOT_SQL = "(landed_at - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 10 MINUTES"


class BronzeIngest(StreamJob):
    """Appends each `capture_id` to a bronze table exactly once, however late duplicates arrive.

    Duplicates are identical in every column, so they share a `landed_at` time bucket (`slot`). Each
    batch is deduplicated only against the earlier batches that the index lists for its buckets.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        super().__init__(spark, root, fmt)
        self._table = AppendTable(spark, f"{root}/rows", capture_schema(), fmt)
        self._index = KeyIndex(
            spark, f"{root}/slots", StructType.fromDDL("slot long"), fmt
        )

    def apply(self, capture_df: DataFrame, batch_id: int) -> None:
        batch_df = ensure_materialized(capture_df).withColumn(
            "slot", expr(_LANDING_SLOT_SQL)
        )
        has_null_key = col("capture_id").isNull() | col("slot").isNull()
        slots_df = batch_df.groupBy("slot").agg(
            count_if(has_null_key).alias("anonymous")
        )
        slots_df, null_key_count = store_and_measure(slots_df, F.sum("anonymous"))
        if null_key_count:
            raise ValueError(
                f"{null_key_count} lines have no capture_id or no landed_at"
            )

        is_prior = col(LOAD_COLUMN) < batch_id
        prior_df = self._table.read(
            collect_load_ids(self._index.entries_for(slots_df).where(is_prior))
        )
        seen_ids_df = prior_df.where(is_prior).select("capture_id").hint("merge")
        new_df = batch_df.dropDuplicates(["capture_id"]).join(
            seen_ids_df, "capture_id", "left_anti"
        )
        self._table.append(new_df, batch_id)
        self._index.add(slots_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read().drop(LOAD_COLUMN)
