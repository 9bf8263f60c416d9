"""Split labelled documents into training and held-out sets, and sample training data."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from laplake.llm.documents import text_or_empty

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether the CRC-32 of `doc_id` as a string is a multiple of five (false if null)."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` for each `doc_id` that is not held out.

    Nulls, values other than 0 and 1, and ids with conflicting labels are dropped.
    """
    rows = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    rows = rows.dropna().where(col("label").isin(0, 1) & ~is_held_out())
    label_ranges = rows.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return label_ranges.where("label = top").drop("top")


def sample_by_hash(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect at most `max_rows` rows of a narrow DataFrame, sampled and ordered by hash.

    The result does not depend on partitioning.
    """
    row_hash = xxhash64(*df.columns)
    # Pre-filter hashes far too high to be sampled, or every task would return `max_rows` rows.
    fraction = min(1.0, (2 * max_rows + 100) / max(1, df.count()))
    candidates = df.where(row_hash / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy(row_hash, *df.columns).limit(max_rows).toArrow()


def get_texts_by_id(docs: DataFrame, ids: pa.Array) -> DataFrame:
    """Return `doc_id` and `text` for a bounded list of ids, taking the minimum text per id."""
    ids_df = docs.sparkSession.createDataFrame(pa.table({"doc_id": ids}), "doc_id long")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    texts = texts.join(broadcast(ids_df), "doc_id", "left_semi")
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"))
