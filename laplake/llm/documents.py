"""Helpers for running vectorized functions on document text and joining the results back."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from laplake.functions.columns import ColumnOrName
from laplake.llm.arrays import iter_bounded_slices
from laplake.operators.lookup import join_lookup

# Processing a batch takes tens of bytes of working memory per byte of input text.
BATCH_BYTES = 1 << 20
KEY_FIELD = "key struct<doc_id: long, text_hash: long>"


def iter_batch_slices(column: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a text or list column into slices of about `limit` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return iter_bounded_slices(length_func(column).fill_null(0).to_numpy(), limit)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `limit` bytes of `text`."""
    return (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"], limit)
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *inputs: ColumnOrName,
    piece_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF, slicing batches by the size of the first input column."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for batch_slice in iter_batch_slices(columns[0], piece_bytes):
                yield func(*(column[batch_slice] for column in columns))

    # Mark the UDF nondeterministic, or Catalyst would re-evaluate it in every filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(*inputs)


def unique_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting columns with the same names."""
    temp_col = unique_column_name()
    docs = docs.withColumn(temp_col, struct_col)
    fields = docs.schema[temp_col].dataType.names
    return docs.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform`, keeping its changes to rows and text but dropping any columns it adds."""
    aliases = [
        name if name in ("doc_id", "text") else unique_column_name()
        for name in docs.columns
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def row_key() -> Column:
    """Build the join key for results. It is never null and distinguishes texts that share an id."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("key")


def join_results_by_key(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left-join `results`, which has one row per `key`, to the documents as a struct column.

    Return the joined DataFrame and the column's name. The struct is null for unmatched documents.
    """
    key_col = unique_column_name()
    result_col = unique_column_name()
    result_struct = struct(*results.drop("key").columns)
    results = results.select(col("key").alias(key_col), result_struct.alias(result_col))
    aliased_df = docs.withColumn(key_col, row_key()).toDF(
        *(unique_column_name() for _ in docs.columns), key_col
    )
    return (
        join_lookup(aliased_df, results, [key_col], "left")
        .drop(key_col)
        .toDF(*docs.columns, result_col),
        result_col,
    )


def join_texts_by_key(docs: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Add `text` to a DataFrame with one row per `key`. Duplicate documents duplicate that row."""
    return join_lookup(docs.select(row_key(), text_or_empty()), keyed_df, ["key"])
