"""Compute the corpus-wide frequency of every hash in each document.

One row per hash would cost far more than the hash itself, so hashes are shuffled as packed binary
values. Documents are materialized in chunks of bounded size. Each chunk sends its distinct hashes
and their counts to the hashes' buckets, and each bucket responds with the totals greater than one.
This pre-aggregation limits skew: a hash found in every document is sent only once per chunk.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from laplake.llm.arrays import Ragged, find_in_sorted, mark_run_starts
from laplake.llm.documents import BATCH_BYTES, rebatch_by_text_size
from laplake.operators.salting import get_shuffle_partitions
from laplake.sources.scratch import materialize, store_and_measure

HASHES_PER_GROUP = 1 << 19


def store_hashes(
    df: DataFrame,
    extract_hashes: Callable[[pa.Array], tuple[Ragged, dict]],
    extra_schema: str = "",
    piece_bytes: int = BATCH_BYTES,
) -> tuple[DataFrame, int]:
    """Materialize `df` with `text` replaced by `chunk` and `hashes`; also return the hash count.

    `extract_hashes` returns the 64-bit hashes of a batch of texts, plus any additional columns
    declared in `extra_schema`.
    """

    def hash_partition(batches):
        base_chunk_id = TaskContext.get().partitionId() << 32
        running_size = 0
        for batch in rebatch_by_text_size(batches, piece_bytes):
            hashes, extra_cols = extract_hashes(batch["text"])
            chunk_ids = np.full(
                len(batch), base_chunk_id + running_size // HASHES_PER_GROUP
            )
            running_size += len(hashes.values) + len(batch)
            passthrough_cols = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            yield pa.record_batch(
                {
                    **passthrough_cols,
                    "chunk": chunk_ids,
                    "hashes": hashes.to_binary(),
                    **extra_cols,
                }
            )

    added_fields = StructType.fromDDL(
        ", ".join(filter(None, ["chunk long, hashes binary", extra_schema]))
    )
    hashed_df = df.mapInArrow(
        hash_partition, StructType([*df.drop("text").schema, *added_fields])
    )
    return store_and_measure(
        hashed_df, expr("coalesce(sum(length(hashes)), 0) div 8"), materialize
    )


def map_with_frequencies(
    hashed_df: DataFrame,
    hash_count: int,
    func: Callable[[pa.Table, Ragged, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `func` with each stored chunk's rows, their hashes, and each hash's corpus frequency."""
    num_buckets = max(
        4 * get_shuffle_partitions(hashed_df.sparkSession),
        math.ceil(hash_count / HASHES_PER_GROUP),
    )

    def emit_requests(batches):
        for batch in batches:
            chunk_ids = batch["chunk"].to_numpy()
            hashes = Ragged.from_binary(batch["hashes"], "u8")
            starts = np.flatnonzero(mark_run_starts(chunk_ids))
            hashes_by_chunk = Ragged(
                hashes.values, hashes.offsets[np.append(starts, len(chunk_ids))]
            )
            for chunk_id, chunk_hashes in zip(
                chunk_ids[starts], hashes_by_chunk, strict=True
            ):
                yield _build_frequency_requests(chunk_id, chunk_hashes, num_buckets)

    def process_chunk(rows: pa.Table, responses: pa.Table) -> pa.Table:
        hashes = Ragged.from_binary(rows["hashes"], "u8")
        return func(rows, hashes, _lookup_frequencies(hashes.values, responses))

    responses = (
        hashed_df.select("chunk", "hashes")
        .mapInArrow(
            emit_requests, "bucket long, chunk long, hashes binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            _build_frequency_responses, "chunk long, hashes binary, counts binary"
        )
    )
    return (
        hashed_df.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(process_chunk, schema)
    )


def _build_frequency_requests(
    chunk_id: int, hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    hashes, counts = np.unique(hashes, return_counts=True)
    bucket_ids = ((hashes >> 32) * num_buckets >> 32).view(np.int64)
    starts = np.flatnonzero(mark_run_starts(bucket_ids))
    offsets = np.append(starts, len(hashes))
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts],
            "chunk": np.full(len(starts), chunk_id),
            "hashes": Ragged(hashes, offsets).to_binary(),
            "counts": Ragged(counts.astype(np.uint32), offsets).to_binary(),
        }
    )


def _build_frequency_responses(requests: pa.Table) -> pa.Table:
    hashes = Ragged.from_binary(requests["hashes"], "u8")
    counts = Ragged.from_binary(requests["counts"], "u4").values
    _, inverse = np.unique(hashes.values, return_inverse=True)
    totals = np.bincount(inverse, counts).clip(max=2**32 - 1).astype(np.uint32)[inverse]
    return pa.table(
        {
            "chunk": requests["chunk"],
            "hashes": hashes.where(totals > 1).to_binary(),
            "counts": Ragged(totals, hashes.offsets).where(totals > 1).to_binary(),
        }
    )


def _lookup_frequencies(hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
    repeated_hashes = Ragged.from_binary(responses["hashes"], "u8").values
    order = np.argsort(repeated_hashes)
    found, positions = find_in_sorted(hashes, repeated_hashes[order])
    frequencies = np.ones(len(hashes), np.int64)
    frequencies[found] = Ragged.from_binary(responses["counts"], "u4").values[
        order[positions]
    ]
    return frequencies
