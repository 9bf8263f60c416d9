"""Compare lap speed traces using dynamic time warping (DTW)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, size, sort_array, struct

from laplake.frames.silver import LAP_KEYS
from laplake.functions.columns import ColumnOrName
from laplake.functions.numbers import integer_divide
from laplake.laps.timing import (
    TIMING_INPUTS,
    aggregate_laps,
    best_lap_value,
    timing_aggregates,
)
from laplake.operators.salting import get_shuffle_partitions

ALIGNMENT_INPUTS = (*TIMING_INPUTS, "lap_ms", "speed")


def align_speed_traces(frames: DataFrame) -> DataFrame:
    """Compute the DTW distance between each timed lap and its session's best lap.

    Traces are downsampled to the maximum speed per second, so their size depends on lap duration
    rather than on the number of recorded frames.
    """
    per_second = frames.groupBy(
        *LAP_KEYS, integer_divide("lap_ms", 1000).alias("second")
    ).agg(F.max("speed").alias("speed"), *timing_aggregates())
    trace = sort_array(collect_list(struct("second", "speed")))["speed"]
    session_window = Window.partitionBy("session_uid")
    best_lap_columns = {
        f"best_{name}": best_lap_value(name).over(session_window)
        for name in ("lap_num", "trace")
    }
    return (
        aggregate_laps(per_second, trace.alias("trace"))
        .withColumns(best_lap_columns)
        .where(col("lap_time_ms").isNotNull() & col("best_lap_num").isNotNull())
        # The window partitions by session; repartition by lap to parallelize the DTW comparisons.
        .repartition(
            get_shuffle_partitions(frames.sparkSession), *LAP_KEYS, "best_lap_num"
        )
        .select(
            *LAP_KEYS,
            "best_lap_num",
            size("trace").alias("trace_points"),
            dtw_distance("trace", "best_trace").alias("warp_cost"),
        )
    )


def dtw_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the exact, unbanded DTW distance between two non-empty integer arrays.

    The helpers are nested so they are serialized with the UDF and executors don't need this
    package installed.
    """

    def pad_traces(traces: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        lengths = traces.value_lengths().to_numpy()
        matrix = np.zeros((len(traces), lengths.max()), np.int64)
        matrix[np.arange(lengths.max()) < lengths[:, None]] = (
            traces.flatten().to_numpy()
        )
        return matrix, lengths

    def compute_batch_dtw(
        left_traces: pa.ListArray, right_traces: pa.ListArray
    ) -> np.ndarray:
        (xs, x_lengths), (ys, y_lengths) = pad_traces(left_traces), pad_traces(
            right_traces
        )
        result = np.zeros(len(xs), np.int64)
        row = None
        for i in range(xs.shape[1]):
            local_costs = np.abs(ys - xs[:, i, None])
            path_costs = local_costs.cumsum(axis=1)
            if row is not None:
                # A path enters this row once, vertically or diagonally, then moves horizontally.
                row[:, 1:] = np.minimum(row[:, 1:], row[:, :-1])
                path_costs += np.minimum.accumulate(
                    row - (path_costs - local_costs), axis=1
                )
            row = path_costs
            is_last_row = x_lengths == i + 1
            result[is_last_row] = row[is_last_row, y_lengths[is_last_row] - 1]
        return result

    @arrow_udf("long")
    def dtw_udf(left_traces: pa.Array, right_traces: pa.Array) -> pa.Array:
        # Bucket pairs by length so that padding at most doubles the size of either trace.
        lengths = np.stack(
            [
                traces.value_lengths().to_numpy()
                for traces in (left_traces, right_traces)
            ]
        )
        _, bucket_ids = np.unique(
            np.ceil(np.log2(lengths)), axis=1, return_inverse=True
        )
        result = np.zeros(len(left_traces), np.int64)
        for bucket_id in np.unique(bucket_ids):
            indices = np.flatnonzero(bucket_ids == bucket_id)
            result[indices] = compute_batch_dtw(
                left_traces.take(indices), right_traces.take(indices)
            )
        return pa.array(result)

    return dtw_udf(left, right)
