"""Autocorrelation and seasonal decomposition of each session's speed."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    first,
    sequence,
    struct,
    try_divide,
)

from laplake.frames.clean import CLEAN_KEYS
from laplake.frames.silver import LAP_KEYS
from laplake.functions.clocks import to_session_ms
from laplake.functions.numbers import as_double, integer_divide
from laplake.operators.lookup import with_group_aggregates

AUTOCORRELATION_INPUTS = ("session_uid", "session_time_s", "speed")
DECOMPOSITION_INPUTS = ("lap_num", "speed", "lap_distance_m")

_SPAN_SECONDS = 2048
_LAG_SUM_COLUMNS = ("pairs", "products", "ends")


def speed_autocorrelation(silver_frames: DataFrame, max_lag_s: int = 180) -> DataFrame:
    """Compute the autocorrelation of the per-second maximum speed for each session and lag.

    Missing seconds are not imputed. The series is split into spans, each overlapping the next by
    `max_lag_s` seconds. Spans produce integer partial sums, which combine exactly, so the mean is
    subtracted only at the end.
    """
    span_s = max(_SPAN_SECONDS, max_lag_s)
    second = col("second")
    spans = (
        silver_frames.groupBy(
            "session_uid", integer_divide(to_session_ms(), 1000).alias("second")
        )
        .agg(F.max("speed").alias("speed"))
        .where(second.isNotNull())
        .withColumn(
            "span",
            explode(
                sequence(
                    integer_divide(second - max_lag_s, span_s),
                    integer_divide(second, span_s),
                )
            ),
        )
        .withColumn("offset", second - col("span") * span_s)
        .groupBy("session_uid", "span")
        .agg(collect_list(struct("offset", "speed")).alias("points"))
    )
    lag_sums = (
        _compute_lag_sums(spans, span_s, max_lag_s)
        .groupBy("session_uid", "lag_s")
        .agg(
            *(
                F.sum(name).cast("decimal(38,0)").alias(name)
                for name in _LAG_SUM_COLUMNS
            )
        )
    )

    # Lag 0 pairs every second with itself, so its row holds the count and twice the total. Scaling
    # the covariance by four times the squared count keeps it an integer.
    lag_window = Window.partitionBy("session_uid").orderBy("lag_s")
    count = 2 * first("pairs").over(lag_window)
    total = first("ends").over(lag_window)
    covariance = (
        count * count * col("products")
        - count * total * col("ends")
        + total * total * col("pairs")
    )
    variance = first("covariance").over(lag_window)
    return (
        lag_sums.withColumn("covariance", covariance.cast("double"))
        .withColumn("autocorrelation", try_divide("covariance", variance))
        .where(col("lag_s") > 0)
        .select("session_uid", "lag_s", col("pairs").cast("long"), "autocorrelation")
    )


def compute_seasonal_decomposition(
    frames: DataFrame, segment_m: int = 100
) -> DataFrame:
    """Model each frame's speed as its lap's mean speed times its track segment's seasonal index.

    Laps with zero mean speed are excluded to avoid division by zero. `frames` is read several
    times, so it should be materialized.
    """
    # `floor` would overflow BIGINT on an extreme distance, so subtract the fractional part instead.
    scaled_distance = as_double("lap_distance_m") / segment_m
    with_lap_level = (
        with_group_aggregates(frames, LAP_KEYS, avg("speed").alias("lap_level"))
        .where(col("lap_level") > 0)
        .withColumn("stretch", scaled_distance - scaled_distance % 1)
    )
    seasonal_index = avg(col("speed") / col("lap_level")).alias("seasonal_index")
    expected_speed = col("lap_level") * col("seasonal_index")
    return with_group_aggregates(
        with_lap_level, ["session_uid", "stretch"], seasonal_index
    ).select(
        *CLEAN_KEYS,
        "lap_num",
        "speed",
        "lap_level",
        "seasonal_index",
        expected_speed.alias("expected_speed"),
    )


def _compute_lag_sums(spans: DataFrame, span_s: int, max_lag_s: int) -> DataFrame:
    """Compute partial sums per span and lag over the speed pairs that start in the span.

    `pairs` is their count, `products` sums `x * y`, and `ends` sums `x + y`.
    """

    def compute_span_sums(offsets: np.ndarray, speeds: np.ndarray) -> np.ndarray:
        span_length = min(span_s, offsets.max() + 1)
        mask, speed = np.zeros((2, span_length + max_lag_s))
        mask[offsets], speed[offsets] = 1, speeds
        pair_counts = np.correlate(mask, mask[:span_length])
        product_sums = np.correlate(speed, speed[:span_length])
        value_sums = np.correlate(speed, mask[:span_length]) + np.correlate(
            mask, speed[:span_length]
        )
        return np.stack([pair_counts, product_sums, value_sums], axis=1)

    def correlate_batches(batches):
        for batch in batches:
            points = batch["points"]
            split_indices = points.value_lengths().to_numpy().cumsum()[:-1]
            offsets, speeds = (
                np.split(field.to_numpy(), split_indices)
                for field in points.flatten().flatten()
            )
            sums = np.stack(list(map(compute_span_sums, offsets, speeds))).astype(
                np.int64
            )
            span_indices, lags = np.nonzero(sums[:, :, 0])
            keys = {
                "session_uid": batch["session_uid"].take(span_indices),
                "lag_s": lags.astype(np.int32),
            }
            yield pa.record_batch(
                keys | dict(zip(_LAG_SUM_COLUMNS, sums[span_indices, lags].T))
            )

    schema = "session_uid string, lag_s int, pairs long, products long, ends long"
    return spans.select("session_uid", "points").mapInArrow(correlate_batches, schema)
