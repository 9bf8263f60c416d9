"""Skew-resistant joins that add per-key values to a large table without overloading one task."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
)

from laplake.functions.columns import quoted
from laplake.operators.salting import LEFT_SALTS, salted_join, get_shuffle_partitions
from laplake.sources.scratch import ensure_materialized, store_and_measure

_BYTES_PER_VALUE = 8
_GROUP_ROWS = "_group_rows"
_SAMPLES_PER_TASK = 200
_SIZE_UNITS = "bkmgtp"


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with a lookup table that has few rows per key, such as one per session or lap.

    The lookup is materialized and sized first. If it fits `spark.sql.autoBroadcastJoinThreshold`,
    it is broadcast and `df` isn't shuffled. Otherwise `df` is sampled to detect hot keys, and both
    sides are shuffled with each hot key salted across as many tasks as it needs.
    Either way `df` is computed only once, because it is materialized if needed before sampling.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be joined as {how!r}")
    lookup_df, size_bytes = store_and_measure(lookup_df, _bytes_in_memory(lookup_df))
    if size_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup_df), list(keys), how)
    return join_skewed(df, lookup_df, keys, how)


def join_skewed(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle-join two large tables, salting the hot keys of `left_df`.

    Hot keys are detected from a sample, which affects only the partitioning, never the result.
    """
    left_df = ensure_materialized(left_df)
    row_count = left_df.count()
    sample_size = min(
        row_count, _SAMPLES_PER_TASK * get_shuffle_partitions(left_df.sparkSession)
    )
    sample_df = left_df.select(*keys).sample(sample_size / max(1, row_count), seed=0)
    key_counts_df = sample_df.groupBy(*keys).agg(count("*").alias(_GROUP_ROWS))
    return salted_join(
        left_df, right_df, keys, _find_hot_keys(key_counts_df, keys, sample_size), how
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows. Rows with a null key are dropped.

    A window function would shuffle each whole group to one task. Here groups are pre-aggregated
    and joined back instead, so `df` is read twice and should be materialized.
    """
    groups_df = df.groupBy(*keys).agg(*aggregates, count("*").alias(_GROUP_ROWS))
    metrics = struct(_bytes_in_memory(groups_df), coalesce(F.sum(_GROUP_ROWS), lit(0)))
    groups_df, (size_bytes, row_count) = store_and_measure(groups_df, metrics)
    aggregates_df = groups_df.drop(_GROUP_ROWS)
    if size_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(aggregates_df), list(keys))
    return salted_join(
        df, aggregates_df, keys, _find_hot_keys(groups_df, keys, row_count)
    )


def _find_hot_keys(
    key_counts_df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Return the keys with over a quarter of an average task's rows (fewer than four per task)."""
    rows_per_salt = max(
        1,
        math.ceil(row_count / (4 * get_shuffle_partitions(key_counts_df.sparkSession))),
    )
    hot_keys_df = key_counts_df.where(col(_GROUP_ROWS) > rows_per_salt)
    hot_keys_df = hot_keys_df.select(
        *keys, ceil(col(_GROUP_ROWS) / rows_per_salt).alias(LEFT_SALTS)
    )
    return key_counts_df.sparkSession.createDataFrame(
        hot_keys_df.toArrow(), hot_keys_df.schema
    )


def _bytes_in_memory(df: DataFrame) -> Column:
    """Build an aggregate expression that estimates the in-memory size of `df` in bytes.

    File sizes would underestimate it, because lookup tables compress well.
    """
    size_exprs = [f"{_BYTES_PER_VALUE * (len(df.columns) + 1)}L"]
    for name, data_type in df.dtypes:
        if data_type.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(string({quoted(name)})), 0)")
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(rf"(-?\d+)([{_SIZE_UNITS}]?)", setting).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit or "b")
