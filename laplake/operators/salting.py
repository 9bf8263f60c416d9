"""A salted shuffle join that spreads known hot keys over many tasks."""

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from laplake.functions.columns import quoted

LEFT_SALTS = "_left_salts"
RIGHT_SALTS = "_right_salts"
TASK = "_task"
ROWS_PER_TASK = 250_000

Partitioner = Callable[[DataFrame], DataFrame]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(rows: float) -> int:
    """Return the number of tasks needed to sort or group `rows` rows with low per-task memory.

    Spark sizes tasks by compressed bytes, which is a poor estimate for rows that compress tenfold.
    """
    return math.ceil(rows / ROWS_PER_TASK)


def merge_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    deal: Partitioner | None = None,
) -> DataFrame:
    """Sort-merge join on `keys`, optionally using the custom partitioner `deal`.

    `deal` adds a `TASK` column to each side, equal for equal keys, and shuffles by it with
    `repartitionById`. The join then needs no additional shuffle.
    """
    if deal is None:
        return left.join(right.hint("merge"), list(keys), how)
    return merge_join(deal(left), deal(right), [*keys, TASK], how).drop(TASK)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    how: str = "inner",
    deal: Partitioner | None = None,
) -> DataFrame:
    """Join on `keys` with salting. The result matches a plain join regardless of `hot_keys`.

    `hot_keys` is broadcast, so the caller must limit its size. It has one row per hot key, with
    `LEFT_SALTS`: the number of salt buckets for that key's left rows. The right rows are replicated
    to each bucket. For an inner join it may also have `RIGHT_SALTS`, which salts the right side.
    Salts are row hashes, so both sides must be deterministic across task retries.
    `deal` is passed to `merge_join` and receives each side with its salt columns.
    """
    keys = list(keys)
    salt_cols = [name for name in (LEFT_SALTS, RIGHT_SALTS) if name in hot_keys.columns]
    if RIGHT_SALTS in salt_cols and how != "inner":
        raise ValueError("only an inner join can cut its right side into pieces")

    def add_salts(df: DataFrame, own_salt_col: str) -> DataFrame:
        # The partition ID spreads duplicate rows and, unlike a random salt, is stable on retry.
        hashable_cols = [
            name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
        ]
        row_hash = xxhash64(*map(quoted, hashable_cols), spark_partition_id())
        df = df.join(broadcast(hot_keys), keys, "left")
        for salt_col in salt_cols:
            num_buckets = coalesce(salt_col, lit(1))
            if salt_col == own_salt_col:
                df = df.withColumn(salt_col, pmod(row_hash, num_buckets))
            else:
                df = df.withColumn(salt_col, explode(sequence(lit(0), num_buckets - 1)))
        return df

    left = add_salts(left, LEFT_SALTS)
    right = add_salts(right, RIGHT_SALTS)
    return merge_join(left, right, [*keys, *salt_cols], how, deal).drop(*salt_cols)
