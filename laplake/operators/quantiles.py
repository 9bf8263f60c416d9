"""Exact quantiles of an integer column for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile, when

from laplake.operators.lookup import join_lookup
from laplake.operators.sequences import block_id
from laplake.sources.scratch import materialize, store_and_measure

HOT_GROUP_ROWS = 65_536


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Return one row per group with the named quantiles of `value_col`, interpolated linearly.

    Spark's `percentile` keeps all of a group's values in one task's memory, so it is used only
    for groups of up to `hot_group_rows`. Rows with a null key or value are ignored. `df` is read
    more than once, so it should be materialized.
    """
    df = df.select(*keys, value_col).dropna()
    hot_keys = (
        df.groupBy(*keys).count().where(col("count") > hot_group_rows).select(*keys)
    )
    hot_keys, hot_key_count = store_and_measure(hot_keys, count("*"))
    non_hot_df = join_lookup(df, hot_keys, keys, "left_anti") if hot_key_count else df
    quantiles = non_hot_df.groupBy(*keys).agg(
        *(
            percentile(value_col, fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )
    if not hot_key_count:
        return quantiles
    hot_df = join_lookup(df, hot_keys, keys, "left_semi")
    return quantiles.unionByName(
        _quantiles_by_blocks(hot_df, keys, value_col, fractions)
    )


def _quantiles_by_blocks(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles from cumulative value counts, using a prefix sum over blocks of values."""
    counts = materialize(df.groupBy(*keys, value_col).agg(count("*").alias("_rows")))
    counts = counts.withColumn("_block", block_id(value_col))
    group_window = Window.partitionBy(*keys)
    block_offsets = (
        counts.groupBy(*keys, "_block")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *keys,
            "_block",
            (F.sum("_rows").over(group_window.orderBy("_block")) - col("_rows")).alias(
                "_below"
            ),
            F.sum("_rows").over(group_window).alias("_total"),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(value_col)
    cumulative_counts = counts.join(block_offsets, [*keys, "_block"]).withColumn(
        "_through", col("_below") + F.sum("_rows").over(block_window)
    )

    def interpolate_quantile(fraction: float) -> Column:
        index = (col("_total") - 1) * float(fraction)
        lower = F.min(when(col("_through") > floor(index), col(value_col))).cast(
            "double"
        )
        upper = F.min(when(col("_through") > ceil(index), col(value_col))).cast(
            "double"
        )
        return lower + (upper - lower) * F.max(index % 1)

    return cumulative_counts.groupBy(*keys).agg(
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )
