"""Means and co-moments of numeric columns: sufficient statistics for correlation and regression."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, get, lit, sqrt, try_divide

from laplake.functions.columns import quoted
from laplake.sources.tables import literal_table

MAX_GROUPS = 1000


@dataclass(frozen=True)
class Moments:
    """Fixed-size summary statistics. `scatter` sums the products of deviations from the mean."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows."""
        count = self.count + other.count
        delta = other.mean - self.mean
        between_group_scatter = np.outer(delta, delta) * (
            self.count * other.count / count
        )
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_group_scatter,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def grouped_moments(
    df: DataFrame,
    columns: Sequence[str],
    group_key: Column,
    max_groups: int = MAX_GROUPS,
) -> dict[int, Moments]:
    """Compute the moments of finite `columns` per `group_key`, a small integer such as a fold id.

    Results are collected to the driver, so more than `max_groups` groups raise a ValueError.
    """
    upper_indices = np.triu_indices(len(columns))
    moments = {}
    for row in _scatter_table(df, columns, group_key, max_groups).collect():
        scatter = np.zeros((len(columns), len(columns)))
        scatter[upper_indices] = scatter.T[upper_indices] = row.scatter
        moments[row.group] = Moments(
            row.row_count,
            np.array(row.mean),
            scatter,
            np.array(row.low),
            np.array(row.high),
        )
    return dict(sorted(moments.items()))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson correlation for each pair of finite `columns`; null if either is constant."""
    names = sorted(columns)
    pair_index = {
        pair: i for i, pair in enumerate(combinations_with_replacement(names, 2))
    }
    pairs_df = literal_table(
        df.sparkSession,
        [
            (0, a, b, pair_index[a, b], pair_index[a, a], pair_index[b, b])
            for a, b in combinations(names, 2)
        ],
        "group int, column_a string, column_b string, ab int, aa int, bb int",
    )
    denominator = sqrt(get("scatter", "aa")) * sqrt(get("scatter", "bb"))
    return pairs_df.join(_scatter_table(df, names, lit(0)), "group", "left").select(
        "column_a",
        "column_b",
        coalesce("row_count", lit(0)).alias("row_count"),
        try_divide(get("scatter", "ab"), denominator).alias("correlation"),
    )


def _scatter_table(
    df: DataFrame, columns: Sequence[str], group_key: Column, max_groups: int = 1
) -> DataFrame:
    """Return one row per group, with the upper triangle of its scatter matrix.

    The first pass computes the means and the second multiplies the deviations from them, because
    sums of raw products suffer catastrophic cancellation. Constant columns deviate by exactly zero.
    """
    aliases = [f"x{i}" for i in range(len(columns))]
    values_df = df.withColumn("group", group_key.cast("int")).selectExpr(
        "group",
        *(f"double({quoted(name)}) AS {x}" for name, x in zip(columns, aliases)),
    )

    def agg_per_column(template: str) -> Column:
        return expr(f"array({', '.join(template.format(x=x) for x in aliases)})")

    stats_df = values_df.groupBy("group").agg(
        F.count("*").alias("row_count"),
        agg_per_column("if(min({x}) = max({x}), min({x}), avg({x}))").alias("mean"),
        agg_per_column("min({x})").alias("low"),
        agg_per_column("max({x})").alias("high"),
    )
    stats_rows = stats_df.take(max_groups + 1)
    if len(stats_rows) > max_groups:
        raise ValueError(
            f"moments are held in memory and allow at most {max_groups} groups"
        )
    broadcast_stats_df = broadcast(
        literal_table(df.sparkSession, stats_rows, stats_df.schema)
    )

    product_sums = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(aliases, 2)
    )
    return (
        values_df.join(broadcast_stats_df, "group")
        .selectExpr(
            "group", *(f"{x} - mean[{i}] AS {x}" for i, x in enumerate(aliases))
        )
        .groupBy("group")
        .agg(expr(f"array({product_sums})").alias("scatter"))
        .join(broadcast_stats_df, "group")
    )
