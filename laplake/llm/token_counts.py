"""Token statistics from an exact histogram of encoded lengths.

The corpus is aggregated to one row per length. Suffix sums over those rows then give totals,
quantiles and the truncation loss at any context limit, without rescanning the documents.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from laplake.sources.scratch import store_and_measure

# A text has under 2^31 bytes, so there are at most 2^15 blocks of lengths.
_BLOCK_BITS = 16


def length_histogram(
    token_counts: DataFrame, length_col: str = "n_tokens"
) -> DataFrame:
    """Return one row per distinct document length `n_tokens`, with truncation statistics.

    - `n_docs`: number of documents of exactly this length.
    - `docs_at_least`, `tokens_at_least`: number of documents of this length or more, and their
      total tokens. In the row with the smallest length, these are the corpus totals.
    - `quantile`: fraction of documents of this length or less.
    - `truncated_tokens`, `lost_tokens`: tokens kept and dropped when truncating to this length.

    Duplicate rows are counted, and a null length is treated as 0. Empty input gives empty output.
    """
    n_tokens = coalesce(col(length_col).cast("long"), lit(0)).alias("n_tokens")
    bins = token_counts.groupBy(n_tokens).agg(count("*").alias("n_docs"))
    bins = bins.withColumns(
        {
            "tokens": expr("n_tokens * n_docs"),
            "block": shiftright("n_tokens", _BLOCK_BITS),
        }
    )
    totals = expr("struct(coalesce(sum(n_docs), 1), coalesce(sum(tokens), 0))")
    bins, (total_docs, total_tokens) = store_and_measure(bins, totals)

    higher_blocks = Window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals = bins.groupBy("block").agg(
        F.sum("n_docs").alias("docs"), F.sum("tokens").alias("sum")
    )
    block_offsets = block_totals.select(
        "block",
        coalesce(F.sum("docs").over(higher_blocks), lit(0)).alias("docs_beyond"),
        coalesce(F.sum("sum").over(higher_blocks), lit(0)).alias("tokens_beyond"),
    )
    suffix_window = Window.partitionBy("block").orderBy(desc("n_tokens"))
    suffix_sums = bins.join(broadcast(block_offsets), "block").select(
        "n_tokens",
        "n_docs",
        (F.sum("n_docs").over(suffix_window) + col("docs_beyond")).alias(
            "docs_at_least"
        ),
        (F.sum("tokens").over(suffix_window) + col("tokens_beyond")).alias(
            "tokens_at_least"
        ),
    )
    lost_tokens = expr("tokens_at_least - n_tokens * docs_at_least")
    return suffix_sums.withColumns(
        {
            "quantile": (total_docs - col("docs_at_least") + col("n_docs"))
            / total_docs,
            "truncated_tokens": total_tokens - lost_tokens,
            "lost_tokens": lost_tokens,
        }
    )


def truncation_report(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `docs_cut`, `truncated_tokens` and `lost_tokens` for each `context_limit`."""

    def suffix_sum(column: str, limit: int):
        return coalesce(F.max(when(col("n_tokens") > limit, col(column))), lit(0))

    def build_row(limit: int):
        docs_cut = suffix_sum("docs_at_least", limit)
        lost_tokens = suffix_sum("tokens_at_least", limit) - docs_cut * limit
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            docs_cut.alias("docs_cut"),
            (suffix_sum("tokens_at_least", -1) - lost_tokens).alias("truncated_tokens"),
            lost_tokens.alias("lost_tokens"),
        )

    return histogram.agg(array(*map(build_row, limits)).alias("rows")).select(
        inline("rows")
    )


def length_quantiles(histogram: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Return the smallest `n_tokens` covering each `fraction` of documents, or null if empty."""
    total_docs = histogram.agg(F.max("docs_at_least")).first()[0] or 0

    def build_row(fraction: float):
        max_longer_docs = total_docs - math.ceil(
            Fraction(fraction).limit_denominator() * total_docs
        )
        covers_fraction = col("docs_at_least") - col("n_docs") <= max_longer_docs
        length = F.min(when(covers_fraction, col("n_tokens"))).alias("n_tokens")
        return struct(lit(float(fraction)).alias("fraction"), length)

    return histogram.agg(array(*map(build_row, fractions)).alias("rows")).select(
        inline("rows")
    )
