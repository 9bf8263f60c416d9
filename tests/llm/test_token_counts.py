"""Test the length histogram's suffix sums against direct sums over the documents."""

import math
import random

from laplake.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_report,
)
from laplake.sources.tables import literal_table
from tests.llm.corpus import normalize_rows, with_conflicting_columns


def make_histogram(spark, lengths):
    counts_df = literal_table(spark, [(length,) for length in lengths], "n_tokens long")
    return length_histogram(with_conflicting_columns(counts_df, "n_docs", "block"))


def test_totals_quantiles_and_truncation_match_brute_force(spark):
    rng = random.Random(11)
    raw_lengths = [None, 0, 65_535, 65_536, 10**9, *[7] * 100]
    raw_lengths += [rng.randrange(200_000) for _ in range(95)]
    lengths = sorted(length or 0 for length in raw_lengths)
    histogram = make_histogram(spark, raw_lengths)

    def count_kept_and_truncated(limit):
        kept_tokens = sum(min(length, limit) for length in lengths)
        return kept_tokens, sum(lengths) - kept_tokens

    expected = []
    for n in set(lengths):
        tail_lengths = [length for length in lengths if length >= n]
        cdf = sum(length <= n for length in lengths) / len(lengths)
        expected.append(
            (
                n,
                lengths.count(n),
                len(tail_lengths),
                sum(tail_lengths),
                cdf,
                *count_kept_and_truncated(n),
            )
        )
    assert normalize_rows(histogram) == normalize_rows(expected)

    limits = [0, 6, 7, 8, 2048, 65_536, 2 * 10**9]
    expected_report = [
        (limit, sum(n > limit for n in lengths), *count_kept_and_truncated(limit))
        for limit in limits
    ]
    assert normalize_rows(truncation_report(histogram, limits)) == normalize_rows(
        expected_report
    )

    percentiles = [0, 1, 7, 51, 55, 99, 100]
    indices = [max(0, math.ceil(p * len(lengths) / 100) - 1) for p in percentiles]
    expected_quantiles = [
        (p / 100, lengths[index]) for p, index in zip(percentiles, indices, strict=True)
    ]
    assert (
        normalize_rows(length_quantiles(histogram, [p / 100 for p in percentiles]))
        == expected_quantiles
    )


def test_empty_input(spark):
    histogram = make_histogram(spark, [])
    assert histogram.collect() == []
    assert normalize_rows(truncation_report(histogram, [8])) == [(8, 0, 0, 0)]
    assert normalize_rows(length_quantiles(histogram, [0.5])) == [(0.5, None)]
