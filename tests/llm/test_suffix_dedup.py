"""Test radix-sort passage deduplication against a brute-force count of all byte windows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from laplake.llm.suffix_dedup import remove_repeated_passages, find_duplicate_suffixes
from tests.llm.corpus import (
    NO_BROADCASTS,
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    normalize_rows,
    with_conflicting_columns,
)


def brute_force_passage_dedup(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(t[i : i + window_size])
        for t in texts
        for i in range(len(t) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if counts[hash(text[i : i + window_size])] > 1:
                removal_mask[i : i + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, spans, bytes(
            b
            for b, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )


def collect_results(deduped_df):
    rows = deduped_df.select("doc_id", "removed_spans", "kept_bytes").collect()
    return normalize_rows(
        (doc_id, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    )


def make_passages_corpus(rng):
    passage = random_text(rng, 120)
    texts = [
        random_text(rng, 16) + passage[rng.randrange(300) :] + random_text(rng, 16)
        for _ in range(40)
    ]
    texts += [random_text(rng, 100)] * 3 + [
        "z" * 200,
        "y" * 201,
        "ab" * 3000,
        "😀é" * 60,
    ]
    repeated = random_text(rng, 60)
    below_min = random_text(rng, 60)[:199]
    at_min = random_text(rng, 60)[:200]
    texts += [
        f"{repeated} and {repeated}",
        f"1{below_min}1{at_min}1",
        f"2{below_min}2{at_min}2",
    ]
    texts += [
        (random_text(rng, 80)[:period] * 200)[: 200 + period]
        for period in range(3, 260, 7)
    ]
    return [*enumerate(texts), (0, texts[0])]


def test_result_matches_brute_force(spark):
    rows = make_passages_corpus(random.Random(3)) + EDGE_CASE_ROWS
    docs = with_conflicting_columns(make_documents(spark, rows), "kept_bytes")
    deduped_df = remove_repeated_passages(docs)
    assert deduped_df.columns == [*docs.columns, "removed_spans"]
    assert collect_results(deduped_df) == normalize_rows(
        brute_force_passage_dedup(rows, 200)
    )


def test_splitting_skewed_anchors_preserves_results(spark, settings):
    settings(NO_BROADCASTS)
    rows = make_passages_corpus(random.Random(4))
    deduped_df = remove_repeated_passages(
        make_documents(spark, rows), windows_per_sort=3
    )
    assert collect_results(deduped_df) == normalize_rows(
        brute_force_passage_dedup(rows, 200)
    )


def test_short_windows_with_small_alphabet(spark):
    rng = random.Random(5)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(60)
    ] + EDGE_CASE_ROWS[:-1]
    deduped_df = remove_repeated_passages(make_documents(spark, rows), min_bytes=13)
    assert collect_results(deduped_df) == normalize_rows(
        brute_force_passage_dedup(rows, 13)
    )


@pytest.mark.parametrize("depth", [1, 7, 8, 9, 17])
def test_finds_duplicate_windows_within_each_group(depth):
    data = np.random.default_rng(depth).integers(0, 2, 2000).astype(np.uint8)
    starts = np.arange(len(data) - depth + 1)
    windows = [(start // 700, bytes(data[start : start + depth])) for start in starts]
    counts = Counter(windows)
    expected = [start for start in starts if counts[windows[start]] > 1]
    assert (
        sorted(find_duplicate_suffixes(data, starts, starts // 700, depth)) == expected
    )


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
