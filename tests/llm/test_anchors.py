"""Test that anchor links give the same components for any partitioning and shuffle few rows."""

import random

import numpy as np
import pytest

from laplake.llm import anchors
from laplake.llm.arrays import union_sets
from laplake.sources.scratch import materialize
from laplake.sources.tables import literal_table
from tests.llm.corpus import apply_random_edits, words
from tests.support.compare import collect_stage_metrics

NUM_TEXTS = 400


@pytest.fixture(scope="module")
def sampled(spark):
    # The texts and their edited copies are synthetic test data.
    rng = random.Random(23)
    originals = [words(rng, rng.randrange(30, 40), 300) for _ in range(NUM_TEXTS // 4)]
    texts = [
        " ".join(apply_random_edits(rng, text, rng.randrange(25)))
        for text in originals * 4
    ]
    rows = [
        (n, len(text), anchors.compute_anchors(text).tobytes())
        for n, text in enumerate(texts)
    ]
    return materialize(
        literal_table(spark, rows, "node long, length int, anchors binary")
    )


def components(links):
    roots = np.arange(NUM_TEXTS)
    union_sets(roots, *np.array(links).T)
    return roots.tolist()


@pytest.mark.parametrize(
    ("capacity", "stripe_tasks"), [(8 << 20, 1), (4096, 40), (8 << 20, 0)]
)
def test_links_connect_only_similar_texts_sharing_a_band(
    sampled, monkeypatch, capacity, stripe_tasks
):
    monkeypatch.setattr(anchors, "_MAX_STRIPE_TASKS", stripe_tasks)
    table = sampled.toArrow().sort_by("node")
    tokens_df = anchors.compute_band_tokens(sampled)
    anchor_matrix = anchors.to_anchor_matrix(table["anchors"])
    lengths = table["length"].to_pylist()
    candidates_df = (
        tokens_df.join(tokens_df.toDF("other", "token"), "token")
        .drop("token")
        .distinct()
    )
    expected = [
        (left, right)
        for left, right in candidates_df.collect()
        if 0 <= lengths[left] - lengths[right] <= 0.1 * lengths[left]
        and anchors.are_similar(anchor_matrix[left], anchor_matrix[right])
    ]
    assert components(
        anchors.find_similarity_links(sampled, 0.1, capacity).collect()
    ) == components(expected)


def test_rows_are_not_shuffled_once_per_band(spark, sampled):
    stages = collect_stage_metrics(
        spark, lambda: anchors.find_similarity_links(sampled, 0.1, 8 << 20).collect()
    )
    assert sum(shuffle_records for _, shuffle_records in stages) < 6 * NUM_TEXTS
