"""Test that the metric-space join finds each similar pair exactly once for any partitioning."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from laplake.llm import jaccard, voronoi
from laplake.llm.arrays import Ragged
from laplake.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    normalize_rows,
    with_conflicting_columns,
    words,
)


def brute_force_similar_pairs(sets, threshold):
    return [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(sets), 2)
        if a and (overlap := len(a & b)) >= threshold * (len(a) + len(b) - overlap)
    ]


def brute_force_clusters(rows, shingle_size, threshold):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in tokenized
    ]
    clusters = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right in brute_force_similar_pairs(sets, threshold):
        link_counts[left] += 1
        link_counts[right] += 1
        for member in (merged := clusters[left] | clusters[right]):
            clusters[member] = merged
    for index, (doc_id, _) in enumerate(rows):
        ids = {rows[member][0] for member in clusters[index]} - {None}
        yield doc_id, len(sets[index]), min(ids, default=None), link_counts[index]


def make_near_duplicate_corpus(rng):
    """Build a dense cluster, a sliding-window chain with disjoint ends, duplicates and singletons."""
    original, window = words(rng, 80), words(rng, 60)
    texts = [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(60)]
    for _ in range(120):
        window = window[(step := rng.randint(1, 5)) :] + words(rng, step)
        texts.append(window)
    texts += [words(rng, rng.randrange(1, 40)) for _ in range(20)]
    texts += [["Two", "words"], ["two", "WORDS"]]
    rng.shuffle(texts)
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("count_links", "region_bytes"), [(True, 8 << 20), (True, 50_000), (False, 50_000)]
)
def test_result_matches_brute_force(spark, count_links, region_bytes):
    rows = make_near_duplicate_corpus(random.Random(6))
    rows += [*EDGE_CASE_ROWS, (None, rows[0][1])]
    docs = with_conflicting_columns(make_documents(spark, rows), "n_shingles", "digest")
    result_df = jaccard_join(docs, 4, 0.85, count_links, region_bytes)
    expected = [
        row[: 3 + count_links]
        for row in brute_force_clusters(rows, 4, Fraction(85, 100))
    ]
    assert normalize_rows(result_df) == normalize_rows(expected)


@pytest.mark.parametrize("similarity", [Fraction(n, 20) for n in (4, 10, 16, 17, 20)])
def test_voronoi_cells_yield_each_pair_exactly_once(similarity):
    rng = random.Random(7)
    sets = [
        set(range(start, start + rng.randint(17, 20)))
        for start in rng.choices(range(150), k=400)
    ]
    flat_values = np.array(
        [value for members in sets for value in sorted(members)], np.uint64
    )
    ragged = Ragged.from_lengths(
        flat_values, np.array([len(members) for members in sets])
    )
    batches = voronoi.find_similar_pairs(
        ragged, np.zeros(len(sets), np.int64), similarity
    )
    actual_pairs = [
        tuple(sorted(pair)) for batch in batches for pair in zip(*batch, strict=True)
    ]
    assert sorted(actual_pairs) == brute_force_similar_pairs(sets, similarity)


def test_keeps_one_row_per_cluster(spark):
    text = words(random.Random(8), 14)
    # These have 10, 8 and 6 shingles, so adjacent rows have a Jaccard similarity of exactly 0.8 and 0.75.
    similar_rows = [
        (3, " ".join(text)),
        (2, " ".join(text[:12])),
        (1, " ".join(text[:10])),
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark, [*similar_rows, (None, similar_rows[0][1]), *EDGE_CASE_ROWS]
        ),
        "first_key",
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert normalize_rows(deduped_df.select("doc_id", "text")) == normalize_rows(
        {*similar_rows[1:], *EDGE_CASE_ROWS}
    )


def test_empty_input(spark):
    assert jaccard_join(make_documents(spark, [])).collect() == []


def make_chained_groups(rng, num_groups):
    """Build groups of three near duplicates, each sharing one phrase with the next group."""
    phrases, texts = [words(rng, 5) for _ in range(num_groups + 1)], []
    for i in range(num_groups):
        original = words(rng, 120)
        texts += [original, phrases[i] + original, original + phrases[i + 1]]
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


def test_groups_sharing_only_a_phrase_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "REGION_BYTES", 50_000)
    monkeypatch.setattr(
        jaccard, "tiles", lambda *_: pytest.fail("unrelated groups were paired")
    )
    deduped_df = drop_near_duplicates(
        make_documents(spark, make_chained_groups(random.Random(9), 200))
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(0, 600, 3))


def test_poor_initial_clustering_loses_no_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_SHINGLES_PER_RUN", 100)
    rows = make_near_duplicate_corpus(random.Random(10))
    result_df = jaccard_join(make_documents(spark, rows), 4, 0.85, region_bytes=100_000)
    assert normalize_rows(result_df) == normalize_rows(
        brute_force_clusters(rows, 4, Fraction(85, 100))
    )


def test_large_cluster_tiles_are_shuffled_in_batches(spark, monkeypatch):
    original = " ".join(words(random.Random(11), 16))
    docs = make_documents(spark, [(n, f"{original} copy{n}") for n in range(200)])
    batch_sizes, original_waves = [], jaccard._waves

    def spy_waves(*args):
        batches = original_waves(*args)
        batch_sizes.extend(batch.count() for batch in batches)
        return batches

    monkeypatch.setattr(jaccard, "_waves", spy_waves)
    result_df = jaccard_join(docs, 4, 0.85, region_bytes=100_000)
    # Each document is replicated to nine tiles.
    assert sum(batch_sizes) == 1800 and max(batch_sizes) < 1500
    assert normalize_rows(result_df) == normalize_rows(
        (n, 14, 0, 199) for n in range(200)
    )
