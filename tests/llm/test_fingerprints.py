"""Test that fingerprints match a reference random walk and similarity tracks edit distance."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_set, greatest, length, levenshtein, lit

from laplake.llm import fingerprints
from laplake.llm.arrays import GOLDEN_GAMMA, mix64
from laplake.llm.fingerprints import (
    RandomWalks,
    cluster_by_edit_distance,
    edit_distance,
    fingerprint,
    fingerprint_similarity,
)
from laplake.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    normalize_rows,
    with_conflicting_columns,
)


def reference_fingerprint(walks, text):
    symbols = [ord(char) * int(GOLDEN_GAMMA >> 32) % 2**32 >> 16 for char in text]
    samples = []
    for multiplier in walks.spreads.tolist():
        output, pos = [], 0
        while pos < len(symbols):
            should_advance = (
                walks.stay[(len(output) + symbols[pos] * multiplier) % 2**16] == 1
            )
            output.append(symbols[pos])
            pos += should_advance
        for sample_pos in walks.places[walks.changes < len(output)][-1].tolist():
            samples.append(len(samples) << 52 | sample_pos << 16 | output[sample_pos])
    return (mix64(np.array(samples, np.uint64)) >> 56).astype(np.uint8).tobytes()


def add_typos(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "xy"]) + text[pos + 1 :]
    return text


def test_batched_fingerprints_match_reference_implementation():
    rng = random.Random(17)
    walks = RandomWalks(seed=3)
    texts = [
        "a",
        "é😀" * 64,
        "b" * 129,
        *(random_text(rng, rng.randrange(300)) for _ in range(20)),
    ]
    expected = [
        bytes(fingerprints.FINGERPRINT_BYTES),
        *(reference_fingerprint(walks, t) for t in texts),
    ]
    assert walks.fingerprints(pa.array(["", *texts])).to_pylist() == expected


def test_similarity_decreases_with_edits_at_any_position(spark):
    rng, pairs = random.Random(18), []
    for text in (random_text(rng, 400) for _ in range(30)):
        quarter = len(text) // 4
        pairs += [("equal", text, text), ("unrelated", text, random_text(rng, 400))]
        pairs += [
            ("few", text, add_typos(rng, text, 3)),
            ("many", text, add_typos(rng, text, 60)),
        ]
        pairs += [("ending", text, text[:-quarter] + random_text(rng, 400)[:quarter])]
    pairs_df = literal_table(
        spark, [*pairs, ("equal", None, "")], "kind string, a string, b string"
    )
    fingerprints_df = pairs_df.select(
        "kind", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    similarity_df = fingerprints_df.select(
        "kind", fingerprint_similarity("a", "b").alias("near")
    )
    similarity = dict(similarity_df.groupBy("kind").avg("near").collect())
    assert (
        similarity["equal"]
        == 1
        > similarity["few"]
        > 0.8
        > similarity["many"]
        > 0.15
        > similarity["unrelated"]
    )
    assert similarity["ending"] == pytest.approx(0.75, abs=0.1)
    assert (
        fingerprints_df.select(
            fingerprint_similarity("a", lit(None).cast("binary"))
        ).first()[0]
        is None
    )

    bands_df = fingerprints_df.groupBy("kind").agg(
        collect_set(fingerprints.count_shared_bands("a", "b") > 0)
    )
    is_candidate = dict(bands_df.collect())
    assert is_candidate["equal"] == is_candidate["few"] == [True]
    assert is_candidate["unrelated"] == [False]


def test_edit_distance_matches_spark_levenshtein(spark):
    rng = random.Random(19)
    texts = ["".join(rng.choices("ab😀", k=rng.randrange(80))) for _ in range(600)]
    pairs_df = literal_table(
        spark, zip(texts[:300], texts[300:], strict=True), "a string, b string"
    )
    rows = pairs_df.select("a", "b", levenshtein("a", "b")).collect()
    assert [edit_distance(a, b) for a, b, _ in rows] == [
        distance for _, _, distance in rows
    ]


@pytest.mark.parametrize("region_bytes", [fingerprints.REGION_BYTES, 20_000])
def test_clusters_copies_with_typos_but_not_partial_overlaps(spark, region_bytes):
    rng = random.Random(20)
    originals = [random_text(rng, 200) for _ in range(4)]
    rows = [(n, add_typos(rng, originals[n % 4], n % 5)) for n in range(80)]
    rows.append((80, originals[0][:900] + random_text(rng, 200)[900:]))
    docs = with_conflicting_columns(
        make_documents(spark, rows + EDGE_CASE_ROWS), "fingerprint", "class_id"
    )
    clusters_df = cluster_by_edit_distance(docs, region_bytes=region_bytes)
    expected = [(n, n % 4) for n in range(80)] + [(80, 80)]
    expected += [(doc_id, doc_id if text else 9001) for doc_id, text in EDGE_CASE_ROWS]
    assert normalize_rows(clusters_df.select("doc_id", "class_id")) == normalize_rows(
        expected
    )


def test_empty_input(spark):
    assert cluster_by_edit_distance(make_documents(spark, [])).collect() == []


def perturb_words(rng, text, edit_rate):
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), round(edit_rate * len(words))):
        words[pos] = rng.choice(
            ["", rng.choice(words), f"{words[pos]} {rng.choice(words)}"]
        )
    return " ".join(filter(None, words))


def test_near_duplicate_recall_is_at_least_90_percent_for_each_edit_type(spark):
    # The texts and their corrupted copies are synthetic test data.
    rng, pairs = random.Random(21), []
    edit_fns = {
        "words": lambda text, rate: perturb_words(rng, text, rate),
        "opening": lambda text, rate: random_text(rng, 100)[: int(rate * len(text))]
        + text,
        "both": lambda text, rate: random_text(rng, 2) + perturb_words(rng, text, rate),
        "letters": lambda text, rate: add_typos(rng, text, int(rate * len(text))),
    }
    for kind, edit_fn in edit_fns.items():
        for _ in range(100):
            text = random_text(rng, rng.randrange(20, 300))
            pairs.append(
                (2 * len(pairs), kind, text, edit_fn(text, rng.uniform(0.04, 0.11)))
            )
    pairs_df = literal_table(spark, pairs, "id long, kind string, a string, b string")
    within_threshold = levenshtein("a", "b") <= 0.1 * greatest(length("a"), length("b"))
    ground_truth = pairs_df.select("id", "kind", within_threshold).collect()

    rows = [row for n, _, a, b in pairs for row in [(n, a), (n + 1, b)]]
    clusters = dict(
        cluster_by_edit_distance(make_documents(spark, rows))
        .select("doc_id", "class_id")
        .collect()
    )
    assert all(
        clusters[n] == n and (is_dup or clusters[n + 1] == n + 1)
        for n, _, is_dup in ground_truth
    )
    recall = {
        kind: np.mean(
            [
                clusters[n + 1] == n
                for n, pair_kind, is_dup in ground_truth
                if is_dup and pair_kind == kind
            ]
        )
        for kind in edit_fns
    }
    assert all(value >= 0.9 for value in recall.values()), recall


def test_limit_only_affects_distances_above_it():
    rng = random.Random(22)
    for _ in range(200):
        text = random_text(rng, rng.randrange(30, 100))
        edited = add_typos(rng, text, rng.randrange(60))[rng.randrange(80) :]
        distance = edit_distance(text, edited)
        for pair in [(text, edited), (edited, text)]:
            assert edit_distance(*pair, limit=distance) == distance
            assert (
                distance // 2 - 1
                < edit_distance(*pair, limit=distance // 2 - 1)
                <= distance
            )
