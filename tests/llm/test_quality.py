"""Test the quality ranker trained on pairwise preferences and its corpus-wide quantile threshold."""

import random

import pytest

from laplake.llm import quality
from laplake.llm.labels import get_training_labels
from laplake.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    normalize_rows,
    with_conflicting_columns,
    words,
)

# Functions that deliberately corrupt synthetic text to produce low-quality examples.
JUNK_GENERATORS = [
    lambda tokens: "!! ".join(tokens).upper(),
    lambda tokens: " | ".join(tokens),
    lambda tokens: "### ".join(tokens),
    lambda tokens: " ".join(tokens[:1] * len(tokens)),
]


def make_labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, label int")


def test_rejects_unlabelled_junk_and_scores_edge_cases(spark):
    rng = random.Random(15)
    rows = [
        (
            n,
            (
                random_text(rng, rng.randrange(200))
                if n % 5
                else JUNK_GENERATORS[n % 4](words(rng, 60))
            ),
        )
        for n in range(400)
    ]
    labels = make_labels(
        spark, [(n, int(n % 5 > 0)) for n in range(200)] + [(777, 0), (None, 1)]
    )
    docs = with_conflicting_columns(
        make_documents(spark, rows + EDGE_CASE_ROWS), "score", "predicted"
    )
    model = quality.fit_quality(docs, labels)

    scored_rows = quality.score_quality(docs, model).collect()
    assert len(scored_rows) == len(rows + EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert [rows_by_id[n].predicted for n in range(400)] == [
        n % 5 > 0 for n in range(400)
    ]
    assert rows_by_id[9001].score == rows_by_id[9002].score

    filtered_df = quality.drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.first().score == "mine"
    assert filtered_df.count() == sum(row.predicted for row in scored_rows)


def test_preferences_determine_ranking_and_reject_share_sets_threshold(spark):
    docs = make_documents(
        spark, [(n, "a" * (n + 1) + "#" * (100 - n)) for n in range(100)]
    )
    pairs = [(n + 10, n) for n in range(0, 90, 3)] + [(None, 1), (500, 1)]
    ranker = quality.fit_ranker(
        docs, literal_table(spark, pairs, "winner_id long, loser_id long")
    )
    model = quality.fit_threshold(docs, ranker, reject_share=0.25)
    scored_rows = quality.score_quality(docs, model).orderBy("score").collect()
    assert [row.doc_id for row in scored_rows] == list(range(100))
    assert [row.predicted for row in scored_rows] == [0] * 25 + [1] * 75
    assert [row["quantile"] for row in scored_rows] == [n / 100 for n in range(100)]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:-1]], ids=["empty", "tied"])
def test_rejects_nothing_without_preferences(spark, rows):
    docs = make_documents(spark, rows)
    model = quality.fit_quality(docs, make_labels(spark, [(9004, 0)]))
    assert normalize_rows(quality.drop_low_quality(docs, model)) == normalize_rows(rows)


def test_training_excludes_held_out_null_and_conflicting_labels(spark):
    # The CRC-32 of "6" is a multiple of five, so it is held out; "1" to "4" are not.
    label_rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (6, 1), (None, 1)]
    assert normalize_rows(
        get_training_labels(make_labels(spark, label_rows), "label")
    ) == [(1, 1), (4, 0)]
