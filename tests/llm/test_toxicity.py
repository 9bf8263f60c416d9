"""Test that subword embeddings generalize to unseen spellings. The abusive texts are synthetic."""

import random

import pyarrow as pa
import pytest

from laplake.llm.toxicity import fit_toxicity, score_toxicity, hash_subwords
from laplake.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_conflicting_columns,
)

INSULTS = ["worthless", "disgusting", "pathetic", "numbskull"]
HARMLESS = ["quick", "friendly", "curious", "cheerful"]
MISSPELLED = ["worthlesss", "DISGUSTIN", "pathetick", "nummbskull"]


def make_labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, label int")


def test_subwords_include_whole_word_and_character_ngrams():
    subword_hashes = hash_subwords(
        pa.array(["a", "äö", "häßlich", "häßliche"]), 1 << 22
    )
    one_char, two_chars, stem, inflected = map(set, subword_hashes)
    assert [len(hashes) for hashes in (one_char, two_chars, stem)] == [
        2,
        4,
        1 + 7 + 6 + 5,
    ]
    assert len(stem & inflected) == 6 + 5 + 4


def test_flags_unseen_misspellings_but_not_edge_cases(spark):
    rng = random.Random(16)

    def make_text(keywords):
        return f"{random_text(rng, 30)} the {' '.join(rng.sample(keywords, 2))} {random_text(rng, 30)}"

    rows = [(n, make_text(HARMLESS if n % 4 else INSULTS)) for n in range(400)]
    rows += [(n, make_text(HARMLESS if n % 4 else MISSPELLED)) for n in range(400, 500)]
    labels = [(n, int(n % 4 == 0)) for n in range(300)]
    labels += [(0, 1), (9001, 0), (9005, 0), (777, 1), (None, 1), (301, None)]
    docs = with_conflicting_columns(
        make_documents(spark, rows + EDGE_CASE_ROWS), "score"
    )
    scored_rows = score_toxicity(
        docs, fit_toxicity(docs, make_labels(spark, labels))
    ).collect()

    assert len(scored_rows) == len(rows + EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert sorted(row.doc_id for row in scored_rows if row.predicted) == list(
        range(0, 500, 4)
    )


def test_detects_insults_despite_padding_and_repeated_words(spark):
    rng = random.Random(22)
    keyword_lists = [INSULTS, ["", ""], HARMLESS, ["", ""]]
    rows = [
        (n, " ".join([random_text(rng, 60), *rng.sample(keyword_lists[n % 4], 2)]))
        for n in range(400)
    ]
    labels = make_labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    model = fit_toxicity(make_documents(spark, rows), labels)

    insult = "worthless pathetic numbskull"
    padding = random_text(rng, 20_000)
    texts = [padding, f"{padding} {insult}", f"{insult} quick", insult + " quick" * 500]
    scored_df = score_toxicity(make_documents(spark, list(enumerate(texts))), model)
    clean, padded, baseline, repeated = scored_df.orderBy("doc_id").collect()
    assert (clean.predicted, padded.predicted, baseline.predicted) == (0, 1, 1)
    assert repeated.score == baseline.score


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:-1]], ids=["empty", "one_label"])
def test_flags_nothing_unless_trained_on_both_classes(spark, rows):
    docs = make_documents(spark, rows)
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, make_labels(spark, [(9004, 1)]))
    )
    assert [row.predicted for row in scored_df.collect()] == [0] * len(rows)
