"""Test the built-in queries on sample tables against SQL, brute force and held-out labels."""

import os
from hashlib import sha256

import pytest
import tokenizers

from laplake.llm import bpe, queries
from laplake.sources.tables import read_table
from tests.llm import test_suffix_dedup
from tests.llm.corpus import normalize_rows
from tests.support.compare import assert_same_rows, run_reference_query


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return normalize_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "jaccard_components", "shared_line_removal"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir), run_reference_query(sample_dir, name)
    )


def test_repeated_passage_removal_matches_brute_force(spark, sample_dir, rows):
    expected = []
    for doc_id, spans, kept_bytes in test_suffix_dedup.brute_force_passage_dedup(
        rows, 200
    ):
        num_removed = sum(end - start for start, end in spans)
        kept_digest = sha256(kept_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(kept_bytes) + num_removed,
                num_removed,
                len(spans),
                kept_digest,
            )
        )
    assert normalize_rows(
        queries.repeated_passage_removal(spark, sample_dir)
    ) == normalize_rows(expected)


def test_tokens_and_histogram_match_reference_tokenizer(spark, sample_dir, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
    reference = tokenizers.Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        )
    assert normalize_rows(queries.bpe_round_trip(spark, sample_dir)) == normalize_rows(
        expected
    )

    histogram = queries.token_length_histogram(spark, sample_dir).collect()
    lengths = [row.n_tokens for row in histogram for _ in range(row.n_docs)]
    assert sorted(lengths) == sorted(row[1] for row in expected)


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_recall_and_false_positive_rate_on_held_out_labels(
    spark, large_dir, query, label, least_recall
):
    scores_df = query(spark, large_dir).where("held_out")
    labelled_df = scores_df.join(read_table(spark, large_dir, "labels"), "doc_id")
    positive_rates = dict(labelled_df.groupBy(label).avg("predicted").collect())
    assert positive_rates[1] >= least_recall and positive_rates[0] <= 0.02
