"""Test the prefix-filtered contamination join against a brute-force comparison of all windows."""

import random
import re

import pytest

from laplake.llm.decontamination import drop_contaminated, find_contamination
from laplake.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    normalize_rows,
    with_conflicting_columns,
    words,
)

COLUMNS = ["doc_id", "n_words", "hit_words", "item_ids", "contaminated"]


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def make_benchmark(spark, items):
    return literal_table(spark, items, "item_id long, text string")


def brute_force_contamination(rows, items, width, containment):
    for doc_id, text in rows:
        doc, hit_positions, matched_ids = split(text), set(), set()
        for item_id, item in ((item_id, split(text)) for item_id, text in items):
            window_size = min(len(item), width or len(item))
            for window in (
                item[i : i + window_size]
                for i in range(len(item) - window_size + 1)
                if item
            ):
                n = min(3, window_size)
                for start in range(len(doc) - window_size + 1):
                    ngram_offsets = range(window_size - n + 1)
                    num_matches = sum(
                        window[i : i + n] == doc[start + i : start + i + n]
                        for i in ngram_offsets
                    )
                    if num_matches >= containment * len(ngram_offsets):
                        hit_positions.update(range(start, start + window_size))
                        matched_ids.add(item_id)
        yield doc_id, len(doc), sorted(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


@pytest.mark.parametrize(
    ("width", "containment", "block_bytes"),
    [(10, 1, 1 << 20), (10, 0.5, 1 << 20), (None, 1, 600)],
)
def test_hits_match_brute_force(spark, width, containment, block_bytes):
    rng = random.Random(1)
    passages = [words(rng, size, 12) for size in (1, 2, 3, 9, 10, 11, 25, 25)]
    items = [(item_id, " ".join(passage)) for item_id, passage in enumerate(passages)]
    items += [(20, None), (21, "..."), (22, items[6][1]), items[5]]
    items += [(None, "Größe 😀"), (3, "ONE id")]
    rows = EDGE_CASE_ROWS[:-1]
    for doc_id in range(40):
        leaked_words = apply_random_edits(rng, rng.choice(passages), rng.randrange(2))[
            rng.randrange(2) :
        ]
        doc_words = (
            words(rng, rng.randrange(6), 30)
            + leaked_words
            + words(rng, rng.randrange(6), 30)
        )
        rows.append((doc_id, rng.choice([" ", ", ", "_\n"]).join(doc_words).upper()))

    docs = make_documents(spark, rows)
    result_df = find_contamination(
        docs, make_benchmark(spark, items), width, containment, block_bytes
    )
    expected = normalize_rows(
        brute_force_contamination(rows, items, width, containment)
    )
    assert normalize_rows(result_df.select(COLUMNS)) == expected


def test_windows_do_not_cross_document_boundaries(spark):
    docs = make_documents(spark, [(1, "x a b c"), (2, "d e y"), (3, "a b c d e")])
    result_df = find_contamination(
        docs.coalesce(1), make_benchmark(spark, [(7, "a b c d e")])
    )
    assert normalize_rows(result_df.select("doc_id", "item_ids")) == [
        (1, []),
        (2, []),
        (3, [7]),
    ]


def test_drops_long_text_with_trailing_contamination_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS), "contaminated", "item_ids"
    )
    clean_df = drop_contaminated(
        docs, make_benchmark(spark, [(1, "long149998 long149999")])
    )
    assert clean_df.columns == docs.columns
    assert normalize_rows(clean_df) == normalize_rows(docs.collect()[:-1])


def test_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
    )
    assert normalize_rows(result_df.select(COLUMNS)) == [(1, 2, [], [], False)]
