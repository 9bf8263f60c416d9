"""Test perfect-hash line deduplication, with and without broadcasting the index."""

import random
from collections import defaultdict

import pytest

from laplake.llm.line_dedup import remove_shared_lines
from tests.llm.corpus import (
    NO_BROADCASTS,
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    normalize_rows,
    with_conflicting_columns,
)
from tests.support.compare import get_final_plan


def brute_force_line_dedup(rows):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    owner_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.parametrize(
    "plan", [{}, NO_BROADCASTS], ids=["index_travels", "probes_travel"]
)
def test_result_matches_brute_force(spark, settings, plan):
    settings(plan)
    rng = random.Random(2)
    lines = [random_text(rng, 8) for _ in range(120)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ] * 4
    formatters = [str, str, str.title, " \t{}\r".format]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in [*range(90), 5, 5, None]:
        doc_lines = [
            "a line that nearly every document begins with",
            *rng.choices(lines, k=8),
        ]
        rows.append(
            (doc_id, "\n".join(rng.choice(formatters)(line) for line in doc_lines))
        )

    docs = with_conflicting_columns(make_documents(spark, rows), "n_lines")
    deduped_df = remove_shared_lines(docs, lines_per_shard=16)
    assert deduped_df.columns == [*docs.columns, "n_dropped"]
    result_df = deduped_df.select("doc_id", "text", "n_lines", "n_dropped")
    assert normalize_rows(result_df) == normalize_rows(brute_force_line_dedup(rows))
    assert ("Exchange" in get_final_plan(result_df)) == bool(plan)


def test_counts_distinct_documents_and_keeps_all_copies_in_highest_doc_id(spark):
    line_in_four_docs = "f" * 40
    line_in_five_docs = "g" * 40
    rows = [
        (
            doc_id,
            f"{line_in_four_docs}\n{line_in_five_docs}\n{line_in_four_docs}\n{line_in_five_docs}",
        )
        for doc_id in (1, 2, 3, 4, 4)
    ] + [(0, line_in_five_docs)]
    deduped_df = remove_shared_lines(make_documents(spark, rows))
    expected_dropped = [(0, 1), (1, 2), (2, 2), (3, 2), (4, 0), (4, 0)]
    assert normalize_rows(deduped_df.select("doc_id", "n_dropped")) == expected_dropped
    assert deduped_df.where("doc_id = 0").first().text == ""


@pytest.mark.parametrize("plan", [{}, NO_BROADCASTS])
def test_empty_input(spark, settings, plan):
    settings(plan)
    assert remove_shared_lines(make_documents(spark, [])).collect() == []
