"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from laplake.sources.tables import literal_table

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}

# Nulls, blank texts, duplicate rows, a duplicate id, multibyte characters and a very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (None, "a text without an id"),
    (None, None),
    (9004, "the same row, stored twice over"),
    (9004, "the same row, stored twice over"),
    (9005, "one id"),
    (9005, "with two texts"),
    (-9006, "Größe 😀 İstanbul ΟΔΟΣ 你好\x00 é\r\n"),
    (2**62, " ".join(f"long{i}" for i in range(150_000))),
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return literal_table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add a map column, a dotted name, names the operators use internally, and `extra_names`."""
    docs = docs.withColumn("tags", create_map(lit("topic"), lit("racing")))
    column_names = (
        "a.b",
        "key",
        "hashes",
        "node",
        "label",
        "start",
        "_left_salts",
        *extra_names,
    )
    return docs.withColumns({name: lit("mine") for name in column_names})


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random pronounceable words. A vocabulary index always maps to the same word."""
    syllables = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]
    word_rngs = (random.Random(rng.randrange(vocab_size)) for _ in range(count))
    return [
        "".join(word_rng.choices(syllables, k=word_rng.randint(1, 4)))
        for word_rng in word_rngs
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    sentences = [
        " ".join(words(rng, 8)).capitalize() + "."
        for _ in range(max(1, num_words // 8))
    ]
    return " ".join(sentences)


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for word in words(rng, num_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


def normalize_rows(rows) -> list[tuple]:
    """Return rows as a sorted list of tuples for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)
