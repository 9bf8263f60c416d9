"""Test trie-based BPE encoding and decoding against the `tokenizers` library."""

import os
import random

import pyarrow as pa
import pytest
import tokenizers

from laplake.llm import bpe
from laplake.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    normalize_rows,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"aaabeinrst  \n\t'!.12ÉßİΣςſǅ\x00\x1c\x85\xa0\xad²½́̌ ​K😀你한",
    *(
        "'s",
        "'LL",
        "the",
        "ing",
        "J",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def load_both_tokenizers(spark, filename):
    path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
    return bpe.load_tokenizer(spark, path), tokenizers.Tokenizer.from_file(path)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_encoding_matches_reference_tokenizer(spark, name):
    tokenizer, reference = load_both_tokenizers(spark, name)
    rng = random.Random(9)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)]
    texts += [f"a{chr(code_point)}1{chr(code_point)}'s" for code_point in range(0x400)]
    texts += [
        unit * count for unit in ("a", "ha", "!", ".", "-=") for count in range(1, 70)
    ]
    tokens = [
        token.removesuffix("</w>")
        for token in sorted(reference.get_vocab())
        if token.isascii()
    ]
    texts += ["".join(rng.choices(tokens, k=3)) for _ in range(5000)] + ["ab" * 20_000]

    empty_words = pa.array([], pa.binary())
    word_cache = pa.table(
        {"word": empty_words, "ids": tokenizer.trie.encode(empty_words).to_lists()}
    )
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        bpe.Encoder(tokenizer, word_cache).encode(pa.array(texts)).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    ("name", "shared_words"), [(TOKENIZER_FILES[0], 300), (TOKENIZER_FILES[1], 0)]
)
def test_round_trip_matches_reference_tokenizer(spark, settings, name, shared_words):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    tokenizer, reference = load_both_tokenizers(spark, name)
    rng = random.Random(10)
    rows = [
        (n, f"{random_text(rng, 50)}<|endoftext|>It's 42!") for n in range(60)
    ] + EDGE_CASE_ROWS
    encoded_df = bpe.encode(
        with_conflicting_columns(make_documents(spark, rows), "ids"),
        tokenizer,
        shared_words,
    )
    counts_df = bpe.count_tokens(encoded_df, tokenizer, shared_words=0)

    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), ids, reference.decode(ids, skip_special_tokens=False))
        )
    result_df = counts_df.select(
        "doc_id", "n_tokens", "ids", bpe.decode("ids", tokenizer)
    )
    assert normalize_rows(result_df) == normalize_rows(expected)


def test_shared_prefixes_are_encoded_once(spark, monkeypatch):
    trie = bpe.load_tokenizer(spark).trie
    visited_prefixes = []
    original_last_token = trie._last_token

    def spy_last_token(word, end, *state):
        visited_prefixes.append(word[:end])
        return original_last_token(word, end, *state)

    monkeypatch.setattr(trie, "_last_token", spy_last_token)
    trie.encode(pa.array([b"racer", b"rain", b"races"]))
    assert visited_prefixes == [
        b"r",
        b"ra",
        b"rac",
        b"race",
        b"racer",
        b"races",
        b"rai",
        b"rain",
    ]


def test_decoding_skips_unknown_ids(spark):
    ids_df = literal_table(
        spark, [([320, None, -1, 10**6, 320],), (None,), ([],)], "ids array<int>"
    )
    decoded_df = ids_df.select(bpe.decode("ids", bpe.load_tokenizer(spark)))
    assert normalize_rows(decoded_df) == [("",), ("",), ("a</w> a</w>",)]


def test_empty_input(spark):
    assert (
        bpe.encode(make_documents(spark, []), bpe.load_tokenizer(spark)).collect() == []
    )
