"""Pre-tokenize texts into the words that a byte-level BPE tokenizer encodes independently."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from laplake.llm.arrays import Ragged, row_sums
from laplake.llm.words import NOT_SPACE, split_words

# This byte never occurs in valid UTF-8, so it distinguishes special tokens from ordinary words.
SPECIAL_TOKEN_MARKER = b"\xff"

# Configuration of lowercasing tokenizers whose words never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The UTF-8 lead byte of U+0300. Characters below it are already normalized and behave the same in
# all Unicode versions.
_FIRST_COMBINING_BYTE = 0xCC


def _build_byte_chars() -> str:
    """Map visible Latin-1 bytes to themselves and all other bytes to code points from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    chars = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else chr(next(unused_code_points))
        for c in chars
    )


BYTE_CHARS = _build_byte_chars()
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_CHARS)}


class Pretokenizer:
    """Applies a tokenizer's special tokens, normalizer and word pattern.

    If words never span whitespace, each distinct run of non-whitespace characters is split only
    once, and all Latin runs are split in a single regex pass. Everything else falls back to the
    tokenizer's own normalizer and pattern, whose Unicode tables differ from Python's.
    """

    def __init__(self, definition: dict):
        added_tokens = definition["added_tokens"]
        unsupported_options = ("single_word", "lstrip", "rstrip")
        unsupported_options += ("normalized",) if definition["normalizer"] else ()
        if any(
            token[option] for token in added_tokens for option in unsupported_options
        ):
            raise ValueError("only added tokens that match literally are supported")
        if '"ByteLevel"' not in json.dumps(definition["pre_tokenizer"]):
            raise ValueError("only byte-level tokenizers are supported")
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self.specials = special_tokens
        self.at_specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self.rules = tokenizers.Tokenizer.from_str(
            json.dumps({**definition, "model": empty_model, "added_tokens": []})
        )
        self.splits_at_spaces = (definition["normalizer"] or {}).get(
            "normalizers"
        ) == _WORD_NORMALIZERS and definition["pre_tokenizer"].get(
            "pretokenizers"
        ) == _WORD_PRETOKENIZERS

    @staticmethod
    def to_bytes(token: str) -> bytes:
        """Decode a token from the byte-level alphabet to raw bytes."""
        return token.translate(_CHAR_TO_BYTE).encode("latin-1")

    def split(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the distinct words as bytes, and each text as a row of indices into them."""
        if not self.splits_at_spaces:
            return _dictionary_encode_words(*self._cut_by_rules(texts))
        runs, offsets = split_words(texts, NOT_SPACE)
        runs = runs.to_binary().dictionary_encode()
        distinct_runs = runs.dictionary.cast(pa.string())

        run_bytes = Ragged.from_binary(distinct_runs)
        needs_fallback = (
            row_sums(run_bytes.values >= _FIRST_COMBINING_BYTE, run_bytes.offsets) > 0
        )
        for special_token in self.specials:
            needs_fallback |= pc.match_substring(distinct_runs, special_token).to_numpy(
                zero_copy_only=False
            )
        splitter_ids = np.where(
            pc.ascii_is_alpha(distinct_runs).to_numpy(zero_copy_only=False),
            0,
            1 + needs_fallback,
        )
        splitters = (_split_ascii_runs, _split_latin_runs, self._cut_by_rules)
        parts = [
            splitter(distinct_runs.filter(splitter_ids == i))
            for i, splitter in enumerate(splitters)
        ]
        words, word_ids = _dictionary_encode_words(
            pa.concat_arrays([words for words, _ in parts]),
            np.concatenate([counts for _, counts in parts]),
        )
        inverse_order = np.argsort(np.argsort(splitter_ids, kind="stable"))
        word_ids = word_ids.take(inverse_order[runs.indices.to_numpy()])
        return words, Ragged(word_ids.values, word_ids.offsets[offsets])

    def _cut_by_rules(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalizer = self.rules.normalizer
        pre_tokenizer = self.rules.pre_tokenizer
        words, offsets = [], [0]
        for text in texts.to_pylist():
            for i, part in enumerate(self.at_specials.split(text)):
                if i % 2:
                    words.append(SPECIAL_TOKEN_MARKER + part.encode())
                elif part:
                    part = normalizer.normalize_str(part) if normalizer else part
                    words += [
                        self.to_bytes(word)
                        for word, _ in pre_tokenizer.pre_tokenize_str(part)
                    ]
            offsets.append(len(words))
        return pa.array(words, pa.binary()), np.diff(offsets)


def _split_ascii_runs(runs: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each run of ASCII letters as a single lowercase word."""
    return pc.ascii_lower(runs).cast(pa.binary()), np.ones(len(runs), np.int64)


def _split_latin_runs(runs: pa.Array) -> tuple[pa.Array, np.ndarray]:
    joined_runs = "\n".join([*runs.to_numpy(zero_copy_only=False), ""]).lower()
    matches = pa.array(regex.findall(f"\n|{_WORD_PATTERN}", joined_runs), pa.string())
    is_separator = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
    counts = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
    return matches.filter(~is_separator).cast(pa.binary()), counts


def _dictionary_encode_words(
    words: pa.Array, counts: np.ndarray
) -> tuple[pa.Array, Ragged]:
    encoded = words.dictionary_encode()
    return encoded.dictionary, Ragged.from_lengths(encoded.indices.to_numpy(), counts)
