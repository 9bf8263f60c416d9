"""Word tokenization and shingle hashing for batches of texts."""

import re

import numpy as np
import pyarrow as pa

from laplake.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    hash_rows,
    mix64,
    ranges,
    mark_run_starts,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table that flags the bytes matching a single-byte regular expression."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# Matches ASCII letters and digits and all non-ASCII characters. Assumes lowercased text.
ALPHANUMERIC = byte_class(rb"[0-9a-z\x80-\xFF]")


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-byte lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(texts: pa.Array, word_bytes: bytes) -> tuple[Ragged, np.ndarray]:
    """Split texts into maximal runs of `word_bytes`, returning the words and per-text offsets."""
    data = Ragged.from_binary(texts)
    is_word_byte = translate(data.values, word_bytes).view(bool)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[data.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = Ragged.from_lengths(data.values[is_word_byte], ends - starts)
    return words, np.searchsorted(starts, data.offsets)


def word_hashes(texts: pa.Array, word_bytes: bytes) -> Ragged:
    """Return one row of 64-bit word hashes per text."""
    words, offsets = split_words(texts, word_bytes)
    return Ragged(hash_rows(words), offsets)


def shingle_hashes(words: Ragged, size: int) -> Ragged:
    """Hash each window of `size` consecutive words. A shorter, non-empty row gives one shingle."""
    lengths = words.lengths
    starts = words.offsets[:-1] + (size - 1) * np.arange(len(words))
    n_positions = len(words.values) + (size - 1) * len(words)
    padded = np.zeros(n_positions + size, np.uint64)
    padded[ranges(starts, lengths)] = words.values
    hashes = padded[:n_positions].copy()
    for offset in range(1, size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : n_positions + offset]
    shingle_counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    return Ragged.from_lengths(
        mix64(hashes[ranges(starts, shingle_counts)]), shingle_counts
    )


def sort_and_deduplicate(rows: Ragged) -> Ragged:
    """Sort and deduplicate the values within each row."""
    rows = Ragged(rows.values.copy(), rows.offsets)
    for row in rows:
        row.sort()
    is_first = np.append(mark_run_starts(rows.values), True)
    is_first[rows.offsets] = True
    return rows.where(is_first[:-1])
