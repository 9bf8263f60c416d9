"""Test the vectorized batch helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from laplake.llm.arrays import Ragged, iter_bounded_slices, hash_rows, mix64, union_sets
from laplake.llm.perfect_hash import PerfectHash
from laplake.llm.words import (
    NOT_SPACE,
    sort_and_deduplicate,
    shingle_hashes,
    split_words,
    word_hashes,
)

hypothesis_settings = settings(
    deadline=None, database=None, suppress_health_check=list(HealthCheck)
)


@hypothesis_settings
@given(st.lists(st.text("ab é\n\x00", max_size=30), max_size=8))
def test_words_and_shingles_do_not_cross_text_boundaries(texts):
    column = pa.array(["skipped", *texts])[1:]
    tokenized = [text.encode().split() for text in texts]
    words, offsets = split_words(column, NOT_SPACE)
    assert words.to_binary().to_pylist() == [word for row in tokenized for word in row]
    assert np.diff(offsets).tolist() == [len(row) for row in tokenized]

    hash_sets = sort_and_deduplicate(shingle_hashes(word_hashes(column, NOT_SPACE), 3))
    shingles = [
        {tuple(w[i : i + 3]) for i in range(max(len(w) - 2, bool(w)))}
        for w in tokenized
    ]
    assert hash_sets.lengths.tolist() == [len(row) for row in shingles]
    assert len(set(hash_sets.values)) == len(set().union(*shingles))


@hypothesis_settings
@given(st.lists(st.text("a\x00", max_size=20)))
def test_hashes_match_only_for_equal_rows(texts):
    hashes = hash_rows(Ragged.from_binary(pa.array(texts, pa.string()))).tolist()
    assert (
        len(set(hashes)) == len(set(texts)) == len(set(zip(texts, hashes, strict=True)))
    )


def test_oversized_item_gets_its_own_slice():
    slices = list(iter_bounded_slices(np.array([2, 2, 9, 0, 4, 1]), 4))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]


def test_union_sets_uses_smallest_member_as_root():
    roots = np.arange(7)
    union_sets(roots, np.array([6, 5, 4, 2]), np.array([5, 4, 1, 3]))
    assert roots.tolist() == [0, 1, 2, 2, 1, 1, 1]


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    low = mix64(np.arange(count, dtype=np.uint64))
    high = low % 3
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(count))
    assert 8 * perfect_hash.levels.values.nbytes <= 4 * count + 256
