"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of positional three-word shingles. A
document span can only reach the containment threshold if it has one of the window's rarest
shingles, so only this prefix is joined with the documents. Each match determines the window's start
position; candidates that cross a document boundary are dropped and the rest are verified. Shingles
are integer-encoded rather than hashed, so the result is exact.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from laplake.llm.arrays import (
    Ragged,
    iter_bounded_slices,
    to_contiguous,
    distinct,
    to_list_array,
    find_in_sorted,
    ranges,
    row_sums,
    gather_slices,
    to_struct_array,
)
from laplake.llm.documents import (
    row_key,
    rebatch_by_text_size,
    apply_arrow_udf,
    text_or_empty,
    with_struct_fields,
    join_results_by_key,
    apply_preserving_columns,
)
from laplake.llm.words import ALPHANUMERIC, split_words
from laplake.sources.scratch import materialize
from laplake.sources.tables import union_all

SHINGLE_WORDS = 3
BLOCK_BYTES = 2 << 20
_COMPARISONS_PER_BATCH = 1 << 21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = 10,
    min_containment: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, `hit_words`, `item_ids` and `contaminated` to every document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each
    `benchmark` item (`item_id`, `text`) is split into sliding windows of `window_words` words; a
    shorter item, or any item if `window_words` is None, is a single window. A window matches a
    document span of the same length that has at least `min_containment` of its shingles at the same
    positions; the default requires an exact match. `hit_words` holds the zero-based positions of
    the words in matching spans, and `item_ids` lists the matched items; both are sorted.

    Null or empty texts have no words, in either input. An item with a null id contributes to
    `hit_words` but not to `item_ids`, and duplicate ids are listed once. An empty benchmark matches
    nothing. Long texts are not truncated, empty input gives empty output, and the added columns
    overwrite existing columns with the same names.

    The benchmark is broadcast in blocks of at most `block_bytes` of text (or a single item). Each
    block costs two passes over the documents. With only one block, the documents are not shuffled.
    """
    if not 0 < min_containment <= 1 or (window_words is not None and window_words < 1):
        raise ValueError("min_containment must be in (0, 1] and window_words positive")
    *earlier_blocks, last_block = _split_into_blocks(
        benchmark.select("item_id", text_or_empty()).distinct(), block_bytes
    )

    def find_hits(block: DataFrame) -> Column:
        return _match_block(
            docs, block, window_words, Fraction(min_containment).limit_denominator()
        )

    def materialize_hits(block: DataFrame) -> DataFrame:
        hits_df = docs.select(row_key(), find_hits(block).alias("hits")).select(
            "key", "hits.*"
        )
        return materialize(hits_df.where(F.size("hit_words") > 0))

    array_cols = {name: col(name) for name in ("hit_words", "item_ids")}
    result_df, temp_cols = docs, []
    if earlier_blocks:
        agg_exprs = [flatten(collect_set(name)).alias(name) for name in array_cols]
        result_df, hits_col = join_results_by_key(
            docs,
            union_all(map(materialize_hits, earlier_blocks))
            .groupBy("key")
            .agg(*agg_exprs),
        )
        temp_cols = [hits_col]
        array_cols = {
            name: coalesce(concat(name, col(hits_col)[name]), name)
            for name in array_cols
        }
    normalized_cols = {
        name: sort_array(array_distinct(array_compact(c)))
        for name, c in array_cols.items()
    }
    result_df = (
        with_struct_fields(result_df, find_hits(last_block))
        .withColumns(normalized_cols)
        .drop(*temp_cols)
    )
    return result_df.withColumn("contaminated", F.size("hit_words") > 0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that `find_contamination` flags with `options`, preserving the input schema."""
    return apply_preserving_columns(
        docs,
        lambda df: find_contamination(df, benchmark, **options).where(
            "NOT contaminated"
        ),
    )


class ShingleWindows:
    """The distinct windows of benchmark items, stored as rows of integer-encoded shingles."""

    def __init__(self, texts: pa.Array, window_words: int | None):
        words, _ = split_words(pc.ascii_lower(texts), ALPHANUMERIC)
        self.vocabulary = pc.unique(words.to_binary())
        item_words = self.numbered_words(texts)
        widths = item_words.lengths.clip(max=window_words)
        counts = np.where(widths > 0, item_words.lengths - widths + 1, 0)
        starts = ranges(item_words.offsets[:-1], counts)
        widths = np.repeat(widths, counts)
        encoded_windows = (
            gather_slices(item_words.values, starts, widths)
            .to_binary()
            .dictionary_encode()
        )

        window_ids = encoded_windows.indices.to_numpy()
        order = np.argsort(window_ids)
        item_indices = np.repeat(np.arange(len(item_words)), counts)
        self.items = Ragged.from_rows(
            item_indices[order], window_ids[order], len(encoded_windows.dictionary)
        )

        windows = Ragged.from_binary(encoded_windows.dictionary, np.uint32)
        self.widths = windows.lengths
        sizes = self.widths.clip(max=SHINGLE_WORDS)
        self.sizes = distinct(sizes).tolist()
        counts = self.widths - sizes + 1
        positions = ranges(windows.offsets[:-1], counts)
        codes = self.shingle_codes(windows.values)[
            np.repeat(sizes, counts) - 1, positions
        ]
        self.shingles = Ragged.from_lengths(codes, counts)
        self.tokens = distinct(codes)

    def numbered_words(self, texts: pa.Array) -> Ragged:
        """Encode each text's words as ids starting at 2; out-of-vocabulary words map to 1."""
        words, offsets = split_words(pc.ascii_lower(texts), ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.to_binary(), self.vocabulary).fill_null(-1).to_numpy() + 2
        )
        return Ragged(word_ids.astype(np.uint32), offsets)

    def shingle_codes(self, word_ids: np.ndarray) -> np.ndarray:
        """Encode the n-gram at each position as one integer. Row n - 1 holds the n-gram codes."""
        codes = np.zeros((SHINGLE_WORDS, len(word_ids)), np.uint64)
        codes[0] = word_ids
        for size in range(1, SHINGLE_WORDS):
            codes[size, :-size] = codes[size - 1, :-size] * (len(self.vocabulary) + 2)
            codes[size, :-size] += word_ids[size:]
        return codes

    def occurrences(
        self, word_ids: np.ndarray, tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (all codes, matching positions, token indices) for each shingle size in use."""
        codes = self.shingle_codes(word_ids)
        in_vocabulary = np.append(word_ids > 1, np.zeros(SHINGLE_WORDS, bool))
        for size in self.sizes:
            shifted_masks = [
                in_vocabulary[shift : len(word_ids) + shift] for shift in range(size)
            ]
            positions = np.flatnonzero(np.logical_and.reduce(shifted_masks))
            found, token_indices = find_in_sorted(codes[size - 1, positions], tokens)
            yield codes[size - 1], positions[found], token_indices


class PrefixIndex:
    """Inverted index of windows by their rarest shingles, using just enough to miss no match."""

    def __init__(
        self,
        windows: ShingleWindows,
        frequencies: np.ndarray,
        min_containment: Fraction,
    ):
        self.windows = windows
        shingles = windows.shingles
        self.needed = -(
            -shingles.lengths * min_containment.numerator // min_containment.denominator
        )
        window_ids = shingles.row_numbers()
        shingle_frequencies = frequencies[
            np.searchsorted(windows.tokens, shingles.values)
        ]
        rarest_first = np.lexsort((shingle_frequencies, window_ids))
        prefix = rarest_first[
            ranges(shingles.offsets[:-1], shingles.lengths - self.needed + 1)
        ]
        prefix = prefix[np.argsort(shingles.values[prefix])]
        self.tokens, counts = np.unique(shingles.values[prefix], return_counts=True)
        entries = np.column_stack(
            [window_ids[prefix], prefix - shingles.offsets[window_ids[prefix]]]
        )
        self.postings = Ragged.from_lengths(entries, counts)
        self.costs = row_sums(windows.widths[window_ids[prefix]], self.postings.offsets)

    def probe(self, texts: pa.Array) -> tuple[np.ndarray, Ragged, Ragged]:
        """Return each text's word count, matched word positions and matched item row indices."""
        windows = self.windows
        words = windows.numbered_words(texts)
        hit_mask = np.zeros(len(words.values), bool)
        doc_item_pairs = np.empty(0, np.int64)
        for doc_indices, window_ids, starts in self._verified(words):
            hit_mask[ranges(starts, windows.widths[window_ids])] = True
            doc_window_pairs = distinct(doc_indices << 32 | window_ids)
            items = windows.items.take(doc_window_pairs & 0xFFFFFFFF)
            new_pairs = (
                np.repeat(doc_window_pairs >> 32, items.lengths) << 32 | items.values
            )
            doc_item_pairs = distinct(np.concatenate([doc_item_pairs, new_pairs]))
        hit_words = Ragged(ranges(0, words.lengths), words.offsets).where(hit_mask)
        items = Ragged.from_rows(
            doc_item_pairs & 0xFFFFFFFF, doc_item_pairs >> 32, len(words)
        )
        return words.lengths, hit_words, items

    def _verified(
        self, words: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        windows = self.windows
        for codes, positions, token_indices in windows.occurrences(
            words.values, self.tokens
        ):
            for batch_slice in iter_bounded_slices(
                self.costs[token_indices], _COMPARISONS_PER_BATCH
            ):
                postings = self.postings.take(token_indices[batch_slice])
                match_positions = np.repeat(positions[batch_slice], postings.lengths)
                doc_indices = (
                    np.searchsorted(words.offsets, match_positions, "right") - 1
                )
                window_ids = postings.values[:, 0]
                starts = match_positions - postings.values[:, 1]

                ends = starts + windows.widths[window_ids]
                in_bounds = (starts >= words.offsets[doc_indices]) & (
                    ends <= words.offsets[doc_indices + 1]
                )
                doc_indices = doc_indices[in_bounds]
                window_ids = window_ids[in_bounds]
                starts = starts[in_bounds]

                expected = windows.shingles.take(window_ids)
                shingle_matches = (
                    codes[ranges(starts, expected.lengths)] == expected.values
                )
                is_contained = (
                    row_sums(shingle_matches, expected.offsets)
                    >= self.needed[window_ids]
                )
                yield doc_indices[is_contained], window_ids[is_contained], starts[
                    is_contained
                ]


def _split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the items, adding blocks until each fits `block_bytes` or has one item."""
    num_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        size_expr = F.sum(octet_length("text") + 8).alias("size")
        block_stats = (
            items.groupBy(block_id.alias("block"))
            .agg(size_expr, count("*").alias("items"))
            .collect()
        )
        max_size = max(
            (row["size"] for row in block_stats if row["items"] > 1), default=0
        )
        if max_size <= block_bytes:
            return [items.where(block_id == row["block"]) for row in block_stats] or [
                items
            ]
        num_blocks *= min(16, math.ceil(max_size / block_bytes))


def _match_block(
    docs: DataFrame,
    block: DataFrame,
    window_words: int | None,
    min_containment: Fraction,
) -> Column:
    items = block.toArrow()
    windows = ShingleWindows(to_contiguous(items["text"]), window_words)
    index = PrefixIndex(
        windows, _count_corpus_frequencies(docs, windows), min_containment
    )
    item_ids = to_contiguous(items["item_id"])

    def probe(texts: pa.Array) -> pa.Array:
        n_words, hit_words, item_indices = index.probe(texts)
        matched_ids = to_list_array(
            item_ids.take(item_indices.values), item_indices.offsets
        )
        return to_struct_array(
            n_words=n_words, hit_words=hit_words.to_lists(), item_ids=matched_ids
        )

    id_type = block.schema["item_id"].dataType.simpleString()
    return_type = f"n_words long, hit_words array<long>, item_ids array<{id_type}>"
    return apply_arrow_udf(probe, return_type, text_or_empty())


def _count_corpus_frequencies(docs: DataFrame, windows: ShingleWindows) -> np.ndarray:
    """Count the occurrences of each window shingle across all documents."""

    def count_partition(batches):
        counts = np.zeros(len(windows.tokens), np.int64)
        for batch in rebatch_by_text_size(batches):
            word_ids = windows.numbered_words(batch["text"]).values
            for _, _, token_indices in windows.occurrences(word_ids, windows.tokens):
                np.add.at(counts, token_indices, 1)
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_partition, "token long, count long"
    )
    totals = (
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")).toArrow()
    )
    frequencies = np.zeros(len(windows.tokens), np.int64)
    frequencies[totals["token"].to_numpy()] = totals["count"].to_numpy()
    return frequencies
