"""Remove duplicate passages using a depth-limited radix sort of suffixes.

Suffixes are sorted on their first `min_bytes` bytes only, most significant digit first. The groups
that remain tied are exactly the duplicate windows.

To distribute the sort, windows are partitioned by an anchor (a minimizer): the smallest hash among
their fixed-length substrings. Equal windows have equal anchors, and adjacent windows usually do
too, so they are shuffled together as one text segment. A segment whose anchor occurs only once
contains no duplicates and is filtered out before the shuffle. To handle skew, when an anchor has
too many windows for one task, its segments are deduplicated and then re-anchored on longer
substrings, until the substring is the whole window.
"""

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    length,
    lit,
    pmod,
    shiftleft,
    sort_array,
    struct,
)

from laplake.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    sliding_uint64,
    to_list_array,
    mix64,
    lengths_to_offsets,
    ranges,
    mark_run_starts,
    gather_slices,
    to_struct_array,
)
from laplake.llm.documents import (
    KEY_FIELD,
    row_key,
    rebatch_by_text_size,
    join_texts_by_key,
    apply_arrow_udf,
    text_or_empty,
    with_struct_fields,
    join_results_by_key,
)
from laplake.llm.frequencies import map_with_frequencies, store_hashes
from laplake.operators.lookup import join_lookup
from laplake.operators.salting import get_shuffle_partitions
from laplake.sources.scratch import materialize, materialize_step, store_and_measure
from laplake.sources.tables import union_all

WINDOWS_PER_SORT = 1 << 19
_WINDOWS_PER_SEGMENT = 1024
# Small batches keep the per-byte hash arrays in the CPU cache.
_BATCH_BYTES = 1 << 17
_SEGMENT = np.dtype(
    [("anchor", "<i8"), ("start", "<i4"), ("size", "<i4"), ("periodic", "?")]
)
_SEGMENT_ROW_SCHEMA = f"{KEY_FIELD}, start long, anchor long, text binary"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, windows_per_sort: int = WINDOWS_PER_SORT
) -> DataFrame:
    """Add `removed_spans` and `kept_bytes` to every document.

    A byte of the UTF-8 encoded text is removed if it lies in a window of `min_bytes` bytes that
    also occurs at any other position in the input: in another document or in the same one,
    overlapping or not. All occurrences are removed, including the first. `removed_spans` lists the
    maximal removed ranges as `start` and exclusive `end`, and `kept_bytes` concatenates the
    remaining bytes. A span boundary can fall inside a multi-byte character.

    Null text is treated as empty, and text shorter than `min_bytes` is always kept. Each row is a
    separate document, so duplicate rows match each other regardless of their ids. Long texts are
    not truncated, empty input gives empty output, and columns with the same names are overwritten.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = docs.sparkSession

    def build_spans_by_key() -> DataFrame:
        segments = materialize_step(
            spark, lambda: _find_shared_segments(docs, min_bytes)
        )
        spans = _find_repeated_spans(segments, min_bytes, windows_per_sort)
        packed_span = shiftleft("start", 32) + col("end")
        return spans.groupBy("key").agg(
            sort_array(collect_set(packed_span)).alias("spans")
        )

    docs, result_col = join_results_by_key(
        docs, materialize_step(spark, build_spans_by_key)
    )
    return_type = (
        "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
    )
    cleaned = apply_arrow_udf(
        _remove_spans, return_type, text_or_empty(), col(result_col)["spans"]
    )
    return with_struct_fields(docs, cleaned).drop(result_col)


def find_segments(texts: Ragged, window_size: int, gram_size: int) -> Ragged:
    """Split each text into runs of windows that share an anchor (minimum `gram_size`-byte hash).

    A segment is `periodic` if its anchor recurs within it, so it may contain internal duplicates.
    """
    window_counts = (texts.lengths - window_size + 1).clip(min=0)
    if not window_counts.any():
        return Ragged.from_lengths(np.empty(0, _SEGMENT), window_counts)
    hashes = _gram_hashes(texts.values, gram_size)
    grams_per_window = window_size - gram_size + 1
    min_hashes = _combine_windows(hashes, 1, grams_per_window, np.minimum)

    is_run_start = mark_run_starts(min_hashes)
    is_run_start[texts.offsets[:-1][window_counts > 0]] = True
    starts = np.flatnonzero(is_run_start)
    is_periodic = np.logical_or.reduceat(
        ~is_run_start & (hashes[grams_per_window - 1 :] == min_hashes), starts
    )
    is_periodic |= (
        sliding_window_view(hashes, grams_per_window)[starts]
        == min_hashes[starts, None]
    ).sum(axis=1) > 1
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(min_hashes)),
        texts.offsets[rows] + window_counts[rows],
    )

    segments_per_run = (-((starts - ends) // _WINDOWS_PER_SEGMENT)).clip(min=0)
    run_ids = np.repeat(np.arange(len(starts)), segments_per_run)
    segment_starts = (
        starts[run_ids] + ranges(0, segments_per_run) * _WINDOWS_PER_SEGMENT
    )
    segments = np.empty(len(run_ids), _SEGMENT)
    segments["anchor"] = mix64(min_hashes[segment_starts]).view(np.int64)
    segments["start"] = segment_starts - texts.offsets[rows[run_ids]]
    segments["size"] = (
        (ends[run_ids] - segment_starts).clip(max=_WINDOWS_PER_SEGMENT)
        + window_size
        - 1
    )
    segments["periodic"] = is_periodic[run_ids]
    return Ragged.from_rows(segments, rows[run_ids], len(texts))


def find_duplicate_suffixes(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Radix sort each group's suffixes on their first `depth` bytes and return the tied starts.

    A digit is eight bytes. Each pass sorts only the groups whose next digits differ, then drops
    the suffixes that end up in singleton groups. Equal values in `groups` must be adjacent.
    """
    digits_by_offset = sliding_uint64(data, ">")
    is_group_start = mark_run_starts(groups)
    for offset in range(0, depth, 8):
        digits = digits_by_offset[starts + offset] >> 8 * max(0, offset + 8 - depth)
        splits = mark_run_starts(digits) & ~is_group_start
        if splits.any():
            group_ids = np.cumsum(is_group_start)
            is_split = np.zeros(group_ids[-1] + 1, bool)
            is_split[group_ids[splits]] = True
            indices = np.flatnonzero(is_split[group_ids])
            order = indices[np.lexsort((digits[indices], group_ids[indices]))]
            starts = starts.copy()
            starts[indices], digits[indices] = starts[order], digits[order]
            is_group_start |= mark_run_starts(digits)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        if not is_tied.all():
            starts = starts[is_tied]
            is_group_start = is_group_start[is_tied]
    return starts


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left >> 29
        combined ^= left
        combined *= GOLDEN_GAMMA
        combined += right
        return combined

    if gram_size < 8:
        return _combine_windows(mix64(data.astype(np.uint64)), 1, gram_size, combine)
    return _combine_windows(
        sliding_uint64(data)[:-7] * GOLDEN_GAMMA, 8, gram_size, combine
    )


def _combine_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` positions by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _gram_sizes(window_size: int) -> list[int]:
    return sorted(
        {math.ceil(window_size * 0.32), math.ceil(window_size * 0.88), window_size}
    )


def _find_shared_segments(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once in the corpus, with their bytes."""
    gram_size = _gram_sizes(window_size)[0]

    def compute_anchors(texts: pa.Array) -> tuple[Ragged, dict]:
        segments = find_segments(Ragged.from_binary(texts), window_size, gram_size)
        hashes = Ragged(segments.values["anchor"].astype(np.uint64), segments.offsets)
        segments.values["anchor"] = 0
        return hashes, {"segments": segments.to_binary()}

    def filter_shared(
        rows: pa.Table, hashes: Ragged, frequencies: np.ndarray
    ) -> pa.Table:
        segments = Ragged.from_binary(rows["segments"], _SEGMENT).values.copy()
        segments["anchor"] = hashes.values.view(np.int64)
        shared = Ragged(segments, hashes.offsets).where(
            (frequencies > 1) | segments["periodic"]
        )
        return pa.table({"key": rows["key"], "segments": shared.to_binary()}).filter(
            shared.lengths > 0
        )

    def find_candidates() -> DataFrame:
        keyed_texts = docs.select(row_key(), text_or_empty())
        stored_hashes = store_hashes(
            keyed_texts, compute_anchors, "segments binary", _BATCH_BYTES
        )
        return map_with_frequencies(
            *stored_hashes, filter_shared, f"{KEY_FIELD}, segments binary"
        ).distinct()

    def extract_segments(batches):
        for batch in rebatch_by_text_size(batches):
            segments = Ragged.from_binary(batch["segments"], _SEGMENT)
            yield _build_segment_batch(batch, segments, np.zeros(len(batch), np.int64))

    with_text = join_texts_by_key(
        docs, materialize_step(docs.sparkSession, find_candidates)
    )
    return with_text.mapInArrow(extract_segments, _SEGMENT_ROW_SCHEMA)


def _build_segment_batch(
    batch: pa.RecordBatch, segments: Ragged, base_offsets: np.ndarray
) -> pa.RecordBatch:
    texts = Ragged.from_binary(batch["text"])
    rows = segments.row_numbers()
    start = segments.values["start"]
    size = segments.values["size"]
    return pa.record_batch(
        {
            "key": batch["key"].take(rows),
            "start": base_offsets[rows] + start,
            "anchor": segments.values["anchor"].copy(),
            "text": gather_slices(
                texts.values, texts.offsets[rows] + start, size
            ).to_binary(),
        }
    )


def _reanchor_segments(
    segments: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    def split_segments(batches):
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES // 4):
            subsegments = find_segments(
                Ragged.from_binary(batch["text"]), window_size, gram_size
            )
            yield _build_segment_batch(batch, subsegments, batch["start"].to_numpy())

    return materialize(segments.mapInArrow(split_segments, _SEGMENT_ROW_SCHEMA))


def _find_repeated_spans(
    segments: DataFrame, window_size: int, windows_per_sort: int
) -> DataFrame:
    """Return `key`, `start` and `end` rows whose union covers exactly the duplicate windows."""
    window_count = F.sum(length("text") - window_size + 1).alias("windows")
    spans = []
    unskewed_segments = []
    total_windows = None
    for gram_size in [*_gram_sizes(window_size)[1:], None]:
        anchor_counts, (level_total, max_anchor_windows) = store_and_measure(
            segments.groupBy("anchor").agg(window_count),
            expr("struct(coalesce(sum(windows), 0), coalesce(max(windows), 0))"),
            materialize,
        )
        total_windows = total_windows or level_total
        if max_anchor_windows <= windows_per_sort:
            break
        hot_anchors = anchor_counts.where(col("windows") > windows_per_sort).select(
            "anchor"
        )
        unskewed_segments.append(
            join_lookup(segments, hot_anchors, ["anchor"], "left_anti")
        )
        skewed_segments = materialize(
            join_lookup(segments, hot_anchors, ["anchor"], "left_semi")
        )
        representative = F.min(struct("key", "start", "anchor")).alias("one")
        deduplicated = materialize(
            skewed_segments.groupBy("text").agg(
                representative, count("*").alias("copies")
            )
        )
        duplicates = join_lookup(
            skewed_segments, deduplicated.where("copies > 1").select("text"), ["text"]
        )
        spans.append(
            duplicates.selectExpr("key", "start", "start + length(text) AS end")
        )
        segments = deduplicated.select("one.*", "text")
        segments = (
            _reanchor_segments(segments, window_size, gram_size)
            if gram_size
            else segments
        )

    n_buckets = max(
        4 * get_shuffle_partitions(segments.sparkSession),
        math.ceil(total_windows / windows_per_sort),
    )
    suffix_sort_spans = (
        union_all([*unskewed_segments, segments])
        .withColumn("sort", pmod("anchor", lit(n_buckets)))
        .groupBy("sort")
        .applyInArrow(
            lambda rows: _find_spans_by_suffix_sort(rows, window_size),
            f"{KEY_FIELD}, start long, end long",
        )
    )
    return union_all([*spans, suffix_sort_spans])


def _find_spans_by_suffix_sort(segments: pa.Table, window_size: int) -> pa.Table:
    """Find the duplicate spans in `segments`, which must include every window of their anchors."""
    segments = segments.sort_by("anchor").combine_chunks()
    encoded = segments["text"].chunk(0).dictionary_encode()
    texts = Ragged.from_binary(encoded.dictionary)
    text_ids = encoded.indices.to_numpy()
    anchors = np.empty(len(texts), np.int64)
    anchors[text_ids] = segments["anchor"].to_numpy()
    window_counts = texts.lengths - window_size + 1
    is_duplicate = np.bincount(text_ids) > 1

    # Every window of a duplicate segment repeats, so anchors with only duplicates skip the sort.
    sort_counts = np.where(np.isin(anchors, anchors[~is_duplicate]), window_counts, 0)
    starts = ranges(texts.offsets[:-1], sort_counts)
    is_repeated = np.zeros(len(texts.values) + 1, bool)
    is_repeated[
        find_duplicate_suffixes(
            texts.values, starts, np.repeat(anchors, sort_counts), window_size
        )
    ] = True
    is_repeated[
        ranges(texts.offsets[:-1][is_duplicate], window_counts[is_duplicate])
    ] = True

    continues_run = np.append(False, is_repeated[:-1]) & is_repeated
    continues_run[texts.offsets] = False
    first_windows = np.flatnonzero(is_repeated & ~continues_run)
    last_windows = np.flatnonzero(is_repeated[:-1] & ~continues_run[1:])
    span_text_ids = np.searchsorted(texts.offsets, first_windows, "right") - 1
    bounds = (
        np.column_stack([first_windows, last_windows + window_size])
        - texts.offsets[span_text_ids, None]
    )
    spans = Ragged.from_rows(bounds, span_text_ids, len(texts)).take(text_ids)
    rows = spans.row_numbers()
    start, end = (spans.values + segments["start"].to_numpy()[rows, None]).T
    return pa.table({"key": segments["key"].take(rows), "start": start, "end": end})


def _remove_spans(texts: pa.Array, packed_spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove them. Spans must be sorted."""
    data = Ragged.from_binary(texts)
    spans = Ragged.from_lists(packed_spans)
    rows = spans.row_numbers()
    start = spans.values >> 32
    max_end = np.maximum.accumulate(rows << 32 | spans.values & 0xFFFFFFFF)
    is_new_span = np.ones(len(rows), bool)
    is_new_span[1:] = (rows << 32 | start)[1:] > max_end[:-1]
    rows = rows[is_new_span]
    start = start[is_new_span]
    end = max_end[np.roll(is_new_span, -1)] & 0xFFFFFFFF

    keep_mask = np.ones(len(data.values), bool)
    keep_mask[ranges(data.offsets[rows] + start, end - start)] = False
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(data)))
    removed_spans = to_list_array(to_struct_array(start=start, end=end), offsets)
    return to_struct_array(
        removed_spans=removed_spans, kept_bytes=data.where(keep_mask).to_binary()
    )
