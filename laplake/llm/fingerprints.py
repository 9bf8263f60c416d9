"""Text fingerprints whose Hamming distance tracks the edit distance between the texts.

At each step, a random walk copies the current character to its output, and a random bit that
depends only on the step and that character decides whether it advances. All texts share the random
bits, so walks over two similar texts resynchronize soon after an edit, and their outputs differ in
few positions. See Chakraborty, Goldenberg and Koucky, "Streaming Algorithms for Embedding and
Computing Edit Distance in the Low Distance Regime" (2016).

A fingerprint samples the outputs of several walks at shared positions. Texts that match on a whole
band of samples are near-duplicate candidates, which are then verified by edit distance. Scattered
edits or an early insertion can desynchronize walks permanently, so `anchors` adds more candidates.
"""

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    md5,
    octet_length,
    sequence,
    size,
    substring,
    unhex,
    when,
    xxhash64,
)

from laplake.functions.columns import ColumnOrName, as_column
from laplake.llm.anchors import (
    find_similarity_links,
    to_anchor_matrix,
    anchors,
    are_similar,
)
from laplake.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    iter_bounded_slices,
    distinct,
    mix64,
    lengths_to_offsets,
)
from laplake.llm.documents import row_key, join_texts_by_key, apply_arrow_udf
from laplake.llm.groups import (
    deduplicate_by_digest,
    find_connected_regions,
    split_into_length_stripes,
    split_by_size,
    tiles,
    with_components,
)
from laplake.sources.scratch import materialize, materialize_step

WALKS = 4
SAMPLES_PER_WALK = 64
FINGERPRINT_BYTES = WALKS * SAMPLES_PER_WALK
REGION_BYTES = 8 << 20

_BYTES_PER_MEMBER = 2048
_BLOCK_CHARS = 128
_NGRAM_CHARS = 4
# Walks are vectorized across texts, so larger batches need fewer NumPy calls per character.
_BATCH_BYTES = 64 << 20
_CHARS_PER_BATCH = 4 << 20
_MAX_OUTPUT_LENGTH = 1 << 34


class RandomWalks:
    """The random bits and sample positions derived from a seed and shared by all texts."""

    def __init__(self, seed: int):
        def random_uint64(stream: int, count: int) -> np.ndarray:
            initial_state = mix64(np.array([seed << 8 | stream], np.uint64))
            return mix64(
                initial_state + np.arange(count, dtype=np.uint64) * GOLDEN_GAMMA
            )

        # All characters read one circular buffer of 2^16 random bits, each from its own offset.
        # `stay` holds the number of steps from each bit to the next one that advances the walk.
        advance_indices = np.flatnonzero(np.tile(random_uint64(0, 1 << 16) >> 63, 2))
        bit_indices = np.arange(1 << 16)
        self.stay = (
            advance_indices[np.searchsorted(advance_indices, bit_indices)]
            - bit_indices
            + 1
        ).astype(np.uint8)
        self.spreads = (random_uint64(1, WALKS) >> 48).astype(np.uint16) | 1

        # Each sample position jumps ahead as the output grows, so that it stays uniform over the
        # whole output and is the same for two outputs as often as their lengths allow.
        jumps = [np.zeros(SAMPLES_PER_WALK)]
        while jumps[-1].min() < _MAX_OUTPUT_LENGTH:
            uniform = (
                (random_uint64(1 + len(jumps), SAMPLES_PER_WALK) >> 11) + 1
            ) / 2.0**53
            jumps.append(
                np.floor((jumps[-1] + 1) / uniform).clip(max=_MAX_OUTPUT_LENGTH)
            )
        jumps = np.array(jumps, np.int64)
        self.changes = distinct(jumps.ravel())
        reached = jumps <= self.changes[:, None, None]
        self.places = np.where(reached, jumps, 0).max(axis=1)

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        longest_first = np.argsort(-sizes)[: np.count_nonzero(sizes)]
        samples = np.zeros((len(texts), FINGERPRINT_BYTES), np.uint8)
        for batch_slice in iter_bounded_slices(
            sizes[longest_first] + _BLOCK_CHARS, _CHARS_PER_BATCH
        ):
            row_indices = longest_first[batch_slice]
            samples[row_indices] = self._sample(texts.take(row_indices).to_pylist())
        return Ragged(
            samples.ravel(), np.arange(len(texts) + 1) * FINGERPRINT_BYTES
        ).to_binary()

    def _sample(self, texts: list[str]) -> np.ndarray:
        lengths = np.array([len(text) for text in texts])
        block_counts = -(-lengths // _BLOCK_CHARS)
        starts = lengths_to_offsets(block_counts) * _BLOCK_CHARS
        symbols = np.zeros(starts[-1], np.uint16)
        starts = starts[:-1]
        for start, text in zip(starts.tolist(), texts, strict=True):
            code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            symbols[start : start + len(text)] = (
                code_points * np.uint32(GOLDEN_GAMMA >> 32) >> 16
            )

        samples = []
        for walk_index, step_counts in enumerate(
            self._walk(symbols.reshape(-1, _BLOCK_CHARS), block_counts)
        ):
            step_counts = step_counts.ravel()
            cumulative_steps = np.cumsum(step_counts, dtype=np.int64)
            output_starts = cumulative_steps[starts] - step_counts[starts]
            output_lengths = cumulative_steps[starts + lengths - 1] - output_starts
            positions = self.places[np.searchsorted(self.changes, output_lengths) - 1]
            sampled_symbols = symbols[
                np.searchsorted(
                    cumulative_steps, output_starts[:, None] + positions, "right"
                )
            ]
            sample_ids = walk_index * SAMPLES_PER_WALK + np.arange(SAMPLES_PER_WALK)
            samples.append(
                mix64(
                    (sample_ids << 52 | positions << 16 | sampled_symbols).view(
                        np.uint64
                    )
                )
                >> 56
            )
        return np.hstack(samples)

    def _walk(self, symbols: np.ndarray, block_counts: np.ndarray) -> np.ndarray:
        """Count the steps each walk spends on each character of texts laid out in blocks."""
        step_counts = np.empty((WALKS, *symbols.shape), np.uint8)
        offsets = lengths_to_offsets(block_counts)
        current_blocks, ends = offsets[:-1], offsets[1:]
        step = np.zeros((WALKS, len(block_counts)), np.uint16)
        while len(current_blocks):
            bit_indices = (
                np.ascontiguousarray(symbols[current_blocks].T)[:, None, :]
                * self.spreads[:, None]
            )
            block_steps = np.empty(bit_indices.shape, np.uint8)
            for bit_index, char_steps in zip(bit_indices, block_steps, strict=True):
                bit_index += step
                self.stay.take(bit_index, out=char_steps, mode="wrap")
                step += char_steps
            step_counts[:, current_blocks] = block_steps.transpose(1, 2, 0)
            has_next = current_blocks + 1 < ends
            current_blocks = current_blocks[has_next] + 1
            ends = ends[has_next]
            step = np.ascontiguousarray(step[:, has_next])
        return step_counts


def fingerprint(text: ColumnOrName = "text", seed: int = 0) -> Column:
    """Compute the 256-byte fingerprint of the full text. It depends only on the text and the seed.

    Null is treated as an empty string, whose fingerprint is all zeros.
    """
    text = coalesce(as_column(text), lit(""))
    return apply_arrow_udf(
        RandomWalks(seed).fingerprints, "binary", text, piece_bytes=_BATCH_BYTES
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null.

    The similarity is 1 for identical texts and near 0 for unrelated ones.
    """
    return count_shared_bands(left, right, 1) / FINGERPRINT_BYTES


def count_shared_bands(
    left: ColumnOrName, right: ColumnOrName, band_samples: int = 8
) -> Column:
    """Count matching bands, or return null for null input. One match makes a candidate pair."""
    left, right = as_column(left), as_column(right)

    def band_matches(start: Column) -> Column:
        return substring(left, start, band_samples) == substring(
            right, start, band_samples
        )

    starts = sequence(lit(1), lit(FINGERPRINT_BYTES), lit(band_samples))
    return when(
        left.isNotNull() & right.isNotNull(), size(F.filter(starts, band_matches))
    )


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edit_share: float = 0.1,
    band_samples: int = 8,
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `fingerprint` and `class_id` for each document.

    Two texts are candidates if their fingerprints match on a band of `band_samples` samples, or if
    their anchors match on a band and on a sixth of all anchors. Candidates are linked if their edit
    distance is at most `max_edit_share` of the longer text's length. `class_id` is the smallest id
    in the connected component. Every link is verified, but candidate generation is approximate: a
    pair can be missed if many evenly spread edits leave few eight-character substrings intact.

    Identical texts are always linked, including empty and null ones. `class_id` is null only if
    every id in the cluster is null.
    Long texts are not truncated, empty input gives empty output, and other columns are ignored.
    """
    if SAMPLES_PER_WALK % band_samples:
        raise ValueError(f"band_samples must divide {SAMPLES_PER_WALK}")
    spark = docs.sparkSession
    text = coalesce("text", lit(""))
    profiles = materialize(
        docs.select(
            row_key(),
            unhex(md5(text)).alias("digest"),
            length(text).alias("length"),
            fingerprint().alias("fingerprint"),
            anchors(text).alias("anchors"),
        )
    )
    unique_contents = deduplicate_by_digest(profiles)

    def verify_region(region: pa.Table) -> pa.Table:
        nodes = region["node"].to_numpy()
        roots = _find_verified_roots(region, max_edit_share, band_samples)
        return pa.table({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )

    def find_candidate_regions(signatures: DataFrame) -> DataFrame:
        anchors_df = signatures.select("node", "length", "anchors")
        anchor_links = materialize_step(
            spark,
            lambda: find_similarity_links(
                anchors_df, max_edit_share, region_bytes
            ).distinct(),
        )
        link_tokens = anchor_links.select(
            explode(array("node", "root")), xxhash64("root")
        )
        band_hashes = [
            xxhash64(lit(start), substring("fingerprint", start + 1, band_samples))
            for start in range(0, FINGERPRINT_BYTES, band_samples)
        ]
        return find_connected_regions(
            signatures.select(
                "node", explode(array(*band_hashes)).alias("token")
            ).union(link_tokens)
        )

    def find_links() -> DataFrame:
        signatures = profiles.drop("key").distinct().join(unique_contents, "digest")
        signatures = materialize(
            signatures.select("key", "node", "length", "fingerprint", "anchors")
        )
        regions = materialize_step(spark, lambda: find_candidate_regions(signatures))
        members = (
            join_texts_by_key(docs, signatures.join(regions, "node"))
            .drop("key")
            .dropDuplicates(["node"])
        )
        members = materialize(members.withColumn("marks", lit(0).cast("long")))
        cost = octet_length("text") + _BYTES_PER_MEMBER
        bounded_df, oversized_df = split_by_size(members, cost, region_bytes)
        if oversized_df is not None:
            # Shared lines transitively connect texts of all lengths, but only similar lengths can link.
            stripes = materialize(
                split_into_length_stripes(oversized_df.drop("slices"), max_edit_share)
            )
            small_stripes, oversized_df = split_by_size(stripes, cost, region_bytes)
            bounded_df = bounded_df.unionByName(small_stripes)
        if oversized_df is not None:
            bounded_df = bounded_df.unionByName(
                tiles(oversized_df.drop("slices"), cost, region_bytes)
            )
        return bounded_df.groupBy("region").applyInArrow(
            verify_region, "node long, root long"
        )

    clusters = with_components(
        profiles, unique_contents, materialize_step(spark, find_links)
    )
    return clusters.select(
        "key.doc_id", "fingerprint", col("first_key.doc_id").alias("class_id")
    )


def edit_distance(left: str, right: str, limit: float = math.inf) -> int:
    """Compute the Levenshtein distance, encoding each DP matrix column as two bit vectors.

    Once the distance is known to exceed `limit`, exit early with a lower bound above `limit`.
    See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999).
    """
    for _ in range(2):
        prefix_length = len(os.path.commonprefix([left, right]))
        left, right = left[prefix_length:][::-1], right[prefix_length:][::-1]
    limit = math.floor(min(limit, len(left) + len(right)))
    length_diff = len(left) - len(right)
    if abs(length_diff) > limit or not left or not right:
        return abs(length_diff)
    code_points = np.frombuffer(left.encode("utf-32-le"), "<u4")
    char_masks = {
        char: int.from_bytes(
            np.packbits(code_points == ord(char), bitorder="little"), "little"
        )
        for char in set(right)
    }
    vert_pos = vert_neg = top = bottom = top_distance = 0

    def distance_at(row: int) -> int:
        above_mask = (1 << row - top) - 1
        return (
            top_distance
            + (vert_pos & above_mask).bit_count()
            - (vert_neg & above_mask).bit_count()
        )

    for start in range(0, len(right), _BLOCK_CHARS):
        # Keep only the band of rows that an alignment with at most `limit` edits can cross.
        block, new_top = right[start : start + _BLOCK_CHARS], max(
            0, start - (limit - length_diff) // 2
        )
        new_bottom = min(len(left), start + len(block) + (limit + length_diff) // 2)
        top_distance, band_mask = distance_at(new_top), (1 << new_bottom - new_top) - 1
        vert_pos = (vert_pos | -1 << bottom - top) >> new_top - top & band_mask
        vert_neg, top, bottom = vert_neg >> new_top - top, new_top, new_bottom
        match_masks = {char: char_masks[char] >> top & band_mask for char in set(block)}
        for char in block:
            match = match_masks[char] | vert_neg
            diag_zero = (((match & vert_pos) + vert_pos) ^ vert_pos) | match
            horiz_pos = (vert_neg | band_mask ^ (diag_zero | vert_pos)) << 1 | 1
            horiz_neg = (vert_pos & diag_zero) << 1
            vert_neg = horiz_pos & diag_zero & band_mask
            vert_pos = (horiz_neg | band_mask ^ (horiz_pos | diag_zero)) & band_mask
        top_distance += len(block)
        # Distances never decrease along the diagonal that ends in the final cell.
        if (row := start + len(block) + length_diff) > 0 and distance_at(row) > limit:
            return limit + 1
    return distance_at(len(left))


def _count_hashed_ngrams(text: str, num_bins: int) -> np.ndarray:
    """Count character n-grams per hash bin. One edit changes at most `_NGRAM_CHARS` n-grams."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    ngram_hashes = np.zeros(max(0, len(code_points) - _NGRAM_CHARS + 1), np.uint64)
    for shift in range(_NGRAM_CHARS):
        ngram_hashes = (
            ngram_hashes + code_points[shift : shift + len(ngram_hashes)]
        ) * GOLDEN_GAMMA
    counts = np.bincount(
        ((ngram_hashes >> 32) * np.uint64(num_bins) >> 32).view(np.int64),
        minlength=num_bins,
    )
    return np.minimum(counts, 255).astype(np.uint8)


def _find_verified_roots(
    region: pa.Table, max_edit_share: float, band_samples: int
) -> np.ndarray:
    """Verify candidate pairs, skipping those already connected, and return each row's root index."""
    texts = region["text"].to_pylist()
    marks = region["marks"].to_numpy()
    lengths = np.array([len(text) for text in texts])
    samples = Ragged.from_binary(region["fingerprint"]).values
    bands = samples.reshape(-1, FINGERPRINT_BYTES).view(f"S{band_samples}")
    anchor_matrix = to_anchor_matrix(region["anchors"])
    num_bins = 4 * int(lengths.mean()) + 1
    ngram_counts = np.array([_count_hashed_ngrams(text, num_bins) for text in texts])
    ngram_totals = ngram_counts.sum(axis=1, dtype=np.uint32)
    roots = np.arange(len(texts))
    for i, text in enumerate(texts):
        max_edits = max_edit_share * np.maximum(lengths[:i], lengths[i])
        is_eligible = np.abs(lengths[:i] - lengths[i]) <= max_edits
        is_eligible &= (marks[:i] & marks[i]) == 0
        candidates = np.flatnonzero(is_eligible)
        shares_band = (bands[candidates] == bands[i]).any(axis=1)
        candidates = candidates[
            shares_band | are_similar(anchor_matrix[candidates], anchor_matrix[i])
        ]
        shared_ngrams = np.minimum(ngram_counts[candidates], ngram_counts[i]).sum(
            axis=1, dtype=np.uint32
        )
        unmatched_ngrams = (
            np.maximum(ngram_totals[candidates], ngram_totals[i]) - shared_ngrams
        )
        candidates = candidates[
            unmatched_ngrams <= _NGRAM_CHARS * max_edits[candidates]
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if edit_distance(text, texts[j], max_edits[j]) <= max_edits[j]:
                roots[roots == roots[i]] = roots[j]
                candidates = candidates[roots[candidates] != roots[i]]
    return roots
