"""MinHash-style text signatures and locality-sensitive hashing (LSH) for near-duplicate detection.

Every eight-character shingle is hashed onto a ring, and an anchor is the first shingle after one of
a set of fixed points. Sampling depends on content rather than position, so an edit only affects the
anchors it overlaps. Two texts match on an anchor with probability equal to the Jaccard similarity
of their shingles, regardless of shifts caused by insertions. With 10% of characters edited at
random, that is still about 25%. Texts that match on a band of anchors share an LSH bucket, and the
remaining anchors filter out false positives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    floor,
    lit,
    log1p,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from laplake.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, mark_run_starts, union_sets
from laplake.llm.documents import apply_arrow_udf
from laplake.llm.groups import split_into_length_stripes, split_by_size, tiles
from laplake.operators.lookup import join_lookup
from laplake.operators.salting import get_shuffle_partitions
from laplake.sources.scratch import materialize, materialize_step

BANDS = 128
ANCHORS_PER_BAND = 3
ANCHORS = BANDS * ANCHORS_PER_BAND
MIN_SHARED_ANCHORS = ANCHORS // 6

_BYTES_PER_BUCKET_MEMBER = 512
_PAIRS_PER_BATCH = 1 << 13
_LENGTH_BINS_PER_STRIPE = 8
# At this many tasks per stripe, tiling replicates a text about as often as shuffling by bucket.
_MAX_STRIPE_TASKS = BANDS // 3
_PADDING = "\0" * 7
_ANCHOR_POINTS = mix64(np.arange(1, ANCHORS + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def compute_anchors(text: str) -> np.ndarray:
    """Compute the signature of the full text, with one byte per anchor."""
    hashes = np.frombuffer(
        f"{_PADDING}{text}{_PADDING}".encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    for width in (1, 2, 4):
        hashes = mix64(hashes[:-width] + np.uint64(width)) + hashes[width:]
    hashes.sort()
    # Number repeated shingles, or those added by edits would dominate a repetitive text's few.
    positions = np.arange(len(hashes), dtype=np.uint64)
    occurrences = positions - np.maximum.accumulate(positions * mark_run_starts(hashes))
    ring = np.sort(mix64(hashes + occurrences * GOLDEN_GAMMA))
    selected = ring.take(np.searchsorted(ring, _ANCHOR_POINTS), mode="wrap")
    return (mix64(selected ^ _ANCHOR_POINTS) >> 56).astype(np.uint8)


def anchors(text: Column) -> Column:
    """Return the anchor signature of a non-null text column."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_anchors(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    return apply_arrow_udf(compute_signatures, "binary", text)


def to_anchor_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Ragged.from_binary(column).values.reshape(-1, ANCHORS)


def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the signature pairs that share enough anchors to be candidate matches."""
    return np.count_nonzero(left == right, axis=-1) >= MIN_SHARED_ANCHORS


def compute_band_tokens(signatures: DataFrame) -> DataFrame:
    """Compute an LSH bucket key (`token`) per `node` and band, from `anchors` and binned `length`.

    Each band offsets the length bin boundaries, so similar lengths are split in only a few bands.
    """
    banded = signatures.withColumn("band", explode(sequence(lit(0), lit(BANDS - 1))))
    band = col("band")
    band_anchors = substring("anchors", band * ANCHORS_PER_BAND + 1, ANCHORS_PER_BAND)
    length_bin = floor(2 * log1p("length") + band / BANDS)
    return banded.select(
        "node", xxhash64(band, band_anchors, length_bin).alias("token")
    )


def find_similarity_links(
    signatures: DataFrame, max_edit_ratio: float, capacity: int
) -> DataFrame:
    """Return `node`-`root` edges that connect all similar texts that share an LSH bucket.

    `signatures` is a materialized table of `node`, `length` and `anchors`. Texts whose relative
    length difference exceeds `max_edit_ratio` aren't linked, so texts are partitioned into stripes
    of similar length and each task builds the buckets for all bands locally. If a stripe is too
    large, the data is shuffled by bucket instead, with the same result. A task holds up to
    `_LENGTH_BINS_PER_STRIPE` times `capacity` bytes.
    """
    all_nodes = signatures.selectExpr("0L AS region", "node", "length")
    stripes = split_into_length_stripes(all_nodes, max_edit_ratio).drop("length")
    max_stripe_rows = (
        stripes.groupBy("region").count().agg(F.max("count")).first()[0] or 0
    )
    row_bytes = lit(_BYTES_PER_BUCKET_MEMBER)
    stripe_bytes = _LENGTH_BINS_PER_STRIPE * capacity
    if max_stripe_rows * _BYTES_PER_BUCKET_MEMBER > _MAX_STRIPE_TASKS * stripe_bytes:
        return _find_links_by_bucket(signatures, max_edit_ratio, capacity)

    def find_links(stripe: pa.Table) -> pa.Table:
        stripe = stripe.sort_by("length")
        nodes = stripe["node"].to_numpy()
        roots = nodes[_find_stripe_roots(stripe, max_edit_ratio)]
        return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)

    if max_stripe_rows * _BYTES_PER_BUCKET_MEMBER > stripe_bytes:
        stripes, oversized = split_by_size(
            materialize(stripes), row_bytes, stripe_bytes
        )
        if oversized is not None:
            stripes = stripes.unionByName(
                tiles(oversized.drop("slices"), row_bytes, stripe_bytes)
            )
    stripe_members = stripes.join(signatures.hint("merge"), "node")
    return stripe_members.groupBy("region").applyInArrow(
        find_links, "node long, root long"
    )


def _find_stripe_roots(stripe: pa.Table, max_edit_ratio: float) -> np.ndarray:
    """Union similar texts that share a bucket and return each row's root index.

    Buckets match those of `compute_band_tokens`. `stripe` must be sorted by length.
    """
    matrix = to_anchor_matrix(stripe["anchors"])
    log_lengths = np.log1p(stripe["length"].to_numpy())
    rows = np.arange(len(stripe))
    roots = np.arange(len(stripe))
    for band in range(BANDS):
        tokens = np.floor(2 * log_lengths + band / BANDS).astype(np.int64)
        for anchor in range(band * ANCHORS_PER_BAND, (band + 1) * ANCHORS_PER_BAND):
            tokens = tokens << 8 | matrix[:, anchor]
        packed_keys = np.sort(tokens << 32 | rows)
        buckets = _group_into_buckets(packed_keys & 0xFFFFFFFF, packed_keys >> 32)
        _union_similar(roots, stripe, matrix, buckets, max_edit_ratio)
    return roots


def _find_links_by_bucket(
    signatures: DataFrame, max_edit_ratio: float, capacity: int
) -> DataFrame:
    """Fallback for `find_similarity_links` that replicates a signature to each shared bucket."""
    spark = signatures.sparkSession

    def build_members() -> DataFrame:
        tokens = compute_band_tokens(signatures)
        # Deduplicate buckets by a hash of their members to avoid repeat comparisons in every band.
        bucket_id = bit_xor(xxhash64("node")).alias("region")
        buckets = tokens.groupBy("token").agg(bucket_id, count("*").alias("members"))
        buckets = (
            buckets.where("members > 1")
            .groupBy("region")
            .agg(F.min("token").alias("token"))
        )
        assignments = materialize_step(
            spark,
            lambda: join_lookup(tokens, materialize(buckets), ["token"]).drop("token"),
        )
        return assignments.join(signatures, "node").withColumn(
            "marks", lit(0).cast("long")
        )

    def find_links(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("region", "ascending"), ("length", "ascending")])
        nodes = shard["node"].to_numpy()
        roots = np.arange(len(shard))
        buckets = _group_into_buckets(np.arange(len(shard)), shard["region"].to_numpy())
        _union_similar(
            roots, shard, to_anchor_matrix(shard["anchors"]), buckets, max_edit_ratio
        )
        return pa.table({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )

    row_bytes = lit(_BYTES_PER_BUCKET_MEMBER)
    members, oversized = split_by_size(
        materialize_step(spark, build_members), row_bytes, capacity
    )
    if oversized is not None:
        members = members.unionByName(
            tiles(oversized.drop("slices"), row_bytes, capacity)
        )
    # Most buckets are tiny, so group them into shards and process many per UDF call.
    num_shards = max(
        8 * get_shuffle_partitions(spark),
        members.count() * _BYTES_PER_BUCKET_MEMBER // capacity,
    )
    sharded = members.withColumn("shelf", pmod("region", lit(num_shards)))
    return sharded.groupBy("shelf").applyInArrow(find_links, "node long, root long")


def _union_similar(
    roots: np.ndarray,
    texts: pa.Table,
    matrix: np.ndarray,
    buckets: Ragged,
    max_edit_ratio: float,
) -> None:
    """Union the similar members of each bucket, updating `roots` in place.

    Each bucket holds row indices into `texts` and its anchor `matrix`, sorted by text length.
    """
    lengths = texts["length"].to_numpy()
    marks = texts["marks"].to_numpy()
    buckets = buckets.take(np.flatnonzero(buckets.lengths > 1))
    rows = buckets.values
    bucket_ids = buckets.row_numbers()
    starts = buckets.offsets[:-1]
    is_active = np.bitwise_and.reduceat(marks[rows], starts) == 0
    positions = np.flatnonzero(is_active[bucket_ids])
    gap = 1
    while len(positions):
        if gap & gap - 1 == 0:
            # Skip fully connected buckets: near-duplicates collide in most bands but merge early.
            is_active = np.logical_or.reduceat(
                roots[rows] != roots[rows[starts]][bucket_ids], starts
            )
            positions = positions[is_active[bucket_ids[positions]]]
        positions = positions[
            positions + gap < buckets.offsets[bucket_ids[positions] + 1]
        ]
        shorter, longer = rows[positions], rows[positions + gap]
        in_range = (
            lengths[longer] - lengths[shorter] <= max_edit_ratio * lengths[longer]
        )
        eligible = (
            in_range
            & (roots[shorter] != roots[longer])
            & (marks[shorter] & marks[longer] == 0)
        )
        shorter, longer = shorter[eligible], longer[eligible]
        for offset in range(0, len(shorter), _PAIRS_PER_BATCH):
            left, right = (
                side[offset : offset + _PAIRS_PER_BATCH] for side in (shorter, longer)
            )
            is_similar = are_similar(matrix[left], matrix[right])
            union_sets(roots, left[is_similar], right[is_similar])
        positions, gap = positions[in_range], gap + 1


def _group_into_buckets(rows: np.ndarray, keys: np.ndarray) -> Ragged:
    """Group `rows` into one bucket per run of consecutive equal keys."""
    return Ragged(rows, np.append(np.flatnonzero(mark_run_starts(keys)), len(keys)))
