"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Similar pairs (links) are found by a metric-space join. Pivots partition a region into Voronoi
cells, documents near a boundary are replicated across it, and each cell is partitioned recursively:
first by shuffles, until it fits in a task, and then within the task. See `voronoi` for why no pair
is missed or counted twice.

Unrelated texts are all at distance 1 from each other, so pivots cannot separate them. The initial
regions therefore come from prefix filtering, which guarantees that no link crosses regions: two
linked sets share one of their rarest shingles, and a set with too many unique shingles has no links
at all. In a large corpus, coincidentally shared phrases chain unrelated groups into one region,
which is refined before it is partitioned by pivots.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from laplake.llm.arrays import Ragged, ranges, row_sums, union_sets
from laplake.llm.documents import (
    KEY_FIELD,
    row_key,
    join_texts_by_key,
    unique_column_name,
    text_or_empty,
)
from laplake.llm.frequencies import map_with_frequencies, store_hashes
from laplake.llm.groups import (
    deduplicate_by_digest,
    find_connected_regions,
    split_by_size,
    tiles,
    with_components,
)
from laplake.llm.voronoi import (
    PIVOT_CANDIDATES,
    assign_cells,
    choose_pivots,
    compare,
    find_similar_pairs,
)
from laplake.llm.words import (
    NOT_SPACE,
    sort_and_deduplicate,
    shingle_hashes,
    word_hashes,
)
from laplake.operators.lookup import with_group_aggregates
from laplake.sources.scratch import materialize, materialize_step
from laplake.sources.tables import union_all

REGION_BYTES = 8 << 20
# Fixed overhead added to each member's shingle bytes, which bounds the number of pairs per region.
_BYTES_PER_MEMBER = 2048
_MAX_SHUFFLE_SPLIT_LEVELS = 4
_SHINGLES_PER_RUN = 4
_MIN_TILES_PER_WAVE = 32


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    count_links: bool = True,
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by the set
    of its 64-bit shingle hashes; a text shorter than `shingle_words` is a single shingle. Two
    documents are linked if their similarity is at least `min_similarity`. `component_id` is the
    smallest id in the connected component, and `n_links` is the number of other linked rows.

    A text that is null or has no words has no links. Duplicate rows are linked to each other.
    `component_id` is null only if all ids in the component are null. Long texts are not truncated,
    empty input produces empty output, and other columns are ignored.

    Exact duplicates need no comparisons. Counting links compares all pairs in a group of
    near-duplicates, distributed across tasks. If `count_links` is false, `n_links` is omitted and
    documents linked to the same pivot are not compared, so the cost is roughly linear in the size
    of the group.
    """
    components = _find_components(
        docs, shingle_words, min_similarity, count_links, region_bytes
    )
    return components.select(
        "key.doc_id",
        "n_shingles",
        col("first_key.doc_id").alias("component_id"),
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each connected component of `jaccard_join`.

    Rows with the same id and text are deduplicated to one row. Documents without words have no
    links, so they are all kept.
    """

    def find_representative_keys() -> DataFrame:
        components = _find_components(
            docs, shingle_words, min_similarity, False, REGION_BYTES
        )
        return components.where("key = first_key").select("key").distinct()

    key_col = unique_column_name()
    rank_col = unique_column_name()
    row_hash = xxhash64(struct(docs["*"]).cast("string"))
    ranked = docs.withColumns({key_col: row_key(), rank_col: row_hash}).withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    # Spark also applies this limit before the shuffle, so heavily duplicated rows don't cause skew.
    deduplicated = ranked.where(col(rank_col) == 1)
    keys_to_keep = materialize_step(docs.sparkSession, find_representative_keys).toDF(
        key_col
    )
    return deduplicated.join(keys_to_keep.hint("merge"), key_col, "left_semi").drop(
        key_col, rank_col
    )


def _find_components(
    docs: DataFrame,
    size: int,
    min_similarity: float,
    count_links: bool,
    region_bytes: int,
) -> DataFrame:
    if size < 1 or not 0 < min_similarity <= 1:
        raise ValueError("shingle_words must be positive and min_similarity in (0, 1]")
    spark = docs.sparkSession
    threshold = Fraction(min_similarity).limit_denominator()
    profiles = materialize_step(spark, lambda: _build_profiles(docs, size, threshold))
    contents = deduplicate_by_digest(profiles.where("may_link"))

    def find_links() -> DataFrame:
        members = materialize_step(
            spark, lambda: _build_initial_regions(docs, contents, size, threshold)
        )
        return _join_regions(members, threshold, count_links, region_bytes)

    links = materialize_step(spark, find_links)
    if count_links:
        degrees = links.groupBy("node").agg(F.sum("links").alias("n_links"))
        contents = contents.join(degrees, "node", "left").withColumn(
            "n_links", coalesce("n_links", lit(0)) + col("copies") - 1
        )
    return with_components(profiles, contents, links)


def _build_shingle_sets(texts: pa.Array, size: int) -> Ragged:
    return sort_and_deduplicate(
        shingle_hashes(word_hashes(pc.ascii_lower(texts), NOT_SPACE), size)
    )


def _max_missing_shingles(set_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum number of each set's shingles that can be missing from a linked set."""
    return (
        set_sizes
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
    )


def _find_rarest_positions(
    sets: Ragged, frequencies: np.ndarray, counts: np.ndarray
) -> Ragged:
    """Return the positions in `sets.values` of each set's `counts` rarest shingles, rarest first."""
    # Sets are sorted by hash, so a stable sort breaks ties consistently across sets.
    rarity_order = np.argsort(sets.row_numbers() << 32 | frequencies, kind="stable")
    return Ragged.from_lengths(rarity_order[ranges(sets.offsets[:-1], counts)], counts)


def _build_profiles(docs: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Compute the size and digest of each row's shingle set, and whether the row can have links.

    A set with too many shingles that occur in no other row has no links. Checking only part of the
    hash range is enough to rule out most documents.
    """
    max_hash = np.uint64(int(min(1, (1 - threshold) * Fraction(3, 2)) * (2**64 - 1)))

    def extract_hashes(texts: pa.Array) -> tuple[Ragged, dict]:
        sets = _build_shingle_sets(texts, size)
        digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        return sets.where(sets.values <= max_hash), {
            "n_shingles": sets.lengths,
            "digest": digests,
        }

    def flag_candidates(
        rows: pa.Table, hashes: Ragged, frequencies: np.ndarray
    ) -> pa.Table:
        set_sizes = rows["n_shingles"].to_numpy()
        unique_counts = row_sums(frequencies == 1, hashes.offsets)
        may_link = pa.array(
            (set_sizes > 0)
            & (unique_counts <= _max_missing_shingles(set_sizes, threshold))
        )
        return rows.select(["key", "n_shingles", "digest"]).append_column(
            "may_link", may_link
        )

    profile_fields = "n_shingles long, digest binary"
    stored = store_hashes(
        docs.select(row_key(), text_or_empty()), extract_hashes, profile_fields
    )
    return map_with_frequencies(
        *stored, flag_candidates, f"{KEY_FIELD}, {profile_fields}, may_link boolean"
    )


def _build_initial_regions(
    docs: DataFrame, contents: DataFrame, size: int, threshold: Fraction
) -> DataFrame:
    """Return initial region members: `region`, `node`, `copies`, `marks`, `chunk` and `hashes`."""

    def extract_prefix_tokens(
        rows: pa.Table, sets: Ragged, frequencies: np.ndarray
    ) -> pa.Table:
        prefix = _find_rarest_positions(
            sets, frequencies, _max_missing_shingles(sets.lengths, threshold) + 1
        )
        prefix = prefix.where(frequencies[prefix.values] > 1)
        tokens = sets.values[prefix.values].view(np.int64)
        return pa.table(
            {"node": rows["node"].take(prefix.row_numbers()), "token": tokens}
        )

    texts = join_texts_by_key(docs, contents.select("key", "node", "copies")).drop(
        "key"
    )
    sets, hash_count = store_hashes(
        texts.dropDuplicates(["node"]),
        lambda texts: (_build_shingle_sets(texts, size), {}),
    )
    regions = find_connected_regions(
        map_with_frequencies(
            sets, hash_count, extract_prefix_tokens, "node long, token long"
        )
    )
    return sets.join(regions, "node").select(
        "region",
        "node",
        "copies",
        lit(0).cast("long").alias("marks"),
        "chunk",
        "hashes",
    )


def _refine_regions(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Split materialized regions into subregions without separating any linked pair.

    Sets that share a run of consecutive shingles, in rarity order, are clustered into a `family`.
    Linked sets share many of their rare shingles, so a set that shares too few with other families
    cannot link to any of them. Only the remaining sets cause families to be merged. The clustering
    is a heuristic, but a poor clustering only makes the subregions larger.
    """
    spark = members.sparkSession
    rare_shingles = materialize(_extract_rare_shingles(members, threshold))
    runs = rare_shingles.select("node", col("run").alias("token")).dropna()
    run_components = materialize_step(spark, lambda: find_connected_regions(runs))
    families = members.select("node").join(run_components, "node", "left")
    families = materialize(
        families.select("node", coalesce("region", "node").alias("family"))
    )

    def merge_families() -> DataFrame:
        family_tokens = materialize(rare_shingles.drop("run").join(families, "node"))
        is_mixed = (F.min("family") != F.max("family")).alias("is_mixed")
        cross_family_tokens = with_group_aggregates(
            family_tokens, ["token"], is_mixed
        ).where("is_mixed")
        overlaps = cross_family_tokens.groupBy("node", "family", "needed").agg(
            count("*").alias("shared"),
            collect_list(when(col("in_prefix"), col("token"))).alias("prefix"),
        )
        edges = overlaps.where("shared >= needed").select("family", explode("prefix"))
        return find_connected_regions(edges.toDF("node", "token")).toDF(
            "family", "part"
        )

    subregions = families.join(
        materialize_step(spark, merge_families), "family", "left"
    )
    subregion_id = xxhash64("region", coalesce("part", "family"))
    return (
        members.join(subregions, "node")
        .withColumn("region", subregion_id)
        .select(*members.columns)
    )


def _extract_rare_shingles(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's non-unique shingles within twice its prefix length.

    Each row holds the shingle as `token` and the hash of the `run` that starts at it. A linked set
    shares at least `needed` of these shingles, including one that is `in_prefix` for both sets.
    """

    def extract_tokens(
        rows: pa.Table, sets: Ragged, frequencies: np.ndarray
    ) -> pa.Table:
        max_missing = _max_missing_shingles(sets.lengths, threshold)
        positions = _find_rarest_positions(
            sets, frequencies, np.minimum(2 * max_missing + 1, sets.lengths)
        )
        is_shared = frequencies[positions.values] > 1
        tokens = Ragged(sets.values[positions.values], positions.offsets).where(
            is_shared
        )
        row_indices = tokens.row_numbers()
        runs = shingle_hashes(tokens, _SHINGLES_PER_RUN)
        starts_no_run = ranges(0, tokens.lengths) >= runs.lengths[row_indices]
        run_indices = pa.array(
            ranges(runs.offsets[:-1], tokens.lengths), mask=starts_no_run
        )
        return pa.table(
            {
                "node": rows["node"].take(row_indices),
                "token": tokens.values.view(np.int64),
                "run": pa.array(runs.values.view(np.int64)).take(run_indices),
                "in_prefix": ranges(0, positions.lengths)[is_shared]
                <= max_missing[row_indices],
                "needed": (
                    _max_missing_shingles(sets.lengths - max_missing, threshold) + 1
                )[row_indices],
            }
        )

    hash_count = members.agg(expr("sum(length(hashes)) div 8")).first()[0]
    schema = "node long, token long, run long, in_prefix boolean, needed long"
    return map_with_frequencies(
        members.select("node", "chunk", "hashes"), hash_count, extract_tokens, schema
    )


def _join_regions(
    members: DataFrame, threshold: Fraction, count_links: bool, region_bytes: int
) -> DataFrame:
    """Self-join each region and return rows of `node`, `root` and `links`.

    `root` is a node in the same connected component. `links` is a partial count; summing it per
    node gives the number of linked documents.
    """

    def join_region(region: pa.Table) -> pa.Table:
        nodes = region["node"].to_numpy()
        copies = region["copies"].to_numpy()
        sets = Ragged.from_binary(region["hashes"], "u8")
        marks = region["marks"].to_numpy()
        roots = np.arange(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        for left, right in find_similar_pairs(sets, marks, threshold):
            union_sets(roots, left, right)
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)

    def find_links(regions: DataFrame) -> DataFrame:
        return regions.groupBy("region").applyInArrow(
            join_region, "node long, root long, links long"
        )

    spark = members.sparkSession
    member_bytes = length("hashes") + _BYTES_PER_MEMBER
    small, large = split_by_size(members, member_bytes, region_bytes)
    small_regions = [small.drop("chunk")]
    pivot_links = []
    wave_links = []
    if large is not None:
        unrefined = large.drop("slices")
        refined = materialize_step(
            spark, lambda: _refine_regions(unrefined, threshold).drop("chunk")
        )
        small, large = split_by_size(refined, member_bytes, region_bytes)
        small_regions.append(small)
    for level in range(_MAX_SHUFFLE_SPLIT_LEVELS):
        if large is None:
            break
        cells = materialize(_split_into_cells(large, level, threshold, count_links))
        pivot_links.append(
            cells.dropna(subset="root").select("node", "root", lit(0).alias("links"))
        )
        small, large = split_by_size(cells.drop("root"), member_bytes, region_bytes)
        small_regions.append(small)
    if large is not None:
        wave_links = [
            materialize(find_links(wave))
            for wave in _waves(large, member_bytes, region_bytes)
        ]
    return union_all([find_links(union_all(small_regions)), *pivot_links, *wave_links])


def _waves(
    large_regions: DataFrame, member_bytes: Column, region_bytes: int
) -> list[DataFrame]:
    """Tile the regions that pivots could not split, in batches about as large as the input.

    Total tile size is quadratic in region size, so only one batch may be on disk at a time.
    """
    input_bytes, tiled_bytes = large_regions.agg(
        F.sum(member_bytes), F.sum(2.0 * member_bytes * col("slices"))
    ).first()
    wave_count = math.ceil(
        tiled_bytes / max(input_bytes, _MIN_TILES_PER_WAVE * region_bytes)
    )
    tiled = tiles(large_regions.drop("slices"), member_bytes, region_bytes)
    return [
        tiled.where(pmod("region", lit(wave_count)) == wave)
        for wave in range(wave_count)
    ]


def _split_into_cells(
    members: DataFrame, level: int, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Split regions into Voronoi cells. `root` is the cell's pivot if the member links to it."""
    replica_flag = 1 << 2 * level
    pivot_link_flag = 0 if count_links else 2 << 2 * level

    def assign_to_cells(rows: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("place")
        pivots = candidates.take(
            choose_pivots(Ragged.from_binary(candidates["hashes"], "u8"), threshold)
        )
        distances, is_linked = compare(
            *(Ragged.from_binary(table["hashes"], "u8") for table in (rows, pivots)),
            threshold,
        )
        row_indices, cell_ids, is_replica = assign_cells(distances, threshold)
        links_to_pivot = np.pad(is_linked, [(0, 0), (0, 1)])[row_indices, cell_ids]
        assigned = rows.take(row_indices)
        return pa.table(
            {
                **{
                    name: assigned[name]
                    for name in ("region", "node", "copies", "hashes")
                },
                "marks": assigned["marks"].to_numpy()
                | is_replica * replica_flag
                | links_to_pivot * pivot_link_flag,
                "cell": cell_ids,
                "root": pivots["node"].take(pa.array(cell_ids, mask=~links_to_pivot)),
            }
        )

    sampling_window = Window.partitionBy("region").orderBy(xxhash64("node", lit(level)))
    candidates = (
        members.withColumn("place", row_number().over(sampling_window))
        .where(col("place") <= PIVOT_CANDIDATES)
        .withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
        .select(col("region").alias("cut"), "slice", "place", "node", "hashes")
    )
    sliced = members.withColumn("slice", pmod(xxhash64("node"), "slices"))
    cells = (
        sliced.groupBy("region", "slice")
        .cogroup(materialize(candidates).groupBy("cut", "slice"))
        .applyInArrow(
            assign_to_cells,
            "region long, node long, copies long, hashes binary, marks long, cell long, root long",
        )
    )
    return cells.withColumn("region", xxhash64("region", "cell")).drop("cell")
