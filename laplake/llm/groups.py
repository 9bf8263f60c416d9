"""Shared near-duplicate search steps: exact deduplication, group splitting and component labeling.

Each distinct content is a `node`, and nodes are grouped into `region`s for comparison. Each member
of a region has a `marks` bitmask; two members that share a set bit don't need to be compared.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    log1p,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from laplake.operators.components import connected_components
from laplake.operators.lookup import join_lookup, with_group_aggregates
from laplake.sources.scratch import materialize, store_and_measure

_TILE_MARKS = (1 << 61, 1 << 62)


def deduplicate_by_digest(profiles: DataFrame) -> DataFrame:
    """Materialize one row per `digest`, with a `node` id, `copies` count and the first `key`."""
    unique_contents = profiles.groupBy("digest").agg(
        _first_key().alias("key"), expr("count(*) copies")
    )
    return materialize(
        unique_contents.withColumn("node", monotonically_increasing_id())
    )


def find_connected_regions(tokens: DataFrame) -> DataFrame:
    """Assign a `region` to nodes connected by a shared `token`, directly or transitively."""
    edges = with_group_aggregates(
        materialize(tokens), ["token"], F.min("node").alias("leader")
    )
    roots = connected_components(edges, "node", "leader")
    endpoints = explode(array("node", "root")).alias("node")
    return roots.select(endpoints, col("root").alias("region")).distinct()


def split_into_length_stripes(members: DataFrame, max_share: float) -> DataFrame:
    """Split regions by `length`, keeping pairs within `max_share` of the longer length together.

    Each member is replicated to the next shorter stripe and marked so that replicas aren't compared
    with each other.
    """
    stripe_width = 1e-9 - math.log1p(-min(max(max_share, 0.001), 1 - 1e-12))
    replicated_df = members.withColumn("marks", explode(expr("array(0L, 1L)")))
    stripe_id = floor(log1p("length") / stripe_width) - col("marks")
    return replicated_df.withColumn("region", xxhash64("region", stripe_id))


def split_by_size(
    members: DataFrame, cost: Column, capacity: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members of regions that fit in one task, and of oversized regions (or None).

    The latter get a `slices` column with the number of tasks their region would fill. An oversized
    region whose members all share a mark has no pairs to compare and is excluded from both.
    `members` must be materialized.
    """
    region_stats = members.groupBy("region").agg(
        least(ceil(F.sum(cost) / capacity), count("*")).alias("slices"),
        (bit_and("marks") == 0).alias("open"),
        count("*").alias("members"),
    )
    oversized_regions = region_stats.where("slices > 1 AND members > 2").drop("members")
    count_expr = expr("struct(count(*), count_if(open))")
    oversized_regions, (oversized_count, open_count) = store_and_measure(
        oversized_regions, count_expr
    )
    bounded_df = (
        join_lookup(members, oversized_regions, ["region"], "left_anti")
        if oversized_count
        else members
    )
    if not open_count:
        return bounded_df, None
    return bounded_df, materialize(
        join_lookup(members, oversized_regions.where("open").drop("open"), ["region"])
    )


def tiles(members: DataFrame, cost: Column, capacity: int) -> DataFrame:
    """Split regions into size-bounded tiles so that each required pair is compared exactly once.

    Members with equal marks are hash-partitioned into blocks, and each tile holds one or two blocks.
    """
    block_keys = ["region", "marks", "slice"]
    num_slices = ceil(2 * F.sum(cost) / capacity).alias("slices")
    blocked_df = with_group_aggregates(members, ["region", "marks"], num_slices)
    blocked_df = materialize(
        blocked_df.withColumn("slice", pmod(xxhash64("node"), "slices"))
    )
    blocks = blocked_df.select(
        "region", struct("marks", "slice").alias("one")
    ).distinct()
    block_pairs = blocks.join(blocks.withColumnRenamed("one", "other"), "region")
    block_pairs = block_pairs.where("one <= other AND one.marks & other.marks = 0")
    sides = [
        struct(
            col(side).alias("block"), expr(f"if(one = other, 0, {mark})").alias("mark")
        )
        for side, mark in zip(("one", "other"), _TILE_MARKS, strict=True)
    ]
    tile_assignments = block_pairs.select(
        "region",
        xxhash64("region", "one", "other").alias("tile"),
        inline(array_distinct(array(*sides))),
    )
    tiled_df = blocked_df.join(
        tile_assignments.select("region", "block.*", "tile", "mark"), block_keys
    )
    updated_cols = {"region": col("tile"), "marks": col("marks").bitwiseOR(col("mark"))}
    return tiled_df.withColumns(updated_cols).select(*members.columns)


def with_components(
    profiles: DataFrame, unique_contents: DataFrame, links: DataFrame
) -> DataFrame:
    """Add `first_key`, the first key in each document's connected component of `node`-`root` links.

    Extra columns of `unique_contents` are added too; they are null for unmatched documents.
    """
    components = unique_contents.join(
        connected_components(links, "node", "root"), "node", "left"
    )
    components = materialize(components.withColumn("root", coalesce("root", "node")))
    labeled_df = with_group_aggregates(
        components, ["root"], _first_key().alias("first_key")
    )
    joined_df = join_lookup(
        profiles, labeled_df.drop("node", "root", "key"), ["digest"], "left"
    )
    return joined_df.withColumn("first_key", coalesce("first_key", "key"))


def _first_key() -> Column:
    """Return an aggregate that selects the key with the smallest `doc_id`, nulls last."""
    return F.min(struct(col("key.doc_id").isNull().alias("unnamed"), "key"))["key"]
