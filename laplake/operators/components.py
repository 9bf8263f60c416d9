"""Connected components of a graph given as an edge table.

Implements the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length
of the longest path, and no task has to hold a whole component or adjacency list.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from laplake.operators.lookup import join_lookup, with_group_aggregates
from laplake.sources.scratch import checkpoint, store_and_measure

EDGES_PER_TASK = 1 << 19


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest id in its component.

    Roots have no row of their own. Ids must be integers. Each iteration first counts the edges,
    repartitions them to about `edges_per_task` per task, and contracts each partition locally.
    """
    directed_edges = edges.select(
        greatest(src_col, dst_col).cast("long").alias("node"),
        least(src_col, dst_col).cast("long").alias("root"),
    )
    while True:
        directed_edges, edge_count = store_and_measure(
            directed_edges.where("node != root").distinct(), count("*")
        )
        num_partitions = max(1, math.ceil(edge_count / edges_per_task))
        directed_edges = checkpoint(
            _contract_within_partitions(directed_edges.repartition(num_partitions))
        )
        if num_partitions == 1 or _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(checkpoint(_large_star(directed_edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's smallest lower-id neighbour, if any."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return join_lookup(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node, and all its smaller neighbours, to the smallest of those neighbours."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], F.min("root").alias("lowest")
    )
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return edges_with_min.select(new_node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every non-root node has exactly one edge, to a root with no outgoing edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, outgoing)")
    degrees = endpoints.groupBy("id").agg(
        F.max("outgoing").alias("outgoing"), count("*").alias("ends")
    )
    return degrees.where("outgoing = 1 AND ends > 1").isEmpty()


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract the components within each partition, which reduces the number of iterations."""

    def contract_partition(batches):
        batch_arrays = [np.stack([batch["node"], batch["root"]]) for batch in batches]
        endpoints = np.hstack([np.empty((2, 0), np.int64), *batch_arrays])
        ids, indices = np.unique(endpoints, return_inverse=True)
        src, dst = indices.reshape(endpoints.shape)
        root = np.arange(len(ids))
        while (root[src] != root[dst]).any():
            src_root, dst_root = root[src], root[dst]
            np.minimum.at(
                root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
            )
            while (root != root[root]).any():
                root = root[root]
        is_non_root = ids != ids[root]
        yield pa.record_batch(
            {"node": ids[is_non_root], "root": ids[root][is_non_root]}
        )

    return edges.mapInArrow(contract_partition, "node long, root long")
