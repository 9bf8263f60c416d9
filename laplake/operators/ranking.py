"""Exact ranks over a whole table, or over groups of any size, without a single-task window."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    from_json,
    get,
    lit,
    ntile,
    rank,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from laplake.functions.numbers import all_of
from laplake.operators.salting import get_shuffle_partitions
from laplake.sources.scratch import ensure_materialized

_SAMPLES_PER_RANGE = 100


def sort_and_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Sort by `keys` and `order_by`, and add each row's rank among the rows with the same keys.

    The rank is 1 plus the number of strictly earlier rows, with nulls first. Empty `keys` gives a
    global ranking. `enrich` runs just before the sort and may add columns, but not rows.

    Sampled bounds define balanced range partitions, which may split a group or even a set of tied
    rows. One pass over the sort columns collects per-range counts, so the data is shuffled only
    once: each range is ranked independently, then offset by the counts of the preceding ranges.
    """
    # An explicit partition count stops AQE from coalescing highly compressed ranges of tied rows.
    range_count = get_shuffle_partitions(df.sparkSession)
    sort_columns = [*keys, *order_by]
    # A materialized table has the same partitioning on every read, so partition ID can break ties.
    sort_key = struct(*sort_columns, spark_partition_id().alias("_source"))
    keyed_df = ensure_materialized(df).withColumn("_place", sort_key)
    bounds = _range_bounds(keyed_df.select("_place"), range_count)
    ranged_df = keyed_df.withColumn("_range", _range_index(bounds, range_count)).drop(
        "_place"
    )

    def matches_bound(bound: Column, columns: Sequence[str]) -> Column:
        return all_of(col(column).eqNullSafe(bound[column]) for column in columns)

    # For each range that ends within a group, `offsets` holds that group's cumulative counts.
    upper = get(bounds, "_range")
    lower = get(bounds, col("_range") - 1)
    boundary_rows = ranged_df.where(matches_bound(upper, keys)).select(
        "_range",
        lit(1).alias("_rows"),
        matches_bound(upper, order_by).cast("int").alias("_ties"),
    )
    all_ranges = df.sparkSession.range(0, range_count, 1, 1).selectExpr(
        "int(id)", "0", "0"
    )
    offset_window = Window.orderBy("_range")
    offsets = (
        boundary_rows.union(all_ranges)
        .groupBy("_range")
        .agg(F.sum("_rows").alias("_rows"), F.sum("_ties").alias("_ties"))
        .select(
            (col("_range") + 1).alias("_range"),
            *(
                F.sum(name)
                .over(offset_window.partitionBy([upper[c] for c in columns]))
                .alias(name)
                for name, columns in (("_rows", keys), ("_ties", sort_columns))
            ),
        )
    )

    rank_offset = (
        when((col("_range") == 0) | ~matches_bound(lower, keys), 0)
        .when(matches_bound(lower, order_by), col("_rows") - col("_ties"))
        .otherwise(col("_rows"))
    )
    enriched_df = enrich(ranged_df)
    rank_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    return (
        enriched_df.join(broadcast(offsets), "_range", "left")
        .select(*enriched_df.columns, rank_offset.alias("_shift"))
        .repartitionById(range_count, "_range")
        .withColumn(output_col, col("_shift") + rank().over(rank_window))
        .sortWithinPartitions("_range", *sort_columns)
        .drop("_range", "_shift")
    )


def _range_bounds(sort_keys: DataFrame, range_count: int) -> Column:
    """Return a constant, sorted array with the lower bound of every range except the first."""
    sample_fraction = min(
        1.0, _SAMPLES_PER_RANGE * range_count / max(1, sort_keys.count())
    )
    sample_df = sort_keys.sample(sample_fraction, seed=0).withColumn(
        "_tile", ntile(range_count).over(Window.partitionBy(lit(0)).orderBy("_place"))
    )
    bounds_df = (
        sample_df.where("_tile > 1")
        .groupBy("_tile")
        .agg(F.min("_place").alias("_place"))
    )
    bounds_json = bounds_df.agg(to_json(collect_list("_place"))).first()[0]
    return sort_array(
        from_json(lit(bounds_json), ArrayType(sort_keys.schema["_place"].dataType))
    )


def _range_index(bounds: Column, range_count: int) -> Column:
    """Count the bounds less than or equal to the row's sort key, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(range_count.bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(bounds, index + step - 1) <= col("_place")
        return when(can_advance, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)
