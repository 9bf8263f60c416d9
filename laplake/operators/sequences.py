"""Order-dependent operators for groups too large for one window partition.

A plain window sorts a whole session or lap in one task. These operators split each group into
blocks of 65,536 consecutive positions, process the blocks in parallel, and exchange only one or
two rows per block. `position` is a non-null integer, unique within its group. With
32-bit positions, such as frame numbers, no window partition exceeds 131,072 rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    lag,
    lead,
    lit,
    shiftright,
    struct,
)

from laplake.functions.columns import ColumnOrName, as_column
from laplake.sources.scratch import materialize

BLOCK_BITS = 16


def block_id(position: ColumnOrName) -> Column:
    """Return the ID of the block containing `position`. Block IDs preserve position order."""
    return shiftright(position, BLOCK_BITS)


def with_previous(
    rows: DataFrame, keys: Sequence[str], position: ColumnOrName, **values: ColumnOrName
) -> DataFrame:
    """Add the named values from the previous row in the group (lag), or nulls on the first row.

    Negate the position to get the next row's values (lead).
    """
    block_window = Window.partitionBy(*keys, block_id("_position")).orderBy("_position")
    current = struct(*(as_column(value).alias(name) for name, value in values.items()))
    lagged_df = rows.withColumns(
        {"_position": as_column(position), "_own": current}
    ).withColumns(
        {
            "_previous": lag("_own").over(block_window),
            "_ends_block": lead("_position").over(block_window).isNull(),
        }
    )
    # Among the block boundary rows, a block's first row directly follows the previous block's last
    # row. Both branches of the union reuse the same shuffle.
    is_boundary = col("_previous").isNull() | col("_ends_block")
    group_window = Window.partitionBy(*keys).orderBy("_position")
    boundary_df = lagged_df.where(is_boundary).withColumn(
        "_previous", coalesce("_previous", lag("_own").over(group_window))
    )
    return (
        lagged_df.where(~is_boundary)
        .unionByName(boundary_df)
        .select(*rows.columns, "_previous.*")
    )


def with_preceding_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    position: ColumnOrName,
    agg_func: Callable[[str], Column],
    value: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the aggregate of `value` over all preceding rows in the group; null if there are none.

    `agg_func` must be able to merge its own partial results, as `F.sum`, `F.min` and `F.max`
    can. `rows` is read twice, so it should be materialized or the result of a shuffle.
    """
    blocked_df = rows.withColumns(
        {
            "_position": as_column(position),
            "_block": block_id(position),
            "_value": as_column(value),
        }
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = preceding_window.partitionBy(*keys).orderBy("_block")
    # One extra row per block aggregates all preceding blocks. Its null position sorts it first.
    block_prefixes = (
        blocked_df.groupBy(*keys, "_block")
        .agg(agg_func("_value").alias("_value"))
        .withColumn("_value", agg_func("_value").over(group_window))
    )
    block_window = preceding_window.partitionBy(*keys, "_block").orderBy(
        asc_nulls_first("_position")
    )
    return (
        blocked_df.unionByName(block_prefixes, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(block_window))
        .where(col("_position").isNotNull())
        .select(*rows.columns, output_col)
    )


def number_runs(
    rows: DataFrame, keys: Sequence[str], position: str, label_col: str, output_col: str
) -> DataFrame:
    """Number each group's runs of consecutive rows with the same label (gaps and islands), from 1.

    A row with a null label ends the current run and is dropped.
    """
    is_run_start = ~col(label_col).eqNullSafe(col("_previous_label"))
    flagged_df = materialize(
        with_previous(rows, keys, position, _previous_label=label_col)
        .where(col(label_col).isNotNull())
        .select(*rows.columns, is_run_start.cast("int").alias("_starts"))
    )
    counted_df = with_preceding_aggregate(
        flagged_df, keys, position, F.sum, "_starts", "_earlier_runs"
    )
    run_number = coalesce("_earlier_runs", lit(0)) + col("_starts")
    return counted_df.select(*rows.columns, run_number.cast("int").alias(output_col))
