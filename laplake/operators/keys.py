"""Discover approximate keys: column sets that uniquely identify nearly all of a table's rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laplake.sources.scratch import materialize, store_and_measure
from laplake.sources.tables import literal_table

ColumnSet = frozenset[int]


def find_approximate_keys(df: DataFrame, required_pct: int = 99) -> DataFrame:
    """Find the minimal column sets whose cardinality is at least `required_pct`% of distinct rows.

    Sets are evaluated in order of size, one job per size, and all counts are exact. A set is pruned
    if it contains an approximate key, or if the product of its subsets' cardinalities is too low.
    """
    column_names = df.columns
    distinct_df = df.toDF(*(f"c{i}" for i in range(len(column_names)))).distinct()
    distinct_df, distinct_row_count = store_and_measure(
        distinct_df, F.count("*"), materialize
    )

    # The exact cardinality of each set that was counted, and an upper bound for the others.
    cardinalities: dict[ColumnSet, int] = {}

    def upper_bound(columns: ColumnSet) -> int:
        if len(columns) == 1:
            return distinct_row_count
        return min(
            cardinalities[columns - {i}] * cardinalities[frozenset({i})]
            for i in columns
        )

    def meets_threshold(columns: ColumnSet) -> bool:
        return cardinalities[columns] * 100 >= distinct_row_count * required_pct > 0

    keys: list[ColumnSet] = []
    for size in range(1, len(column_names) + 1):
        column_sets = map(frozenset, combinations(range(len(column_names)), size))
        candidates = [
            columns
            for columns in column_sets
            if not any(key <= columns for key in keys)
        ]
        cardinalities |= {columns: upper_bound(columns) for columns in candidates}
        cardinalities |= _distinct_counts(
            distinct_df, list(filter(meets_threshold, candidates))
        )
        keys += filter(meets_threshold, candidates)

    return literal_table(
        df.sparkSession,
        [
            (
                ",".join(column_names[i] for i in sorted(key)),
                cardinalities[key],
                distinct_row_count,
            )
            for key in keys
        ],
        "key_columns string, distinct_keys long, distinct_rows long",
    )


def _distinct_counts(
    df: DataFrame, column_sets: Sequence[ColumnSet]
) -> dict[ColumnSet, int]:
    """Count distinct values in one shuffle by emitting each row per set, with other columns null."""
    if not column_sets:
        return {}
    stack_args = []
    for set_no, columns in enumerate(column_sets):
        stack_args.append(str(set_no))
        stack_args += [
            name if i in columns else "NULL" for i, name in enumerate(df.columns)
        ]
    stack_expr = f"stack({len(column_sets)}, {', '.join(stack_args)}) AS (set_no, {', '.join(df.columns)})"
    counts_df = df.selectExpr(stack_expr).distinct().groupBy("set_no").count()
    return {column_sets[set_no]: count for set_no, count in counts_df.collect()}
