"""Column profiling for tables whose schemas aren't known in advance.

Every profile first unpivots its tables into a single long-format table. Any number of tables and
columns then takes one scan per table and one pre-aggregated shuffle in total.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    percentile_approx,
    row_number,
    when,
)
from pyspark.sql.types import NumericType, StructField

from laplake.functions import text
from laplake.functions.columns import quoted
from laplake.functions.numbers import is_finite
from laplake.sources.tables import literal_table, union_all

Tables = Mapping[str, DataFrame]
ColumnFilter = Callable[[StructField], bool]

_SKETCH_BITS = 15


def any_column(field: StructField) -> bool:
    """Select every column."""
    return True


def is_text_column(field: StructField) -> bool:
    """Select all but the id columns, matching by name because bronze also stores ids as strings."""
    return not field.name.endswith("_id")


def is_numeric_column(field: StructField) -> bool:
    """Select columns with a numeric type."""
    return isinstance(field.dataType, NumericType)


class _UnpivotedColumns:
    """The selected columns of one or more tables, unpivoted into `rows` of (column_id, value)."""

    def __init__(
        self, tables: Tables, column_filter: ColumnFilter, value_type: str = "string"
    ):
        column_metadata, unpivoted_dfs = [], []
        for table_name, df in tables.items():
            id_offset, cast_exprs = len(column_metadata), []
            for column_no, field in enumerate(df.schema, 1):
                if column_filter(field):
                    column_metadata.append(
                        (len(column_metadata), table_name, field.name, column_no)
                    )
                    cast_exprs.append(f"CAST({quoted(field.name)} AS {value_type})")
            if cast_exprs:
                exploded_df = df.selectExpr(
                    f"posexplode(array({', '.join(cast_exprs)})) AS (pos, value)"
                )
                unpivoted_dfs.append(
                    exploded_df.selectExpr(f"pos + {id_offset} AS column_id", "value")
                )
        if not unpivoted_dfs:
            raise ValueError("there are no columns to profile")
        self.rows = union_all(unpivoted_dfs)
        self._names = literal_table(
            self.rows.sparkSession,
            column_metadata,
            "column_id int, table_name string, column_name string, column_no int",
        )

    def counted(self) -> DataFrame:
        """Return each column's distinct values with their `value_count`."""
        return self.rows.groupBy("column_id", "value").agg(
            count("*").alias("value_count")
        )

    def named(self, stats_df: DataFrame, how: str = "left") -> DataFrame:
        """Join table and column names to statistics. A left join keeps columns of empty tables."""
        return self._names.join(stats_df, "column_id", how).drop("column_id")


def text_profile(tables: Tables) -> DataFrame:
    """Profile each column as a string: missing and distinct counts, min, max and max length."""
    unpivoted = _UnpivotedColumns(tables, any_column)
    value_counts_df = unpivoted.counted().withColumn(
        "value", when(~text.is_missing("value"), col("value"))
    )
    stats_df = value_counts_df.groupBy("column_id").agg(
        F.sum("value_count").alias("row_count"),
        _count_cells_where(col("value").isNull()).alias("missing_count"),
        count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(length("value")).alias("max_length"),
    )
    count_columns = ["row_count", "missing_count", "distinct_count"]
    return unpivoted.named(stats_df).fillna(0, count_columns).drop("column_no")


def numeric_profile(df: DataFrame) -> DataFrame:
    """Profile each numeric column: non-finite count, and distinct count and range of finite values."""
    unpivoted = _UnpivotedColumns({"": df}, is_numeric_column, "double")
    value_counts_df = unpivoted.counted().withColumn(
        "finite", when(is_finite("value"), col("value"))
    )
    stats_df = value_counts_df.groupBy("column_id").agg(
        F.sum("value_count").alias("row_count"),
        _count_cells_where(~is_finite("value")).alias("nonfinite_count"),
        count("finite").alias("distinct_count"),
        F.min("finite").alias("min_value"),
        F.max("finite").alias("max_value"),
    )
    count_columns = ["row_count", "nonfinite_count", "distinct_count"]
    return (
        unpivoted.named(stats_df)
        .fillna(0, count_columns)
        .drop("table_name", "column_no")
    )


def approximate_profile(
    tables: Tables, column_filter: ColumnFilter = is_text_column
) -> DataFrame:
    """Estimate each column's distinct count and median. Only sketches are shuffled."""
    unpivoted = _UnpivotedColumns(tables, column_filter)
    distinct_estimate = hll_sketch_estimate(hll_sketch_agg("value", _SKETCH_BITS))
    stats_df = (
        unpivoted.rows.where(~text.is_missing("value"))
        .withColumn("number", text.as_decimal("value").cast("double"))
        .groupBy("column_id")
        .agg(
            count("*").alias("present_count"),
            count("number").alias("decimal_count"),
            distinct_estimate.alias("distinct_estimate"),
            percentile_approx("number", 0.5, 1000).alias("median_estimate"),
        )
    )
    count_columns = ["present_count", "decimal_count", "distinct_estimate"]
    return unpivoted.named(stats_df).fillna(0, count_columns).drop("column_no")


def data_dictionary(
    tables: Tables, column_filter: ColumnFilter = is_text_column, required_pct: int = 98
) -> DataFrame:
    """Infer each column's narrowest type that fits at least `required_pct`% of non-missing values."""
    parsers = {
        "integer": text.as_integer,
        "decimal": text.as_decimal,
        "date": text.as_date,
    }
    conditions = {
        "present_count": ~text.is_missing("value"),
        **{
            f"{type_name}_count": parse("value").isNotNull()
            for type_name, parse in parsers.items()
        },
    }
    unpivoted = _UnpivotedColumns(tables, column_filter)
    stats_df = unpivoted.rows.groupBy("column_id").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    inferred_type = when(col("present_count") == 0, "empty")
    for type_name in parsers:
        meets_threshold = (
            col(f"{type_name}_count") * 100 >= col("present_count") * required_pct
        )
        inferred_type = inferred_type.when(meets_threshold, type_name)
    profile_df = unpivoted.named(stats_df).fillna(0, list(conditions))
    return profile_df.withColumn("inferred_type", inferred_type.otherwise("text"))


def value_patterns(
    tables: Tables, column_filter: ColumnFilter = is_text_column
) -> DataFrame:
    """Return the format patterns of each column's non-null values, with a count and an example."""
    unpivoted = _UnpivotedColumns(tables, column_filter)
    patterns_df = (
        unpivoted.counted()
        .where(col("value").isNotNull())
        .groupBy("column_id", text.shape_of("value").alias("shape"))
        .agg(F.sum("value_count").alias("value_count"), F.min("value").alias("example"))
    )
    return unpivoted.named(patterns_df, "inner").drop("column_no")


def frequent_values(tables: Tables, top_n: int = 5) -> DataFrame:
    """Return each column's most frequent non-null values, breaking ties lexicographically."""
    unpivoted = _UnpivotedColumns(tables, any_column)
    # Spark pushes the row_number limit down to each task before it shuffles for the window.
    frequency_window = Window.partitionBy("column_id").orderBy(
        desc("value_count"), "value"
    )
    top_values_df = (
        unpivoted.counted()
        .where(col("value").isNotNull())
        .withColumn("place", row_number().over(frequency_window))
        .where(col("place") <= top_n)
        .select("column_id", "place", col("value").alias("value_text"), "value_count")
    )
    return unpivoted.named(top_values_df, "inner").drop("column_no")


def _count_cells_where(condition: Column) -> Column:
    return F.sum(when(condition, col("value_count")))
