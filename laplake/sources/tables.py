"""Readers for CSV exports and for data directories of named Parquet tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from laplake.sources.capture import capture_schema

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which would then be stripped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header row. Without a schema, all columns are read as strings.

    Empty fields become null. A row with the wrong field count or a mismatched header fails the
    read. Multiline parsing makes files non-splittable, so deliver large tables as many files or
    disable `multi_line`. In files with CRLF line endings, Spark also normalizes CRLF to LF inside
    values.
    """
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packet_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the packet capture table from a data directory."""
    return spark.read.schema(capture_schema()).parquet(
        f"{data_dir}/packet_capture.parquet"
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Spark tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
