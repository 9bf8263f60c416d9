"""Compare Spark results with DuckDB results, or with each other, regardless of row order."""

import contextlib
import io
import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from laplake.definitions import load_sql_definition


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query against the tables in `data_dir`."""
    return run_duckdb_sql(data_dir, load_sql_definition(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Only doubles are compared with a tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        is_equal = pc.equal(left.is_null(), right.is_null()).to_numpy()
        if pa.types.is_floating(field.type):
            tolerance = 1e-9 if field.type == pa.float64() else 0
            is_equal = is_equal & np.isclose(
                left.to_numpy(), right.to_numpy(), tolerance, tolerance, True
            )
        else:
            is_equal = is_equal & pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, such as "
            f"{actual.take(mismatches[:1]).to_pylist()} instead of "
            f"{expected.take(mismatches[:1]).to_pylist()}"
        )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all columns, with doubles last so that rounding errors don't change the order."""
    fields = sorted(table.schema, key=lambda field: field.type == pa.float64())
    return table.sort_by([(field.name, "ascending") for field in fields])


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[tuple[int, int]]:
    """Run `action` and return (input records, shuffle write records) for each stage it triggers."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    # Spark quickly evicts skipped stages from the status store, so keep only those still tracked.
    stage_ids = filter(
        sc.statusTracker().getStageInfo, {n for job in jobs for n in job.stageIds}
    )
    stages = map(scala_sc.statusStore().lastStageAttempt, stage_ids)
    return [(stage.inputRecords(), stage.shuffleWriteRecords()) for stage in stages]
