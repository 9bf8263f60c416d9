"""Intermediate tables stored in the shared directory configured by `spark.checkpoint.dir`."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from laplake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_running_writes: Counter[SparkSession] = Counter()
_running_writes_lock = threading.Lock()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch directories, checkpoints and lakes created in this context on exit.

    DataFrames backed by them become unreadable, so write or collect results inside the context.
    Anything created outside a scope is kept until the application exits.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def on_release(callback: Callable[[], object]) -> None:
    """Register `callback` to run when the current scope exits. Does nothing outside a scope."""
    if stack := _scope.get():
        stack.callback(callback)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when its scope or the application exits."""
    path = f"{_shared_root(spark)}/laplake-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    on_release(lambda: fs.cancelDeleteOnExit(hadoop_path))
    on_release(lambda: fs.delete(hadoop_path, True))
    return fs.makeQualified(hadoop_path).toString()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return that table.

    Unlike caching, this survives executor loss, truncates the lineage, lets each reader prune
    columns and gives the optimizer accurate size statistics.
    """
    return materialize_step(rows.sparkSession, lambda: rows, compression)


def materialize_step(
    spark: SparkSession,
    build_df: Callable[[], DataFrame],
    compression: str | None = None,
) -> DataFrame:
    """Materialize the result of `build_df` and clean up any intermediate scratch data it created."""
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    with scratch_scope():
        df = build_df()
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Faster than `materialize` for aggregates, as it skips columnar storage."""
    spark = rows.sparkSession
    _shared_root(spark)
    checkpointed_df = rows.checkpoint()
    if _scope.get():
        path = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        fs, hadoop_path = files.resolve_path(spark, path)
        on_release(lambda: fs.delete(hadoop_path, True))
    return checkpointed_df


def store_and_measure(
    rows: DataFrame,
    metric: Column,
    materialize_fn: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and observe an aggregate metric in the same pass, returning both."""
    observation = Observation()
    materialized_df = materialize_fn(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """Materialize `rows` unless its plan only filters and projects already materialized data."""
    node = rows._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    is_materialized = node.nodeName() in (
        "LogicalRelation",
        "LogicalRDD",
        "LocalRelation",
        "Range",
    )
    return rows if is_materialized else materialize(rows)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write, unless the session configures it explicitly.

    The files are never read again, but would otherwise remain until JVM garbage collection runs.
    """
    with _running_writes_lock:
        owns_conf = (
            spark in _running_writes
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_conf:
            _running_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if owns_conf:
            with _running_writes_lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not sc.getCheckpointDir():
        if not root and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(root or _temporary_root(spark))
    return root or sc.getCheckpointDir()


def _temporary_root(spark: SparkSession) -> str:
    path = f"file://{tempfile.mkdtemp(prefix='laplake-')}"
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path
