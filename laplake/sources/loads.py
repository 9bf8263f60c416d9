"""Tables updated by numbered incremental loads, such as weekly deliveries or micro-batches.

Each load only adds a partition directory, so its cost scales with the size of the load. To recover
from a failure, rerun the interrupted load with the same load ID.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from laplake.operators.lookup import join_lookup
from laplake.operators.salting import tasks_for
from laplake.sources import files
from laplake.sources.capture import PARQUET_CODEC
from laplake.sources.scratch import (
    checkpoint,
    ensure_materialized,
    create_scratch_folder,
    scratch_scope,
)
from laplake.sources.tables import literal_table

LOAD_COLUMN = "load"

_VERSION_COLUMN = "version"
_COMPACTION_FAN_IN = 8
_MAX_LISTED_VALUES = 1000
# Adjacent rows compress well together, so they are assigned to partitions in contiguous runs.
_RUN_BITS = 10


def split_by_load(df: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Yield each load's rows and ID in ascending `load` order, computing `df` only once."""
    path = f"{create_scratch_folder(df.sparkSession, 'loads')}/rows"
    with scratch_scope():
        df = ensure_materialized(df)
        row_counts = dict(sorted(df.groupBy(LOAD_COLUMN).count().collect()))
        _repartition_into_chunks(df, row_counts).write.partitionBy(LOAD_COLUMN).parquet(
            path
        )
    partitioned_df = df.sparkSession.read.schema(df.schema).parquet(path)
    for load_id in row_counts:
        yield partitioned_df.where(col(LOAD_COLUMN) == load_id).drop(
            LOAD_COLUMN
        ), load_id


def _repartition_into_chunks(df: DataFrame, row_counts: dict[int, int]) -> DataFrame:
    """Repartition each load into bounded chunks, since a partitioned write sorts each task's rows."""
    chunk_counts = list(map(tasks_for, row_counts.values()))
    ranges = zip(row_counts, chunk_counts, accumulate(chunk_counts), strict=True)
    ranges = literal_table(
        df.sparkSession, ranges, f"{LOAD_COLUMN} long, _pieces int, _end int"
    )
    run_hash = F.hash(shiftright(monotonically_increasing_id(), _RUN_BITS))
    joined_df = df.withColumn("_run", run_hash).join(broadcast(ranges), LOAD_COLUMN)
    chunk_id = col("_end") - 1 - pmod("_run", "_pieces")
    return joined_df.repartitionById(max(1, sum(chunk_counts)), chunk_id).drop(
        "_run", "_pieces", "_end"
    )


class AppendTable:
    """A table with one partition per load, so retrying a load never duplicates rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        fmt: str = "parquet",
        load_column: str = LOAD_COLUMN,
    ):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self.load_column = load_column
        self.columns = schema.names
        self.schema = StructType([*schema.fields, StructField(load_column, LongType())])

    def append(self, df: DataFrame, load_id: int) -> DataFrame:
        """Overwrite the load's partition with `df` and return the rows read back from storage."""
        writer = df.select(*self.columns).write.option(
            "parquet.compression", PARQUET_CODEC
        )
        writer.save(self._folder(load_id), self.fmt, "overwrite")
        return self.read([load_id])

    def read(self, load_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given loads (all by default), including the load ID column."""
        reader = self.spark.read.schema(self.schema).format(self.fmt)
        if not files.exists(self.spark, self.path):
            return reader.load([])
        paths = [self.path] if load_ids is None else list(map(self._folder, load_ids))
        return reader.option("basePath", self.path).load(paths)

    def has(self, load_id: int) -> bool:
        """Return whether the load's partition exists, even if its write is incomplete."""
        return files.exists(self.spark, self._folder(load_id))

    def _folder(self, load_id: int) -> str:
        return f"{self.path}/{self.load_column}={load_id}"


class KeyIndex:
    """An index from keys to the loads that contain them, compacted to keep the segment count low.

    Whenever eight segments cover the same number of loads, they are compacted into one, sorted by
    key. A small manifest lists the active segments. Writes alternate between two manifest files,
    so an interrupted write always leaves one intact.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: StructType,
        fmt: str = "parquet",
    ):
        self.spark = spark
        self.keys = key_schema.names
        schema = StructType([*key_schema.fields, StructField(LOAD_COLUMN, LongType())])
        self._folders = AppendTable(spark, path, schema, fmt, "through")
        self._heads = [f"{path}/_head_{i}" for i in range(2)]

    def last_load(self) -> int | None:
        """Return the highest indexed load ID, or None if no load has been indexed."""
        _, segments = self._head()
        return segments[-1] if segments else None

    def add(self, df: DataFrame, load_id: int) -> None:
        """Index the distinct keys of a load, unless this load or a later one is already indexed."""
        num_loads, segments = self._head()
        if segments and load_id <= segments[-1]:
            return
        num_retained, count = len(segments), num_loads + 1
        while count % _COMPACTION_FAN_IN == 0:
            num_retained = num_retained - _COMPACTION_FAN_IN + 1
            count = count // _COMPACTION_FAN_IN
        index_df = (
            df.select(*self.keys)
            .distinct()
            .withColumn(LOAD_COLUMN, lit(load_id).cast("long"))
        )
        if to_compact := segments[num_retained:]:
            index_df = index_df.union(
                self._folders.read(to_compact).drop("through")
            ).orderBy(*self.keys)
        self._folders.append(index_df, load_id)
        manifest = json.dumps(
            {"added": num_loads + 1, "folders": [*segments[:num_retained], load_id]}
        )
        files.write_text(self.spark, self._heads[num_loads % 2], manifest)

    def read(self) -> DataFrame:
        """Return one row for each key and `load` that contains it."""
        return self._folders.read(self._head()[1]).drop("through")

    def entries_for(self, df: DataFrame) -> DataFrame:
        """Return index entries for the keys in a materialized `df`, using null-safe equality."""
        num_loads, _ = self._head()
        index_df = self.read()
        first_key = col(self.keys[0])
        if num_loads >= _COMPACTION_FAN_IN:
            # A short IN list is pushed down to the scan, which then skips most of the sorted files.
            if (values := _collect_distinct_values(df, self.keys[0])) is not None:
                index_df = index_df.where(first_key.isin(values) | first_key.isNull())
        keys_df = df.select(self.key()).distinct()
        return (
            index_df.select("*", self.key())
            .join(keys_df, "_key", "left_semi")
            .drop("_key")
        )

    def key(self) -> Column:
        """Return the key columns as a struct, for use as a null-safe join key."""
        return struct(*self.keys).alias("_key")

    def _head(self) -> tuple[int, list[int]]:
        contents = (files.read_text(self.spark, path) or "" for path in self._heads)
        manifests = (json.loads(text) for text in contents if text.endswith("}"))
        return max(((m["added"], m["folders"]) for m in manifests), default=(0, []))


def collect_load_ids(index_df: DataFrame) -> list[int] | None:
    """Collect distinct load IDs for `AppendTable.read`, or None (read all) if there are too many."""
    return _collect_distinct_values(index_df, LOAD_COLUMN)


class UpsertTable:
    """A merge-on-read table in which each load replaces only the rows of the keys it changes.

    A load's partition holds all new rows for those keys, and an index tracks each key's latest
    version. Superseded rows remain on disk but are filtered out on read. A load is committed once
    it is indexed, so readers never see a partial load.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        fmt: str = "parquet",
    ):
        row_schema = StructType.fromDDL(schema)
        self._rows = AppendTable(
            spark, f"{root}/rows", row_schema, fmt, _VERSION_COLUMN
        )
        self._index = KeyIndex(
            spark, f"{root}/keys", StructType([row_schema[k] for k in keys]), fmt
        )

    def read(self) -> DataFrame:
        """Return the rows of the latest version of each key."""
        return self._rows_at(self._newest(self._index.read()), None)

    def merge(
        self,
        updates_df: DataFrame,
        load_id: int,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert a load idempotently. A new load must have a higher ID than all previous loads.

        `merge_fn` receives the union of the updates and the current rows for their keys, and returns
        the new rows for those keys. `updates_df` is read several times, so materialize it first.
        """
        last_load_id = self._index.last_load()
        if last_load_id is not None and load_id <= last_load_id:
            if not self._rows.has(load_id):
                raise ValueError(
                    f"load {load_id} is new, but later loads have been merged without it"
                )
            return
        with scratch_scope():
            df = updates_df
            if last_load_id is not None:
                versions_df = checkpoint(
                    self._newest(self._index.entries_for(updates_df))
                )
                df = self._rows_at(
                    versions_df, collect_load_ids(versions_df)
                ).unionByName(updates_df)
            self._rows.append(merge_fn(df), load_id)
            self._index.add(updates_df, load_id)

    def _newest(self, index_df: DataFrame) -> DataFrame:
        return index_df.groupBy(self._index.key()).agg(
            F.max(LOAD_COLUMN).alias(LOAD_COLUMN)
        )

    def _rows_at(self, versions_df: DataFrame, load_ids: list[int] | None) -> DataFrame:
        history_df = self._rows.read(load_ids).select("*", self._index.key())
        lookup_df = versions_df.withColumnRenamed(LOAD_COLUMN, _VERSION_COLUMN)
        current_df = join_lookup(
            history_df, lookup_df, ["_key", _VERSION_COLUMN], "left_semi"
        )
        return current_df.select(self._rows.columns)


def _collect_distinct_values(df: DataFrame, column: str) -> list | None:
    """Collect a column's distinct values, or return None if they exceed `_MAX_LISTED_VALUES`."""
    rows = df.select(column).distinct().take(_MAX_LISTED_VALUES + 1)
    return [row[0] for row in rows] if len(rows) <= _MAX_LISTED_VALUES else None
