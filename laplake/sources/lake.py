"""Catalog tables under a single lake root, and session-scoped temporary views."""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from laplake.functions.columns import quoted
from laplake.session import changed_settings
from laplake.sources import files
from laplake.sources.capture import PARQUET_CODEC
from laplake.sources.scratch import on_release, create_scratch_folder
from laplake.sources.tables import literal_table

# Parquet skips pages by min/max statistics, so keep a page smaller than a densely sampled lap.
PAGE_ROWS = 1000

# Formats without a file manifest, so their data files can be renamed safely.
_PLAIN_FORMATS = ("parquet", "orc")
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 4
# Default write buffer size for a single file.
_BUFFER_BYTES = {"parquet.block.size": 128 * 2**20, "orc.stripe.size": 64 * 2**20}


class Lake:
    """A catalog database whose tables are stored under `root` in the format `fmt`.

    A table written with a `subdir` is external and stored in that subdirectory of the root. Any
    other table is managed: it is stored in the database directory and dropping it deletes its files.

    `locations` overrides the path of individual layers. The first segment of `subdir` is the layer,
    such as `bronze` or `silver`. The quarantine defaults to a directory under the bronze override,
    and `gold` sets the location of managed tables.

    The default database name is derived from its location, so two lakes never share tables. An
    existing database with a different location is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        database: str | None = None,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.fmt = fmt
        self.locations = {
            layer: files.qualify_path(spark, path)
            for layer, path in (locations or {}).items()
        }
        if "bronze" in self.locations:
            self.locations.setdefault(
                "quarantine", f"{self.locations['bronze']}/quarantine"
            )
        self._managed = self.locations.get("gold", f"{self.root}/managed")
        digest = hashlib.sha256(self._managed.encode()).hexdigest()
        self.database = database or f"laplake_{digest[:16]}"

        database = quoted(self.database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{at}}",
            at=self._managed,
        )
        db_path = dict(spark.sql(f"DESCRIBE DATABASE {database}").collect())["Location"]
        if files.qualify_path(spark, unquote(db_path)) != self._managed:
            raise ValueError(
                f"database {self.database} lies in {db_path}, not in {self._managed}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an isolated temporary lake that is dropped when its scratch scope exits."""
        lake = cls(spark, create_scratch_folder(spark, "lake"))
        on_release(
            lambda: spark.sql(
                f"DROP DATABASE IF EXISTS {quoted(lake.database)} CASCADE"
            )
        )
        return lake

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self._qualified(name))

    def split_table(self, name: str, split_by: str) -> DataFrame:
        """Read a table, adding each file's name prefix as `split_by`. Filtering on it prunes files.

        Rows from an unsplit file get the full file name instead. The column is only added for
        Parquet and ORC tables.
        """
        df = self.table(name)
        if self.fmt not in _PLAIN_FORMATS:
            return df
        return df.withColumn(
            split_by, substring_index("_metadata.file_name", "-part-", 1)
        )

    def split_reads(self) -> AbstractContextManager[None]:
        """Return a context that cuts input partitions to a quarter size, for shuffling split files.

        Split files contain only matching rows, so a task would otherwise buffer several times more.
        """
        sql_conf = self.spark._jconf
        overrides = {
            "spark.sql.files.maxPartitionBytes": sql_conf.filesMaxPartitionBytes()
            // _MAX_OPEN_FILES,
            "spark.sql.files.openCostInBytes": sql_conf.filesOpenCostInBytes()
            // _MAX_OPEN_FILES,
        }
        return changed_settings(self.spark, overrides)

    def has(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._qualified(name))

    def location(self, name: str, subdir: str | None = None) -> str:
        """Return the storage path of a table."""
        if not subdir:
            return f"{self._managed}/{name.lower()}"
        layer, sep, subpath = subdir.partition("/")
        return self.locations.get(layer, f"{self.root}/{layer}") + sep + subpath

    def replace(
        self,
        df: DataFrame,
        name: str,
        subdir: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with `df` and return it, read back from the catalog."""
        writer = self._writer(df)
        if partition_by:
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", "static"
            )
        if subdir:
            writer = writer.option("path", self.location(name, subdir))
        elif not self.has(name) and files.exists(self.spark, self.location(name)):
            self._adopt(name, df.schema)
        writer.saveAsTable(self._qualified(name))
        return self.table(name)

    def replace_split(
        self, df: DataFrame, name: str, subdir: str, split_by: str
    ) -> DataFrame:
        """Overwrite the table like `replace`, splitting Parquet and ORC files as in `append`."""
        output_df = df.drop(split_by)
        location = self.location(name, subdir)
        if self.fmt not in _PLAIN_FORMATS:
            return self.replace(output_df, name, subdir)
        self.drop([name])
        self._write_split(df, location, split_by)
        files.move_data_files(self.spark, location, location)
        self.spark.catalog.createTable(
            self._qualified(name), location, self.fmt, output_df.schema
        )
        table_df = self.table(name)
        # An empty partitioned write produces no files, but `attach` needs one to infer the schema.
        return (
            table_df
            if table_df.inputFiles()
            else self.replace(output_df.limit(0), name, subdir)
        )

    def append(
        self,
        df: DataFrame,
        name: str,
        subdir: str | None,
        load_id: str,
        split_by: str | None = None,
    ) -> DataFrame:
        """Append a load to an unpartitioned table exactly once, even if interrupted and retried.

        Rows are written to a hidden staging directory and moved into the table once complete.
        `split_by` names an extra column of `df` with at most four distinct values. The column is
        not stored in the table; each value is written to separate files, prefixed with that value.
        """
        self._write_load(df, name, subdir, load_id, split_by)
        staging_path = self._load_folder(name, subdir, load_id)
        files.move_data_files(self.spark, staging_path, self.location(name, subdir))
        self.spark.catalog.refreshTable(self._qualified(name))
        return self.table(name)

    def stage(
        self, df: DataFrame, name: str, subdir: str | None, load_id: str, split_by: str
    ) -> DataFrame:
        """Stage a load and return its rows, which stay readable until `append` moves the files."""
        self._write_load(df, name, subdir, load_id, split_by)
        schema = StructType([*self.table(name).schema, df.schema[split_by]])
        return self.spark.read.load(
            self._load_folder(name, subdir, load_id), self.fmt, schema
        )

    def has_load(self, name: str, subdir: str | None, load_id: str) -> bool:
        """Return whether the load was fully staged, so retrying `append` won't recompute it."""
        return files.exists(
            self.spark, f"{self._load_folder(name, subdir, load_id)}/_complete"
        )

    def attach(self, name: str, subdir: str | None = None) -> DataFrame:
        """Register files from a previous run as a catalog table and return it."""
        location = self.location(name, subdir)
        if subdir:
            self.drop([name])
            self.spark.catalog.createTable(self._qualified(name), location, self.fmt)
        elif self.has(name):
            self.spark.catalog.refreshTable(self._qualified(name))
        else:
            self._adopt(name, self.spark.read.format(self.fmt).load(location).schema)
        return self.table(name)

    def drop(self, names: Iterable[str]) -> None:
        """Drop tables from the catalog, ignoring those that don't exist."""
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")

    def describe(self, name: str) -> DataFrame:
        """Return the position, name and data type of each column in a table."""
        columns = [
            (position, *column)
            for position, column in enumerate(self.table(name).dtypes, 1)
        ]
        return literal_table(
            self.spark, columns, "column_no int, column_name string, data_type string"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.fmt).mode("overwrite")
        writer = writer.option("parquet.compression", PARQUET_CODEC)
        return writer.option("parquet.page.row.count.limit", PAGE_ROWS)

    def _load_folder(self, name: str, subdir: str | None, load_id: str) -> str:
        return f"{self.location(name, subdir)}/_loads/{load_id}"

    def _write_load(
        self,
        df: DataFrame,
        name: str,
        subdir: str | None,
        load_id: str,
        split_by: str | None,
    ) -> None:
        if self.has_load(name, subdir, load_id):
            return
        staging_path = self._load_folder(name, subdir, load_id)
        columns = map(quoted, self.table(name).columns)
        if split_by:
            self._write_split(df.select(*columns, split_by), staging_path, split_by)
        else:
            self._writer(df.select(*columns)).save(staging_path)
        files.write_text(self.spark, f"{staging_path}/_complete", "")

    def _write_split(self, df: DataFrame, path: str, split_by: str) -> None:
        """Write a few partitions with concurrent writers to avoid Spark's per-task sort.

        The default buffer size for a single file is divided among the open files.
        """
        buffer_sizes = {
            option: size // _MAX_OPEN_FILES for option, size in _BUFFER_BYTES.items()
        }
        writer = self._writer(df).options(
            **buffer_sizes, partitionOverwriteMode="static"
        )
        # Spark falls back to sorting as soon as the limit is reached, so allow one extra writer.
        with changed_settings(self.spark, {_OPEN_FILES_SETTING: _MAX_OPEN_FILES + 1}):
            writer.partitionBy(split_by).save(path)

    def _adopt(self, name: str, schema: StructType) -> None:
        """Register a managed table over existing files that a non-persistent catalog lost track of.

        Spark won't create a managed table in a non-empty directory, and an explicit path makes the
        table external. As a workaround, create it in a scratch directory and then set its location.
        """
        alter_database_sql = (
            f"ALTER DATABASE {quoted(self.database)} SET LOCATION {{at}}"
        )
        self.spark.sql(
            alter_database_sql, at=create_scratch_folder(self.spark, "catalog")
        )
        try:
            self.spark.catalog.createTable(
                self._qualified(name), source=self.fmt, schema=schema
            )
        finally:
            self.spark.sql(alter_database_sql, at=self._managed)
        alter_table_sql = f"ALTER TABLE {self._qualified(name)} SET LOCATION {{at}}"
        self.spark.sql(alter_table_sql, at=self.location(name))

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view over `df` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def preview(
    df: DataFrame, num_rows: int = 5, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `num_rows` rows. Pass `order_by` for a deterministic result."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)
