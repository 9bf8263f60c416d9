"""Readers for packet captures: JSON Lines files with one base64-encoded packet per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis, when
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The JSON field that holds the packet in capture files.
PAYLOAD_FIELD = "string"
CORRUPT_RECORD_COLUMN = "torn_line"
# Spark's default, Snappy, has no entropy coding and compresses base64 payloads poorly.
PARQUET_CODEC = "zstd"


def capture_schema(payload_field: str = "payload") -> StructType:
    """Return the capture schema. Declaring it avoids a schema inference pass over the files."""
    return StructType(
        [
            StructField("capture_id", LongType()),
            StructField("rig_id", LongType()),
            StructField("captured_at", TimestampNTZType()),
            StructField("landed_at", TimestampNTZType()),
            StructField(payload_field, StringType()),
        ]
    )


def read_capture(
    spark: SparkSession,
    path: str,
    payload_field: str = PAYLOAD_FIELD,
    strict: bool = False,
    changed_in: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a file, folder or glob of capture files.

    Missing fields are null and payloads aren't validated. A malformed line is kept verbatim in
    `torn_line`, with all other columns null; in `strict` mode it fails the read.
    `changed_in` limits the read to files whose modification time is in `(start, end]`, given in
    milliseconds since the Unix epoch.
    """
    lines = _read_json_lines(spark.read, path, payload_field, strict)
    if changed_in:
        modified_ms = unix_millis("_metadata.file_modification_time")
        lines = lines.where(modified_ms.between(changed_in[0] + 1, changed_in[1]))
    return _select_capture_columns(lines, payload_field)


def stream_capture(
    spark: SparkSession,
    path: str,
    payload_field: str = PAYLOAD_FIELD,
    files_per_batch: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stream capture files as they arrive, with the same schema and parse modes as `read_capture`."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_capture_columns(
        _read_json_lines(reader, path, payload_field, strict), payload_field
    )


def _read_json_lines(reader, path: str, payload_field: str, strict: bool) -> DataFrame:
    schema = capture_schema(payload_field).add(CORRUPT_RECORD_COLUMN, StringType())
    mode = "FAILFAST" if strict else "PERMISSIVE"
    return reader.json(
        path, schema, mode=mode, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    )


def _select_capture_columns(lines: DataFrame, payload_field: str) -> DataFrame:
    """Select the capture columns, nulling out the unreliable partial parse of a corrupt record."""
    renames = zip(
        capture_schema(payload_field).names, capture_schema().names, strict=True
    )
    is_well_formed = col(CORRUPT_RECORD_COLUMN).isNull()
    return lines.select(
        *(when(is_well_formed, col(old)).alias(new) for old, new in renames),
        CORRUPT_RECORD_COLUMN
    )
