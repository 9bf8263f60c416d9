"""Helpers for small marker and model files on any Hadoop file system configured in Spark."""

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so equivalent paths compare equal."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move Spark part files from one directory to another on the same file system.

    Partition directories are flattened, with the value as a file name prefix: `<value>-part-...`.
    """
    for subdir in ("", "*=*/"):
        fs, pattern = resolve_path(spark, f"{source}/{subdir}part-*")
        for status in fs.globStatus(pattern) or ():
            file = status.getPath()
            prefix = (
                f"{file.getParent().getName().partition('=')[2]}-" if subdir else ""
            )
            if not fs.rename(
                file, resolve_path(spark, f"{target}/{prefix}{file.getName()}")[1]
            ):
                raise OSError(f"could not move {file.toString()} to {target}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, returning None if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_required(spark: SparkSession, path: str) -> str:
    """Read a small text file, raising `FileNotFoundError` if it does not exist."""
    text = read_text(spark, path)
    if text is None:
        raise FileNotFoundError(path)
    return text
