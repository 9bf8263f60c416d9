"""Helpers for referencing columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column, given either a Column or a column name."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats it literally, including dots and backticks."""
    return "`" + name.replace("`", "``") + "`"
