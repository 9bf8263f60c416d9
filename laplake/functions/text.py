"""Strict parsing of exported strings. Values that are invalid for the target type become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    map_from_arrays,
    regexp_replace,
    trim,
    when,
)

from laplake.functions.columns import ColumnOrName

# Placeholders that the exports use for missing values, compared after trimming.
NULL_PLACEHOLDERS = ("", "\\N")

# Spark's own casts also accept signs, exponents, tabs and partial dates, so the format is validated
# first. `\z` is used because `$` would allow a trailing newline.
INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"
DECIMAL_PATTERN = r"\A-?[0-9]{1,9}(\.[0-9]{1,9})?\z"
DATE_PATTERN = r"\A(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


def is_missing(value: ColumnOrName) -> Column:
    """Return whether the value is null, blank or a null placeholder. Never returns null."""
    return coalesce(trim(value), lit("")).isin(*NULL_PLACEHOLDERS)


def as_text(value: ColumnOrName) -> Column:
    """Return the trimmed value, or null if it is missing."""
    return when(~is_missing(value), trim(value))


def as_integer(value: ColumnOrName) -> Column:
    """Parse an optional minus sign and up to nine digits as INT."""
    return _cast_if_matches(value, INTEGER_PATTERN, "int")


def as_decimal(value: ColumnOrName) -> Column:
    """Parse a number with up to nine integer digits and nine decimal places as an exact DECIMAL."""
    return _cast_if_matches(value, DECIMAL_PATTERN, "decimal(18,9)")


def as_date(value: ColumnOrName) -> Column:
    """Parse a valid `yyyy-MM-dd` date from 1900 to 2099 as DATE."""
    return _cast_if_matches(value, DATE_PATTERN, "date")


def shape_of(value: ColumnOrName) -> Column:
    """Return the value's format pattern: `9` per run of digits and `A` per run of letters."""
    letters_masked = regexp_replace(value, r"[A-Za-z\P{ASCII}]+", "A")
    return regexp_replace(letters_masked, "[0-9]+", "9")


def to_text_map(*column_names: str) -> Column:
    """Build a map from column name to string value for the named columns."""
    return map_from_arrays(
        lit(list(column_names)),
        array(*(col(name).cast("string") for name in column_names)),
    )


def _cast_if_matches(value: ColumnOrName, pattern: str, data_type: str) -> Column:
    trimmed = trim(value)
    return when(trimmed.rlike(pattern), trimmed.try_cast(data_type))
