"""Numeric expressions that give the same result with ANSI mode on or off."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, count_if, expr, lit, try_divide

from laplake.functions.columns import ColumnOrName, as_column, quoted


def as_double(value: ColumnOrName) -> Column:
    """Cast to DOUBLE before calculating, since FLOAT arithmetic depends on ANSI mode."""
    return as_column(value).cast("double")


def integer_divide(value: ColumnOrName, divisor: int) -> Column:
    """Perform integer division, rounding towards zero."""
    return call_function("div", as_column(value).cast("long"), lit(divisor))


def as_percent(fraction: ColumnOrName) -> Column:
    """Convert a fraction from 0 to 1, such as a pedal position, to a percentage."""
    return as_double(fraction) * 100


def ms_to_seconds(ms: ColumnOrName) -> Column:
    """Convert milliseconds to fractional seconds."""
    return as_double(ms) / 1000


def ms_per_metre(speed_kmh: ColumnOrName) -> Column:
    """Convert a speed in km/h to milliseconds per metre; null if the speed is zero."""
    return try_divide(lit(3600), speed_kmh)


def lap_progress(distance_m: ColumnOrName, track_length_m: Column | float) -> Column:
    """Return the percentage of the lap covered. Can exceed 100 if track length is understated."""
    return as_double(distance_m) / track_length_m * 100


def percent_true(condition: Column) -> Column:
    """Return an aggregate expression for the percentage of rows that meet the condition."""
    return count_if(condition) * 100 / count("*")


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite.

    Spark orders NaN above infinity, so a single comparison covers both.
    """
    return F.abs(value) < math.inf


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(and_, conditions, lit(True))


def all_finite(column_names: Iterable[str]) -> Column:
    """Return whether all the named columns are finite."""
    return expr(
        " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in column_names)
        or "true"
    )
