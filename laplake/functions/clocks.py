"""Format elapsed time as clock strings.

The values are durations, not timestamps. They are formatted with integer arithmetic, so they don't
depend on the session time zone, don't wrap at 24 hours and never lose a millisecond to rounding.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, lit, lpad, when

from laplake.functions.columns import ColumnOrName, as_column
from laplake.functions.numbers import as_double, integer_divide

MAX_SESSION_SECONDS = 1e9


def to_session_ms(seconds: ColumnOrName = "session_time_s") -> Column:
    """Convert a header's session time to whole milliseconds; null if negative, too large or NaN."""
    elapsed = as_double(seconds)
    return when((elapsed >= 0) & (elapsed < MAX_SESSION_SECONDS), floor(elapsed * 1000))


def format_seconds_as_clock(seconds: ColumnOrName) -> Column:
    """Format whole seconds as `HH:mm:ss`, with as many hour digits as needed."""
    hours = integer_divide(seconds, 3600)
    return concat(
        when(hours < 10, "0").otherwise(""),
        hours.cast("string"),
        lit(":"),
        _zero_pad(integer_divide(seconds, 60) % 60, 2),
        lit(":"),
        _zero_pad(as_column(seconds) % 60, 2),
    )


def clock(ms: ColumnOrName) -> Column:
    """Format milliseconds as `HH:mm:ss.SSS`; null if the input is null."""
    return concat(
        format_seconds_as_clock(integer_divide(ms, 1000)),
        lit("."),
        _zero_pad(as_column(ms) % 1000, 3),
    )


def session_clock(seconds: ColumnOrName = "session_time_s") -> Column:
    """Format a header's session time as `HH:mm:ss.SSS`."""
    return clock(to_session_ms(seconds))


def _zero_pad(number: Column, digits: int) -> Column:
    return lpad(number.cast("string"), digits, "0")
