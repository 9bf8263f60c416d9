"""Data quality checks for decoded telemetry: out-of-range values, layout mismatches and gaps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from laplake.functions.clocks import to_session_ms
from laplake.functions.numbers import all_of, as_double, integer_divide
from laplake.operators.lookup import join_lookup
from laplake.operators.sequences import with_previous
from laplake.packets.decoding import decode_packets
from laplake.packets.layouts import (
    HEADER,
    TELEMETRY,
    TELEMETRY_CONTIGUOUS,
    wheel_columns,
)

# Inclusive (min, max) bounds for the readings of a working sensor.
PLAUSIBLE_RANGES = {
    "speed": (0, 400),
    "throttle": (0, 1),
    "steer": (-1, 1),
    "brake": (0, 1),
    "gear": (-1, 8),
    "rpm": (0, 15000),
    "engine_temp": (40, 160),
    **dict.fromkeys(wheel_columns("tyre_pressure"), (10, 40)),
}

# Channels that decode to implausible values when their offset is off by one byte.
LAYOUT_CHECK_CHANNELS = ("engine_temp", *wheel_columns("tyre_pressure"))

_VERSION_COLUMNS = ("packet_format", "packet_version")
_CONTIGUOUS_PREFIX = "contiguous_"
_BOTH_LAYOUTS = (TELEMETRY, TELEMETRY_CONTIGUOUS.prefixed(_CONTIGUOUS_PREFIX))


def is_plausible(channels: Sequence[str], prefix: str = "") -> Column:
    """Return a predicate that is true when all given channels are in their plausible ranges."""
    return all_of(
        _in_range(prefix + name, *PLAUSIBLE_RANGES[name]) for name in channels
    )


def range_failures(
    telemetry: DataFrame, ranges: Mapping[str, tuple[float, float]] = PLAUSIBLE_RANGES
) -> DataFrame:
    """Return the failure count and first failing frame for each out-of-range channel per session."""

    def build_channel_stats(channel: str) -> Column:
        is_out_of_range = ~_in_range(channel, *ranges[channel])
        return struct(
            lit(channel).alias("channel"),
            count("*").alias("checked_packets"),
            count_if(is_out_of_range).alias("failed_packets"),
            F.min(when(is_out_of_range, col("overall_frame_id"))).alias(
                "first_overall_frame_id"
            ),
        )

    return (
        telemetry.groupBy("session_uid")
        .agg(array(*map(build_channel_stats, ranges)).alias("verdicts"))
        .select("session_uid", inline("verdicts"))
        .where(col("failed_packets") > 0)
    )


def layout_plausibility(capture: DataFrame) -> DataFrame:
    """Count plausible telemetry packets per version, decoded with and without byte 62."""
    columns = [
        *_VERSION_COLUMNS,
        *LAYOUT_CHECK_CHANNELS,
        *(_CONTIGUOUS_PREFIX + name for name in LAYOUT_CHECK_CHANNELS),
    ]
    return (
        decode_packets(capture, _BOTH_LAYOUTS, columns, "null")
        .groupBy(*_VERSION_COLUMNS)
        .agg(
            count("*").alias("packets"),
            count_if(is_plausible(LAYOUT_CHECK_CHANNELS)).alias("default_plausible"),
            count_if(is_plausible(LAYOUT_CHECK_CHANNELS, _CONTIGUOUS_PREFIX)).alias(
                "contiguous_plausible"
            ),
        )
    )


def telemetry_by_version(capture: DataFrame) -> DataFrame:
    """Decode each telemetry packet with the layout that is plausible more often for its version.

    `is_contiguous` indicates which layout was used. Ties fall back to the default layout.
    """
    is_contiguous = col("contiguous_plausible") > col("default_plausible")
    layout_by_version = layout_plausibility(capture).select(
        *_VERSION_COLUMNS, is_contiguous.alias("is_contiguous")
    )
    shifted_fields = [
        name
        for name in TELEMETRY.names
        if TELEMETRY[name] != TELEMETRY_CONTIGUOUS[name]
    ]
    columns = [*HEADER.names, *TELEMETRY.names]
    decoded = decode_packets(
        capture,
        _BOTH_LAYOUTS,
        [*columns, *(_CONTIGUOUS_PREFIX + name for name in shifted_fields)],
        "null",
    )
    resolved_columns = {
        name: expr(f"if(is_contiguous, {_CONTIGUOUS_PREFIX}{name}, {name})")
        for name in shifted_fields
    }
    return (
        join_lookup(decoded, layout_by_version, _VERSION_COLUMNS)
        .withColumns(resolved_columns)
        .select(*columns, "is_contiguous")
    )


def find_dropouts(telemetry: DataFrame, gap_threshold_ms: int = 5000) -> DataFrame:
    """Return the gaps in each session's telemetry that are longer than `gap_threshold_ms`."""
    # A gap above the threshold can't fit inside a time bucket of that width, so only each bucket's
    # min and max times are needed.
    buckets = (
        telemetry.select("session_uid", to_session_ms().alias("ms"))
        .where(col("ms").isNotNull())
        .groupBy("session_uid", integer_divide("ms", gap_threshold_ms).alias("slot"))
        .agg(F.min("ms").alias("to_ms"), F.max("ms").alias("last_ms"))
    )
    return (
        with_previous(buckets, ["session_uid"], "slot", from_ms="last_ms")
        .select(
            "session_uid", "from_ms", "to_ms", expr("to_ms - from_ms").alias("gap_ms")
        )
        .where(col("gap_ms") > gap_threshold_ms)
    )


def _in_range(channel: str, low: float, high: float) -> Column:
    """Check inclusive bounds. NaN always fails because Spark orders it above every number."""
    return as_double(channel).between(low, high)
