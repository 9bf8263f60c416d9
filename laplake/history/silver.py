"""Typed history tables: one row per lap and per result, with corrections applied."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from laplake.functions.clocks import clock
from laplake.functions.text import as_date, as_decimal, as_integer, as_text
from laplake.operators.lookup import join_lookup

ENTRY_KEYS = ("race_id", "driver_id")

# Lookup tables that add a name to each result: table -> (join key, name column).
_NAME_LOOKUP_COLUMNS = {
    "circuits": ("circuit_id", "circuit_name"),
    "drivers": ("driver_id", "surname"),
    "constructors": ("constructor_id", "constructor_name"),
    "finish_statuses": ("status_id", "status_text"),
}
RESULT_LOOKUPS = ("races", *_NAME_LOOKUP_COLUMNS)


def is_valid_raw_lap() -> Column:
    """Check that a raw lap has a driver ID and a positive lap number and time. Never null."""
    is_positive = (as_integer("lap") > 0) & (as_integer("lap_ms") > 0)
    return col("driver_id").isNotNull() & coalesce(is_positive, lit(False))


def is_valid_raw_result() -> Column:
    """Check that a raw result has a race ID and a driver ID."""
    return col("race_id").isNotNull() & col("driver_id").isNotNull()


def build_typed_laps(lap_times: DataFrame) -> DataFrame:
    """Deduplicate valid laps by race, driver and lap, keeping the fastest, then the best placed."""
    position = as_integer("track_position")
    sort_key = struct(
        as_integer("lap_ms"), position.isNull(), position.alias("position")
    )
    return (
        lap_times.where(is_valid_raw_lap())
        .groupBy(*ENTRY_KEYS, as_integer("lap").alias("lap"))
        .agg(
            F.min(sort_key)["position"].alias("track_position"),
            F.min(as_integer("lap_ms")).alias("lap_ms"),
            count("*").alias("source_rows"),
        )
        .select(
            *ENTRY_KEYS,
            "lap",
            "track_position",
            "lap_ms",
            clock("lap_ms").alias("lap_clock"),
            "source_rows",
        )
    )


def current_results(race_results: DataFrame) -> DataFrame:
    """Return the latest typed result for each race and driver.

    A correction has a higher `result_id` and replaces all values of the earlier result.
    """
    typed_columns = {
        "result_id": col("result_id"),
        "constructor_id": col("constructor_id"),
        "status_id": col("status_id"),
        "grid": as_integer("grid"),
        "finish_position": as_integer("finish_position"),
        "points": as_decimal("points"),
        "laps": as_integer("laps"),
        "race_ms": as_integer("race_ms"),
    }
    return (
        race_results.where(is_valid_raw_result())
        .groupBy(*ENTRY_KEYS)
        .agg(
            *(
                max_by(column, "result_id").alias(name)
                for name, column in typed_columns.items()
            )
        )
    )


def enrich_results(
    race_results: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the race date and names from `RESULT_LOOKUPS` to the latest results.

    Unmatched foreign keys produce nulls.
    """
    race_date = as_date("race_date").alias("race_date")
    races = lookups["races"].select("race_id", "circuit_id", race_date)
    results = join_lookup(current_results(race_results), races, ["race_id"], "left")
    for table, (join_key, name_col) in _NAME_LOOKUP_COLUMNS.items():
        lookup = lookups[table].select(join_key, as_text(name_col).alias(name_col))
        results = join_lookup(results, lookup, [join_key], "left")
    return results.select(
        *ENTRY_KEYS,
        "result_id",
        "grid",
        "finish_position",
        col("points").cast("double"),
        "laps",
        "race_ms",
        "race_date",
        *(name_col for _, name_col in _NAME_LOOKUP_COLUMNS.values()),
    )
