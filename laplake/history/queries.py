"""Predefined queries over a data directory that holds the history tables as Parquet."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from laplake.history import audits, identity, overtakes, ratings, silver
from laplake.history.catalog import QUALITY_RULES, TABLE_CLASSES
from laplake.operators import profiling
from laplake.operators.keys import find_approximate_keys
from laplake.plans import history as jobs
from laplake.session import run_concurrently
from laplake.sources.lake import Lake
from laplake.sources.scratch import materialize
from laplake.sources.tables import read_table, union_all


def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each column's profile: missing values, cardinality, min/max and length."""
    return jobs.store_column_profile(Lake.scratch(spark), _load_tables(spark, data_dir))


def history_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a draft data dictionary with each string column's inferred type."""
    return jobs.store_data_dictionary(
        Lake.scratch(spark), _load_tables(spark, data_dir)
    )


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the number of rows that violate each of the catalog's quality rules."""
    return jobs.store_quality_report(
        Lake.scratch(spark), _load_tables(spark, data_dir), QUALITY_RULES
    )


def approx_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column cheaply, using approximate distinct counts and medians."""
    return profiling.approximate_profile(_load_tables(spark, data_dir))


def history_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string column's format patterns, to expose mixed date formats and stray units."""
    return profiling.value_patterns(_load_tables(spark, data_dir))


def history_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's five most frequent values, to expose placeholders and hot keys."""
    return profiling.frequent_values(_load_tables(spark, data_dir))


def history_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate keys for lap times and pit stops, which have no id column."""

    def find_table_keys(table_name: str) -> DataFrame:
        keys = find_approximate_keys(read_table(spark, data_dir, table_name))
        return keys.select(lit(table_name).alias("table_name"), "*")

    return union_all(
        run_concurrently(spark, find_table_keys, ["lap_times", "pit_stops"]).values()
    )


def lap_times_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed lap times table, quarantining invalid rows."""
    return jobs.promote_lap_times(
        Lake.scratch(spark), read_table(spark, data_dir, "lap_times")
    )


def race_results_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed, corrected results, enriched with names from the lookup tables."""
    tables = _load_tables(spark, data_dir, ["race_results", *silver.RESULT_LOOKUPS])
    return jobs.promote_race_results(Lake.scratch(spark), tables)


def race_performance_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the results with each driver's pace and pit stop count."""
    tables = _load_tables(spark, data_dir, ["race_results", "lap_times", "pit_stops"])
    laps = materialize(
        silver.build_typed_laps(tables["lap_times"]).select(
            *silver.ENTRY_KEYS, "lap_ms"
        )
    )
    results = silver.current_results(tables["race_results"])
    return jobs.store_race_performance(
        Lake.scratch(spark), results, laps, tables["pit_stops"]
    )


def constructor_standings_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each team's points and rank after every round."""
    tables = _load_tables(spark, data_dir, ["race_results", "races", "constructors"])
    return jobs.store_constructor_standings(Lake.scratch(spark), tables)


def race_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overtakes on each lap, classified as on-track or due to a pit stop."""
    tables = _load_tables(spark, data_dir, ["lap_times", "pit_stops"])
    return overtakes.detect_overtakes(
        silver.build_typed_laps(tables["lap_times"]), tables["pit_stops"]
    )


def driver_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bradley-Terry driver ratings, which account for the strength of opponents."""
    results = silver.current_results(read_table(spark, data_dir, "race_results"))
    return ratings.fit_driver_strengths(results)


def results_lap_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results whose lap count or total time doesn't match the lap times."""
    tables = _load_tables(spark, data_dir, ["race_results", "lap_times"])
    return audits.find_lap_mismatches(
        silver.current_results(tables["race_results"]),
        silver.build_typed_laps(tables["lap_times"]),
    )


def standings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings that don't match the results, for instance after a correction."""
    tables = _load_tables(
        spark, data_dir, ["driver_standings", "race_results", "races"]
    )
    results = silver.current_results(tables["race_results"])
    return audits.find_standings_mismatches(
        tables["driver_standings"], results, tables["races"]
    )


def pit_stop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pit stops whose duration is an outlier for their race."""
    return audits.find_pit_stop_outliers(read_table(spark, data_dir, "pit_stops"))


def duplicate_driver_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every driver record to the master record for the same person."""
    return identity.cluster_drivers(read_table(spark, data_dir, "drivers"))


def _load_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str] = TABLE_CLASSES
) -> dict[str, DataFrame]:
    return run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), table_names
    )
