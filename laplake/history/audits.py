"""Reconciliation and outlier checks for the history tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from laplake.functions.text import as_decimal, as_integer
from laplake.history.silver import ENTRY_KEYS
from laplake.operators.lookup import join_lookup
from laplake.operators.quantiles import exact_quantiles
from laplake.operators.sequences import with_preceding_aggregate
from laplake.sources.scratch import materialize


def find_lap_mismatches(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Return race entries whose typed result and laps don't reconcile, with the first `issue`."""
    reported_totals = results.select(
        *ENTRY_KEYS,
        "result_id",
        col("laps").alias("result_laps"),
        col("race_ms").alias("result_ms"),
    )
    lap_totals = laps.groupBy(*ENTRY_KEYS).agg(
        count("*").alias("timed_laps"), F.sum("lap_ms").alias("timed_ms")
    )
    issue = (
        when(col("result_id").isNull(), "no_result")
        .when(col("result_laps").isNull(), "laps_unknown")
        .when((col("timed_laps") == 0) & (col("result_laps") > 0), "no_laps")
        .when(col("timed_laps") != col("result_laps"), "lap_count")
        .when(col("timed_ms") != col("result_ms"), "race_time")
    )
    return (
        reported_totals.join(lap_totals, list(ENTRY_KEYS), "full")
        .fillna(0, ["timed_laps", "timed_ms"])
        .withColumn("issue", issue)
        .where(col("issue").isNotNull())
        .drop("result_id")
    )


def find_standings_mismatches(
    standings: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Return published standings whose points differ from the season-to-date sum of typed results.

    Only races with a season and a round number can be checked. Points are summed as exact decimals.
    """
    round_no = as_integer("round_no").alias("round_no")
    calendar = races.select("race_id", "season_id", round_no).dropna()
    season_keys = ["season_id", "driver_id"]
    round_keys = [*season_keys, "round_no"]
    published = standings.select(
        *ENTRY_KEYS, "standing_id", as_decimal("points").alias("published_points")
    )
    # Union results and standings, because a standing needs a running total even for a round in
    # which its driver has no result.
    entries = results.select(*ENTRY_KEYS, "points").unionByName(
        published.where(col("driver_id").isNotNull()).distinct(),
        allowMissingColumns=True,
    )
    round_entries = materialize(join_lookup(entries, calendar, ["race_id"]))
    round_points = round_entries.groupBy(*round_keys).agg(
        coalesce(F.sum("points"), lit(0)).alias("points")
    )
    running_totals = with_preceding_aggregate(
        round_points, season_keys, "round_no", F.sum, "points", "earlier_points"
    )
    # Without the cast, the sum would exceed 38 digits and Spark would drop a decimal place.
    earlier_points = coalesce(col("earlier_points").cast("decimal(36,9)"), lit(0))
    expected = running_totals.select(
        *round_keys, (earlier_points + col("points")).alias("expected_points")
    )
    return (
        join_lookup(
            round_entries.where(col("standing_id").isNotNull()), expected, round_keys
        )
        .where(~col("published_points").eqNullSafe(col("expected_points")))
        .select(
            "standing_id",
            "season_id",
            "round_no",
            "driver_id",
            col("published_points").cast("double"),
            col("expected_points").cast("double"),
        )
    )


def find_pit_stop_outliers(
    pit_stops: DataFrame, iqr_multiplier: float = 3
) -> DataFrame:
    """Return the distinct stops more than `iqr_multiplier` IQRs outside their race's quartiles."""
    stops = materialize(
        pit_stops.distinct()
        .select(*ENTRY_KEYS, "stop_no", as_integer("stop_ms").alias("stop_ms"))
        .where(col("stop_ms").isNotNull())
    )
    quartiles = exact_quantiles(
        stops, ["race_id"], "stop_ms", {"q1_ms": 0.25, "q3_ms": 0.75}
    )
    q1, q3 = col("q1_ms"), col("q3_ms")
    margin = (q3 - q1) * iqr_multiplier
    is_within_bounds = col("stop_ms").between(q1 - margin, q3 + margin)
    return join_lookup(stops, quartiles, ["race_id"]).where(~is_within_bounds)
