"""Gold tables: race results enriched with pace and pit stops, and constructor standings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    rank,
)

from laplake.functions.text import as_integer, as_text
from laplake.history.silver import ENTRY_KEYS
from laplake.operators.lookup import join_lookup
from laplake.operators.quantiles import exact_quantiles
from laplake.sources.scratch import checkpoint


def build_race_performance(
    results: DataFrame, laps: DataFrame, pit_stops: DataFrame
) -> DataFrame:
    """Return each result with the driver's best and median lap, the race median and the stop count.

    `results` and `laps` are silver tables; `laps` is read several times and should be materialized.
    """
    entry_keys = list(ENTRY_KEYS)
    lap_stats = laps.groupBy(*entry_keys).agg(
        count("*").alias("timed_laps"), F.min("lap_ms").alias("best_lap_ms")
    )
    driver_medians = exact_quantiles(laps, entry_keys, "lap_ms", {"median_lap_ms": 0.5})
    race_medians = exact_quantiles(laps, ["race_id"], "lap_ms", {"race_median_ms": 0.5})
    stop_counts = pit_stops.groupBy(*entry_keys).agg(
        count_distinct(as_integer("stop_no")).alias("stops")
    )
    return (
        join_lookup(
            results.select(*entry_keys, "finish_position"),
            race_medians,
            ["race_id"],
            "left",
        )
        .join(lap_stats, entry_keys, "left")
        .join(driver_medians, entry_keys, "left")
        .join(stop_counts, entry_keys, "left")
        .fillna(0, ["timed_laps", "stops"])
        .select(
            *entry_keys,
            "finish_position",
            "timed_laps",
            "best_lap_ms",
            "median_lap_ms",
            "race_median_ms",
            "stops",
        )
    )


def build_constructor_standings(
    results: DataFrame, races: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Return each team's points, wins and rank per round, from its first result of the season.

    `results` must hold the latest version of each result. Races with the same season and round
    number count as one round, and points carry forward when a team misses a round. Ties are broken
    by wins; teams that are still tied share a rank. Results are pre-aggregated by team and round,
    so no window partition holds more than a season's rounds or a round's teams.
    """
    round_keys = ["season_id", "round_no"]
    team_keys = ["season_id", "constructor_id"]
    races = races.select(
        "race_id", "season_id", as_integer("round_no").alias("round_no")
    ).dropna()
    round_totals = checkpoint(
        join_lookup(
            results.dropna(subset="constructor_id"), races.distinct(), ["race_id"]
        )
        .groupBy(*team_keys, "round_no")
        .agg(
            F.sum("points").alias("points"),
            expr("count_if(finish_position = 1) AS wins"),
        )
    )
    first_rounds = round_totals.groupBy(*team_keys).agg(
        F.min("round_no").alias("first_round")
    )
    team_rounds = join_lookup(
        first_rounds, races.select(*round_keys).distinct(), ["season_id"]
    )

    cumulative_window = Window.partitionBy(*team_keys).orderBy("round_no")
    points = coalesce("points", lit(0))
    wins = coalesce("wins", lit(0))
    rank_order = desc("season_points"), desc("season_wins")
    rank_window = Window.partitionBy(*round_keys).orderBy(*rank_order)
    standings = (
        team_rounds.where("round_no >= first_round")
        .join(round_totals, [*team_keys, "round_no"], "left")
        .select(
            *team_keys,
            "round_no",
            points.alias("round_points"),
            F.sum(points).over(cumulative_window).alias("season_points"),
            F.sum(wins).over(cumulative_window).alias("season_wins"),
        )
        .withColumn("standing", rank().over(rank_window))
    )
    constructor_name = as_text("constructor_name").alias("constructor_name")
    name_lookup = constructors.select("constructor_id", constructor_name).distinct()
    return join_lookup(standings, name_lookup, ["constructor_id"], "left").select(
        *round_keys,
        "constructor_id",
        "constructor_name",
        col("round_points").cast("double"),
        col("season_points").cast("double"),
        "season_wins",
        "standing",
    )
