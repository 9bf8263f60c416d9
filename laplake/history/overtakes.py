"""Detect overtakes from the track positions at the end of each lap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from laplake.functions.text import as_integer
from laplake.history.silver import ENTRY_KEYS
from laplake.operators.lookup import join_skewed
from laplake.operators.sequences import with_previous
from laplake.sources.scratch import materialize

_RACE_LAP_KEYS = ["race_id", "lap"]


def detect_overtakes(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Return one row per lap and pair of drivers who swapped order on it, given typed laps.

    Both drivers need a position on that lap and the previous one. `gained_ms` is how much faster
    the overtaking driver's lap was, and `kind` is `pit` if the overtaken driver pitted on that lap,
    else `track`.

    Most cars keep their position, and two such cars can't swap order. So only cars that changed
    position are joined to the cars on the same lap, using a skew join to handle very large races.
    """
    positions = laps.where("track_position >= 1").select(
        *ENTRY_KEYS, "lap", "lap_ms", col("track_position").alias("after")
    )
    lagged = with_previous(
        positions, ENTRY_KEYS, "lap", previous_lap="lap", before="after"
    )
    car = struct("driver_id", "before", "after", "lap_ms").alias("car")
    all_cars = materialize(
        lagged.where("previous_lap = lap - 1").select(*_RACE_LAP_KEYS, car)
    )
    movers = all_cars.where("car.before != car.after").withColumnRenamed("car", "mover")

    # If both cars changed position, the join emits the pair twice; keep the row where `mover` is
    # the overtaking car.
    mover_overtakes = expr("mover.before > car.before AND mover.after < car.after")
    mover_is_overtaken = expr("mover.before < car.before AND mover.after > car.after")
    overtaker = when(mover_overtakes, col("mover")).otherwise(col("car"))
    overtaken = when(mover_overtakes, col("car")).otherwise(col("mover"))
    overtakes = (
        join_skewed(all_cars, movers, _RACE_LAP_KEYS)
        .where(mover_overtakes | mover_is_overtaken & expr("car.before = car.after"))
        .select(
            *_RACE_LAP_KEYS,
            overtaker["driver_id"].alias("driver_id"),
            overtaken["driver_id"].alias("passed_driver_id"),
            overtaker["before"].alias("position_before"),
            overtaker["after"].alias("position_after"),
            (overtaken["lap_ms"] - overtaker["lap_ms"]).alias("gained_ms"),
        )
    )
    stops = pit_stops.select(
        "race_id",
        as_integer("lap").alias("lap"),
        col("driver_id").alias("passed_driver_id"),
        lit("pit").alias("kind"),
    )
    with_stops = overtakes.join(
        stops.distinct(), [*_RACE_LAP_KEYS, "passed_driver_id"], "left"
    )
    return with_stops.select(
        *overtakes.columns, coalesce("kind", lit("track")).alias("kind")
    )
