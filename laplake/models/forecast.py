"""A lap-time forecast with a separate linear model for each band of lap distance.

A frame's effect on the predicted lap time depends on its position: ten seconds lost mean much more
after 500 m than after 5 km. A single linear model can't express that, but one model per band can,
and all bands are still trained from the same two passes over the examples.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    from_json,
    get,
    greatest,
    least,
    lit,
    sqrt,
)

from laplake.functions.numbers import as_double
from laplake.models.features import FEATURES, LABEL, is_held_out
from laplake.models.linear import (
    example_moments,
    intercept_for,
    pool_moments,
    solve_ridge,
)
from laplake.packets.layouts import LONGEST_TRACK_M
from laplake.sources import files

BAND_M = 500

# Strength of the prior, in rows, that shrinks each band's weights towards the global fit.
_PRIOR_ROWS = 50


@dataclass(frozen=True)
class BandedModel:
    """A piecewise linear model with `[intercept, *weights]` per band, up to the last trained band."""

    bands: list[list[float]]
    ranges: dict[str, list[float]]
    mean_label: float | None

    def prediction(self) -> Column:
        """Return the predicted lap time of a row with finite features, or null if untrained.

        The features and the result are clamped to their training ranges, so a sensor spike can't
        produce an extreme forecast. The prediction is never less than the elapsed lap time.
        """
        if not self.bands:
            return lit(None).cast("double")
        coefficients_by_band = from_json(
            lit(json.dumps(self.bands)), "array<array<double>>"
        )
        coefficients = get(
            coefficients_by_band, least(_distance_band(), lit(len(self.bands) - 1))
        )
        terms = (
            coefficients[i] * self._clamped(name, as_double(name))
            for i, name in enumerate(FEATURES, 1)
        )
        return greatest(self._clamped(LABEL, sum(terms, coefficients[0])), "lap_s")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BandedModel":
        """Load a model written by `save`."""
        return cls(**json.loads(files.read_required(spark, path)))

    def _clamped(self, name: str, value: Column) -> Column:
        low, high = self.ranges[name]
        return least(greatest(value, lit(low)), lit(high))


def fit_banded(examples: DataFrame) -> BandedModel:
    """Train the banded model. Its training error never exceeds that of ordinary least squares."""
    moments_by_band = example_moments(examples, _distance_band())
    if not moments_by_band:
        return BandedModel([], {}, None)
    global_moments = pool_moments(moments_by_band.values())
    global_weights = solve_ridge(global_moments)
    bands = []
    for band in range(max(moments_by_band) + 1):
        moments = moments_by_band.get(band, global_moments)
        weights = solve_ridge(moments, _PRIOR_ROWS / moments.count, global_weights)
        bands.append([intercept_for(moments, weights), *weights.tolist()])
    bounds = zip(
        (*FEATURES, LABEL), global_moments.low.tolist(), global_moments.high.tolist()
    )
    ranges = {name: [low, high] for name, low, high in bounds}
    return BandedModel(bands, ranges, float(global_moments.mean[-1]))


def score(examples: DataFrame, model: BandedModel) -> DataFrame:
    """Add `held_out` and `predicted_lap_s` to every example."""
    return examples.withColumns(
        {"held_out": is_held_out(), "predicted_lap_s": model.prediction()}
    )


def held_out_errors(scored_df: DataFrame, model: BandedModel) -> DataFrame:
    """Return the held-out RMSE of the model and of a baseline predicting the mean training label."""

    def rmse(prediction: Column) -> Column:
        return sqrt(avg(F.pow(prediction - col(LABEL), 2)))

    return scored_df.where("held_out").agg(
        count("*").alias("frames"),
        rmse(col("predicted_lap_s")).alias("model_rmse_s"),
        rmse(lit(model.mean_label).cast("double")).alias("baseline_rmse_s"),
    )


def _distance_band() -> Column:
    """Return the band index, clamping invalid distances to the track lengths a packet can encode."""
    distance_m = least(
        greatest(as_double("lap_distance_m"), lit(0)), lit(LONGEST_TRACK_M)
    )
    return (distance_m / BAND_M).cast("int")
