"""Linear lap-time models.

Spark aggregates the examples into their means and co-moments. Every fit, for any penalty or union
of folds, is then a 12 x 12 problem, and scoring is a plain column expression.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, when

from laplake.frames.silver import LAP_KEYS
from laplake.functions.numbers import all_finite, as_double
from laplake.models.features import FEATURES, LABEL, fold_id, is_held_out
from laplake.operators.moments import Moments, grouped_moments
from laplake.sources import files
from laplake.sources.tables import literal_table

# Relative singular value cutoff for the standardised features; smaller values are rounding noise.
_RANK_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature. The intercept is None if the model is untrained."""

    intercept: float | None
    weights: dict[str, float]

    def prediction(self) -> Column:
        """Return the predicted lap time, or null if untrained or a feature isn't finite."""
        terms = (as_double(name) * weight for name, weight in self.weights.items())
        return when(
            all_finite(self.weights), sum(terms, lit(self.intercept).cast("double"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by `save`."""
        return cls(**json.loads(files.read_required(spark, path)))


def example_moments(examples: DataFrame, group_key: Column) -> dict[int, Moments]:
    """Compute the moments of the features and the label per group, with the label last."""
    return grouped_moments(examples, (*FEATURES, LABEL), group_key)


def pool_moments(group_moments: Iterable[Moments]) -> Moments:
    """Merge the moments of several groups."""
    return reduce(add, group_moments)


def solve_ridge(
    moments: Moments, penalty: float = 0, prior: np.ndarray | None = None
) -> np.ndarray:
    """Return the weights that minimise MSE plus a ridge penalty on the standardised weights.

    The penalty shrinks towards `prior`, by default zero. A constant feature keeps its prior weight.
    """
    scatter_xx = moments.scatter[:-1, :-1]
    scatter_xy = moments.scatter[:-1, -1]
    weights = np.zeros(len(scatter_xy)) if prior is None else prior.copy()
    has_variance = scatter_xx.diagonal() > 0
    scale = np.sqrt(scatter_xx.diagonal()[has_variance])
    correlation = scatter_xx[np.ix_(has_variance, has_variance)] / np.outer(
        scale, scale
    )
    rhs = (scatter_xy - scatter_xx @ weights)[has_variance] / scale
    lhs = correlation + penalty * np.eye(len(scale))
    weights[has_variance] += np.linalg.lstsq(lhs, rhs, rcond=_RANK_TOLERANCE)[0] / scale
    return weights


def intercept_for(moments: Moments, weights: np.ndarray) -> float:
    """Return the intercept that makes the mean residual zero."""
    return float(moments.mean[-1] - moments.mean[:-1] @ weights)


def fit_linear(examples: DataFrame, penalty: float = 0) -> LinearModel:
    """Fit a least-squares regression of the label on the features."""
    moments = example_moments(examples, lit(0)).get(0)
    if moments is None:
        return LinearModel(None, {})
    weights = solve_ridge(moments, penalty)
    return LinearModel(
        intercept_for(moments, weights), dict(zip(FEATURES, weights.tolist()))
    )


def errors_per_lap(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return the label, mean prediction and RMSE for each lap."""
    error = col("predicted") - col(LABEL)
    return (
        examples.withColumn("predicted", model.prediction())
        .groupBy(*LAP_KEYS)
        .agg(
            is_held_out().alias("held_out"),
            count("*").alias("frames"),
            F.max(LABEL).alias(LABEL),
            avg("predicted").alias("mean_predicted_s"),
            sqrt(avg(error * error)).alias("rmse_s"),
        )
    )


def cross_validate(
    examples: DataFrame, penalty_exps: Sequence[int] = (-3, -2, -1, 0)
) -> DataFrame:
    """Return the per-fold and mean test RMSE of ridge models with penalty 10^`penalty_exp`.

    Errors are also derived from each fold's moments, so more folds or penalties need no extra pass.
    """
    moments_by_fold = example_moments(examples, fold_id())
    results = []
    for test_fold, test in moments_by_fold.items() if len(moments_by_fold) > 1 else ():
        train = pool_moments(
            moments for fold, moments in moments_by_fold.items() if fold != test_fold
        )
        for exponent in penalty_exps:
            weights = solve_ridge(train, 10.0**exponent)
            residual_weights = np.append(-weights, 1)
            variance = max(
                residual_weights @ test.scatter @ residual_weights / test.count, 0
            )
            bias = intercept_for(test, weights) - intercept_for(train, weights)
            rmse = float(np.sqrt(variance + bias**2))
            results.append((exponent, test_fold, train.count, test.count, rmse))
    schema = "penalty_exp int, fold int, train_rows long, test_rows long, rmse_s double"
    mean_rmse = avg("rmse_s").over(Window.partitionBy("penalty_exp"))
    errors_df = literal_table(examples.sparkSession, results, schema)
    return errors_df.withColumn("mean_rmse_s", mean_rmse)
