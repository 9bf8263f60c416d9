"""Bradley-Terry driver strengths, fitted to pairwise comparisons of finishing positions.

A driver of strength a beats one of strength b with probability a / (a + b). The model is a
materialized table with one row per driver. Each iteration joins it to the races, tasks sum the
gradient of the negative log-likelihood, and L-BFGS computes the next step from the loss and a few
dot products, which are all that is collected. Pairwise comparisons are generated inside each task
and are never materialized or shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    exp,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from laplake.operators.lookup import with_group_aggregates
from laplake.sources.scratch import materialize, materialize_step, store_and_measure

_CARS_PER_BLOCK = 512
_COMPARISONS_PER_TASK = 1 << 20
_LBFGS_HISTORY_SIZE = 20
_MAX_STEPS_ON_DISK = 10


def fit_driver_strengths(
    results: DataFrame, tolerance: float = 0.005, *, max_steps: int = 2000
) -> DataFrame:
    """Fit the model to the latest `results` and return `duels`, `wins` and `strength` per driver.

    `duels` counts pairwise comparisons: two finishers of a race with different positions. Drivers
    with no comparisons are omitted. As regularization, every driver also gets one win and one loss
    against a strength of 1, so that even unbeaten drivers have a finite strength. Each strength is
    within a relative `tolerance` of its maximum-likelihood estimate.
    """

    def fit_model() -> DataFrame:
        finishers = results.where("finish_position >= 1")
        finishers = materialize(
            finishers.select("race_id", "driver_id", "finish_position")
        )
        model = _LbfgsOptimizer(finishers, tolerance).most_likely(max_steps)
        return model.select("driver_id", "duels", "wins", exp("log").alias("strength"))

    return materialize_step(results.sparkSession, fit_model)


def _build_comparison_blocks(finishers: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per car and per rival in each block pair, and the number of partitions needed.

    Very large races are split into blocks, which are self-joined within each race. The `heat`
    column identifies the block pair.
    """
    num_blocks = ceil(count("*") / _CARS_PER_BLOCK).alias("blocks")
    blocks = (
        with_group_aggregates(finishers, ["race_id"], num_blocks)
        .groupBy("race_id", pmod(xxhash64("driver_id"), "blocks"))
        .agg(collect_list(struct("driver_id", "finish_position")).alias("cars"))
        .select("race_id", "cars")
    )
    block_pairs = blocks.join(
        blocks.withColumnRenamed("cars", "rivals"), "race_id"
    ).drop("race_id")
    block_pairs, num_comparisons = store_and_measure(
        block_pairs, expr("coalesce(sum(size(cars) * size(rivals)), 0)")
    )
    unpivoted = block_pairs.withColumn(
        "heat", monotonically_increasing_id()
    ).selectExpr("heat", "stack(2, false, cars, true, rivals) AS (is_rival, side)")
    block_entries = materialize(unpivoted.select("heat", "is_rival", inline("side")))
    return block_entries, num_comparisons // _COMPARISONS_PER_TASK + 1


def _aggregate_pairwise_terms(
    block_entries: DataFrame, num_partitions: int
) -> DataFrame:
    """Sum each driver's loss, gradient (`slope`) and Hessian diagonal (`curvature`).

    The sums cover all of a driver's comparisons, evaluated at the log-strengths in column `log`.
    """

    def unpack_blocks(list_array: pa.ListArray):
        offsets = np.cumsum(list_array.value_lengths().to_numpy())[:-1]
        _, *fields = list_array.flatten().flatten()
        return zip(
            *(np.split(field.to_numpy(), offsets) for field in fields), strict=True
        )

    def compute_partial_sums(batches):
        for batch in filter(len, batches):
            sums = []
            batch_pairs = zip(*map(unpack_blocks, batch.columns), strict=True)
            for (position, log_strength), (
                rival_position,
                rival_log_strength,
            ) in batch_pairs:
                neg_log_prob = np.logaddexp(
                    0, rival_log_strength - log_strength[:, None]
                )
                is_win = position[:, None] < rival_position
                is_comparison = position[:, None] != rival_position
                win_prob = np.exp(-neg_log_prob) * is_comparison
                terms = (
                    neg_log_prob * is_win,
                    win_prob - is_win,
                    win_prob * (1 - win_prob),
                )
                sums.append(np.stack(terms).sum(axis=2))
            driver_ids = batch["cars"].flatten().field("driver_id").cast(pa.int64())
            yield pa.record_batch(
                [driver_ids, *np.hstack(sums)], ["driver_id", *term_names]
            )

    term_names = ("loss", "slope", "curvature")
    entry = struct("driver_id", "finish_position", "log")
    cars = collect_list(when(~col("is_rival"), entry)).alias("cars")
    rivals = collect_list(when(col("is_rival"), entry)).alias("rivals")
    block_pairs = (
        block_entries.repartition(num_partitions, "heat")
        .groupBy("heat")
        .agg(cars, rivals)
        .drop("heat")
    )
    partial_sums = block_pairs.mapInArrow(
        compute_partial_sums,
        "driver_id long, loss double, slope double, curvature double",
    )
    return partial_sums.groupBy("driver_id").agg(
        *(F.sum(name).alias(name) for name in term_names)
    )


class _LbfgsOptimizer:
    """L-BFGS optimizer preconditioned with the Hessian diagonal.

    Each row of `model` holds a driver's log-strength (`log`), most recent updates (`steps`) and the
    corresponding gradient differences (`changes`).
    """

    def __init__(self, finishers: DataFrame, tolerance: float):
        self.tolerance = tolerance
        self.seats, self.tasks = _build_comparison_blocks(finishers)
        # With equal strengths every win probability is 0.5, so the initial sums also give the
        # comparison and win counts.
        initial_model = _aggregate_pairwise_terms(
            self.seats.withColumn("log", lit(0.0)), self.tasks
        ).selectExpr(
            "*",
            "bigint(rint(4 * curvature)) AS duels",
            "bigint(rint(2 * curvature - slope)) AS wins",
            "0D AS log",
            *(
                f"CAST(array() AS array<double>) AS {name}"
                for name in ("steps", "changes")
            ),
        )
        self.model = materialize(_with_regularization(initial_model.where("duels > 0")))
        self.loss, self.unsettled, self.products = _compute_optimizer_stats(
            self.model, tolerance
        )

    def most_likely(self, max_steps: int) -> DataFrame:
        while self.unsettled:
            if max_steps <= 0:
                raise RuntimeError("the strengths did not settle in `max_steps` steps")
            run_steps = partial(self._advance, min(max_steps, _MAX_STEPS_ON_DISK))
            self.model = materialize_step(self.model.sparkSession, run_steps)
            max_steps -= _MAX_STEPS_ON_DISK
        return self.model

    def _advance(self, num_steps: int) -> DataFrame:
        while num_steps and self.unsettled:
            step = -_precondition_gradient(self.products)
            while True:
                model = materialize(self._moved(step))
                loss, self.unsettled, self.products = _compute_optimizer_stats(
                    model, self.tolerance
                )
                if loss <= self.loss * (1 + 1e-12):
                    break
                step /= 2
            self.model, self.loss, num_steps = model, loss, num_steps - 1
        return self.model

    def _moved(self, step: Column) -> DataFrame:
        passthrough_columns = ("driver_id", "duels", "wins", "steps", "changes", "step")
        updated = self.model.withColumn("step", step)
        updated = updated.selectExpr(
            *passthrough_columns, "log + step AS log", "slope AS last_slope"
        )
        # Use sort-merge joins: a broadcast would collect a whole table to the Spark driver in every
        # iteration.
        block_entries = self.seats.join(
            updated.select("driver_id", "log").hint("merge"), "driver_id"
        )
        updated = _with_regularization(
            updated.join(
                _aggregate_pairwise_terms(block_entries, self.tasks).hint("merge"),
                "driver_id",
            )
        )
        slice_start = f"if(size(steps) < {_LBFGS_HISTORY_SIZE}, 1, 2)"
        history = {
            name: expr(
                f"slice(array_append({name}, {new_value}), {slice_start}, {_LBFGS_HISTORY_SIZE})"
            )
            for name, new_value in [
                ("steps", "step"),
                ("changes", "slope - last_slope"),
            ]
        }
        return updated.withColumns(history).drop("step", "last_slope")


def _with_regularization(sums: DataFrame) -> DataFrame:
    """Add regularization terms to each driver's sums: one win and one loss against strength 1."""
    return sums.withColumn(
        "anchoring", expr("(1 - pow(tanh(log / 2), 2)) / 2")
    ).withColumns(
        {
            "loss": expr("loss + abs(log) + 2 * log1p(exp(-abs(log)))"),
            "slope": expr("slope + tanh(log / 2)"),
            "curvature": expr("curvature + anchoring"),
        }
    )


def _compute_optimizer_stats(
    model: DataFrame, tolerance: float
) -> tuple[float, float, np.ndarray]:
    """Return the loss, unconverged driver count and dot products for `_precondition_gradient`."""

    def compute_partial_sums(batches):
        for batch in filter(len, batches):
            loss, gradient, curvature, reg_curvature = (
                c.to_numpy() for c in batch.columns[:4]
            )
            steps, gradient_diffs = (
                c.flatten().to_numpy().reshape(len(batch), len(c[0])).T
                for c in batch.columns[4:]
            )
            dot_products = (
                np.vstack([steps, gradient_diffs / curvature])
                @ np.vstack([gradient_diffs, gradient]).T
            )
            # Comparisons only add curvature, so the gradient divided by the regularizer's curvature
            # bounds the distance to the optimum.
            is_converged = np.abs(gradient) <= tolerance * reg_curvature
            values = np.append([loss.sum(), (~is_converged).sum()], dot_products)
            yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    model = model.select("loss", "slope", "curvature", "anchoring", "steps", "changes")
    totals = (
        model.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    loss, num_unconverged, *dot_products = [
        value for _, value in sorted(totals.collect())
    ] or (0, 0)
    history_size = int(np.sqrt(len(dot_products) / 2))
    return (
        loss,
        num_unconverged,
        np.reshape(dot_products, (2, history_size, history_size + 1)),
    )


def _precondition_gradient(dot_products: np.ndarray) -> Column:
    """Multiply the gradient by the L-BFGS approximation of the inverse Hessian.

    `dot_products` holds the steps, then the gradient differences divided by the curvature, each
    dotted with the gradient differences and the gradient. Given these, the L-BFGS two-loop
    recursion reduces to solving two triangular systems.
    """

    def weighted_sum(history_column: str, weights: np.ndarray) -> Column:
        weight_literals = ", ".join(f"{weight:.17e}D" for weight in weights)
        terms = f"zip_with({history_column}, CAST(array({weight_literals}) AS array<double>), (a, b) -> a * b)"
        return expr(f"aggregate({terms}, 0D, (a, b) -> a + b)")

    step_products, diff_products = dot_products
    upper_triangle = np.triu(step_products[:, :-1])
    alphas = np.linalg.solve(upper_triangle, step_products[:, -1])
    residual_products = diff_products[:, -1] - diff_products[:, :-1] @ alphas
    step_weights = np.linalg.solve(
        upper_triangle.T, upper_triangle.diagonal() * alphas - residual_products
    )
    scaled_residual = (col("slope") - weighted_sum("changes", alphas)) / col(
        "curvature"
    )
    return scaled_residual + weighted_sum("steps", step_weights)
