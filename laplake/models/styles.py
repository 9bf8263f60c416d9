"""Cluster laps into driving styles with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    max_by,
    stddev_pop,
    struct,
    transform,
    zip_with,
)

from laplake.frames.silver import LAP_KEYS
from laplake.functions.columns import quoted
from laplake.laps.timing import TIMING_INPUTS, get_valid_laps
from laplake.sources.scratch import checkpoint

STYLE_INPUTS = (*TIMING_INPUTS, "speed", "throttle", "brake", "steer")
STYLE_FEATURES = ("mean_speed", "mean_throttle", "mean_brake", "mean_abs_steer")

# Clustering has converged once at most this fraction of the points would be reassigned.
_CONVERGENCE_TOLERANCE = 0.002

Centres = list[list[float]]


def lap_style_features(frames: DataFrame) -> DataFrame:
    """Compute the mean speed, throttle, brake and absolute steering input of each valid lap."""
    channels = ("speed", "throttle", "brake", F.abs("steer"))
    means = (
        avg(channel).alias(feature)
        for channel, feature in zip(channels, STYLE_FEATURES)
    )
    return get_valid_laps(frames, *means).select(*LAP_KEYS, *STYLE_FEATURES)


def with_clusters(
    df: DataFrame,
    columns: Sequence[str] = STYLE_FEATURES,
    num_clusters: int = 4,
    seed: int = 0,
    max_iterations: int = 200,
) -> DataFrame:
    """Add `cluster_no`, the k-means cluster assignment based on the standardised columns.

    Clusters are numbered from 1, ordered by their centres' first column. There are fewer than
    `num_clusters` only if there are fewer distinct points. Raises RuntimeError if the clustering
    doesn't converge within `max_iterations`.
    """
    df = checkpoint(df)
    point = _z_scores(df, [col(quoted(name)) for name in columns])
    points_df = df.select(point.alias("point"))
    centres = sorted(row.point for row in points_df.distinct().take(num_clusters + 1))
    if len(centres) > num_clusters:
        vectors_df = points_df.select(array_to_vector(col("point")).alias("features"))
        model = KMeans(k=num_clusters, maxIter=100, tol=1e-3, seed=seed).fit(vectors_df)
        centres = [centre.tolist() for centre in model.clusterCenters()]
        centres = _refine_centres(points_df, centres, num_clusters, max_iterations)
    return df.withColumn("cluster_no", _nearest_centre(point, centres))


def _z_scores(df: DataFrame, columns: Sequence[Column]) -> Column:
    """Standardise the columns into an array of z-scores. Constant columns map to 0."""
    stats_df = df.agg(
        *(struct(avg(c), stddev_pop(c), F.min(c) < F.max(c)) for c in columns)
    )
    scores = [
        (column - mean) / stddev if has_variance and stddev else lit(0.0)
        for column, (mean, stddev, has_variance) in zip(columns, stats_df.first())
    ]
    return array(*scores)


def _refine_centres(
    points_df: DataFrame, centres: Centres, num_clusters: int, max_iterations: int
) -> Centres:
    """Continue k-means from MLlib's centres until no cluster is empty and assignments are stable.

    MLlib stops when the centres barely move, which is too early if outliers have compressed the
    scale of the other points. It can also return too few centres. One iteration is usually enough.
    """
    point = col("point")
    centroid = array(*(avg(point[i]) for i in range(len(centres[0]))))
    for _ in range(max_iterations):
        centres = sorted(centres)
        assigned_df = points_df.withColumn(
            "cluster_no", _nearest_centre(point, centres)
        )
        new_centres = [
            row[1]
            for row in sorted(assigned_df.groupBy("cluster_no").agg(centroid).collect())
        ]
        if len(new_centres) < num_clusters:
            farthest_point = max_by(
                point, array_min(_squared_distances(point, new_centres))
            )
            new_centres.append(points_df.agg(farthest_point).first()[0])
        else:
            is_reassigned = (
                col("cluster_no") != _nearest_centre(point, new_centres)
            ).cast("int")
            if assigned_df.agg(avg(is_reassigned)).first()[0] <= _CONVERGENCE_TOLERANCE:
                return centres
        centres = new_centres
    raise RuntimeError(f"k-means did not settle in {max_iterations} steps")


def _squared_distances(point: Column, centres: Centres) -> Column:
    def squared_distance(centre: Column) -> Column:
        diffs = zip_with(point, centre, lambda x, y: x - y)
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    return transform(lit(centres).cast("array<array<double>>"), squared_distance)


def _nearest_centre(point: Column, centres: Centres) -> Column:
    distances = _squared_distances(point, centres)
    return array_position(distances, array_min(distances)).cast("int")
