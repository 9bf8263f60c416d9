"""Test the models against baselines and NumPy reference calculations on the same data."""

import numpy as np
import pandas as pd
import pytest

from laplake.models import queries, styles
from laplake.models.features import FEATURES, LABEL, is_held_out
from laplake.sources.tables import literal_table
from tests.support.compare import run_reference_query


@pytest.fixture(scope="module")
def sample(sample_dir):
    return run_reference_query(sample_dir, "model_examples")


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def mean_squared_error(examples, predictions):
    return np.mean((predictions - examples[LABEL]) ** 2)


def test_forecast_generalises_to_unseen_sessions(spark, lake, large_dir):
    queries.lap_time_forecast(spark, large_dir, lake)
    report = lake.table("forecast_errors").first()
    assert report.model_rmse_s < report.baseline_rmse_s


def assert_converged(points: pd.DataFrame, cluster_no: pd.Series):
    scaled = ((points - points.mean()) / points.std(ddof=0)).fillna(0)
    centroids = scaled.groupby(cluster_no).mean()
    assert centroids.index.tolist() == [1, 2, 3, 4]
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(scaled)), cluster_no - 1]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99


def test_driving_style_clusters_cover_valid_laps_and_converge(spark, data_dir):
    frames = run_reference_query(data_dir, "clean_frame_rows").to_pandas()
    frames = frames.merge(
        run_reference_query(data_dir, "lap_rows").to_pandas().query("is_valid")
    )
    channels = frames.assign(steer=frames.steer.abs())[
        ["speed", "throttle", "brake", "steer"]
    ]
    expected = (
        channels.astype(float).groupby([frames.session_uid, frames.lap_num]).mean()
    )
    laps = queries.driving_style_clusters(spark, data_dir).toPandas()
    laps = laps.set_index(["session_uid", "lap_num"]).sort_index()
    assert laps.index.equals(expected.index)
    assert laps[list(styles.STYLE_FEATURES)].to_numpy() == pytest.approx(
        expected.to_numpy()
    )
    assert_converged(laps[list(styles.STYLE_FEATURES)], laps.cluster_no)


def test_no_empty_clusters_with_outliers_and_duplicates(spark):
    values = [0.0] * 50 + [float(i) for i in range(40)] + [1e6, 1e12]
    df = literal_table(
        spark, [(value, 1.0) for value in values], "x double, fixed double"
    )
    clustered = styles.with_clusters(df, ["x", "fixed"]).toPandas()
    assert_converged(clustered[["x", "fixed"]], clustered.cluster_no)


@pytest.mark.parametrize(
    "values, expected", [([], []), ([5, 5], [1, 1]), ([9, 2, 9], [1, 2, 2])]
)
def test_one_cluster_per_distinct_point_when_fewer_than_k(spark, values, expected):
    df = literal_table(spark, [(value,) for value in values], "x double")
    clustered_df = styles.with_clusters(df, ["x"]).orderBy("x")
    assert [row.cluster_no for row in clustered_df.collect()] == expected
