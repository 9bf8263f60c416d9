"""Ready-made feature and model queries over a data folder that holds `packet_capture.parquet`."""

import logging

from pyspark.sql import DataFrame, SparkSession

from laplake.frames.clean import build_clean_frames_from_capture
from laplake.laps.timing import TIMING_INPUTS, get_valid_laps
from laplake.models import features, forecast, linear, smoothing, styles
from laplake.operators.moments import correlations
from laplake.sources.lake import Lake
from laplake.sources.scratch import materialize, create_scratch_folder
from laplake.sources.tables import packet_capture

logger = logging.getLogger(__name__)


def rolling_frame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every clean frame with rolling features over a trailing five-second window."""
    frames = build_clean_frames_from_capture(
        packet_capture(spark, data_dir), features.ROLLING_INPUTS
    )
    return features.rolling_features(materialize(frames))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations of the features and the lap time."""
    examples = features.examples_from_capture(packet_capture(spark, data_dir))
    return correlations(examples, (*features.FEATURES, features.LABEL))


def lap_time_linear_fit(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save the linear baseline, and return its error for each lap."""
    examples = features.examples_from_capture(packet_capture(spark, data_dir))
    model = linear.fit_linear(examples.where(~features.is_held_out()))
    model.save(
        spark, model_path or f"{create_scratch_folder(spark, 'model')}/linear.json"
    )
    return linear.errors_per_lap(examples, model)


def lap_time_forecast(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Train and save the forecast model, record its held-out error, and score all frames."""
    lake = lake or Lake.scratch(spark)
    examples = features.examples_from_capture(packet_capture(spark, data_dir))
    model_path = f"{lake.root}/models/lap_time_forecast.json"
    forecast.fit_banded(examples.where(~features.is_held_out())).save(spark, model_path)

    model = forecast.BandedModel.load(spark, model_path)
    scored_df = forecast.score(examples, model)
    errors_df = forecast.held_out_errors(scored_df, model)
    report_df = lake.replace(errors_df, "forecast_errors", "reports/forecast_errors")
    logger.info(
        "lap-time forecast on held-out sessions: %s", report_df.first().asDict()
    )
    return scored_df


def lap_time_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error of each ridge penalty, with folds split by session."""
    return linear.cross_validate(
        features.examples_from_capture(packet_capture(spark, data_dir))
    )


def next_lap_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next lap time for each session."""
    frames = build_clean_frames_from_capture(
        packet_capture(spark, data_dir), TIMING_INPUTS
    )
    return smoothing.next_lap_forecast(get_valid_laps(frames))


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster valid laps into four driving styles, numbered from slowest to fastest."""
    frames = build_clean_frames_from_capture(
        packet_capture(spark, data_dir), styles.STYLE_INPUTS
    )
    return styles.with_clusters(styles.lap_style_features(frames))
