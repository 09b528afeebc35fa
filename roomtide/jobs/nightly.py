"""End-to-end nightly pipeline: ingest uploads, build features, train the model and publish the forecast."""

from __future__ import annotations

from pyspark.ml import Predictor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from roomtide.functions import clock
from roomtide.functions.clock import TimeLike, HourRange
from roomtide.jobs.feature_table import FeatureTable
from roomtide.jobs.ingest import UploadStore
from roomtide.models.classifier import (
    TrainingSet,
    make_small_forest,
    filter_training_rows,
)
from roomtide.models.forecaster import Forecaster
from roomtide.sources.csv_files import READING_COLUMNS
from roomtide.sources.versioned import VersionedTable
from roomtide.sources.workspace import materialize


class IncompleteForecastError(RuntimeError):
    """Raised when a device has missing or extra predictions for the forecast horizon."""


def run_nightly_cycle(
    history: DataFrame,
    upload_lines: DataFrame,
    cutoff: TimeLike,
    work_dir: str,
    output_dir: str,
    classifier: Predictor | None = None,
) -> DataFrame:
    """Ingest uploads, rebuild the features, retrain, and publish the forecast for the 24 hours from the cutoff.

    The input is ``history`` plus all readings accepted into ``<work_dir>/uploads`` by this run or an earlier one.
    Uploaded timestamps before the start of ``history`` come from device clock resets and are quarantined so they
    cannot shift the origin. Each stage ends in a single commit, and a restart resumes after the last committed stage.
    """
    spark = history.sparkSession
    run_partition = f"night={clock.as_datetime(cutoff).isoformat().replace(':', '')}"
    features = FeatureTable(spark, f"{work_dir}/{run_partition}/features")
    model_path = f"{work_dir}/{run_partition}/model"
    output_table = VersionedTable(spark, f"{output_dir}/{run_partition}")

    if not features.exists:
        history_start = history.agg(F.min("time")).first()[0]
        uploads = UploadStore(spark, f"{work_dir}/uploads").load(
            upload_lines, not_before=history_start
        )
        features.build(
            history.select(*READING_COLUMNS).union(
                uploads.accepted().select(*READING_COLUMNS)
            ),
            cutoff,
        )

    if not output_table.exists:
        if VersionedTable(spark, model_path).exists:
            forecaster = Forecaster.load(spark, model_path)
        else:
            model = TrainingSet.from_rows(filter_training_rows(features.read())).fit(
                classifier or make_small_forest()
            )
            forecaster = Forecaster(model, features.span.origin)
            forecaster.save(spark, model_path, cutoff=str(cutoff))
        predictions = forecaster.predict(
            features.timed_rows().filter(col("type") == "predict")
        )
        forecast = materialize(
            predictions.select(
                "time", "device", "weekly_activation_rate", "activation_predicted"
            )
        )
        validate_forecast_completeness(
            forecast,
            features.read().select("device").distinct(),
            HourRange.horizon(cutoff),
        )
        output_table.replace(forecast)
    return output_table.read()


def validate_forecast_completeness(
    forecast: DataFrame, devices: DataFrame, horizon: HourRange
) -> None:
    """Raise unless every device in ``devices`` has exactly one binary prediction for each hour of ``horizon``."""
    lead_hours = clock.epoch_hour("time") - horizon.first_hour
    is_valid = lead_hours.between(0, horizon.hours - 1) & col(
        "activation_predicted"
    ).isin(0, 1)
    valid_hour_count = count_distinct(when(is_valid, lead_hours))
    counts = forecast.groupBy("device").agg(
        count("*").alias("rows"), valid_hour_count.alias("hours")
    )
    complete_devices = counts.filter(
        (col("rows") == horizon.hours) & (col("hours") == horizon.hours)
    )
    if incomplete_sample := devices.join(complete_devices, "device", "left_anti").take(
        5
    ):
        names = ", ".join(repr(row.device) for row in incomplete_sample)
        raise IncompleteForecastError(
            f"some devices do not have exactly {horizon.hours} predictions, such as {names}"
        )
