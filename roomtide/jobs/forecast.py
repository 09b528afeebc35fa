"""Batch jobs that train models and publish forecasts from sensor readings and a cutoff."""

from __future__ import annotations

from pyspark.ml import Predictor
from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.clock import TimeLike, HourRange
from roomtide.models import forecaster
from roomtide.models.forecaster import Forecaster
from roomtide.models.per_building import per_building_forecast
from roomtide.models.rules import random_baseline
from roomtide.operators.activity import Activity
from roomtide.sources.csv_files import read_readings_csv, write_forecast_csv
from roomtide.sources.tables import read_parquet
from roomtide.sources.versioned import VersionedTable, publish
from roomtide.sources.workspace import materialize


def read_readings(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Load readings from Parquet if the path ends in ``.parquet``, else from CSV; see :func:`read_readings_csv`."""
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, "device_activations")
    return read_readings_csv(spark, path, multiline)


def run_forecast(
    spark: SparkSession,
    cutoff: TimeLike,
    input_path: str,
    output_path: str,
    classifier: Predictor | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Train on the readings up to the cutoff, overwrite the CSV forecast at ``output_path`` and return its rows."""
    # Materialize so the model scores only once: the sort before the write evaluates its input twice.
    predictions = materialize(
        forecaster.forecast(
            read_readings(spark, input_path, multiline), cutoff, classifier
        )
    )
    return write_forecast_csv(predictions, output_path)


def run_random_baseline(
    spark: SparkSession,
    cutoff: TimeLike,
    input_path: str,
    output_path: str,
    multiline: bool = False,
) -> DataFrame:
    """Like :func:`run_forecast`, but publish the random baseline that every model must outperform."""
    return write_forecast_csv(
        random_baseline(read_readings(spark, input_path, multiline), cutoff),
        output_path,
    )


def run_building_forecasts(
    readings: DataFrame, locations: DataFrame, cutoff: TimeLike, output_path: str
) -> DataFrame:
    """Train one random forest per building and publish the forecasts partitioned by building."""
    predictions = per_building_forecast(readings, locations, cutoff)
    return publish(
        predictions.hint("rebalance", "building_id"),
        output_path,
        split_by=["building_id"],
    )


def train_model(
    readings: DataFrame,
    cutoff: TimeLike,
    model_path: str,
    classifier: Predictor | None = None,
) -> Forecaster:
    """Train on the readings up to the cutoff and save the model for :func:`score_with_saved_model`."""
    model = Forecaster.fit(Activity.from_readings(readings, cutoff), classifier)
    model.save(readings.sparkSession, model_path, cutoff=str(cutoff))
    return model


def score_with_saved_model(
    readings: DataFrame, cutoff: TimeLike, model_path: str, output_path: str
) -> DataFrame:
    """Publish each device's occupancy probability for the 24 hours from the cutoff, without retraining."""
    model = Forecaster.load(readings.sparkSession, model_path)
    predictions = model.forecast(
        Activity.from_readings(readings, cutoff), HourRange.horizon(cutoff)
    )
    return publish(
        predictions.select("time", "device", "probability", "activation_predicted"),
        output_path,
    )


def run_request_answers(
    requests: DataFrame,
    readings: DataFrame,
    model_cutoff: TimeLike,
    output_path: str,
    classifier: Predictor | None = None,
) -> DataFrame:
    """Publish one document per request in JSON Lines format and return the responses by request and device."""
    responses = materialize(
        forecaster.answer_requests(requests, readings, model_cutoff, classifier)
    )
    documents = forecaster.build_response_documents(requests, responses, model_cutoff)
    VersionedTable(requests.sparkSession, output_path, file_format="json").replace(
        documents
    )
    return responses
