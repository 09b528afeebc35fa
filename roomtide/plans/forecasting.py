"""Forecasting queries with a 24-hour horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.jobs import forecast, nightly, serving
from roomtide.models import linear, rules
from roomtide.operators.activity import Activity
from roomtide.plans.dates import FORECAST_CUTOFF, NIGHTLY_CUTOFF, SERVING_MODEL_CUTOFF
from roomtide.sources.tables import load_readings, load_table, table_path
from roomtide.sources.workspace import unique_path


def forecast_next_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default random forest and publish each device's binary forecast for the next 24 hours as CSV."""
    readings_path = table_path(data_dir, "device_activations")
    return forecast.run_forecast(
        spark, FORECAST_CUTOFF, readings_path, unique_path(spark, "forecast")
    )


def random_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the reproducible random baseline forecast that every model must outperform."""
    return rules.random_baseline(load_readings(spark, data_dir), FORECAST_CUTOFF)


def forecast_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the default random forest, then load it to predict each device's occupancy probability."""
    readings = load_readings(spark, data_dir)
    output_dir = unique_path(spark, "probabilities")
    forecast.train_model(readings, FORECAST_CUTOFF, f"{output_dir}/model")
    return forecast.score_with_saved_model(
        readings, FORECAST_CUTOFF, f"{output_dir}/model", f"{output_dir}/forecast"
    )


def answer_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all forecast requests from a single trained model and export the responses as JSON."""
    requests = load_table(spark, data_dir, "forecast_requests")
    readings = load_readings(spark, data_dir)
    return forecast.run_request_answers(
        requests, readings, SERVING_MODEL_CUTOFF, unique_path(spark, "answers")
    )


def nightly_forecast_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline end to end: ingest uploads, rebuild features, retrain and publish."""
    history = load_readings(spark, data_dir)
    raw_lines = load_table(spark, data_dir, "activation_lines")
    output_dir = unique_path(spark, "nightly")
    return nightly.run_nightly_cycle(
        history,
        raw_lines,
        NIGHTLY_CUTOFF,
        f"{output_dir}/work",
        f"{output_dir}/forecasts",
    )


def backfill_daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each day's weekly-rate forecast as of the previous night, writing one directory per day."""
    return serving.backfill_daily_forecasts(
        load_readings(spark, data_dir), None, None, unique_path(spark, "backfill")
    )


def markov_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast occupancy by applying each device's hourly Markov transition probabilities to its last state."""
    return rules.markov_forecast(Activity.from_readings(load_readings(spark, data_dir)))


def smoothed_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast occupancy from exponentially smoothed weekly rates, with a smoothing factor chosen per device."""
    return rules.smoothed_rate_forecast(
        Activity.from_readings(load_readings(spark, data_dir))
    )


def activity_level_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each device's motion activity level for each of the next 24 hours."""
    return linear.activity_level_forecast(
        load_readings(spark, data_dir), FORECAST_CUTOFF
    )
