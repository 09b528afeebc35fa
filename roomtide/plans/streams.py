"""Streaming jobs, each run to completion on a replay of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.sources.tables import load_device_locations, load_readings, table_path
from roomtide.sources.workspace import unique_path
from roomtide.streaming import forecasts, hourly, live, retraining
from roomtide.streaming.feeds import replay_as_stream


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly rollup from streaming readings, including late data."""
    return hourly.HourlyRollup(spark, unique_path(spark, "hourly_rollup")).catch_up(
        _replay_table(spark, data_dir)
    )


def stream_hourly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the gap-filled panel as event time advances and correct it when late readings arrive."""
    return hourly.HourlyPanel(spark, unique_path(spark, "hourly_panel")).catch_up(
        _replay_table(spark, data_dir)
    )


def stream_unexpected_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for sensors that trigger at an hour of day with no activity in the previous four weeks."""
    return hourly.UnexpectedActivity(spark, unique_path(spark, "alerts")).catch_up(
        _replay_table(spark, data_dir)
    )


def stream_occupancy_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings, starting a new session after a gap of more than 15 minutes."""
    return live.OccupancySessions(spark, unique_path(spark, "sessions")).catch_up(
        _replay_table(spark, data_dir)
    )


def stream_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sensor's latest reading and its status: occupied, free or offline."""
    return live.DeviceStatus(spark, unique_path(spark, "device_status")).catch_up(
        _replay_table(spark, data_dir)
    )


def stream_building_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rooms with motion per building over a one-hour window sliding every 15 minutes."""
    job = live.BuildingOccupancy(
        spark,
        unique_path(spark, "building_occupancy"),
        load_device_locations(spark, data_dir),
    )
    return job.catch_up(_replay_table(spark, data_dir))


def stream_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each device's daily and weekly activation rates and a rolling 24-hour forecast."""
    return forecasts.RateForecast(spark, unique_path(spark, "rate_forecast")).catch_up(
        _replay_table(spark, data_dir)
    )


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of forecasts against the stream of readings."""
    job = forecasts.ForecastScoringJob(spark, unique_path(spark, "live_scores"))
    return job.catch_up(
        job.combine(
            _replay_table(spark, data_dir, "submitted_forecasts"),
            _replay_table(spark, data_dir),
        )
    )


def stream_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one JSON response per streamed request from the weekly activation rates."""
    job = forecasts.RequestResponseJob(
        spark, unique_path(spark, "request_answers"), load_readings(spark, data_dir)
    )
    return job.catch_up(_replay_table(spark, data_dir, "forecast_requests"))


def stream_model_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain a random forest on the stream, promoting only better models, and return the current forecast."""
    return retraining.ModelRetraining(spark, unique_path(spark, "retraining")).catch_up(
        _replay_table(spark, data_dir)
    )


def _replay_table(
    spark: SparkSession, data_dir: str, table_name: str = "device_activations"
) -> DataFrame:
    return replay_as_stream(spark, table_path(data_dir, table_name), table_name)
