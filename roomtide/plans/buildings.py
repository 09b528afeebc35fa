"""Room, zone and building queries, which map readings to locations through the two dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.jobs import forecast
from roomtide.models import presence
from roomtide.operators import co_occupancy, facilities
from roomtide.plans.dates import FORECAST_CUTOFF, FORECAST_DATE
from roomtide.sources.tables import load_device_locations, load_readings
from roomtide.sources.workspace import unique_path


def ventilation_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly on/off ventilation schedule for each zone from its typical occupied hours."""
    return facilities.ventilation_schedule(
        load_readings(spark, data_dir), load_device_locations(spark, data_dir)
    )


def heating_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive heating windows per room from the next day's expected occupancy, starting one hour early."""
    return facilities.heating_windows(
        load_readings(spark, data_dir),
        load_device_locations(spark, data_dir),
        FORECAST_DATE,
    )


def lighting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long motion-controlled lights would be on per room and day."""
    return facilities.lighting_hours(
        load_readings(spark, data_dir), load_device_locations(spark, data_dir)
    )


def peak_concurrent_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently occupied rooms per building and day."""
    return facilities.peak_concurrent_rooms(
        load_readings(spark, data_dir), load_device_locations(spark, data_dir)
    )


def meeting_room_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute meeting room utilisation during office hours by floor, by building and overall."""
    return facilities.meeting_room_utilisation(
        load_readings(spark, data_dir), load_device_locations(spark, data_dir)
    )


def co_occupancy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of a building's sensors active in the same hours, as candidates for shared control."""
    return co_occupancy.co_occupancy_groups(
        load_readings(spark, data_dir), load_device_locations(spark, data_dir)
    )


def per_building_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 24 hours for all buildings with one random forest per building, and store the results by building."""
    readings = load_readings(spark, data_dir)
    device_locations = load_device_locations(spark, data_dir)
    return forecast.run_building_forecasts(
        readings,
        device_locations,
        FORECAST_CUTOFF,
        unique_path(spark, "building_forecasts"),
    )


def infer_hidden_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer true room occupancy, accounting for stationary occupants, false triggers and failed sensors."""
    return presence.infer_presence(
        load_readings(spark, data_dir), load_device_locations(spark, data_dir)
    )
