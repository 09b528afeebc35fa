"""Occupancy analytics and forecasting for fleets of motion sensors, on Apache Spark."""

__version__ = "0.1.0"
