"""Schemas and loaders for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

MAX_CONFIGS = 1_000

SCHEMAS = {
    "device_activations": "time timestamp_ntz, device string, device_activated int, received_at timestamp_ntz",
    "activation_lines": "file_id bigint, line_no bigint, line_text string",
    "rooms": "room_id bigint, building_id bigint, floor_no int, zone_id bigint, room_kind string",
    "device_rooms": "device string, room_id bigint",
    "submitted_forecasts": (
        "run_id bigint, predictor string, cutoff timestamp_ntz, time timestamp_ntz, device string, "
        "activation_predicted int, score double"
    ),
    "forecast_requests": "request_id bigint, cutoff timestamp_ntz, devices array<string>",
    "split_configs": (
        "split_name string, test_perc double, start_hour bigint, end_hour bigint, devices array<string>, "
        "row_type string"
    ),
    "model_configs": (
        "config_name string, model_class string, x_cols array<string>, data_split string, eval_split string, "
        "model_params struct<n_estimators: int, max_depth: int>"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory with the schema of the input table ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings, with one row per delivered sensor activation."""
    return load_table(spark, data_dir, "device_activations")


def load_device_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load registered devices joined to their rooms, dropping devices without a registered room."""
    return load_table(spark, data_dir, "device_rooms").join(
        load_table(spark, data_dir, "rooms"), "room_id"
    )


def collect_configs(configs: DataFrame) -> list[Row]:
    """Collect a config table to the driver. Each row adds to a query plan, so fail above ``MAX_CONFIGS`` rows."""
    rows = configs.take(MAX_CONFIGS + 1)
    if len(rows) > MAX_CONFIGS:
        raise ValueError(
            f"there are more than the {MAX_CONFIGS} configurations that one run can take"
        )
    return rows
