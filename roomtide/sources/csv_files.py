"""Read and write CSV and JSON files of readings and forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    input_file_name,
    isnull,
    lit,
    nullif,
    raise_error,
    when,
)

from roomtide.functions import clock
from roomtide.sources.exports import export_files
from roomtide.sources.versioned import VersionedTable
from roomtide.sources.workspace import unique_name

READING_COLUMNS = ("time", "device", "device_activated")
FORECAST_COLUMNS = ("time", "device", "activation_predicted")

# Standard CSV with a header and doubled quotes as escapes. No trimming: whitespace is significant in device names.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null marker that no file contains, so an empty field is read as null and a quoted empty field as "".
PRESERVE_EMPTY_STRING_OPTIONS = {"nullValue": unique_name("null")}
FORECAST_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def read_readings_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read and validate readings from a CSV file or a directory of files with the same header.

    The header determines the order of the three columns; their types are fixed. An unexpected header, a record without
    exactly three fields, or an incomplete timestamp fails the job, regardless of downstream filters and projections.
    ``multiline`` allows line breaks inside quoted device names, but limits parallelism to one task per file.
    """
    options = {
        **CSV_OPTIONS,
        **PRESERVE_EMPTY_STRING_OPTIONS,
        "enforceSchema": False,
        "multiLine": multiline,
    }
    header = spark.read.csv(path, **options).columns
    if sorted(header) != sorted(READING_COLUMNS):
        raise ValueError(
            f"{path} must have the columns {', '.join(READING_COLUMNS)}; its header is {header}"
        )
    schema = ", ".join(f"{name} string" for name in [*header, "bad_line"])
    raw_df = spark.read.csv(
        path, schema, columnNameOfCorruptRecord="bad_line", **options
    )
    time, value = (nullif(col(name), lit("")) for name in ("time", "device_activated"))

    # Referencing input_file_name() blocks predicate pushdown, and referencing every field prevents column pruning.
    error_message = format_string(
        "a line of %s does not have three fields: %s (read as %s, %s, %s)",
        input_file_name(),
        "bad_line",
        *header,
    )
    has_valid_time = isnull(clock.parse_time(time)) == isnull(time)
    valid_df = raw_df.filter(
        when(isnull("bad_line"), has_valid_time).otherwise(raise_error(error_message))
    )
    return valid_df.select(
        time.try_cast("timestamp_ntz").alias("time"),
        "device",
        value.cast("int").alias("device_activated"),
    )


def write_readings_csv(readings: DataFrame, path: str) -> None:
    """Write readings to a new directory, in the format that :func:`read_readings_csv` expects."""
    readings.select(*READING_COLUMNS).withColumn(
        "time", col("time").cast("string")
    ).write.csv(path, **CSV_OPTIONS)


def write_forecast_csv(
    forecast: DataFrame, path: str, order_by: Sequence[str] = ("time", "device")
) -> DataFrame:
    """Replace the CSV export in the directory ``path`` and return a DataFrame that reads the new files.

    Rows are globally sorted by ``order_by`` when the files are read in name order.
    """
    spark = forecast.sparkSession
    sorted_df = forecast.select(*FORECAST_COLUMNS).orderBy(*order_by)
    files = export_files(
        spark,
        path,
        sorted_df.write.options(**CSV_OPTIONS, **FORECAST_TIMESTAMP_OPTIONS).csv,
        ".csv",
    )
    return spark.read.options(
        **CSV_OPTIONS, **FORECAST_TIMESTAMP_OPTIONS, **PRESERVE_EMPTY_STRING_OPTIONS
    ).csv(files, sorted_df.schema, multiLine=True)


def write_forecast_json(
    forecast: DataFrame, path: str, devices: Sequence[str] | None = None
) -> VersionedTable:
    """Overwrite the JSON Lines table at ``path`` with the forecast for ``devices`` (all devices by default)."""
    filtered_df = (
        forecast
        if devices is None
        else forecast.filter(col("device").isin(list(devices)))
    )
    table = VersionedTable(
        forecast.sparkSession,
        path,
        file_format="json",
        options=FORECAST_TIMESTAMP_OPTIONS,
    )
    return table.replace(filtered_df.select(*FORECAST_COLUMNS))
