"""Parse and validate uploaded CSV files of readings line by line."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    get,
    greatest,
    lit,
    nullif,
    when,
)

from roomtide.functions import csv_text
from roomtide.sources.csv_files import READING_COLUMNS
from roomtide.sources.workspace import materialize

VALID_HEADERS = [",".join(order) for order in permutations(READING_COLUMNS)]
LINE_ERROR_TYPES = ("bad_fields", "bad_time", "bad_value")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file; ``header`` is its first line if that lists the three columns in any order, else null."""
    header = when(
        (col("line_no") == 1) & col("line_text").isin(VALID_HEADERS), col("line_text")
    )
    return lines.groupBy("file_id").agg(F.max(header).alias("header"))


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the data lines of the files in ``headers``, using each file's own column order.

    Redelivered lines are deduplicated, and null and empty lines are skipped. ``reason`` is null for an accepted line,
    otherwise the first failed check: ``bad_header`` or one of ``LINE_ERROR_TYPES``. The first line of a file without
    a valid header is also returned, since it may be a reading.
    """
    non_empty_lines = (
        lines.filter(col("line_text") != "").distinct().join(headers, "file_id")
    )
    has_invalid_header = col("header").isNull()
    tokenized = non_empty_lines.filter(
        (col("line_no") > 1) | has_invalid_header
    ).withColumn("fields", csv_text.split_fields("line_text", len(READING_COLUMNS)))

    raw_columns = {}
    for column in READING_COLUMNS:
        header_positions = [
            lit(value)
            for header in VALID_HEADERS
            for value in (header, header.split(",").index(column))
        ]
        raw_columns[f"{column}_text"] = nullif(
            get("fields", create_map(*header_positions)[col("header")]), lit("")
        )
    parsed = tokenized.withColumns(raw_columns).withColumns(
        {
            "time": csv_text.parse_strict_timestamp("time_text"),
            "device": col("device_text"),
            "device_activated": csv_text.parse_strict_int("device_activated_text"),
        }
    )
    reason = (
        when(has_invalid_header, "bad_header")
        .when(col("fields").isNull(), "bad_fields")
        .when(col("time").isNull() & col("time_text").isNotNull(), "bad_time")
        .when(
            col("device_activated").isNull() & col("device_activated_text").isNotNull(),
            "bad_value",
        )
    )
    return parsed.select(
        "file_id", "line_no", "line_text", *READING_COLUMNS, reason.alias("reason")
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Report whether a strict CSV reader could load each file, and count its data lines by validation result."""
    headers = materialize(extract_file_headers(lines))
    is_accepted = col("reason").isNull()
    is_usable = is_accepted & col("time").isNotNull() & col("device").isNotNull()
    count_exprs = {
        **{
            error_type: count_if(col("reason") == error_type)
            for error_type in LINE_ERROR_TYPES
        },
        "incomplete": count_if(is_accepted & ~is_usable),
        "usable": count_if(is_usable),
    }
    file_stats = (
        parse_lines(lines.filter(col("line_no") > 1), headers)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("data_lines"),
            *(count.alias(name) for name, count in count_exprs.items()),
            F.min(when(is_usable, col("time"))).alias("first_time"),
            F.max(when(is_usable, col("time"))).alias("last_time"),
        )
    )
    has_header = col("header").isNotNull()
    status = (
        when(~has_header, "bad_header")
        .when(col("data_lines") == 0, "empty")
        .when(greatest(*LINE_ERROR_TYPES) > 0, "bad_lines")
        .otherwise("ok")
    )
    return (
        headers.join(file_stats, "file_id", "left")
        .fillna(0, ["data_lines", *count_exprs])
        .select(
            "file_id",
            status.alias("status"),
            "data_lines",
            *(when(has_header, col(name)).alias(name) for name in count_exprs),
            "first_time",
            "last_time",
        )
    )
