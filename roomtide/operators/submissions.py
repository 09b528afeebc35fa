"""Validate, deduplicate and format the forecast runs that teams submit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from roomtide.functions import clock
from roomtide.functions.clock import HORIZON_HOURS
from roomtide.functions.csv_text import quote_field
from roomtide.operators.ranking import with_row_number
from roomtide.operators.scoring import has_valid_prediction
from roomtide.sources.csv_files import FORECAST_COLUMNS

LATEST_FORECAST_COLUMNS = (
    "predictor",
    "device",
    "time",
    "cutoff",
    "run_id",
    "activation_predicted",
)
VALIDATION_ERROR_COLUMNS = (
    "stray_rows",
    "bad_values",
    "missing_keys",
    "repeated_keys",
    "conflicting_keys",
)


def validate_runs(forecasts: DataFrame) -> DataFrame:
    """Count validation errors per run. A valid run has exactly one 0/1 prediction per device and horizon hour."""
    run_keys = ["run_id", "predictor", "cutoff"]
    lead = clock.epoch_hour("time") - clock.ceil_epoch_hour("cutoff")
    in_horizon = (
        col("device").isNotNull()
        & clock.is_full_hour("time")
        & lead.between(0, HORIZON_HOURS - 1)
    )
    key_counts = forecasts.groupBy(
        *run_keys, "device", when(in_horizon, lead).alias("lead")
    ).agg(
        count("*").alias("rows"),
        count_if(col("activation_predicted") == 0).alias("zeros"),
        count_if(col("activation_predicted") == 1).alias("ones"),
    )
    is_valid_key = col("lead").isNotNull()
    device_count = count_distinct("device")
    report = key_counts.groupBy(*run_keys).agg(
        F.sum("rows").alias("total_rows"),
        device_count.alias("devices"),
        F.sum(when(is_valid_key, 0).otherwise(col("rows"))).alias("stray_rows"),
        F.sum(col("rows") - col("zeros") - col("ones")).alias("bad_values"),
        (device_count * HORIZON_HOURS - count_if(is_valid_key)).alias("missing_keys"),
        count_if(is_valid_key & (col("rows") > 1)).alias("repeated_keys"),
        count_if(is_valid_key & (col("zeros") > 0) & (col("ones") > 0)).alias(
            "conflicting_keys"
        ),
    )
    return report.withColumn("is_valid", greatest(*VALIDATION_ERROR_COLUMNS) == 0)


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid prediction per predictor, device and hour: highest cutoff, then run ID, then value.

    This can be applied incrementally: running it on its own output plus new rows matches a full recomputation.
    """
    return (
        forecasts.filter(has_valid_prediction())
        .groupBy("predictor", "device", "time")
        .agg(F.max(struct("cutoff", "run_id", "activation_predicted")).alias("winner"))
        .select("predictor", "device", "time", "winner.*")
    )


def deduplicate_predictions(forecasts: DataFrame) -> DataFrame:
    """Keep one valid prediction per run, time and device, taking the higher value when duplicates conflict."""
    # A window can share its sort with the CSV line numbering; an aggregate would also hold the rows in hash maps.
    dedup_window = Window.partitionBy("run_id", "time", "device").orderBy(
        desc("activation_predicted")
    )
    return (
        forecasts.filter(has_valid_prediction())
        .withColumn("place", row_number().over(dedup_window))
        .filter(col("place") == 1)
        .select("run_id", *FORECAST_COLUMNS)
    )


def format_csv_lines(predictions: DataFrame, small_runs: bool = False) -> DataFrame:
    """Format each run as numbered CSV lines: the header, then its predictions ordered by time and device.

    ``predictions`` comes from :func:`deduplicate_predictions`. Set ``small_runs`` only if every run fits in a single
    task; all lines of a run then end up in one partition.
    """
    numbered = with_row_number(
        predictions, ["run_id"], ["time", "device"], "row_no", small_groups=small_runs
    )
    line_text = concat_ws(
        ",", clock.format_hour("time"), quote_field("device"), "activation_predicted"
    )
    line = struct((col("row_no") + 1).alias("line_no"), line_text.alias("line_text"))
    header = struct(
        col("row_no").alias("line_no"),
        lit(",".join(FORECAST_COLUMNS)).alias("line_text"),
    )
    lines = when(col("row_no") == 1, array(header, line)).otherwise(array(line))
    return numbered.select("run_id", inline(lines))
