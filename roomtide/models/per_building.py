"""Train a separate random forest for each building.

Features for all buildings are built in one pass and written partitioned by building. Buildings are then fitted
concurrently with the same MLlib training code as the whole fleet, each reading only its own partition. Training for a
large building is therefore still distributed across the cluster, and the cost grows by one fit per building.
"""

from __future__ import annotations

from itertools import batched

from pyspark.ml import Predictor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit

from roomtide.functions.clock import TimeLike, HourRange
from roomtide.models.classifier import (
    DEFAULT_FEATURES,
    TrainingSet,
    filter_training_rows,
)
from roomtide.operators.activity import (
    build_day_masks,
    fill_missing_days,
    filter_valid_readings,
    active_hour_bounds,
)
from roomtide.operators.features import LABEL, build_device_features
from roomtide.operators.partitioning import skew_safe_join
from roomtide.session import run_concurrently, create_small_dataframe
from roomtide.sources.workspace import unique_path, materialize

FORECASTS = "time timestamp_ntz, device string, building_id bigint, train_rows bigint, activation_predicted int"
BUILDINGS_PER_QUEUE = 1_000
# Limit concurrency because each running fit holds its trees in driver memory.
MAX_DEFAULT_THREADS = 12


def per_building_forecast(
    readings: DataFrame,
    device_locations: DataFrame,
    cutoff: TimeLike,
    classifier: Predictor | None = None,
    num_threads: int | None = None,
) -> DataFrame:
    """Forecast each building from only its own readings, with its own origin, history and model.

    ``train_rows`` is the building's training row count; if it is 0, ``activation_predicted`` is null. ``num_threads``
    buildings are fitted concurrently. A fit leaves cores idle between tree levels, so the default is one thread per
    cluster core, up to ``MAX_DEFAULT_THREADS``.
    """
    spark = readings.sparkSession
    horizon = HourRange.horizon(cutoff)
    buildings = device_locations.select("device", "building_id")
    days = materialize(
        build_day_masks(filter_valid_readings(readings, cutoff)).join(
            buildings, "device"
        )
    )
    empty_df = create_small_dataframe(spark, [], FORECASTS)
    if days.isEmpty():
        return empty_df
    spans = days.groupBy("building_id").agg(*active_hour_bounds())
    spans = spans.withColumn(
        "last_hour", least("last_hour", lit(horizon.first_hour - 1))
    )
    calendar = fill_missing_days(skew_safe_join(days, spans, "building_id"), horizon)
    features_df = build_device_features(
        calendar, horizon, DEFAULT_FEATURES, keep=["building_id"]
    )
    features_df = features_df.select(
        "building_id", "time", "hour_slot", "type", LABEL, *DEFAULT_FEATURES
    )
    base_path = unique_path(spark, "buildings")
    features_df.hint("rebalance", "building_id").write.partitionBy(
        "building_id"
    ).parquet(f"{base_path}/features")

    def forecast_building(building_id: int) -> None:
        df = spark.read.parquet(f"{base_path}/features/building_id={building_id}")
        training = TrainingSet.from_rows(filter_training_rows(df))
        horizon_df = df.filter(col("type") == "predict")
        if training.rows:
            horizon_df = training.fit(classifier).predict(horizon_df)
        else:
            horizon_df = horizon_df.withColumn(
                "activation_predicted", lit(None).cast("int")
            )
        train_rows = lit(training.rows).cast("long").alias("train_rows")
        result = horizon_df.select("time", "device", train_rows, "activation_predicted")
        result.write.parquet(f"{base_path}/forecasts/building_id={building_id}")

    if num_threads is None:
        num_threads = min(spark.sparkContext.defaultParallelism, MAX_DEFAULT_THREADS)
    for batch in batched(
        spans.select("building_id").toLocalIterator(), BUILDINGS_PER_QUEUE
    ):
        run_concurrently(
            spark, forecast_building, (row.building_id for row in batch), num_threads
        )
    return (
        spark.read.schema(FORECASTS)
        .parquet(f"{base_path}/forecasts")
        .select(*empty_df.columns)
    )
