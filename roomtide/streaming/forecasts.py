"""Streaming forecast jobs: rolling activation rates, live scoring, and responses to forecast requests."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    hour,
    lit,
    pmod,
    sort_array,
    to_json,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions import clock, masks
from roomtide.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK, HourRange
from roomtide.functions.confusion import accuracy, binarize_rate, confusion_counts
from roomtide.operators.activity import (
    Activity,
    build_day_masks,
    active_hours,
    combine_days,
)
from roomtide.operators.panel import build_hour_grid
from roomtide.operators.requests import (
    PointInTimeActivity,
    forecast_entry_struct,
    compute_horizon_rates,
    explode_requested_devices,
)
from roomtide.operators.scoring import has_valid_prediction, with_actuals_from_day_masks
from roomtide.sources.workspace import materialize
from roomtide.streaming.job import StreamJob, is_batch_pending

# By default the JSON reader turns a string of more than 20 million characters into a row of nulls.
RESPONSE_JSON_OPTIONS = {
    "ignoreNullFields": False,
    "maxStringLen": 2**31 - 1,
    "mode": "FAILFAST",
}


class SeasonalRatesJob(StreamJob):
    """Base class for jobs that maintain a ``forecast`` table from each device's daily and weekly activation rates.

    The rates come from at most 168 counters per device, so refresh cost is independent of history length. The stored
    day masks are only used to deduplicate a batch's active hours against those already counted.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.counters = self.table("counters")
        self.days = self.table("days", clock.epoch_day_to_date("day"))
        self.forecast = self.table("forecast")

    @property
    def span(self) -> HourRange:
        """The range of hours covered by the counters so far."""
        return HourRange(*self.counters.properties.get("span", ()))

    def result(self) -> DataFrame:
        return self.forecast.read()

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_activity = Activity.from_readings(batch_df)
        # Update the counters first: they must read the day masks as they were before this batch.
        if is_batch_pending(self.counters, batch_id):
            span = self.span.union(batch_activity.span)
            self.counters.replace(
                self._counters_with(batch_activity),
                batch_id=batch_id,
                span=astuple(span),
            )
        if is_batch_pending(self.days, batch_id):
            self.days.upsert(batch_activity.days, combine_days, batch_id=batch_id)

    def _counters_with(self, batch_activity: Activity) -> DataFrame:
        new_masks = batch_activity.days
        if self.days.exists:
            stored_masks = self.days.read(
                map(clock.day_name, batch_activity.span.days)
            ).withColumnRenamed("active_mask", "known")
            new_masks = new_masks.join(stored_masks, ["device", "day"], "left")
            new_masks = new_masks.withColumn(
                "active_mask", masks.without("active_mask", coalesce("known", lit(0)))
            )
        counts = active_hours(new_masks).select(
            "device",
            clock.calendar_hour_of_week("hour").alias("hour_of_week"),
            lit(1).alias("active_hours"),
        )
        counts = self.counters.read().union(counts) if self.counters.exists else counts
        return counts.groupBy("device", "hour_of_week").agg(
            F.sum("active_hours").alias("active_hours")
        )

    def _rates_ahead(self) -> DataFrame:
        """Return daily and weekly rates by ``time`` and ``device`` for the 24 hours after the latest reading."""
        span, counters = self.span, self.counters.read()
        devices = counters.select("device").distinct()
        horizon_grid = build_hour_grid(devices, span.following()).withColumn(
            "hour_of_day", hour("time")
        )
        hourly_counters = counters.withColumn(
            "hour_of_day", pmod("hour_of_week", HOURS_PER_DAY)
        )
        is_same_weekday = col("hour_of_week") == clock.calendar_hour_of_week("hour")

        def activation_rate(active_count: Column, period: int) -> Column:
            observed_count = clock.count_seasonal_hours(
                "hour", period, span.first_hour, span.last_hour
            )
            return try_divide(coalesce(F.sum(active_count), lit(0)), observed_count)

        return (
            horizon_grid.join(hourly_counters, ["device", "hour_of_day"], "left")
            .groupBy("time", "device", "hour")
            .agg(
                activation_rate(col("active_hours"), HOURS_PER_DAY).alias(
                    "daily_activation_rate"
                ),
                activation_rate(
                    when(is_same_weekday, col("active_hours")), HOURS_PER_WEEK
                ).alias("weekly_activation_rate"),
            )
            .drop("hour")
        )


class RateForecast(SeasonalRatesJob):
    """Maintain per-device daily and weekly rates and a weekly-rate forecast for 24 hours after the latest reading."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._count(batch_df, batch_id)
        if is_batch_pending(self.forecast, batch_id):
            forecast_df = self._rates_ahead().withColumn(
                "activation_predicted", binarize_rate("weekly_activation_rate")
            )
            self.forecast.replace(forecast_df, batch_id=batch_id)


class ForecastScoringJob(StreamJob):
    """Maintain confusion counts and accuracy per predictor and date. Forecasts and readings may arrive in any order."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.days = self.table("days", clock.epoch_day_to_date("day"))
        self.predictions = self.table("predictions", col("time").cast("date"))
        self.scores = self.table("scores", col("forecast_date"))

    @staticmethod
    def combine(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
        """Union both streams into the job's input. Rows with a null ``predictor`` are readings."""
        predictions = forecasts.select(
            "predictor", "device", "time", "activation_predicted"
        )
        return predictions.unionByName(
            readings.select("device", "time"), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.days, batch_id):
            self.days.upsert(
                build_day_masks(batch_df.filter(col("predictor").isNull())),
                combine_days,
                batch_id=batch_id,
            )
        if is_batch_pending(self.predictions, batch_id):
            batch_counts = _sum_forecast_counts(
                batch_df.filter(has_valid_prediction()).withColumn("forecasts", lit(1))
            )
            self.predictions.upsert(
                batch_counts, _sum_forecast_counts, batch_id=batch_id
            )
        if is_batch_pending(self.scores, batch_id):
            touched_dates = {
                *self.days.properties["touched"],
                *self.predictions.properties["touched"],
            }
            dates = touched_dates.intersection(self.predictions.partitions)
            scores = (
                with_actuals_from_day_masks(
                    self.predictions.read(dates), self.days.read(dates)
                )
                .groupBy("predictor", col("time").cast("date").alias("forecast_date"))
                .agg(*confusion_counts("activation_predicted", "actual", "forecasts"))
            )
            self.scores.replace_partitions(
                scores.withColumn("accuracy", accuracy()), dates, batch_id=batch_id
            )

    def result(self) -> DataFrame:
        return self.scores.read()


def _sum_forecast_counts(predictions: DataFrame) -> DataFrame:
    group_keys = ["predictor", "device", "time", "activation_predicted"]
    return predictions.groupBy(*group_keys).agg(F.sum("forecasts").alias("forecasts"))


class RequestResponseJob(StreamJob):
    """Write one JSON response per request, using weekly rates from a static history of readings."""

    def __init__(self, spark: SparkSession, job_dir: str, readings: DataFrame):
        super().__init__(spark, job_dir)
        activity = PointInTimeActivity.from_readings(readings, known_at=col("time"))
        self.span = activity.span
        self.devices = activity.devices()
        self.seen = activity.by_hour_of_day()
        self.answers = self.table(
            "answers", file_format="json", options=RESPONSE_JSON_OPTIONS
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Retries can arrive at any time, so deduplicate without a watermark. The checkpoint retains every request ID.
        return super().start(stream_df.dropDuplicates(["request_id"]), trigger_interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even a skipped batch, or its request IDs would be missing from the deduplication state.
        requests = materialize(batch_df)
        if is_batch_pending(self.answers, batch_id):
            self.answers.append(self._answer(requests), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.answers.read()

    def _answer(self, requests: DataFrame) -> DataFrame:
        is_known = col("first_known_at").isNotNull()
        requested_devices = explode_requested_devices(requests).join(
            self.devices, "device", "left"
        )
        device_counts = requested_devices.groupBy("request_id").agg(
            count_if(is_known).cast("int").alias("known_devices"),
            count_if(~is_known).cast("int").alias("unknown_devices"),
        )
        # collect_list is bounded: 24 entries per requested device, and the device list already fit in a single row.
        responses = (
            compute_horizon_rates(
                requested_devices.filter(is_known),
                self.seen,
                self.span.first_hour,
                self.span.last_hour,
            )
            .withColumn("activation_predicted", binarize_rate("weekly_activation_rate"))
            .groupBy("request_id")
            .agg(
                to_json(sort_array(collect_list(forecast_entry_struct()))).alias(
                    "answer"
                )
            )
        )
        response_json = when(col("cutoff").isNotNull(), coalesce("answer", lit("[]")))
        return (
            requests.join(device_counts, "request_id", "left")
            .join(responses, "request_id", "left")
            .select(
                "request_id",
                "known_devices",
                "unknown_devices",
                response_json.alias("answer"),
            )
            .fillna(0, ["known_devices", "unknown_devices"])
        )
