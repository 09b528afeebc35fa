"""Train on activity history and forecast each device's next 24 hours."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.ml import Predictor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from roomtide.functions import clock
from roomtide.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK, TimeLike, HourRange
from roomtide.models.classifier import (
    DEFAULT_FEATURES,
    MAX_TRAINING_ROWS,
    OccupancyModel,
    TrainingSet,
    filter_training_rows,
)
from roomtide.operators.activity import Activity
from roomtide.operators.features import (
    build_features,
    build_horizon_features,
    build_checkpointed_features,
    filter_horizon_rows,
)
from roomtide.operators.partitioning import skew_safe_join
from roomtide.operators.requests import (
    PointInTimeActivity,
    forecast_entry_struct,
    compute_horizon_rates,
    explode_requested_devices,
)
from roomtide.sources.workspace import materialize


@dataclass(frozen=True)
class Forecaster:
    """A fitted model and the epoch hour that its calendar features are relative to."""

    model: OccupancyModel
    origin: int

    @classmethod
    def fit(
        cls,
        activity: Activity,
        classifier: Predictor | None = None,
        max_rows: int = MAX_TRAINING_ROWS,
        rows: DataFrame | None = None,
    ) -> Forecaster:
        """Fit on the default features. Pass ``rows`` to reuse feature rows already built for this activity.

        Raises ``EmptyTrainingSetError`` unless the history is longer than a week.
        """
        rows = filter_training_rows(
            build_features(activity, features=DEFAULT_FEATURES)
            if rows is None
            else rows
        )
        # The training rows are exactly the hours that have a weekly rate.
        totals = activity.device_totals(
            HourRange(
                activity.span.first_hour + HOURS_PER_WEEK, activity.span.last_hour
            )
        )
        training = TrainingSet.from_rows(rows, max_rows=max_rows, device_totals=totals)
        return cls(training.fit(classifier), activity.span.origin)

    def forecast(self, activity: Activity, horizon: HourRange) -> DataFrame:
        """The feature rows of ``horizon`` with ``probability`` and ``activation_predicted``."""
        return self.predict(
            build_horizon_features(activity, horizon, self.model.encoding.features)
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Score rows that have a ``device``, a ``time`` and the model's history features."""
        return self.model.predict(self.on_own_axis(rows))

    def on_own_axis(self, rows: DataFrame) -> DataFrame:
        """Recompute ``hour_slot`` and the calendar features relative to the model's origin.

        This keeps the hour of the week consistent with training, regardless of when the input history starts.
        """
        return rows.withColumn(
            "hour_slot", clock.epoch_hour("time") - self.origin
        ).withColumns(clock.slot_calendar_fields())

    def save(self, spark: SparkSession, path: str, **notes: Any) -> None:
        """Save the classifier with its encoding, feature list and origin."""
        self.model.save(
            spark, path, origin=clock.day_name(self.origin // HOURS_PER_DAY), **notes
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forecaster:
        model, metadata = OccupancyModel.load(spark, path)
        return cls(model, clock.to_exact_epoch_hour(metadata["origin"]))


def forecast(
    readings: DataFrame, cutoff: TimeLike, classifier: Predictor | None = None
) -> DataFrame:
    """Fit on the readings up to ``cutoff`` and forecast the next 24 hours for every device."""
    activity = Activity.from_readings(readings, cutoff)
    horizon = HourRange.horizon(cutoff)
    features_df = build_checkpointed_features(activity, horizon, DEFAULT_FEATURES)
    predictions = Forecaster.fit(activity, classifier, rows=features_df).predict(
        filter_horizon_rows(features_df, horizon)
    )
    return predictions.select("time", "device", "probability", "activation_predicted")


def answer_requests(
    requests: DataFrame,
    readings: DataFrame,
    model_cutoff: TimeLike,
    classifier: Predictor | None = None,
) -> DataFrame:
    """Score requests with one model fitted at ``model_cutoff``, using features as of each request's cut-off.

    Returns one row per request and device. ``status`` is ``bad_cutoff`` if the cut-off is null or before the model's
    (which would leak future data), ``unknown_device`` if the device has no readings by the cut-off, and otherwise
    ``ok``, with 24 ``predictions`` starting at ``first_hour``.
    """
    history = PointInTimeActivity.from_readings(readings, known_at=col("time"))
    forecaster = Forecaster.fit(history.activity(model_cutoff), classifier)
    status = (
        when(is_rejected_request(model_cutoff), "bad_cutoff")
        .when(col("first_known_at") <= col("cutoff"), "ok")
        .otherwise("unknown_device")
    )
    device_requests = explode_requested_devices(requests).join(
        history.devices(), "device", "left"
    )
    device_requests = materialize(
        device_requests.select("request_id", "device", "cutoff", status.alias("status"))
    )

    # Deduplicate on device and cut-off so that each pair is scored only once.
    valid_keys = history.with_history_end(
        device_requests.filter(col("status") == "ok")
        .select("device", "cutoff")
        .distinct()
    )
    features_df = compute_horizon_rates(
        valid_keys, history.by_hour_of_day(), history.span.first_hour, "last_hour"
    )
    sorted_predictions = sort_array(
        collect_list(struct("time", "activation_predicted"))
    )
    forecasts = (
        forecaster.predict(features_df)
        .groupBy("device", "cutoff")
        .agg(
            F.min("time").alias("first_hour"),
            sorted_predictions["activation_predicted"].alias("predictions"),
        )
    )
    responses = skew_safe_join(device_requests, forecasts, ["device", "cutoff"], "left")
    return responses.select(
        "request_id", "device", "status", "first_hour", "predictions"
    )


def is_rejected_request(model_cutoff: TimeLike) -> Column:
    """Return whether a request's cut-off is null or earlier than ``model_cutoff``."""
    return col("cutoff").isNull() | (
        col("cutoff") < clock.timestamp_ntz_lit(model_cutoff)
    )


def build_response_documents(
    requests: DataFrame, responses: DataFrame, model_cutoff: TimeLike
) -> DataFrame:
    """Build one document per request with its status, unknown devices, and forecast sorted by time and device.

    Document size is bounded: it holds 24 entries per device in the request's list, which already fit in a single row.
    """
    entries = responses.select(
        "*", posexplode_outer("predictions").alias("lead", "activation_predicted")
    )
    entries = entries.withColumn(
        "time", clock.hour_start(clock.epoch_hour("first_hour") + col("lead"))
    )
    array_fields = {
        "unknown_devices": when(col("status") == "unknown_device", col("device")),
        "forecast": when(col("status") == "ok", forecast_entry_struct()),
    }
    payloads = entries.groupBy("request_id").agg(
        *(
            sort_array(collect_list(element)).alias(name)
            for name, element in array_fields.items()
        )
    )
    return (
        requests.select(
            "request_id",
            when(is_rejected_request(model_cutoff), "bad_cutoff")
            .otherwise("ok")
            .alias("status"),
        )
        .distinct()
        .join(payloads, "request_id", "left")
        .withColumns({name: coalesce(name, array()) for name in array_fields})
    )
