"""The persisted feature table and its incremental update for late-arriving readings."""

from __future__ import annotations

from dataclasses import astuple
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from roomtide.functions import clock, masks
from roomtide.functions.clock import DAYS_PER_WEEK, TimeLike, HourRange
from roomtide.operators.activity import (
    Activity,
    build_day_masks,
    combine_days,
    hours_to_day_masks,
    filter_valid_readings,
)
from roomtide.operators.features import (
    LABEL,
    MODELLING_COLUMNS,
    SEASONAL_RATES,
    build_features,
)
from roomtide.sources.versioned import VersionedTable
from roomtide.sources.workspace import materialize

CHANGE_DETECTION_COLUMNS = (
    LABEL,
    "is_active_yesterday",
    "is_active_last_week",
    *SEASONAL_RATES,
)


class FeatureTable:
    """The feature table for one cutoff, partitioned by week."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, partition=col("week_num"), rebalance=False
        )

    @property
    def exists(self) -> bool:
        return self._table.exists

    @property
    def span(self) -> HourRange:
        """The hour range of the stored history. Hour slots are offsets from its origin."""
        return HourRange(*self._table.properties["span"])

    def read(self) -> DataFrame:
        return self._table.read()

    def timed_rows(self) -> DataFrame:
        """Read the table, adding the epoch ``hour`` and its start timestamp, ``time``."""
        df = self.read().withColumn("hour", col("hour_slot") + self.span.origin)
        return df.withColumn("time", clock.hour_start("hour"))

    def build(self, readings: DataFrame, cutoff: TimeLike) -> FeatureTable:
        """Overwrite the table with features built from ``readings``."""
        activity = Activity.from_readings(readings, cutoff)
        features = build_features(activity, HourRange.horizon(cutoff)).select(
            *MODELLING_COLUMNS
        )
        self._table.replace(features, cutoff=str(cutoff), span=astuple(activity.span))
        return self

    def apply_late_readings(self, late_readings: DataFrame) -> DataFrame:
        """Merge late-arriving readings into the table and return the rows whose own device history changed.

        The table ends up as if the readings had arrived on time. Earlier activity is reconstructed from the stored
        labels, so the original readings are not reread. Features depend only on past data, so weekly partitions before
        the first change are not rewritten. The update is idempotent.
        """
        cutoff = self._table.properties["cutoff"]
        old_span = self.span
        old_features = self.timed_rows()
        horizon = HourRange.horizon(cutoff)
        old_days = materialize(hours_to_day_masks(old_features, active=col(LABEL) == 1))
        late_days = materialize(
            build_day_masks(filter_valid_readings(late_readings, cutoff))
        )
        merged_days = materialize(combine_days(old_days.unionByName(late_days)))
        activity = Activity(
            merged_days, old_span.union(Activity.span_of(late_days))
        ).before(horizon.first_hour)

        first_day = _first_affected_day(old_days, late_days, old_span, activity.span)
        features = build_features(activity, horizon)
        if first_day is None:
            return _detect_changes(features.limit(0), old_features)
        first_week = (first_day - activity.span.first_day) // DAYS_PER_WEEK
        last_week = (horizon.last_day - activity.span.first_day) // DAYS_PER_WEEK
        features = features.filter(
            col("day") >= activity.span.first_day + first_week * DAYS_PER_WEEK
        )
        self._table.replace_partitions(
            features.select(*MODELLING_COLUMNS),
            map(str, range(first_week, last_week + 1)),
            span=astuple(activity.span),
        )

        snapshots = [self.timed_rows(), old_features]
        snapshots = [
            df.filter(col("hour") >= clock.day_start_hour(first_day))
            for df in snapshots
        ]
        if activity.span == old_span:
            snapshots = [
                df.join(late_days.select("device").distinct(), "device")
                for df in snapshots
            ]
        return materialize(_detect_changes(*snapshots))


def _first_affected_day(
    old_days: DataFrame, late_days: DataFrame, old_span: HourRange, new_span: HourRange
) -> int | None:
    """Return the first changed day, if any. A new device or an earlier start changes fleet-wide rates on all days."""
    if (
        new_span.first_hour != old_span.first_hour
        or not late_days.join(old_days, "device", "left_anti").isEmpty()
    ):
        return new_span.first_day
    old_masks = old_days.withColumnRenamed("active_mask", "known_mask")
    has_new_hours = masks.without("active_mask", coalesce("known_mask", lit(0))) != 0
    first_day = (
        late_days.join(old_masks, ["device", "day"], "left")
        .filter(has_new_hours)
        .agg(F.min("day"))
        .first()[0]
    )
    return (
        first_day
        if new_span.last_hour == old_span.last_hour
        else min(first_day, old_span.last_day)
    )


def _detect_changes(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    old_values = old_df.select(
        "device", "time", struct(*CHANGE_DETECTION_COLUMNS).alias("old")
    )
    is_unchanged = reduce(
        and_,
        (col(name).eqNullSafe(col("old")[name]) for name in CHANGE_DETECTION_COLUMNS),
    )
    return (
        new_df.join(old_values, ["device", "time"], "left")
        .filter(col("old").isNull() | ~is_unchanged)
        .select(
            "device",
            "time",
            when(col("old").isNull(), "inserted")
            .otherwise("updated")
            .alias("merge_state"),
            col("old")[LABEL].alias("was_active"),
            *CHANGE_DETECTION_COLUMNS,
        )
    )
