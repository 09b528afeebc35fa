"""Interpretable linear models: logistic regression for occupancy and linear regression for activity level."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log1p,
    pmod,
    when,
)

from roomtide.functions import clock
from roomtide.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK, TimeLike, HourRange
from roomtide.models.classifier import (
    to_weighted_labels,
    assemble_features,
    count_labels_by_group,
    repartition_deterministically,
    filter_training_rows,
)
from roomtide.operators.activity import Activity, filter_valid_readings
from roomtide.operators.facilities import OFFICE_WEEKDAYS
from roomtide.operators.features import LAG_FEATURES, SEASONAL_RATES, build_features
from roomtide.operators.gaps import fill_gaps
from roomtide.operators.panel import hourly_rollup
from roomtide.session import create_small_dataframe
from roomtide.sources.workspace import materialize

LEVEL_FEATURES = ("baseline_level", "similar_days_level", "recent_days_level")
# Round coefficients because floating-point summation order across tasks affects their last digits.
COEFFICIENT_DECIMALS = 6


def logistic_rate_model(
    activity: Activity,
    features: Sequence[str] = (*LAG_FEATURES, *SEASONAL_RATES),
    l2_penalty: float = 0.0005,
) -> DataFrame:
    """Return the coefficients that minimise the mean log loss plus ``l2_penalty`` times the sum of squared weights.

    Features are neither scaled nor binned. Rates are computed over only a few days, so duplicate rows are common and
    the solver runs on distinct rows weighted by count. The coefficients are null unless both classes are present.
    """
    label_counts = materialize(
        count_labels_by_group(
            filter_training_rows(build_features(activity, features=features), features),
            features,
        )
    )
    num_groups, num_rows, num_positives = label_counts.selectExpr(
        "count(*)", "sum(positives + negatives)", "sum(positives)"
    ).first()
    coefficients = [None] * (len(features) + 1)
    if num_groups and 0 < num_positives < num_rows:
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-10,
            maxIter=1000,
        )
        model = estimator.fit(
            assemble_features(
                to_weighted_labels(
                    repartition_deterministically(label_counts, features)
                ),
                features,
            )
        )
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    return create_small_dataframe(
        label_counts.sparkSession,
        [
            (term, value, num_rows or 0)
            for term, value in zip(["intercept", *features], coefficients)
        ],
        "term string, coefficient double, train_rows bigint",
    )


def activity_level_forecast(readings: DataFrame, cutoff: TimeLike) -> DataFrame:
    """Forecast each device's activity level, ``ln(1 + readings)``, for the 24 hours from the cut-off.

    A linear regression pooled over all devices combines three means of a device's past levels at the same hour: on the
    same weekday (``baseline_level``), on all similar days (workdays or weekends), and on the last five similar days.
    """
    horizon = HourRange.horizon(cutoff)
    rollup = materialize(
        hourly_rollup(filter_valid_readings(readings, cutoff)).select(
            "device", "hour", "readings"
        )
    )
    first_hour, last_hour = rollup.agg(F.min("hour"), F.max("hour")).first()
    span = (
        HourRange()
        if first_hour is None
        else HourRange(first_hour, min(last_hour, horizon.first_hour - 1))
    )
    features_df = _level_features(rollup, span, horizon).filter(
        (col("hour") >= span.first_hour + HOURS_PER_WEEK) | horizon.contains("hour")
    )

    # In a single pass, aggregate the history into the normal equation sums while keeping each horizon row separate.
    terms = ["1D", *LEVEL_FEATURES]
    cross_products = array(
        *(expr(f"sum({a} * {b})") for a in terms for b in [*terms, "level"])
    )
    in_horizon = horizon.contains("hour")
    group_keys = [
        when(in_horizon, col(name)).alias(name)
        for name in ("device", "hour", *LEVEL_FEATURES)
    ]
    summary = materialize(
        features_df.groupBy(*group_keys).agg(cross_products.alias("products"))
    )

    predicted = col("baseline_level")
    if history_sums := summary.filter(col("device").isNull()).first():
        equations = np.reshape(history_sums.products, (len(terms), -1))
        weights = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-9)[
            0
        ].round(COEFFICIENT_DECIMALS)
        predicted = greatest(
            sum(weight * expr(term) for weight, term in zip(weights.tolist(), terms)),
            lit(0.0),
        )
    return summary.filter(col("device").isNotNull()).select(
        clock.hour_start("hour").alias("time"),
        "device",
        "baseline_level",
        predicted.alias("predicted_level"),
    )


def _level_features(
    rollup: DataFrame, span: HourRange, horizon: HourRange
) -> DataFrame:
    horizon_hours = range(horizon.first_hour, horizon.last_hour + 1)
    reading_count = when(col("hour") == col("source_step"), col("readings")).otherwise(
        0
    )
    hourly_df = fill_gaps(
        rollup, "device", "hour", span.first_hour, span.last_hour, horizon_hours
    ).select(
        "device",
        "hour",
        when(span.contains("hour"), log1p(reading_count)).alias("level"),
        pmod("hour", HOURS_PER_DAY).alias("hour_of_day"),
        clock.weekday(clock.epoch_hour_to_day("hour")).alias("weekday"),
    )
    preceding = (Window.unboundedPreceding, -1)
    same_weekday = Window.partitionBy("device", "hour_of_day", "weekday").orderBy(
        "hour"
    )
    similar_days = Window.partitionBy("device", "hour_of_day", "is_workday").orderBy(
        "hour"
    )
    windows = (
        same_weekday.rowsBetween(*preceding),
        similar_days.rowsBetween(*preceding),
        similar_days.rowsBetween(-5, -1),
    )
    return hourly_df.withColumn(
        "is_workday", col("weekday") < OFFICE_WEEKDAYS
    ).withColumns(
        {
            name: coalesce(avg("level").over(window), lit(0.0))
            for name, window in zip(LEVEL_FEATURES, windows)
        }
    )
