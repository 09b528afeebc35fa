"""Infer true room occupancy, to provide better labels than "any sensor fired".

Each room is a two-state hidden Markov model (empty or occupied) with 15-minute steps. A working sensor fires with a
detection probability if the room is occupied and with a small false trigger probability if not. A gap between two
firings can thus be explained as occupants sitting still, and an isolated firing that contradicts the other sensors and
the room's usual schedule as a false trigger. Sensors are ignored before their first reading and while dead or stuck.

Spark aggregates sensors per room and quarter-hour, so each room is one time series spanning the history, regardless of
its sensor count. Parameters are then fitted by expectation maximisation (EM), vectorised over many rooms in each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, sequence, struct

from roomtide.functions import clock
from roomtide.functions.clock import (
    DAYS_PER_WEEK,
    EPOCH_DAY_OF_WEEK,
    HOURS_PER_DAY,
    QUARTERS_PER_HOUR,
)
from roomtide.operators.activity import Activity, hours_to_day_masks
from roomtide.operators.facilities import OFFICE_WEEKDAYS
from roomtide.operators.health import detect_fault_intervals
from roomtide.operators.partitioning import repartition_by_keys
from roomtide.operators.visits import aggregate_by_quarter_hour
from roomtide.session import register_pickle_by_value
from roomtide.sources.workspace import materialize

# Beta priors, given as (mean probability per quarter-hour, pseudo-count in quarter-hours).
DETECTION_PRIOR = (0.8, 50)
FALSE_TRIGGER_PRIOR = (0.005, 500)
ARRIVAL_PRIOR = (0.03, 5)
STAYING_PRIOR = (0.75, 5)
# A room has converged once the mean absolute change in its occupancy probabilities per iteration falls below this.
TOLERANCE = 1e-4
QUARTERS_PER_CHUNK = 1_000_000

register_pickle_by_value(__name__)


def infer_presence(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Estimate, per room with readings and hour of the history, the probability of occupancy at any point in the hour.

    ``working_sensors`` counts the sensors that contributed evidence, ``any_firing`` is the raw label, and
    ``is_present`` is 1 where ``presence_probability`` exceeds 0.5.
    """
    rooms = places.select("device", "room_id")
    firings = materialize(
        aggregate_by_quarter_hour(readings)
        .join(rooms, "device")
        .select(
            "device",
            "room_id",
            "quarter",
            clock.floor_div("quarter", QUARTERS_PER_HOUR).alias("hour"),
        )
    )
    activity = Activity.from_days(hours_to_day_masks(firings))
    first_hour = activity.span.first_hour
    hours = activity.span.hours

    fields = ["step", "fired", "trusted", "change"]
    room_series = (
        repartition_by_keys(
            _aggregate_sensor_evidence(firings, activity, rooms), "room_id"
        )
        .withColumn("step", col("quarter") - first_hour * QUARTERS_PER_HOUR)
        .groupBy("room_id")
        .agg(collect_list(struct(*fields)).alias("series"))
        .select("room_id", *(f"series.{field}" for field in fields))
    )

    def infer_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chunk_size = max(QUARTERS_PER_CHUNK // (hours * QUARTERS_PER_HOUR), 1)
            for start in range(0, len(batch), chunk_size):
                yield _infer_room_presence(
                    batch.iloc[start : start + chunk_size], first_hour, hours
                )

    schema = "room_id bigint, hour bigint, working_sensors int, any_firing int, presence_probability double"
    return room_series.mapInPandas(infer_partition, schema).select(
        "room_id",
        clock.hour_start("hour").alias("hour_start"),
        "working_sensors",
        "any_firing",
        "presence_probability",
        (col("presence_probability") > 0.5).cast("int").alias("is_present"),
    )


def _aggregate_sensor_evidence(
    firings: DataFrame, activity: Activity, rooms: DataFrame
) -> DataFrame:
    """Count all firings, firings of working sensors, and the change in working sensors per room and quarter-hour."""
    start = clock.epoch_hour("first_hour")
    faults = materialize(
        detect_fault_intervals(activity).withColumns(
            {"start": start, "end": start + col("hours")}
        )
    )
    stuck_hours = faults.where(col("fault") == "stuck").select(
        "device", "fault", explode(sequence("start", col("end") - 1)).alias("hour")
    )
    firing_events = firings.join(stuck_hours, ["device", "hour"], "left").select(
        "room_id",
        "quarter",
        lit(1).alias("fired"),
        col("fault").isNull().cast("int").alias("trusted"),
    )
    status_changes = (
        firings.groupBy("device")
        .agg(F.min("hour").alias("hour"), lit(1).alias("change"))
        .union(faults.select("device", "start", lit(-1)))
        .union(faults.select("device", "end", lit(1)))
        .where(activity.span.contains("hour"))
        .join(rooms, "device")
        .select("room_id", (col("hour") * QUARTERS_PER_HOUR).alias("quarter"), "change")
    )
    events = firing_events.unionByName(status_changes, allowMissingColumns=True).fillna(
        0
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("fired", "trusted", "change"))
    return events.groupBy("room_id", "quarter").agg(*sum_exprs)


def _infer_room_presence(
    rooms: pd.DataFrame, first_hour: int, hours: int
) -> pd.DataFrame:
    """Fit an HMM per room and return hourly presence probabilities. Arrays have shape (quarter-hours, rooms)."""
    fired, trusted, change = np.zeros((3, hours * QUARTERS_PER_HOUR, len(rooms)))
    indices = np.concatenate(rooms["step"].to_numpy()), np.repeat(
        np.arange(len(rooms)), rooms["step"].map(len)
    )
    for dense, name in ((fired, "fired"), (trusted, "trusted"), (change, "change")):
        dense[indices] = np.concatenate(rooms[name].to_numpy())
    working = change.cumsum(axis=0)

    # Transition probabilities depend on the time slot: the hour of the day and whether it is a workday.
    hour = first_hour + np.arange(hours)
    is_weekend = (
        hour // HOURS_PER_DAY + EPOCH_DAY_OF_WEEK
    ) % DAYS_PER_WEEK >= OFFICE_WEEKDAYS
    time_slot = np.repeat(
        hour % HOURS_PER_DAY + HOURS_PER_DAY * is_weekend, QUARTERS_PER_HOUR
    )

    p_occupied, p_previous, p_joint = _fit_hmms(trusted, working, time_slot)

    def reshape_hourly(values: np.ndarray) -> np.ndarray:
        return values.reshape(hours, QUARTERS_PER_HOUR, len(rooms))

    p_stay_empty = (
        1 - (p_occupied - p_joint) / np.maximum(1 - p_previous, 1e-12)
    ).clip(0, 1)
    p_empty_hour = reshape_hourly(1 - p_occupied)[:, 0] * reshape_hourly(p_stay_empty)[
        :, 1:
    ].prod(axis=1)
    return pd.DataFrame(
        {
            "room_id": np.tile(rooms["room_id"].to_numpy(), hours),
            "hour": np.repeat(hour, len(rooms)),
            "working_sensors": reshape_hourly(working)[:, 0].ravel().astype(np.int32),
            "any_firing": reshape_hourly(fired).any(axis=1).ravel().astype(np.int32),
            "presence_probability": (1 - p_empty_hour).clip(0, 1).round(9).ravel(),
        }
    )


def _fit_hmms(
    trusted: np.ndarray, working: np.ndarray, time_slot: np.ndarray
) -> np.ndarray:
    """Run EM until each room converges, and return the three posteriors from :func:`_forward_backward`."""
    # Initialise by treating every quarter-hour with a trusted firing as occupied.
    p_occupied = (trusted > 0).astype(float)
    p_previous = np.roll(p_occupied, 1, axis=0)
    posteriors = np.stack([p_occupied, p_previous, p_previous * p_occupied])
    pending = np.arange(trusted.shape[1])
    posteriors = _run_em_step(
        posteriors,
        DETECTION_PRIOR[0],
        FALSE_TRIGGER_PRIOR[0],
        trusted,
        working,
        time_slot,
    )
    while len(pending):
        current, fired, sensors = (
            posteriors[..., pending],
            trusted[:, pending],
            working[:, pending],
        )
        p_detection, p_false_trigger = (
            _posterior_mean(prior, (p_state * fired).sum(0), (p_state * sensors).sum(0))
            for prior, p_state in (
                (DETECTION_PRIOR, current[0]),
                (FALSE_TRIGGER_PRIOR, 1 - current[0]),
            )
        )
        posteriors[..., pending] = updated = _run_em_step(
            current, p_detection, p_false_trigger, fired, sensors, time_slot
        )
        pending = pending[np.abs(updated[0] - current[0]).mean(axis=0) >= TOLERANCE]
    return posteriors


def _run_em_step(
    posteriors: np.ndarray,
    p_detection: np.ndarray | float,
    p_false_trigger: np.ndarray | float,
    trusted: np.ndarray,
    working: np.ndarray,
    time_slot: np.ndarray,
) -> np.ndarray:
    """Re-estimate transition probabilities from the posteriors (M-step), then recompute the posteriors (E-step)."""
    p_occupied, p_previous, p_joint = posteriors

    def sum_by_slot(values: np.ndarray) -> np.ndarray:
        return (
            pd.DataFrame(values * (working > 0))
            .groupby(time_slot)
            .transform("sum")
            .to_numpy()
        )

    p_stay = _posterior_mean(
        STAYING_PRIOR, sum_by_slot(p_joint), sum_by_slot(p_previous)
    )
    p_arrival = _posterior_mean(
        ARRIVAL_PRIOR, sum_by_slot(p_occupied - p_joint), sum_by_slot(1 - p_previous)
    )
    log_likelihood_ratio = trusted * np.log(p_detection / p_false_trigger)
    log_likelihood_ratio += (working - trusted) * np.log(
        (1 - p_detection) / (1 - p_false_trigger)
    )
    return np.stack(
        _forward_backward(np.exp(log_likelihood_ratio.clip(-30, 30)), p_arrival, p_stay)
    )


def _posterior_mean(
    prior: tuple[float, int], successes: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    return (prior[0] * prior[1] + successes) / (prior[1] + trials)


def _forward_backward(
    likelihood_ratio: np.ndarray, p_arrival: np.ndarray, p_stay: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the posterior probability of occupancy in each quarter-hour, in the previous one, and in both."""
    filtered = np.empty((len(likelihood_ratio) + 1, likelihood_ratio.shape[1]))
    filtered[0] = p_arrival[0] / (p_arrival[0] + 1 - p_stay[0])
    persistence = p_stay - p_arrival
    for step, ratio in enumerate(likelihood_ratio):
        predicted = p_arrival[step] + persistence[step] * filtered[step]
        weighted = predicted * ratio
        filtered[step + 1] = weighted / (weighted + 1 - predicted)

    predicted = p_arrival + persistence * filtered[:-1]
    given_occupied = filtered[:-1] * p_stay / predicted
    given_empty = filtered[:-1] * (1 - p_stay) / (1 - predicted)
    smoothed = filtered.copy()
    slope = given_occupied - given_empty
    for step in reversed(range(len(likelihood_ratio))):
        smoothed[step] = given_empty[step] + slope[step] * smoothed[step + 1]
    return smoothed[1:], smoothed[:-1], smoothed[1:] * given_occupied
