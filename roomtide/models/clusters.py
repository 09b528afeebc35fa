"""Cluster devices by weekly usage profile so that similar rooms can share a schedule."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    map_from_entries,
    struct,
    transform,
    zip_with,
)

from roomtide.functions import clock, masks
from roomtide.functions.clock import (
    DAYS_PER_WEEK,
    EPOCH_DAY_OF_WEEK,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
)
from roomtide.functions.draws import DEFAULT_SEED
from roomtide.operators.activity import Activity
from roomtide.operators.partitioning import broadcast_if_small, repartition_by_keys
from roomtide.operators.ranking import top_n_rows
from roomtide.sources.workspace import materialize

MAX_KMEANS_ATTEMPTS = 10


@dataclass(frozen=True)
class UsageClusters:
    """The result of clustering devices by weekly usage profile.

    ``members`` holds each device's cluster and squared distance to the centroid. ``means`` holds the centroids.
    """

    members: DataFrame
    means: DataFrame


def compute_weekly_profiles(activity: Activity) -> DataFrame:
    """Return each device's ``active_hours`` and weekly ``profile``.

    The profile is the activation rate for each of the 168 hours of the week, starting Monday 00:00.
    """
    weekday_counts = (
        repartition_by_keys(activity.days, "device")
        .groupBy("device", clock.weekday("day").alias("weekday"))
        .agg(
            masks.hour_counts("active_mask").alias("counts"),
            F.sum(bit_count("active_mask")).alias("active"),
        )
    )
    device_counts = weekday_counts.groupBy("device").agg(
        F.sum("active").alias("active_hours"),
        map_from_entries(collect_list(struct("weekday", "counts"))).alias("by_weekday"),
    )
    zero_counts = array_repeat(lit(0), HOURS_PER_DAY)
    counts = concat(
        *(coalesce(col("by_weekday")[day], zero_counts) for day in range(DAYS_PER_WEEK))
    )

    def activation_rate(count: Column, hour_of_week: Column) -> Column:
        hour = hour_of_week - EPOCH_DAY_OF_WEEK * HOURS_PER_DAY
        observed = clock.count_seasonal_hours(
            hour, HOURS_PER_WEEK, activity.span.first_hour, activity.span.last_hour
        )
        return count / greatest(observed, lit(1))

    return device_counts.select(
        "device", "active_hours", transform(counts, activation_rate).alias("profile")
    )


def fit_usage_clusters(
    activity: Activity, num_clusters: int = 5, seed: int = DEFAULT_SEED
) -> UsageClusters:
    """Group devices into ``num_clusters`` non-empty k-means clusters, capped at the number of distinct profiles."""
    devices = materialize(compute_weekly_profiles(activity))
    profiles = materialize(
        devices.groupBy("profile").agg(F.count("*").alias("devices"))
    )
    assignments = _assign_clusters(
        profiles.withColumn("features", array_to_vector("profile")), num_clusters, seed
    )
    centroids = materialize(
        assignments.groupBy("cluster_no").agg(
            F.sum("devices").alias("devices"),
            vector_to_array(Summarizer.mean(col("features"), col("devices"))).alias(
                "mean_profile"
            ),
        )
    )
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda rate, mean: (rate - mean) * (rate - mean)
    )
    members = (
        devices.join(assignments.select("profile", "cluster_no"), "profile")
        .join(
            broadcast_if_small(centroids, num_clusters * HOURS_PER_WEEK), "cluster_no"
        )
        .withColumn(
            "distance", aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        )
    )
    return UsageClusters(
        members.select("device", "active_hours", "cluster_no", "distance"), centroids
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if profiles.count() <= num_clusters:
        return top_n_rows(profiles, ["profile"], num_clusters, "place").withColumn(
            "cluster_no", col("place") - 1
        )
    profiles = repartition_by_keys(profiles, "profile").sortWithinPartitions("profile")
    # k-means can initialise too few centroids or end with an empty cluster, so retry with a new seed and more steps.
    for attempt in range(MAX_KMEANS_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            weightCol="devices",
            predictionCol="cluster_no",
            initSteps=2 + 3 * attempt,
            tol=0.0,
            maxIter=100,
            seed=seed + attempt,
        )
        assignments = materialize(kmeans.fit(profiles).transform(profiles))
        if assignments.select("cluster_no").distinct().count() == num_clusters:
            return assignments
    raise RuntimeError(
        f"k-means left a cluster empty in each of {MAX_KMEANS_ATTEMPTS} starts"
    )
