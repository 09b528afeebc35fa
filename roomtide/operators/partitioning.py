"""Partitioning and join helpers for mitigating data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit

from roomtide.sources.workspace import materialize

MAX_BROADCAST_ROWS = 200_000
# Hash partitioning is balanced only if each task gets at least roughly this many keys.
KEYS_PER_TASK = 8


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``rows`` by ``keys`` into ``spark.sql.shuffle.partitions`` partitions.

    The row count per key must be bounded. The partition count is explicit because adaptive query execution (AQE)
    coalesces partitions by input size, which would leave too few tasks for a step that explodes rows or is expensive
    per row.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def find_skewed_keys(rows: DataFrame, key: str, harmless_rows: int) -> list:
    """Return the values of ``key`` that have more than ``harmless_rows`` rows and would skew :func:`repartition_by_keys`.

    Regardless of key cardinality, fewer than ``KEYS_PER_TASK`` keys per shuffle partition can exceed the threshold.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts_df = rows.groupBy(key).agg(count("*").alias("_rows"))
    skew_threshold = key_counts_df.agg(
        F.sum("_rows") / (num_partitions * KEYS_PER_TASK)
    ).scalar()
    return [
        row[key]
        for row in key_counts_df.filter(
            col("_rows") > greatest(skew_threshold, lit(harmless_rows))
        ).collect()
    ]


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed, to a derived lookup table with few rows per join key.

    AQE's skew join optimisation only applies when both sides read directly from their own shuffle, which is not the
    case after an aggregation on the join keys. ``lookup_df`` is therefore checkpointed first.
    """
    return rows.join(
        materialize(lookup_df), keys if isinstance(keys, str) else list(keys), how
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, an upper bound on the row count, is within ``MAX_BROADCAST_ROWS``.

    Assumes narrow rows. Larger tables are returned unchanged and left to a shuffle join.
    """
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df
