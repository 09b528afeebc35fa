"""Distributed running totals and row numbers for groups of any size.

A window partitioned only by the group keys would sort each group in a single task. Instead, rows are range-partitioned
by the sort order and summed within each partition, and the offsets between partitions are computed from one subtotal
per group and partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from roomtide.sources.workspace import materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    small_groups: bool = False,
) -> DataFrame:
    """Add each measure's inclusive running total as ``<name>`` and its group total as ``<name>_total``.

    ``order_by`` must be unique within a group, and group keys must not be null. If ``group_cols`` is empty, all rows
    form one group. Set ``small_groups`` only if every group fits in a single task. It skips range partitioning, so
    input that is already partitioned by group is not shuffled.
    """
    if not group_cols:
        return with_running_totals(
            df.withColumn("_group", lit(0)), ["_group"], order_by, measures
        ).drop("_group")
    if small_groups:
        group_window = Window.partitionBy(*group_cols)
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return df.withColumns(
            {
                name: F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
            | {
                f"{name}_total": F.sum(measure).over(group_window)
                for name, measure in measures.items()
            }
        )
    # Range boundaries are sampled, so checkpoint to ensure that both uses below see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*group_cols, "_range"]

    ranges_window = Window.partitionBy(*group_cols).orderBy("_range")
    prior_ranges_window = ranges_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges_window = ranges_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *range_keys,
            *(
                coalesce(F.sum(name).over(prior_ranges_window), lit(0)).alias(
                    f"_{name}_offset"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(all_ranges_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )

    within_range_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Checkpointing loses the partitioning metadata, and hash partitioning would put several ranges in one task.
    # Use no more partitions than ranges: AQE may coalesce adjacent partitions by count rather than by size.
    num_partitions = max(partitioned_df.rdd.getNumPartitions(), 1)
    return (
        partitioned_df.repartitionById(num_partitions, "_range")
        .withColumns(
            {
                name: F.sum(measure).over(within_range_window)
                for name, measure in measures.items()
            }
        )
        .join(offsets_df.repartitionById(num_partitions, "_range"), range_keys)
        .withColumns({name: col(name) + col(f"_{name}_offset") for name in measures})
        .select(*df.columns, *measures, *(f"{name}_total" for name in measures))
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    small_groups: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``; see :func:`with_running_totals`."""
    return with_running_totals(
        df, group_cols, order_by, {output_col: lit(1)}, small_groups
    ).drop(f"{output_col}_total")


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(output_col), "*"
    )
