"""Named splits of the modelling table, each with an exact-size holdout set."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
)

from roomtide.functions.draws import DEFAULT_SEED, random_long
from roomtide.operators.features import KEY_COLUMNS
from roomtide.operators.partitioning import MAX_BROADCAST_ROWS
from roomtide.session import create_small_dataframe
from roomtide.sources.tables import collect_configs

DRAW_BITS = 60
BITS_PER_PASS = 10
# Radix selection stops once each split's holdout boundary is narrowed down to at most this many rows.
MAX_CANDIDATES = 10_000


@dataclass(frozen=True)
class Split:
    """A row filter on an inclusive hour slot range, devices and row type. ``None`` disables a criterion.

    ``devices`` is a list of device names, or a DataFrame of any size with a ``device`` column.
    """

    name: str
    test_perc: float = 0.0
    start_hour: int = 0
    end_hour: int | None = None
    devices: DataFrame | Sequence[str] | None = None
    row_type: str | None = None

    @cached_property
    def listed_devices(self) -> int:
        """The number of entries in ``devices``, or 0 if there is no device filter."""
        if self.devices is None:
            return 0
        return (
            self.devices.count()
            if isinstance(self.devices, DataFrame)
            else len(self.devices)
        )

    def admits(self) -> Column:
        """Build the predicate on hour slot and row type; :func:`select_splits` applies the device filter."""
        predicate = col("hour_slot") >= self.start_hour
        if self.end_hour is not None:
            predicate &= col("hour_slot") <= self.end_hour
        if self.row_type is not None:
            predicate &= col("type") == self.row_type
        return predicate


def parse_split_configs(configs: DataFrame) -> list[Split]:
    """Parse ``split_configs`` without collecting device lists. A null or out-of-range ``test_perc`` becomes 0."""

    def parse_config(config: Row) -> Split:
        test_fraction = config.test_perc
        devices = configs.filter(col("split_name") == config.split_name).select(
            explode("devices").alias("device")
        )
        return Split(
            name=config.split_name,
            test_perc=(
                test_fraction
                if test_fraction is not None and 0 <= test_fraction <= 1
                else 0.0
            ),
            start_hour=config.start_hour or 0,
            end_hour=config.end_hour,
            devices=devices if config.has_list else None,
            row_type=config.row_type,
        )

    return list(
        map(
            parse_config,
            collect_configs(
                configs.withColumn("has_list", isnotnull("devices")).drop("devices")
            ),
        )
    )


def select_splits(rows: DataFrame, splits: Sequence[Split]) -> DataFrame:
    """Emit each row once per matching split, adding ``split_name``. All splits share one scan and one join."""
    device_dfs, name_exprs = [], []
    for split in splits:
        predicate, devices = split.admits(), split.devices
        if devices is not None:
            if not isinstance(devices, DataFrame):
                devices = create_small_dataframe(
                    rows.sparkSession, zip(devices), "device string"
                )
            device_dfs.append(devices.select("device", lit(split.name).alias("name")))
            predicate &= array_contains("_listed_in", split.name)
        name_exprs.append(when(predicate, split.name))
    columns = rows.columns
    if device_dfs:
        device_splits = (
            reduce(DataFrame.union, device_dfs)
            .groupBy("device")
            .agg(collect_set("name").alias("_listed_in"))
        )
        can_broadcast = (
            sum(split.listed_devices for split in splits) <= MAX_BROADCAST_ROWS
        )
        join_type = "inner" if len(device_dfs) == len(splits) else "left"
        rows = rows.join(
            device_splits.hint("broadcast" if can_broadcast else "shuffle_hash"),
            "device",
            join_type,
        )
    if len(splits) == 1:
        return rows.filter(splits[0].admits()).select(
            *columns, lit(splits[0].name).alias("split_name")
        )
    exploded = rows.select(
        *columns, explode(array(*name_exprs).cast("array<string>")).alias("split_name")
    )
    return exploded.filter(col("split_name").isNotNull())


def train_test_split(
    rows: DataFrame, splits: Sequence[Split], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply :func:`select_splits` and add ``is_test`` to flag each split's holdout rows."""
    return select_splits(rows, splits).withColumn(
        "is_test", holdout_flag(rows, splits, seed)
    )


def holdout_flag(
    rows: DataFrame, splits: Sequence[Split], seed: int = DEFAULT_SEED
) -> Column:
    """Build a predicate on ``split_name`` and the key columns that flags each split's holdout rows.

    Of a split's n rows, exactly ``ceil(test_perc * n)`` are held out: those with the smallest seeded random draws.
    Only the boundary row has to be found, so the rows themselves are neither sorted nor shuffled.
    """
    splits = [split for split in splits if split.test_perc > 0]
    draw = shiftrightunsigned(
        random_long(seed, "split_name", *KEY_COLUMNS), 64 - DRAW_BITS
    )
    draws_df = select_splits(rows, splits).withColumn("_draw", draw)
    boundaries = (
        _find_holdout_boundaries(
            draws_df, {split.name: split.test_perc for split in splits}
        )
        if splits
        else {}
    )

    is_holdout = when(col("split_name").isNull(), False)
    for name, (boundary_draw, device, slot) in boundaries.items():
        tie_breaker = (col("device") < device) | (
            (col("device") == device) & (col("hour_slot") <= slot)
        )
        is_holdout = is_holdout.when(
            col("split_name") == name, draw < boundary_draw + tie_breaker.cast("long")
        )
    return is_holdout.otherwise(False)


def _find_holdout_boundaries(
    draws_df: DataFrame, test_fractions: Mapping[str, float]
) -> dict[str, tuple]:
    """Find the draw and keys of each split's last holdout row using radix selection.

    Each pass buckets the remaining candidates by the next bits of their draw and keeps the bucket containing the target
    rank. The driver collects at most ``2 ** BITS_PER_PASS`` counts per split and pass, then ``MAX_CANDIDATES`` rows
    per split.
    """
    target_ranks: dict[str, int] = {}
    candidates = draws_df
    for shift in range(DRAW_BITS - BITS_PER_PASS, -1, -BITS_PER_PASS):
        bucket = shiftright("_draw", shift)
        histograms = _collect_by_split(candidates.groupBy("split_name", bucket).count())
        in_target_bucket = lit(False)
        max_bucket_size = 0
        for name, histogram in histograms.items():
            target_ranks.setdefault(
                name,
                math.ceil(test_fractions[name] * sum(count for _, count in histogram)),
            )
            for bucket_id, count in histogram:
                if target_ranks[name] <= count:
                    in_target_bucket |= (col("split_name") == name) & (
                        bucket == bucket_id
                    )
                    max_bucket_size = max(max_bucket_size, count)
                    break
                target_ranks[name] -= count
        candidates = draws_df.filter(in_target_bucket)
        if max_bucket_size <= MAX_CANDIDATES:
            candidates_by_split = _collect_by_split(
                candidates.select("split_name", "_draw", *KEY_COLUMNS)
            )
            return {
                name: rows[target_ranks[name] - 1]
                for name, rows in candidates_by_split.items()
            }
    raise ValueError(f"cannot draw a holdout: the rows are not unique by {KEY_COLUMNS}")


def _collect_by_split(rows: DataFrame) -> dict[str, list[tuple]]:
    grouped = defaultdict(list)
    for name, *values in sorted(rows.collect()):
        grouped[name].append(tuple(values))
    return grouped
