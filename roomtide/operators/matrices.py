"""Build activity matrices for per-device usage heat maps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    col,
    collect_list,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
)

from roomtide.functions import masks
from roomtide.functions.clock import DAYS_PER_WEEK, HOURS_PER_DAY
from roomtide.operators.activity import Activity


@dataclass(frozen=True)
class Period:
    """The time span of one matrix column. Periods are numbered from the first day of the history."""

    name: str
    days: int

    @property
    def row_name(self) -> str:
        return f"hour_of_{self.name}"

    def column_names(self, activity: Activity) -> list[str]:
        return [
            f"{self.name}_{index}"
            for index in range(len(activity.span.days[:: self.days]))
        ]


DAY = Period("day", 1)
WEEK = Period("week", DAYS_PER_WEEK)


def build_activity_matrix(activity: Activity, period: Period) -> DataFrame:
    """Build one row per device and hour of the period, with an array (``days`` or ``weeks``) of one value per period.

    An element is 1 if the hour was active, 0 if it was inactive and null if it is outside the history.
    """
    day_of_period = pmod(col("day") - activity.span.first_day, period.days)
    hourly_masks_df = (
        activity.calendar()
        .groupBy("device", day_of_period.alias("day_of_period"))
        .agg(
            sort_array(
                collect_list(struct("day", "active_mask", "observed_mask"))
            ).alias("strip"),
            bit_or("observed_mask").alias("observed_mask"),
        )
        .withColumn("hour", masks.explode_hours_of_day())
        .filter(masks.bit_at("observed_mask", "hour") == 1)
    )

    def get_cell_value(_: Column, index: Column) -> Column:
        day_masks = get("strip", index)
        return when(
            masks.bit_at(day_masks["observed_mask"], "hour") == 1,
            masks.bit_at(day_masks["active_mask"], "hour"),
        )

    placeholders = array_repeat(lit(0), len(period.column_names(activity)))
    return hourly_masks_df.select(
        "device",
        (col("day_of_period") * HOURS_PER_DAY + col("hour")).alias(period.row_name),
        transform(placeholders, get_cell_value).alias(f"{period.name}s"),
    )


def pivot_to_wide(
    matrix_df: DataFrame, activity: Activity, period: Period
) -> DataFrame:
    """Expand the matrix's array column into one column per period."""
    period_exprs = (
        f"{period.name}s[{index}] AS {name}"
        for index, name in enumerate(period.column_names(activity))
    )
    return matrix_df.selectExpr("device", period.row_name, *period_exprs)
