"""Hour bitmasks: one integer per day, in which bit ``h`` represents hour ``h`` of that day."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    explode,
    expr,
    getbit,
    greatest,
    least,
    length,
    lit,
    sequence,
)

from roomtide.functions.clock import (
    HOURS_PER_DAY,
    ColumnLike,
    as_column,
    day_start_hour,
)

COUNTERS_PER_WORD = 3
COUNTER_BITS = 21


def hour_bit(hour_of_day: ColumnLike) -> Column:
    """Return a mask with only the bit for ``hour_of_day`` set."""
    return call_function("shiftleft", lit(1), as_column(hour_of_day).cast("int"))


def bit_at(mask: ColumnLike, hour_of_day: ColumnLike) -> Column:
    """Return 1 if the bit for ``hour_of_day`` is set, otherwise 0."""
    return getbit(as_column(mask), as_column(hour_of_day).cast("int")).cast("int")


def hour_range_mask(
    day: ColumnLike, first_hour: ColumnLike, last_hour: ColumnLike
) -> Column:
    """Return a mask of the hours of an epoch day that fall between ``first_hour`` and ``last_hour``, inclusive."""

    def mask_before(hour: Column) -> Column:
        return (
            hour_bit(
                least(greatest(hour - day_start_hour(day), lit(0)), lit(HOURS_PER_DAY))
            )
            - 1
        )

    return without(
        mask_before(as_column(last_hour) + 1), mask_before(as_column(first_hour))
    )


def without(mask: ColumnLike, other: ColumnLike) -> Column:
    """Clear the bits of ``mask`` that are set in ``other``."""
    return as_column(mask).bitwiseAND(bitwise_not(as_column(other)))


def last_active_hour(mask: ColumnLike) -> Column:
    """Return the latest hour set in a non-zero mask."""
    return length(F.bin(as_column(mask))) - 1


def first_active_hour(mask: ColumnLike) -> Column:
    """Return the earliest hour set in a non-zero mask."""
    return last_active_hour(as_column(mask).bitwiseAND(-as_column(mask)))


def explode_hours_of_day() -> Column:
    """Generate one row per hour of the day."""
    return explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))


def hour_counts(mask: str) -> Column:
    """Aggregate a group's masks into an array of 24 per-hour counts."""
    return expr(
        f"array({', '.join(f'sum(getbit(`{mask}`, {hour}))' for hour in range(HOURS_PER_DAY))})"
    )


def running_hour_counts(mask: str, window: WindowSpec) -> Column:
    """Compute bit-packed counts for each of the 24 hours over a window of days. Read them with :func:`hour_count_at`.

    Every windowed sum is carried through a sort, so three counters are packed into each integer. Each counter can hold
    more than 5,000 years of daily counts.
    """

    def sum_packed_counters(first_hour: int) -> Column:
        lanes = range(COUNTERS_PER_WORD)
        terms = (
            f"getbit(`{mask}`, {first_hour + lane}) * {1 << lane * COUNTER_BITS}L"
            for lane in lanes
        )
        return expr(f"sum({' + '.join(terms)})").over(window)

    return array(*map(sum_packed_counters, range(0, HOURS_PER_DAY, COUNTERS_PER_WORD)))


def hour_count_at(counts: str, hour_of_day: str) -> Column:
    """Unpack one hour's count from :func:`running_hour_counts`, or return null if the window was empty."""
    word = f"`{counts}`[{hour_of_day} div {COUNTERS_PER_WORD}]"
    lane = f"{hour_of_day} % {COUNTERS_PER_WORD}"
    return expr(
        f"shiftright({word}, {lane} * {COUNTER_BITS}) & {(1 << COUNTER_BITS) - 1}"
    )
