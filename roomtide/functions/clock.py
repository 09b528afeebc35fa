"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Sensor timestamps have no time zone, so every day has 24 hours. Operators therefore use *epoch hours* and *epoch days*,
whole hours and days since 1970-01-01 00:00, and convert them back to timestamps only for output. This module avoids
``date_trunc``, ``date_format`` and ``timestampdiff``: they use the session time zone and are off by an hour around
daylight saving transitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    greatest,
    least,
    lit,
    minute,
    pmod,
    raise_error,
    sequence,
    unix_date,
    when,
    window,
)

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = 168
QUARTERS_PER_HOUR = 4
MINUTES_PER_QUARTER = 15
HORIZON_HOURS = 24

EPOCH = datetime(1970, 1, 1)
# 1970-01-01 was a Thursday; weekdays are numbered from Monday = 0.
EPOCH_DAY_OF_WEEK = 3

ColumnLike = Column | str | int
TimeLike = datetime | date | str


def as_column(value: ColumnLike) -> Column:
    """Convert ``value`` to a Column, treating a string as a column name and a number as a literal."""
    return col(value) if isinstance(value, str) else lit(value)


def as_datetime(moment: TimeLike) -> datetime:
    """A date, datetime or ISO text as a datetime without a zone."""
    parsed = datetime.fromisoformat(str(moment))
    if parsed.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {moment}")
    return parsed


def to_epoch_hour(moment: TimeLike) -> int:
    """Return the epoch hour containing ``moment``."""
    return (as_datetime(moment) - EPOCH) // timedelta(hours=1)


def to_exact_epoch_hour(moment: TimeLike) -> int:
    """Return the epoch hour starting at ``moment``, which must be on an hour boundary."""
    if (as_datetime(moment) - EPOCH) % timedelta(hours=1):
        raise ValueError(f"expected a full hour, got {moment}")
    return to_epoch_hour(moment)


def to_epoch_day(moment: TimeLike) -> int:
    """Return the epoch day containing ``moment``."""
    return (as_datetime(moment) - EPOCH).days


def day_name(day: int) -> str:
    """Format an epoch day as ``yyyy-MM-dd``."""
    return (EPOCH + timedelta(days=day)).date().isoformat()


@dataclass(frozen=True)
class HourRange:
    """An inclusive range of epoch hours, empty if ``last_hour`` is before ``first_hour``."""

    first_hour: int = 0
    last_hour: int = -1

    @classmethod
    def horizon(cls, cutoff: TimeLike, hours: int = HORIZON_HOURS) -> HourRange:
        """Return the forecast horizon, starting at the first hour boundary at or after the cutoff."""
        first_hour = -((EPOCH - as_datetime(cutoff)) // timedelta(hours=1))
        return cls(first_hour, first_hour + hours - 1)

    @property
    def hours(self) -> int:
        return max(self.last_hour - self.first_hour + 1, 0)

    @property
    def first_day(self) -> int:
        return self.first_hour // HOURS_PER_DAY

    @property
    def last_day(self) -> int:
        return self.last_hour // HOURS_PER_DAY

    @property
    def days(self) -> range:
        return range(self.first_day, self.last_day + 1)

    @property
    def origin(self) -> int:
        """The epoch hour at midnight of the first day. Hour slots are offsets from it."""
        return self.first_day * HOURS_PER_DAY

    def following(self, hours: int = HORIZON_HOURS) -> HourRange:
        """Return the range of ``hours`` hours immediately after this one."""
        return HourRange(self.last_hour + 1, self.last_hour + hours)

    def union(self, other: HourRange) -> HourRange:
        """Return the smallest range that covers both ranges."""
        if not self.hours or not other.hours:
            return self if self.hours else other
        return HourRange(
            min(self.first_hour, other.first_hour), max(self.last_hour, other.last_hour)
        )

    def contains(self, hour: ColumnLike) -> Column:
        return as_column(hour).between(self.first_hour, self.last_hour)


def timestamp_ntz_lit(moment: TimeLike) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit(datetime)`` would apply the system time zone."""
    return lit(as_datetime(moment).isoformat(" ")).cast("timestamp_ntz")


def minutes(count: int) -> Column:
    """Create an interval literal of ``count`` minutes."""
    return expr(f"INTERVAL {count:d} MINUTES")


def parse_time(text: ColumnLike) -> Column:
    """Parse a full ISO timestamp as ``timestamp_ntz``. Nulls pass through; invalid input raises in any ANSI mode."""
    text = as_column(text)
    matches_format = text.rlike(r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?\z")
    parse_error = raise_error(concat(lit("unparseable time: "), text))
    return when(
        text.isNotNull(),
        coalesce(when(matches_format, text.try_cast("timestamp_ntz")), parse_error),
    )


def format_hour(time: ColumnLike) -> Column:
    """Format an hour-aligned timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return as_column(time).cast("string")


def floor_div(value: ColumnLike, divisor: int) -> Column:
    """Divide, rounding toward negative infinity. Spark's ``div`` truncates toward zero."""
    return floor(as_column(value) / divisor)


def epoch_day(time: ColumnLike) -> Column:
    return unix_date(as_column(time).cast("date"))


def epoch_hour(time: ColumnLike) -> Column:
    return day_start_hour(epoch_day(time)) + F.hour(time)


def epoch_quarter_hour(time: ColumnLike) -> Column:
    """Return the number of whole 15-minute intervals since the epoch."""
    return epoch_hour(time) * QUARTERS_PER_HOUR + floor_div(
        minute(time), MINUTES_PER_QUARTER
    )


def period_start(time: ColumnLike, duration: str) -> Column:
    """Return the start of the tumbling window of ``duration``, such as ``"1 day"``, that contains ``time``.

    A projection can use only one duration. Unlike the calendar functions, this uses integer arithmetic, which makes it
    the cheapest grouping key for raw readings.
    """
    return window(as_column(time), duration)["start"]


def day_start_hour(day: ColumnLike) -> Column:
    """Return the first epoch hour of an epoch day."""
    return as_column(day).cast("long") * HOURS_PER_DAY


def epoch_hour_to_day(hour: ColumnLike) -> Column:
    return floor_div(hour, HOURS_PER_DAY).cast("int")


def epoch_day_to_date(day: ColumnLike) -> Column:
    return date_from_unix_date(as_column(day).cast("int"))


def weekday(day: ColumnLike) -> Column:
    """Return the day of the week for an epoch day, with Monday = 0."""
    return pmod(as_column(day) + EPOCH_DAY_OF_WEEK, DAYS_PER_WEEK)


def hour_start(hour: ColumnLike) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_ntz_lit(EPOCH) + minutes(60) * as_column(hour)


def quarter_hour_start(quarter: ColumnLike) -> Column:
    return timestamp_ntz_lit(EPOCH) + minutes(MINUTES_PER_QUARTER) * as_column(quarter)


def is_full_hour(time: ColumnLike) -> Column:
    return as_column(time) == hour_start(epoch_hour(time))


def ceil_epoch_hour(time: ColumnLike) -> Column:
    """Return the first epoch hour that starts at or after ``time``."""
    return epoch_hour(time) + (~is_full_hour(time)).cast("int")


def horizon_hours(cutoff: ColumnLike) -> Column:
    """Return an array of the epoch hours to forecast for each cutoff; see :meth:`HourRange.horizon`."""
    return sequence(
        ceil_epoch_hour(cutoff), ceil_epoch_hour(cutoff) + (HORIZON_HOURS - 1)
    )


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    return call_function(
        "div", as_column(end) - as_column(start), expr("INTERVAL 1 MICROSECOND")
    )


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` is before ``start``."""
    return micros_between(start, end) / 1_000_000


def truncate_to_second(time: ColumnLike) -> Column:
    """Truncate ``time`` to whole seconds."""
    subsecond_micros = pmod(micros_between(timestamp_ntz_lit(EPOCH), time), 1_000_000)
    return as_column(time) - expr("INTERVAL 1 MICROSECOND") * subsecond_micros


def calendar_hour_of_week(hour: ColumnLike) -> Column:
    """Return the hour of the week for an epoch hour, from 0 (Monday 00:00) to 167."""
    return pmod(
        as_column(hour) + EPOCH_DAY_OF_WEEK * HOURS_PER_DAY, HOURS_PER_WEEK
    ).cast("int")


def slot_calendar_fields(slot: ColumnLike = "hour_slot") -> dict[str, Column]:
    """Return the calendar features of an hour slot, all relative to the origin rather than to Monday.

    ``week_bucket7`` splits the week into 24 seven-hour buckets, which lets a decision tree split on parts of a day.
    """
    slot = as_column(slot)
    hour_of_week = pmod(slot, HOURS_PER_WEEK)
    fields = {
        "hour_of_day": pmod(slot, HOURS_PER_DAY),
        "hour_of_week": hour_of_week,
        "day_num": floor_div(slot, HOURS_PER_DAY),
        "week_num": floor_div(slot, HOURS_PER_WEEK),
        "day_of_week": floor_div(hour_of_week, HOURS_PER_DAY),
        "week_bucket7": floor_div(hour_of_week, 7),
    }
    return {name: field.cast("int") for name, field in fields.items()}


def count_seasonal_hours(
    hour: ColumnLike, period: int, first: ColumnLike, last: ColumnLike
) -> Column:
    """Count the hours from ``first`` to ``last``, inclusive, whose offset from ``hour`` is a multiple of ``period``.

    This is the denominator of every seasonal rate, so inactive hours can be counted without generating rows for them.
    """
    hour = as_column(hour)
    count = floor_div(as_column(last) - hour, period) - floor_div(
        as_column(first) - 1 - hour, period
    )
    return greatest(count, lit(0))


def count_prior_seasonal_hours(
    hour: ColumnLike, period: int, first: ColumnLike, last: ColumnLike
) -> Column:
    """Like :func:`count_seasonal_hours`, but count only the hours strictly before ``hour``."""
    return count_seasonal_hours(
        hour, period, first, least(as_column(last), as_column(hour) - 1)
    )
