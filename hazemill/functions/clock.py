"""Date and time expressions for timezone-naive timestamps.

Stations share one clock, so nothing here may depend on the session time zone. That rules out
``date_trunc``, ``date_format`` and ``timestampdiff``, which shift times in a daylight-saving gap.
Hours are represented as integers instead, which also makes them cheap window and join keys.

Arguments are column names or SQL expressions.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, expr

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
# The only accepted timestamp format: yyyy-MM-dd HH:mm:ss, with no leading or trailing characters.
_TIME_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: str = "timestamp") -> Column:
    """Parse ``text`` as a timestamp, returning null if its format or value is invalid."""
    # The regex costs a third of a typical scan, so on-the-hour timestamps take a fast path: with
    # this prefix, suffix and length, the cast succeeds only if every inner field has two digits.
    is_on_the_hour = f"""endswith({text}, ':00:00') and octet_length({text}) = 19
        and startswith({text}, '2') and instr({text}, '-') = 5 and contains({text}, ' ')"""
    is_well_formed = f"({is_on_the_hour}) or {text} rlike r'{_TIME_PATTERN}'"
    return expr(f"if({is_well_formed}, try_cast({text} as timestamp_ntz), null)")


def date_of(timestamp: str = "timestamp") -> Column:
    """Return the calendar date of a timestamp."""
    return expr(f"cast({timestamp} as date)")


def epoch_seconds(timestamp: str = "timestamp") -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return expr(f"cast({timestamp} - {_EPOCH} as bigint)")


def interval_to_seconds(interval: Column) -> Column:
    """Convert the interval between two timestamps to fractional seconds."""
    return interval.cast("decimal(19, 6)").cast("double")


def hour_number(timestamp: str = "timestamp") -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return expr(f"unix_date(cast({timestamp} as date)) * 24 + hour({timestamp})")


def hour_start(hour_number: str = "hour_number") -> Column:
    """Return the start timestamp of an epoch hour."""
    return expr(f"{_EPOCH} + make_dt_interval(0, {hour_number})")


def timestamp_at_hour(date: str = "date", hour: str = "hour") -> Column:
    """Build a timestamp from a date and an hour of the day."""
    return hour_start(f"unix_date({date}) * 24 + {hour}")


def epoch_hour_to_date(hour_number: str = "hour_number") -> Column:
    """Return the calendar date of an epoch hour."""
    return expr(f"date_from_unix_date(cast(floor(({hour_number}) / 24) as int))")


def day_of_week(timestamp: str = "timestamp") -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return expr(f"cast(dayofweek({timestamp}) - 1 as bigint)")


def is_weekend(timestamp: str = "timestamp") -> Column:
    """Check whether a timestamp or date falls on a Saturday or Sunday."""
    return expr(f"weekday({timestamp}) >= 5")


def in_hours(hours: Sequence[int], timestamp: str = "timestamp") -> Column:
    """Check whether a timestamp falls in one of the given hours of the day."""
    return expr(f"hour({timestamp})").isin(*hours)


def count_distinct_hours(timestamp: str = "timestamp", where: str = "true") -> Column:
    """Count distinct hours with a row matching ``where``. Each group must cover a single date.

    Hours are tracked in an integer bitmask to avoid the extra shuffle of a distinct count.
    """
    return expr(f"bit_count(bit_or(if({where}, shiftleft(1, hour({timestamp})), 0)))")


def parse_date(text: str) -> dt.date:
    """Parse a ``yyyy-MM-dd`` date, raising ``ValueError`` for any other input."""
    date = dt.date.fromisoformat(text)
    if date.isoformat() != text:
        raise ValueError(f"write the date as yyyy-MM-dd, not {text!r}")
    return date


@dataclass(frozen=True)
class Period:
    """A date range defined by a start date and a number of days."""

    start: dt.date
    days: int

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"a period needs at least one day, not {self.days}")

    @property
    def hours(self) -> int:
        return self.days * 24

    @property
    def last(self) -> dt.date:
        return self.start + dt.timedelta(days=self.days - 1)

    def dates(self) -> Column:
        """Return a generator column that explodes each row into one row per date in the period."""
        dates = f"transform(sequence(0, {self.days - 1}), n -> date'{self.start}' + n)"
        return explode(expr(dates))

    def covers(self, text: str = "timestamp") -> Column:
        """Check whether a timestamp string, assumed to be valid, falls within the period.

        Valid strings sort chronologically, so predicate pushdown can skip Parquet row groups.
        """
        return col(text).between(f"{self.start} 00:00:00", f"{self.last} 23:59:59")
