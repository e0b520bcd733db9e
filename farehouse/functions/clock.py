"""Wall-clock time arithmetic that is independent of the session time zone.

Trip timestamps are `timestamp_ntz`. Spark's `timestampdiff`, `date_trunc` and `date_format` convert
them through the session time zone and shift values in a DST gap, so this module avoids all three.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.schema import DROPOFF, PICKUP

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# English day names, in the order of Spark's `weekday`.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole wall-clock seconds since 1970-01-01 00:00:00."""
    return F.unix_timestamp(timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to `timestamp_ntz`; the inverse of `to_epoch_seconds`."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds.cast(
        "interval second"
    )


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period, such as the hour."""
    seconds = to_epoch_seconds(timestamp)
    return from_epoch_seconds(seconds - F.pmod(seconds, period_seconds))


def trip_seconds() -> Column:
    """Return the signed duration from pickup to dropoff in whole seconds."""
    return F.expr(f"unix_timestamp({DROPOFF}) - unix_timestamp({PICKUP})")


def month_label(name: str) -> Column:
    """Format a date or timestamp column as `yyyy-MM`."""
    return F.expr(f"substring_index(string(date({name})), '-', 2)")


def month_number(name: str) -> Column:
    """Return a sequential month index for a date, timestamp or `yyyy-MM` column."""
    return F.expr(f"year(date({name})) * 12 + month(date({name}))")


def on_dates(name: str, dates: Collection[str]) -> Column:
    """Build a filter for the given `yyyy-MM-dd` dates that supports Parquet predicate pushdown."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"{name} IN ({date_literals})" if dates else "false")


def in_months(name: str, months: Collection[str]) -> Column:
    """Return whether a date column falls in any of the given `yyyy-MM` months."""
    return on_dates(f"trunc({name}, 'month')", [f"{month}-01" for month in months])


def time_of_day(name: str) -> Column:
    """Format a timestamp column as `HH:mm:ss`. An array lookup avoids formatting the date."""
    padded_numbers = ", ".join(f"'{number:02d}'" for number in range(60))
    parts = (
        f"get(array({padded_numbers}), {unit}({name}))"
        for unit in ("hour", "minute", "second")
    )
    return F.expr(" || ':' || ".join(parts))


def day_name(day: Column | str) -> Column:
    """Return the English name of the day of the week, regardless of locale."""
    return F.array(*map(F.lit, DAY_NAMES))[F.weekday(day)]


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= DAY_NAMES.index("Saturday")
