"""Date arithmetic that is independent of the session time zone.

Event times are wall-clock values (`timestamp_ntz`). Load times are instants (`timestamp`), interpreted in UTC.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName, as_column


def day_of(time: ColumnOrName) -> Column:
    """Return the date of a wall-clock timestamp."""
    return as_column(time).cast("date")


def week_of(time: ColumnOrName) -> Column:
    """Truncate a wall-clock timestamp to the Monday that starts its week."""
    return F.trunc(day_of(time), "week")


def month_of(time: ColumnOrName) -> Column:
    """Truncate a wall-clock timestamp to the first day of its month."""
    return F.trunc(day_of(time), "month")


def utc_clock(instant: ColumnOrName) -> Column:
    """Convert an instant to a `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days between two wall-clock timestamps, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start))


def age_in_years(birth_date: ColumnOrName, as_of: date) -> Column:
    """Return the age reached in the year of `as_of`, whether or not the birthday has passed."""
    return (as_of.year - F.year(birth_date)).cast("long")
