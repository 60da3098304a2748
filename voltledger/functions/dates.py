"""Date expressions that are independent of the session time zone.

Month arithmetic uses a *month number*, the count of months since the year 0, so that
consecutive calendar months differ by one.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    pmod,
    shiftright,
    unix_seconds,
    when,
    year,
)

_SECONDS_PER_DAY = 86_400


def month_start(year_col: str = "ref_year", month_col: str = "ref_month") -> Column:
    """Return the first day of the reporting month, or null if the month is outside 1 to 12."""
    return when(col(month_col).between(1, 12), make_date(year_col, month_col, lit(1)))


def to_month_number(year_col: str = "ref_year", month_col: str = "ref_month") -> Column:
    """Convert a year and month to a month number, or null if the month is outside 1 to 12."""
    return when(col(month_col).between(1, 12), col(year_col) * 12 + col(month_col) - 1)


def date_to_month_number(date: Column) -> Column:
    """Convert a date to its month number."""
    return year(date) * 12 + month(date) - 1


def month_number_to_date(month_number: Column) -> Column:
    """Convert a month number to the first day of that month."""
    return make_date((month_number / 12).cast("int"), month_number % 12 + 1, lit(1))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_bitmap_bucket() -> Column:
    """Return the 64-value bitmap bucket of ``ref_month``. Months 1 to 12 share one bucket."""
    return shiftright("ref_month", 6)


def month_bitmask() -> Column:
    """Return the bitmask for ``ref_month`` within its :func:`month_bitmap_bucket`."""
    return call_function("shiftleft", lit(1).cast("long"), pmod("ref_month", lit(64)))
