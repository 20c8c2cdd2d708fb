"""Strict date parsing and change detection."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    floor,
    hour,
    last_day,
    lit,
    make_date,
    make_timestamp_ntz,
    minute,
    month,
    quarter,
    when,
    year,
)

# Date format used on pages and in all files: YYYY-MM-DD in ASCII digits.
ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(text: Column) -> Column:
    """Parse text that is exactly a valid YYYY-MM-DD date; return null otherwise.

    A plain cast would also accept padded text, ``2024-1-5``, a trailing time and the year 0.
    """
    return when(text.rlike(rf"\A(?!0000){ISO_DATE}\z"), text.try_cast("date"))


def date_literal(date: dt.date) -> Column:
    """Build a date literal that is independent of the JVM's time zone and calendar."""
    return lit(date.isoformat()).cast("date")


def change_flag(new_date: Column, old_date: Column) -> Column:
    """Return 1 for a first or changed date (earlier or later), else 0. A null new date gives 0."""
    return (new_date.isNotNull() & ~new_date.eqNullSafe(old_date)).cast("int")


def quarter_number(date: Column) -> Column:
    """Return a quarter index that is consecutive across years."""
    return year(date) * 4 + quarter(date) - 1


def quarter_end(quarter_index: Column) -> Column:
    """Return the last day of the quarter with the given :func:`quarter_number`."""
    return last_day(
        make_date(floor(quarter_index / 4), quarter_index % 4 * 3 + 3, lit(1))
    )


def slot_start(ts: Column, minutes: int) -> Column:
    """Truncate a TIMESTAMP_NTZ to the start of its time slot. Slots are aligned to the hour."""
    if minutes < 1 or 60 % minutes:
        raise ValueError(f"slots of {minutes} minutes do not divide an hour")
    start_minute = minute(ts) - minute(ts) % minutes
    return make_timestamp_ntz(
        year(ts), month(ts), day(ts), hour(ts), start_minute, lit(0)
    )
