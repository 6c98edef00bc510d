"""Calendar features of an epoch-millisecond event time, always in UTC.

The arithmetic works on the long value directly, so results do not depend on
the session time zone and the expressions fold into generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskline.config import DAY_MS, HOUR_MS

#: 0001-01-01 and the last millisecond of 9999-12-31, in UTC.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def utc_day_number(ms: Column) -> Column:
    """Days since 1970-01-01 of an epoch-ms instant (floor, also before 1970)."""
    return F.floor(ms / F.lit(DAY_MS))


def has_date(ms: Column) -> Column:
    """Whether an epoch-ms instant lies in the years 1 to 9999; null has no date."""
    return F.coalesce(ms.between(FIRST_MS, LAST_MS), F.lit(False))


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-ms instant; null outside the years 1 to 9999."""
    return F.date_from_unix_date(F.when(has_date(ms), utc_day_number(ms)).cast("int"))


def hour_of_day(ms: Column) -> Column:
    """Hour 0-23 of an epoch-ms instant in UTC; null stays null."""
    return (F.pmod(ms, F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")


def day_of_week(ms: Column) -> Column:
    """Weekday of an epoch-ms instant in UTC, Sunday = 0 to Saturday = 6.

    1970-01-01 was a Thursday, weekday 4.
    """
    return F.pmod(utc_day_number(ms) + F.lit(4), F.lit(7)).cast("int")


def processing_hour() -> Column:
    """Hour of the job's wall clock when the row is processed, in UTC."""
    return hour_of_day(F.unix_millis(F.current_timestamp()))


def processing_day_of_week() -> Column:
    """Weekday (Sunday = 0) of the job's wall clock when processed, in UTC."""
    return day_of_week(F.unix_millis(F.current_timestamp()))
