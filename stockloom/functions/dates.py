"""Date expressions for timezone-naive timestamps. All are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    extract,
    lit,
    to_date,
    trunc,
    weekday,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def year_month(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM, e.g. 2025-11."""
    return date_format(to_date(timestamp), "yyyy-MM")


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate a timestamp to the start date of its ``day``, ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    if grain not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"Unknown grain {grain!r}.")
    return to_date(timestamp) if grain == "day" else trunc(to_date(timestamp), grain)


def weekday_number(timestamp: Column | str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return weekday(to_date(timestamp)) + 1


def full_days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour days between two timestamps."""
    return extract(lit("DAY"), end - start).cast("long")


def is_in_date_range(
    timestamp: Column | str, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a date or timestamp is within an inclusive date range. A None bound leaves that end unbounded.

    The column is compared without a cast so that the predicate is pushed down to the Parquet scan.
    """
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    after_start = (
        lit(True) if start_date is None else timestamp >= day_literal(start_date)
    )
    before_end = (
        lit(True)
        if end_date is None
        else timestamp < day_literal(end_date + timedelta(days=1))
    )
    return after_start & before_end


def day_literal(day: date) -> Column:
    """Build a date literal via its ISO string to avoid time zone conversion."""
    return lit(day.isoformat()).cast("date")
