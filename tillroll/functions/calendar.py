"""Date and time expressions for local timestamps, independent of the session time zone."""

import datetime
from collections.abc import Collection

from tillroll.functions.columns import words

# Indexed like Spark's weekday(): 0 is Monday.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
CLOSED_WEEKDAYS = (WEEKDAY_NAMES.index("Saturday"),)
DAYS_PER_WEEK = len(WEEKDAY_NAMES)


def weekday_name(weekday: str) -> str:
    """Return SQL that maps a weekday number to its English name."""
    return f"get(array({words(WEEKDAY_NAMES)}), {weekday})"


def is_on_weekdays(day: str, weekdays: Collection[int]) -> str:
    """Return a SQL predicate for whether the weekday number of the date `day` is in `weekdays`."""
    return (
        f"(weekday({day}) IN ({', '.join(map(str, weekdays))}))"
        if weekdays
        else "false"
    )


def date_literal(day: datetime.date | None) -> str:
    """Return a SQL date literal, or a null date if `day` is None."""
    return f"DATE'{day.isoformat()}'" if day else "cast(NULL AS date)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the wall-clock difference in seconds, including fractional seconds."""
    return f"cast(cast({end} - {start} AS decimal(18, 6)) AS double)"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate `timestamp` to the hour. Avoids date_trunc, which uses the session time zone."""
    return f"(cast(to_date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp})))"
