"""Calendar arithmetic on wall-clock timestamps, independent of the session's time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    explode,
    hour,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    trunc,
)


def month_start(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month."""
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Truncate to the first day of the week (Monday)."""
    return trunc(to_date(timestamp), "week")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate to the hour. ``date_trunc`` would shift times in a daylight saving gap."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``; negative if ``end`` is earlier."""
    return datediff(to_date(end), to_date(start))


def explode_date_range(first: date, last: date) -> Column:
    """Generate one row per date from ``first`` to ``last``, inclusive."""
    _validate_date_range(first, last)
    return explode(sequence(lit(first), lit(last)))


def date_range(first: date, last: date) -> list[date]:
    """Return the dates from ``first`` to ``last``, inclusive."""
    _validate_date_range(first, last)
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def _validate_date_range(first: date, last: date) -> None:
    if last < first:
        raise ValueError(f"the period ends on {last}, before it starts on {first}")
