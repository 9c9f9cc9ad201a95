"""UTC calendar fields derived from epoch milliseconds.

No expression uses a timezone-aware timestamp, so results are independent of the session time zone. Values
outside the timestamp range return null instead of failing the job.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

_MAX_EPOCH_MS = (2**63 - 1) // 1000


def midnight_ms(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def utc_timestamp(ms: Column) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ, preserving millisecond precision."""
    return F.timestamp_add(
        "MILLISECOND",
        _null_if_out_of_range(ms),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def utc_date(ms: Column) -> Column:
    return F.date_from_unix_date(
        floor_div(_null_if_out_of_range(ms), DAY_MS).cast("int")
    )


def week_start(ms: Column) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(utc_date(ms), "week")


def month_start(ms: Column) -> Column:
    return F.trunc(utc_date(ms), "month")


def hour_start(ms: Column) -> Column:
    """Return the timestamp truncated to the hour, as a TIMESTAMP_NTZ."""
    return utc_timestamp(_null_if_out_of_range(ms) - F.pmod(ms, F.lit(HOUR_MS)))


def epoch_hour(ms: Column) -> Column:
    """Return the number of whole hours since the epoch."""
    return floor_div(ms, HOUR_MS)


def hour_of_day(ms: Column) -> Column:
    return (F.pmod(_null_if_out_of_range(ms), F.lit(DAY_MS)) / HOUR_MS).cast("int")


def weekday(ms: Column) -> Column:
    """Return the day of the week, where Monday is 0 and Sunday is 6."""
    return F.weekday(utc_date(ms))


def calendar_fields(ms: Column) -> dict[str, Column]:
    """Return the columns of the time dimension.

    ``week`` is the ISO week while ``year`` is the calendar year, so 2024-12-30 is week 1 of year 2024.
    """
    day = utc_date(ms)
    return {
        "start_time": ms,
        "hour": hour_of_day(ms),
        "day": F.dayofmonth(day),
        "week": F.weekofyear(day),
        "month": F.month(day),
        "year": F.year(day),
        "weekday": F.weekday(day),
    }


def _null_if_out_of_range(ms: Column) -> Column:
    return F.when(ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), ms)
