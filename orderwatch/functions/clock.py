"""Wall-clock arithmetic on zone-less timestamps.

Periods are counted as boundaries crossed, not time elapsed: 10:00:59 to 10:01:00 is one
minute, 10:00:00 to 10:00:59 is none. Every expression reads the calendar fields of a
``timestamp_ntz`` directly, so results never depend on the session time zone (Spark's own
``timestampdiff`` routes through it and is off by an hour across daylight-saving changes).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at_instant(value: dt.datetime) -> Column:
    """A wall-clock time as a literal; Python's own conversion would go through the session's zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_boundaries(a, b) -> Column:
    """Clock-hour boundaries crossed from a to b (negative when b is earlier)."""
    a, b = _col(a), _col(b)
    return F.datediff(F.to_date(b), F.to_date(a)) * 24 + F.hour(b) - F.hour(a)


def minute_boundaries(a, b) -> Column:
    """Minute boundaries crossed from a to b (negative when b is earlier)."""
    a, b = _col(a), _col(b)
    return hour_boundaries(a, b) * 60 + F.minute(b) - F.minute(a)


def hours_between(a, b) -> Column:
    """Elapsed hours from a to b as a double (timestamps carry whole seconds)."""
    a, b = _col(a), _col(b)
    seconds = (F.datediff(F.to_date(b), F.to_date(a)) * 86400
               + (F.hour(b) - F.hour(a)) * 3600
               + (F.minute(b) - F.minute(a)) * 60
               + F.second(b) - F.second(a))
    return seconds.cast("double") / 3600.0


def seconds_between(a, b) -> Column:
    """Elapsed whole seconds from a to b, rounded down."""
    a, b = _col(a), _col(b)
    seconds = F.date_part(F.lit("second"), b) - F.date_part(F.lit("second"), a)
    return F.floor(F.datediff(F.to_date(b), F.to_date(a)).cast("long") * 86400 + (F.hour(b) - F.hour(a)) * 3600
                   + (F.minute(b) - F.minute(a)) * 60 + seconds).cast("long")


def add_days(ts, n: int) -> Column:
    """ts shifted by n calendar days (zone-less, so always 24-hour days)."""
    return _col(ts) + F.make_dt_interval(days=F.lit(n))


def add_hours(ts, n: int) -> Column:
    return _col(ts) + F.make_dt_interval(hours=F.lit(n))


def week_begin(ts) -> Column:
    """Date of the Sunday on or before the calendar date of ts."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, F.dayofweek(d) - 1)


def day_name(ts) -> Column:
    """English weekday name of ts, e.g. 'Monday'."""
    return F.date_format(F.to_date(_col(ts)), "EEEE")


def default_report_range(
    today: dt.date, start: dt.date | None = None, end: dt.date | None = None,
    legacy_month_end: bool = True,
) -> tuple[dt.date, dt.date]:
    """Fill a missing start or end with the month before ``today``.

    The start defaults to the first day of the previous month. With ``legacy_month_end`` the
    end defaults to that month's last day used as an exclusive bound, so orders on the last
    day are not seen, which is how the scheduled detector has always run; without it the end
    is the first day of the following month.
    """
    if start is None:
        first_this = today.replace(day=1)
        start = (first_this - dt.timedelta(days=1)).replace(day=1)
    if end is None:
        nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        end = nxt - dt.timedelta(days=1) if legacy_month_end else nxt
    return start, end
