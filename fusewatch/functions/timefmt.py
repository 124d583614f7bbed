"""Text forms of timestamps written by the jobs (sessions run in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def ctime_text(ts: Column) -> Column:
    """C ``ctime`` form, e.g. ``Fri Jan  5 03:04:05 2024`` (day padded with a space)."""
    return F.concat(
        F.date_format(ts, "EEE MMM "),
        F.lpad(F.dayofmonth(ts).cast("string"), 2, " "),
        F.date_format(ts, " HH:mm:ss yyyy"))


def event_time_text(ts: Column) -> Column:
    """Event form, e.g. ``2024-01-05 03:04:05``."""
    return F.date_format(ts, EVENT_TIME_FORMAT)


def report_time_text(ts: Column) -> Column:
    """Report form with microseconds, e.g. ``2024-01-05 03:04:05.000000``."""
    return F.date_format(ts, REPORT_TIME_FORMAT)
