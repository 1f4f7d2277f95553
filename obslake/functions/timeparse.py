"""Strict parsing of the service's time texts.

Only the exact formats count: a daily time is `yyyy-MM-dd` and an hourly
time `yyyy-MM-ddTHH:mm` on the local wall clock. Anything else, including
impossible dates such as 2021-02-30, parses to null instead of failing the
job, and the row is set aside by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
LOCAL_HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def strict_date(text: Column) -> Column:
    """`yyyy-MM-dd` text to date, else null."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def strict_local_hour(text: Column) -> Column:
    """`yyyy-MM-ddTHH:mm` text to a timestamp without zone, else null.

    No offset is applied: the value is the wall-clock reading, the same in
    every session time zone.
    """
    return F.when(text.rlike(LOCAL_HOUR_PATTERN), text.try_cast("timestamp_ntz"))
