"""UTC calendar boundaries that do not depend on the session time zone.

Spark's ``to_date`` and ``date_trunc`` on a timestamp use the session time
zone; these work from Unix seconds instead, so a day, hour or month is the UTC
one whatever the caller's session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(secs / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def utc_month_start_of_seconds(seconds: Column | str) -> Column:
    """The first day of the UTC month of a Unix time in seconds."""
    day = F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))
    return F.trunc(day, "month")
