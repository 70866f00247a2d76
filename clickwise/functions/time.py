"""Time parts of zone-less click times.

Every expression reads the calendar fields of a ``timestamp_ntz`` value, so no
session time zone or daylight-saving rule can shift the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts) -> Column:
    """Hour 0 to 23."""
    return F.hour(_col(ts))


def day_of_month(ts) -> Column:
    """Day of the month, 1 to 31 (different months share day numbers)."""
    return F.dayofmonth(_col(ts))


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, rounded down, as ``long``.

    Built from calendar fields, so fractional times before 1970 round down too.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def hour_start(ts) -> Column:
    """The time truncated to the whole hour, still zone-less."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )
