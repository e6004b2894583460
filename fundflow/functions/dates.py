"""Date keys.

Files carry report days as ``yyyyMMdd`` strings.  A key is valid only when it
is exactly eight ASCII digits forming a real calendar date; everything else
(null, empty, ``2014-03-01``, ``2014083``, ``20140230``) is invalid and the
jobs skip it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_KEY_PATTERN = r"^[0-9]{8}\z"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_key(c: Column | str) -> Column:
    """``yyyyMMdd`` string to date; null unless eight ASCII digits and a real date."""
    c = as_column(c)
    return F.when(c.rlike(DATE_KEY_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def format_date_key(c: Column | str) -> Column:
    """Date to its ``yyyyMMdd`` key."""
    return F.date_format(as_column(c), "yyyyMMdd")


def to_date(value: str | dt.date) -> dt.date:
    """Accept ``2014-08-01``, ``20140801`` or a date."""
    if isinstance(value, dt.date):
        return value
    text = value.replace("-", "")
    return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))


def date_key(value: str | dt.date) -> str:
    return to_date(value).strftime("%Y%m%d")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(as_column(c), "month")


def iso_weekday(c: Column | str) -> Column:
    """ISO day of the week, 1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(as_column(c)) + 5) % 7 + 1).cast("int")


def day_start(c: Column | str) -> Column:
    """Midnight at the start of a date, as timestamp without time zone."""
    return as_column(c).cast("timestamp_ntz")
