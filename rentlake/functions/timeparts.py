"""Time expressions that do not depend on the session time zone.

Calendar days and months are taken in UTC from the instant's microseconds since the
epoch, so a report gives the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """The UTC calendar month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def date_parts(date_text: str | Column) -> tuple[Column, Column, Column]:
    """Zero-padded year, month and day text of a ``yyyy-MM-dd`` date string.

    Malformed text gives nulls instead of failing the job.
    """
    parsed = F.try_to_date(_col(date_text), "yyyy-MM-dd")
    return (
        F.date_format(parsed, "yyyy"),
        F.date_format(parsed, "MM"),
        F.date_format(parsed, "dd"),
    )
