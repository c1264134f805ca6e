"""Date and time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; any other layout, or an impossible day, gives null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def ansi_date(c: Column | str) -> Column:
    """Text cast to a date the way Spark's ANSI cast does: malformed text fails the job."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("date")


def utc_day(c: Column | str) -> Column:
    """Calendar date of a timestamp in the session zone (UTC in every job)."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def day_start(c: Column | str) -> Column:
    """Midnight at the start of a timestamp's day, as a timestamp."""
    return F.date_trunc("day", F.col(c) if isinstance(c, str) else c)
