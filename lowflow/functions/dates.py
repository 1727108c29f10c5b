"""Date expressions: year, two-digit month, month start and UTC day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def year(d: Column | str) -> Column:
    return F.year(_c(d)).cast("int")


def month_text(d: Column | str) -> Column:
    """Two-digit month ('05'), null for a null date."""
    return F.lpad(F.month(_c(d)).cast("string"), 2, "0")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(d), "month")


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def month_year_text(d: Column | str) -> Column:
    """A month as MM/yyyy text."""
    return F.date_format(_c(d), "MM/yyyy")
