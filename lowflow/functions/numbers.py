"""Numeric expressions: percentages rounded half to even and their display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def percent(part: Column | str, whole: Column | str, digits: int | None = 2) -> Column:
    """``part / whole * 100``, rounded half to even to ``digits`` (None: unrounded)."""
    value = _c(part) / _c(whole) * 100
    return value if digits is None else F.bround(value, digits)


def whole_percent_text(value: Column | str) -> Column:
    """A percentage rounded half to even to a whole number, then '%' ('33%')."""
    return F.concat(F.bround(_c(value), 0).cast("long").cast("string"), F.lit("%"))


def ratio_text(part: Column | str, whole: Column | str) -> Column:
    """'part/whole', or the empty string when either is null."""
    return F.coalesce(F.concat(_c(part).cast("string"), F.lit("/"), _c(whole).cast("string")), F.lit(""))
