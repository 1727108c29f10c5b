"""Rates, shares within a parent group and stacking offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_with_flag(df: DataFrame, by: Sequence[str], flag: Column, total: str, flagged: str) -> DataFrame:
    """Rows per group and rows where ``flag`` holds."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(total), F.count_if(flag).alias(flagged))


def share_within(value: str, parent: Sequence[str], scale: float = 1.0) -> Column:
    """``value`` over the sum of ``value`` in its parent group, times ``scale``.

    Meant for already aggregated tables, whose parent groups are small.
    """
    total = F.sum(value).over(Window.partitionBy(*parent))
    return F.col(value) / total * scale


def stack_offsets(df: DataFrame, value: str, parent: Sequence[str], order: Sequence[Column], prefix: str) -> DataFrame:
    """Start, end and midpoint of each row's segment in a stacked bar.

    ``{prefix}_end`` is the running sum of ``value`` in ``order`` within the
    parent group, ``{prefix}_start`` is end minus value and ``{prefix}_mid`` is
    end minus half the value.
    """
    w = Window.partitionBy(*parent).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(value).over(w)
    return (
        df.withColumn(f"{prefix}_end", end)
        .withColumn(f"{prefix}_start", F.col(f"{prefix}_end") - F.col(value))
        .withColumn(f"{prefix}_mid", F.col(f"{prefix}_end") - F.col(value) / 2)
    )
