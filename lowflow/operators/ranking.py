"""Picking rows within groups: first by an ordering, top k, the table-wide maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per group of ``by``: the row smallest in ``order`` (ascending keys).

    Written as ``min_by`` over a struct of the row, an aggregate with map-side
    partial aggregation: every task keeps only its best row per group before
    the shuffle, so a group holding a large share of all rows costs no more
    than any other.  Null sort keys order first; filter them out beforehand
    when they must not win.
    """
    rest = [c for c in df.columns if c not in by]
    picked = df.groupBy(*by).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("__row"))
    return picked.select(*by, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in column ``rank``.

    Spark plans ``row_number() <= k`` as a group limit applied before and after
    the shuffle, so no task receives more than k rows per group and map task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def keep_max(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``column`` equals the maximum of the table, or of their group (nulls ignored).

    The table-wide maximum is a scalar subquery evaluated once, not a window
    over the whole table.
    """
    if by:
        top = F.max(column).over(Window.partitionBy(*by))
        return df.withColumn("__top", top).where(F.col(column) == F.col("__top")).drop("__top")
    top = df.agg(F.max(column)).scalar()
    return df.where(F.col(column) == top)



def sort_rows(df: DataFrame, keys: Sequence[str | tuple[str, bool]]) -> DataFrame:
    """Sort by ``keys`` with nulls last in both directions.

    A key is a column name (ascending) or ``(name, ascending)``.  End the
    keys with a unique column for a repeatable order.  Spark range-partitions
    the rows, so the sort is distributed.
    """
    order = []
    for key in keys:
        name, ascending = (key, True) if isinstance(key, str) else key
        order.append(F.col(name).asc_nulls_last() if ascending else F.col(name).desc_nulls_last())
    return df.orderBy(*order)


def sorted_by(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of each task sorted by ``by``, if there are any such columns.

    A table with a folder for each group is written from sorted rows.  Sorting
    before texts are added to the rows lets each task hold less.
    """
    return df.sortWithinPartitions(*by) if by else df
