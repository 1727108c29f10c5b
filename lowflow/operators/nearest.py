"""Nearest neighbours: in the plane by a grid, and in time by one sorted pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowflow.operators.ranking import top_k_per_group

#: Cell sizes in metres, each twice the one before; the last cell holds everything.
CELLS = tuple(2.0**i for i in range(7, 24)) + (float("inf"),)


def _cell(value: Column, size: Column) -> Column:
    return F.floor(value / size).cast("long")


def _around(value: Column, size: Column) -> Column:
    """The cell of a value and the two beside it; of the last size there is one cell."""
    own = _cell(value, size)
    return F.when(size == CELLS[-1], F.array(F.lit(0).cast("long"))).otherwise(F.array(own - 1, own, own + 1))


def close_pairs(places: DataFrame, others: DataFrame, other_key: str, k: int) -> DataFrame:
    """Each distinct position x, y of ``places`` with few of ``others``, its ``k`` nearest among them: x, y, other_key, distance.

    For each position the smallest cell around it is found that holds ``k`` others.  None of these is further
    away than the cell's diagonal, so only others up to there are paired, however densely they lie.
    """
    others = others.where(F.col("other_x").isNotNull() & F.col("other_y").isNotNull()).select(other_key, "other_x", "other_y")
    others = top_k_per_group(others, ["other_x", "other_y"], [F.col(other_key)], k).drop("rank")  # more at one spot are never needed
    size = F.explode(F.array(*map(F.lit, CELLS))).alias("size")
    in_cells = lambda rows, x, y: rows.select("*", size).select("*", _cell(F.col(x), F.col("size")).alias("column"), _cell(F.col(y), F.col("size")).alias("row"))
    listed = in_cells(others, "other_x", "other_y")
    full = listed.groupBy("size", "column", "row").agg(F.count("*").alias("n")).where(F.col("n") >= k)

    places = places.select("x", "y").where(F.col("x").isNotNull() & F.col("y").isNotNull()).distinct()
    held = in_cells(places, "x", "y").join(full, ["size", "column", "row"], "left").groupBy("x", "y").agg(F.min(F.when(F.col("n").isNotNull(), F.col("size"))).alias("size"))
    wider = F.coalesce(*(F.when(F.col("size") == a, F.lit(b)) for a, b in zip(CELLS, CELLS[1:])), F.lit(CELLS[-1]))
    asking = held.select("x", "y", (1.5 * F.coalesce("size", F.lit(CELLS[-1]))).alias("reach"), wider.alias("size"))
    asking = asking.select("*", F.explode(_around(F.col("x"), F.col("size"))).alias("column"))
    asking = asking.select("*", F.explode(_around(F.col("y"), F.col("size"))).alias("row"))
    dx, dy = F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y")
    distance = F.sqrt(dx * dx + dy * dy)
    return asking.join(listed, ["size", "column", "row"]).where(distance <= F.col("reach")).select("x", "y", other_key, distance.alias("distance"))


def nearest_places(places: DataFrame, others: DataFrame, other_key: str, k: int) -> DataFrame:
    """The ``k`` nearest of ``others`` (other_key, other_x, other_y) to each distinct position x, y of ``places``.

    Columns: x, y, other_key, distance and rank. Ties go to the smaller ``other_key``; rows without a
    position are in no pair.
    """
    return top_k_per_group(close_pairs(places, others, other_key, k), ["x", "y"], [F.col("distance"), F.col(other_key)], k)


def nearest_in_time(rows: DataFrame, events: DataFrame, by: Sequence[str], time: str, event_time: str, event: str) -> DataFrame:
    """``rows`` with the struct ``event`` of ``events`` nearest to their date ``time`` within the same group; null where there is none.

    ``events`` has the columns ``by``, ``event_time`` and ``event``, once for each date of a group. Of two that are
    equally near, the earlier wins. Both are sorted together once, and each row looks back and ahead.
    """
    kept = rows.columns
    both = rows.withColumn("__at", F.col(time)).unionByName(
        events.where(F.col(event_time).isNotNull()).select(*by, F.col(event_time).alias("__at"), F.struct(F.col(event_time).alias("at"), F.col(event).alias("value")).alias("__event")),
        allowMissingColumns=True,
    )
    order = Window.partitionBy(*by).orderBy("__at")
    both = both.withColumn("__before", F.last("__event", ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    both = both.withColumn("__after", F.first("__event", ignorenulls=True).over(order.rangeBetween(Window.currentRow, Window.unboundedFollowing)))
    gap = lambda side: F.abs(F.datediff(side["at"], F.col("__at")))
    before, after = F.col("__before"), F.col("__after")
    nearest = F.when(after.isNull() | (gap(before) <= gap(after)), before).otherwise(after)
    found = both.where(F.col("__event").isNull()).withColumn(event, F.when(F.col("__at").isNotNull(), nearest["value"]))
    return found.select(*kept, event)
