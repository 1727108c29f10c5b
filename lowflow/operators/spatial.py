"""Join points to the areas that hold them.

Each area is listed under the cells of a square grid that it may touch, and each
point under its own cell, so that only points nearby are tested against an area.
Grids of several sizes keep the list of a large area short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cell sizes in metres. An area uses the first that is at least an eighth of its extent; the last holds everything.
CELLS = (2.0**12, 2.0**15, 2.0**18, 2.0**21, float("inf"))


def _edges(rings: Column) -> Column:
    """Every side of a polygon's rings."""
    side = lambda ring: F.transform(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), lambda b, i: F.struct(F.get(ring, i).alias("a"), b.alias("b")))
    return F.flatten(F.transform(rings, side))


def holds(edges: Column, x: Column, y: Column) -> Column:
    """Whether a polygon given by its sides holds the point, inside or on a side; a point in a hole is outside."""

    def cross(e: Column) -> Column:
        return (x - e["a"]["x"]) * (e["b"]["y"] - e["a"]["y"]) - (y - e["a"]["y"]) * (e["b"]["x"] - e["a"]["x"])

    def touches(e: Column) -> Column:
        between = lambda v, k: v.between(F.least(e["a"][k], e["b"][k]), F.greatest(e["a"][k], e["b"][k]))
        return between(x, "x") & between(y, "y") & (cross(e) == 0)

    def to_the_right(e: Column) -> Column:
        rises = e["b"]["y"] > e["a"]["y"]
        return ((e["a"]["y"] > y) != (e["b"]["y"] > y)) & F.when(rises, cross(e) < 0).otherwise(cross(e) > 0)

    return F.exists(edges, touches) | (F.size(F.filter(edges, to_the_right)) % 2 == 1)


def points_in_areas(points: DataFrame, areas: DataFrame, x: str, y: str, polygons: str) -> DataFrame:
    """Each point of ``points`` with each area of ``areas`` that holds it: the columns of both, without ``polygons``.

    Points without a position and areas without polygons are in no pair. Columns must not share names.
    """
    kept = [c for c in areas.columns if c != polygons]
    of = lambda pick, k: pick(F.transform(F.flatten(F.flatten(polygons)), lambda v: v[k]))
    boxes = areas.where(F.col(polygons).isNotNull()).select(
        *kept, F.transform(polygons, _edges).alias("__parts"), *(of(pick, k).alias(f"__{name}_{k}") for name, pick in (("low", F.array_min), ("high", F.array_max)) for k in "xy")
    )
    extent = F.greatest(*(F.col(f"__high_{k}") - F.col(f"__low_{k}") for k in "xy"))
    sized = boxes.withColumn("__cell", F.coalesce(*(F.when(extent <= 8 * size, F.lit(size)) for size in CELLS)))
    cell = lambda value, size: F.floor(value / size).cast("long")
    rows = sized.withColumn("__row", F.explode(F.sequence(cell(F.col("__low_y"), F.col("__cell")), cell(F.col("__high_y"), F.col("__cell")))))
    # Only sides that reach into a row of cells count for its points.
    near = lambda e: (cell(F.least(e["a"]["y"], e["b"]["y"]), F.col("__cell")) <= F.col("__row")) & (cell(F.greatest(e["a"]["y"], e["b"]["y"]), F.col("__cell")) >= F.col("__row"))
    listed = rows.select(
        *kept, "__cell", "__row", F.explode(F.sequence(cell(F.col("__low_x"), F.col("__cell")), cell(F.col("__high_x"), F.col("__cell")))).alias("__column"),
        F.transform("__parts", lambda edges: F.filter(edges, near)).alias("__parts"),
    )
    placed = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn("__cell", F.explode(F.array(*map(F.lit, CELLS))))
    placed = placed.withColumn("__row", cell(F.col(y), F.col("__cell"))).withColumn("__column", cell(F.col(x), F.col("__cell")))
    met = placed.join(listed, ["__cell", "__row", "__column"])
    return met.where(F.exists("__parts", lambda edges: holds(edges, F.col(x), F.col(y)))).select(*points.columns, *kept)
