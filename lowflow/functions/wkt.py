"""Areas written as WKT polygons, read into arrays of vertices with column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lowflow.functions.geo import lambert93_to_lat, lambert93_to_lon


def _text(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _is_polygon(wkt: Column) -> Column:
    """Whether the brackets are those of a POLYGON or MULTIPOLYGON with at least one ring."""
    rings = F.regexp_replace(F.regexp_replace(F.upper(wkt), r"\([^()]*\)", "R"), r"\s+", "")
    shape = F.regexp_replace(rings, r"\(R(?:,R)*+\)", "P")
    return shape.rlike(r"^(?:POLYGONZ?P|MULTIPOLYGONZ?\(P(?:,P)*+\))$")


def _vertex(text: Column) -> Column:
    parts = F.split(F.trim(text), " +")
    return F.struct(F.get(parts, F.lit(0)).try_cast("double").alias("x"), F.get(parts, F.lit(1)).try_cast("double").alias("y"))


def polygons(wkt: Column | str) -> Column:
    """Polygons of an area, each an array of rings (the outline, then holes) of vertices (x, y).

    Null for null text and for what is not a POLYGON or MULTIPOLYGON with numbers.
    """
    wkt = _text(wkt)
    tight = F.regexp_replace(F.regexp_replace(wkt, r"\s+", " "), r" ?([(),]) ?", "$1")
    ring = lambda text: F.transform(F.split(F.regexp_replace(text, r"^[A-Za-z ]*\(*|\)*$", ""), ","), _vertex)
    found = F.transform(F.split(tight, r"\)\),\(\("), lambda p: F.transform(F.split(p, r"\),\("), ring))
    return F.when(_is_polygon(wkt) & ~F.exists(vertices(found), lambda v: v["x"].isNull() | v["y"].isNull()), found)


def vertices(areas: Column | str) -> Column:
    """Every vertex of ``polygons`` in the order of the text."""
    return F.flatten(F.flatten(_text(areas)))


def lon_lat(vertex: Column) -> Column:
    """A vertex in Lambert-93 as longitude and latitude in degrees."""
    return F.struct(lambert93_to_lon(vertex["x"], vertex["y"]).alias("lon"), lambert93_to_lat(vertex["x"], vertex["y"]).alias("lat"))
