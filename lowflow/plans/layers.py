"""The layers of the routine and complementary maps as features with positions in degrees."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowflow.functions import wkt

#: Point sizes of stations that the latest complementary survey visited, and of those it missed.
VISITED_SIZE, MISSED_SIZE = 7.0, 2.0
_POINT = "struct<lon:double,lat:double>"


def _areas(rows: DataFrame, layer: str, feature_id: str, label: str) -> DataFrame:
    """Features of areas given by their WKT outline ``geometry``."""
    in_degrees = F.transform(wkt.polygons("geometry"), lambda p: F.transform(p, lambda ring: F.transform(ring, wkt.lon_lat)))
    return rows.select(
        F.lit(layer).alias("layer"), F.col(feature_id).alias("feature_id"), F.col(label).alias("label"), F.lit(None).cast("string").alias("Couleur"),
        F.lit(None).cast("double").alias("size"), in_degrees.alias("areas"), F.lit(None).cast(_POINT).alias("position"),
    )


def _stations(rows: DataFrame, layer: str, size: Column) -> DataFrame:
    """Features of stations given by ``lon`` and ``lat``."""
    position = F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.struct("lon", "lat"))
    return rows.select(
        F.lit(layer).alias("layer"), F.col("code_station").alias("feature_id"), F.col("label_point").alias("label"), "Couleur",
        size.cast("double").alias("size"), F.lit(None).cast(f"array<array<array<{_POINT}>>>").alias("areas"), position.alias("position"),
    )


def map_features(departments: DataFrame, zones: DataFrame, status: DataFrame, coverage: DataFrame) -> DataFrame:
    """Every feature that the two maps draw, by layer; those without any position are left out.

    Takes the departments with stations, the selected alert zones, the status of all stations and
    the coverage of the latest complementary survey. ``areas`` has the polygons of an area as rings
    of vertices, ``position`` the place of a station.
    """
    layers = [
        _areas(departments, "departements", "code_insee", "code_insee"),
        _areas(zones, "zones_alerte", "code_zone", "libel"),
        _stations(status, "assecs", F.col("pourcentage_assecs")),
        _stations(coverage.where("visited"), "complementaires", F.lit(VISITED_SIZE)),
        _stations(coverage.where("NOT visited"), "non_visitees", F.lit(MISSED_SIZE)),
    ]
    return reduce(DataFrame.unionByName, layers).where(F.col("areas").isNotNull() | F.col("position").isNotNull())


def with_points(features: DataFrame) -> DataFrame:
    """The features with all their vertices, in order, as one list ``points``."""
    return features.select("layer", "feature_id", "label", "Couleur", "size", F.coalesce(wkt.vertices("areas"), F.array("position")).alias("points"))
