"""Surface-water alert zones: how dry the streams inside them are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowflow.functions import classes, geo, wkt
from lowflow.functions.numbers import percent
from lowflow.operators.spatial import points_in_areas
from lowflow.plans.history import routine
from lowflow.plans.report import SURFACE_WATER


def latest_visits(history: DataFrame) -> DataFrame:
    """Each station's latest dated routine visit, by station code: its date, class and position."""
    rows = routine(history).where(F.col("date_campagne").isNotNull())
    place = geo.lambert93_point("coordonnee_x_station", "coordonnee_y_station").alias("place")
    latest = rows.groupBy("code_station").agg(F.max_by(F.struct("date_campagne", "lib_ecoul3mod", place), F.struct("date_campagne", "obs_seq")).alias("visit"))
    return latest.select("code_station", "visit.*")


def alert_zone_status(zones: DataFrame, history: DataFrame) -> DataFrame:
    """For each surface-water zone, how many of the stations inside it were dry at their latest routine visit.

    A station counts for every zone whose polygon holds it, whatever either's department. A zone
    without stations has counts of 0; where its outline is missing or unreadable, all figures are null.
    """
    surface = zones.where(F.col("type") == SURFACE_WATER).select("code_zone", "libel", wkt.polygons("geometry").alias("area"))
    inside = points_in_areas(latest_visits(history), surface.select("code_zone", "area"), "place.x", "place.y", "area")
    counts = inside.groupBy("code_zone").agg(
        F.count("*").alias("n"), F.count_if(classes.is_dry("lib_ecoul3mod")).alias("dry"), F.max("date_campagne").alias("last_visit")
    )
    known = lambda count: F.when(F.col("area").isNotNull(), F.coalesce(count, F.lit(0)))
    found = surface.join(counts, "code_zone", "left").select("code_zone", "libel", known("n").alias("n_stations"), known("dry").alias("n_dry"), "last_visit")
    return found.select("code_zone", "libel", "n_stations", "n_dry", F.when(F.col("n_stations") > 0, percent("n_dry", "n_stations")).alias("pct_dry"), "last_visit")
