"""Latest state of each station and the map layers built on it."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowflow.functions import classes, dates, geo
from lowflow.functions.numbers import percent
from lowflow.functions.text import iso_date, label
from lowflow.operators.joins import natural_join, semi_join
from lowflow.operators.nearest import nearest_places
from lowflow.operators.ranking import first_per_group, keep_max
from lowflow.plans.history import complementary, routine


def _dated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("Mois_campagne", dates.month_start("date_campagne")).where(F.col("Mois_campagne").isNotNull())


def _latest_first() -> list[F.Column]:
    """Latest month, then the smallest station code, department and source position."""
    return [-F.unix_date("Mois_campagne"), F.col("code_station"), F.col("code_departement"), F.col("obs_seq")]


def _latest_per_station(history: DataFrame) -> DataFrame:
    """The row of each station that comes first in ``_latest_first`` order.

    A station has a row more for each campaign type and for each class text that is not a known one.
    Spark keeps a hash table with an entry per station as long as only numbers and dates are picked;
    to pick whole rows with their texts, each task would sort all its visits.  So the class is picked
    by its place in the list of known ones, and what follows from date and class is worked out again.
    """
    texts = F.array(*[F.lit(c) for c in (*classes.KNOWN_CLASSES, classes.MISSING)])
    place = F.array_position(texts, F.col("lib_ecoul4mod"))
    visits = history.where(F.col("date_campagne").isNotNull()).withColumns({"place": place, "other": F.when(place == 0, F.col("lib_ecoul4mod"))})
    # Latest month, then source position, as one number: months lie further apart than positions can.
    month = F.unix_date(dates.month_start("date_campagne")).cast("decimal(10,0)")
    order = F.coalesce("obs_seq", F.lit(Decimal(-(2**63) - 1))) - month * F.lit(Decimal(2**64 + 1))
    picked = ["date_campagne", "obs_seq", "place"]
    derived = ["Annee", "Mois", "lib_ecoul3mod", "lib_ecoul4mod"]
    latest = visits.groupBy(*[c for c in visits.columns if c not in picked + derived]).agg(*[F.min_by(c, order).alias(c) for c in picked])
    latest = latest.withColumns(
        {"Annee": dates.year("date_campagne"), "Mois": dates.month_text("date_campagne"), "lib_ecoul4mod": F.coalesce("other", F.get(texts, F.col("place") - 1))}
    )
    return latest.withColumn("lib_ecoul3mod", classes.classify_3("lib_ecoul4mod")).select(*history.columns)


def latest_per_name(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per station name: the latest campaign month wins.

    Names compare exactly and a null name is a group of its own, so stations
    sharing a name collapse to one row.  Ties go to the smallest station code,
    then department, then source position.  Rows without a month never win.
    """
    return first_per_group(_dated(_latest_per_station(rows)), [*by, "libelle_station"], _latest_first())


def latest_routine(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Latest routine state of each station name, with its map colour."""
    latest = latest_per_name(routine(history), by)
    return latest.withColumn("Couleur", classes.map_colour("lib_ecoul3mod"))


def latest_routine_with_frequency(history: DataFrame) -> DataFrame:
    """``latest_routine`` with each row's summer dry frequency, in one read of the history.

    One aggregate per station code and name holds both its latest row and its
    counts; the latest row per name is then picked from that small table.
    Without summer visits the frequency columns are null.
    """
    rows = _dated(routine(history))
    rest = [c for c in rows.columns if c not in ("code_station", "libelle_station")]
    summer = F.col("Mois").isin(list(classes.SEASON_MONTHS))
    stations = rows.groupBy("code_station", "libelle_station").agg(
        F.min_by(F.struct(*rest), F.struct(*_latest_first())).alias("latest"),
        F.count_if(summer).alias("n"),
        F.count_if(summer & classes.is_dry("lib_ecoul3mod")).alias("n_dry"),
    )
    seen = F.col("n") > 0
    stations = stations.select(
        *[c if c in ("code_station", "libelle_station") else F.col(f"latest.{c}").alias(c) for c in rows.columns],
        F.when(seen, F.col("n")).alias("n_donnees"),
        F.when(seen, F.col("n_dry")).alias("n_assecs"),
    )
    latest = first_per_group(stations, ["libelle_station"], _latest_first())
    return (
        latest.withColumn("Couleur", classes.map_colour("lib_ecoul3mod"))
        .withColumn("pourcentage_assecs", percent("n_assecs", "n_donnees"))
        .withColumn("taille_point", F.sqrt("pourcentage_assecs"))
    )


def with_lon_lat(df: DataFrame) -> DataFrame:
    """Replace Lambert-93 x and y by WGS84 longitude and latitude."""
    x, y = "coordonnee_x_station", "coordonnee_y_station"
    return df.withColumn("lon", geo.lambert93_to_lon(x, y)).withColumn("lat", geo.lambert93_to_lat(x, y)).drop(x, y)


def latest_complementary(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stations seen in the latest month of complementary surveys.

    The latest row per name as in ``latest_routine``, then only rows of the
    table-wide latest month, with position in degrees and a point label.
    """
    latest = keep_max(latest_per_name(complementary(history), by), "Mois_campagne", by)
    return with_lon_lat(latest.withColumn("Couleur", classes.map_colour("lib_ecoul3mod"))).withColumn(
        "label_point",
        label(F.col("libelle_station"), "; ", F.col("lib_ecoul3mod"), " (dern. obs.: ", iso_date("date_campagne"), ")"),
    )


def station_points(latest: DataFrame, frequency: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Map points: latest-routine stations with position and summer dry share.

    Left join to the dry frequency on code and name (null matching null); a
    station without summer visits shows 0 percent but null counts.
    """
    return map_points(natural_join(latest, frequency, [*by, "code_station", "libelle_station"]), keep=by)


def map_points(latest: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map points from latest rows that carry their dry frequency; ``keep`` names further columns for the end."""
    return with_lon_lat(latest).select(
        "code_station",
        "libelle_station",
        "code_departement",
        "lon",
        "lat",
        "n_donnees",
        "n_assecs",
        F.coalesce("pourcentage_assecs", F.lit(0.0)).alias("pourcentage_assecs"),
        "taille_point",
        label(F.col("libelle_station"), " (", F.col("code_station"), ")").alias("label"),
        *keep,
    )


def station_status(points: DataFrame, latest: DataFrame) -> DataFrame:
    """Map points with the colour and date of each station's latest routine visit.

    A station code appears at most once in ``latest``, so this is a lookup
    join on the code.
    """
    status = natural_join(points, latest.select("code_station", "Couleur", "date_campagne"), ["code_station"])
    return with_status_label(status)


def with_status_label(status: DataFrame) -> DataFrame:
    return status.withColumn("label_point", label(F.col("libelle_station"), "; dern. obs.:", iso_date("date_campagne")))


def status_from_history(history: DataFrame) -> DataFrame:
    """``station_status`` in one read of the history: each point's colour and date are those of its own latest row."""
    return with_status_label(map_points(latest_routine_with_frequency(history), keep=["Couleur", "date_campagne"]))


def complementary_coverage(status: DataFrame, latest_comp: DataFrame) -> DataFrame:
    """Stations the latest complementary survey visited, then the mapped ones it missed.

    A mapped station counts as visited when its name appears among the
    complementary stations (null matching null).  With no complementary
    survey, every mapped station is unvisited.
    """
    cols = ["code_station", "libelle_station", "lon", "lat", "visited", "Couleur", "label_point"]
    visited = latest_comp.withColumn("visited", F.lit(True)).select(*cols)
    missed = semi_join(status, latest_comp, ["libelle_station"], anti=True).select(
        "code_station",
        "libelle_station",
        "lon",
        "lat",
        F.lit(False).alias("visited"),
        F.lit(classes.UNVISITED_COLOUR).alias("Couleur"),
        F.col("libelle_station").alias("label_point"),
    )
    return visited.unionByName(missed)


def unvisited_station_estimates(coverage: DataFrame, complementary: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """How likely the mapped stations that the latest complementary survey missed are dry, from the ``k`` nearest it visited.

    Only visits that settle whether the stream flows count.  Positions are those of ``stations``; a missed
    station without one, or with nobody to learn from, has an empty list and null figures.
    """
    place = stations.select("code_station", F.col("coordonnee_x_station").alias("x"), F.col("coordonnee_y_station").alias("y"))
    settled = complementary.where(F.col("lib_ecoul3mod").isin(*classes.LEVELS_3)).select("code_station", classes.is_dry("lib_ecoul3mod").alias("dry"))
    settled = settled.join(place, "code_station").select(F.col("code_station").alias("neighbour"), F.col("x").alias("other_x"), F.col("y").alias("other_y"), "dry")
    missed = coverage.where("NOT visited").select("code_station", "libelle_station").join(place, "code_station", "left")
    near = nearest_places(missed, settled, "neighbour", k).join(settled.select("neighbour", "dry"), "neighbour")
    near = near.groupBy("x", "y").agg(
        F.sort_array(F.collect_list(F.struct("rank", "neighbour"))).alias("near"), F.min("distance").alias("nearest_m"), F.count_if("dry").alias("n_dry"), F.count("*").alias("n")
    )
    return missed.join(near, ["x", "y"], "left").select(
        "code_station", "libelle_station", F.coalesce("near.neighbour", F.array().cast("array<string>")).alias("neighbours"), "nearest_m", percent("n_dry", "n").alias("pct_dry")
    )
