"""The wide observation table and the classified history of active stations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowflow import schemas
from lowflow.functions import classes, dates
from lowflow.operators.joins import natural_join
from lowflow.operators.ranking import sorted_by

CLASSIFIED_COLUMNS = [
    "code_station",
    "libelle_station",
    "date_campagne",
    "Annee",
    "Mois",
    "lib_ecoul3mod",
    "lib_ecoul4mod",
    "libelle_type_campagne",
    "coordonnee_x_station",
    "coordonnee_y_station",
    "code_departement",
    "obs_seq",
]


def assemble(observations: DataFrame, campaigns: DataFrame, stations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every observation with its campaign and station attributes.

    Two left joins, on (code_campagne, code_departement) and then on
    (code_station, code_departement), with null keys matching null.  Each
    observation is kept, replays and revisions included; a campaign listed
    twice doubles its observations.  ``Annee`` is the campaign year.  ``by``
    names further columns that observations and stations share, never null;
    rows come sorted by them.
    """
    wide = natural_join(observations, campaigns, list(schemas.CAMPAIGN_KEYS))
    # A merge join on ``by`` first has its rows in that order already, so wide rows aren't sorted once more.
    wide = sorted_by(natural_join(wide, stations, list(schemas.STATION_KEYS), filled=by), by)
    return wide.withColumn("Annee", dates.year("date_campagne"))


def classify(wide: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Active stations' rows of the wide table with both flow recodings.

    Only ``etat_station == 'Active'`` (exact text) is kept, so observations of
    inactive or unknown stations drop out; rows without a campaign stay with
    null date and type.  Spark turns the station left join into an inner join
    and pushes the status test into the station scan.  ``by`` names further
    columns to keep.
    """
    active = wide.where(F.col("etat_station") == "Active")
    return active.select(
        "code_station",
        "libelle_station",
        "date_campagne",
        "Annee",
        dates.month_text("date_campagne").alias("Mois"),
        classes.classify_3("libelle_ecoulement").alias("lib_ecoul3mod"),
        classes.classify_4("libelle_ecoulement").alias("lib_ecoul4mod"),
        "libelle_type_campagne",
        "coordonnee_x_station",
        "coordonnee_y_station",
        "code_departement",
        "obs_seq",
        *by,
    )


def classified_history(observations: DataFrame, campaigns: DataFrame, stations: DataFrame) -> DataFrame:
    """Active stations' observations with the three- and four-class recodings."""
    return classify(assemble(observations, campaigns, stations))


def routine(history: DataFrame) -> DataFrame:
    """Rows of routine campaigns (type label exactly 'usuelle')."""
    return history.where(F.col("libelle_type_campagne") == classes.ROUTINE)


def complementary(history: DataFrame) -> DataFrame:
    """Rows of every other known campaign type; a null type is in neither set."""
    return history.where(F.col("libelle_type_campagne") != classes.ROUTINE)


def in_season(history: DataFrame, months=classes.SEASON_MONTHS) -> DataFrame:
    """Rows whose two-digit campaign month is in the season (May to September)."""
    return history.where(F.col("Mois").isin(list(months)))


def routine_season(history: DataFrame, months=classes.SEASON_MONTHS) -> DataFrame:
    """Routine summer visits, the base of every dryness indicator."""
    return in_season(routine(history), months)
