"""Bulletins of all regions in one run, each made from its own departments' data alone.

The region is a further key of every product, so one plan settles latest months,
latest years and shared station names within each region, however many there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowflow.functions import classes
from lowflow.functions.numbers import percent
from lowflow.plans import report as R
from lowflow.plans.refresh import store_run, within_bounds
from lowflow.sources.scans import DEFAULT_AS_OF
from lowflow.sources.tables import read_table

REGION = "code_region"


def headline(regions: DataFrame, latest: DataFrame, complementary: DataFrame) -> DataFrame:
    """One row per region of ``regions``: its stations, how many were dry in its latest routine month, and its latest complementary survey."""
    # A region has few months, so its counts by month are all that its rows are needed for.
    months = latest.groupBy(REGION, "Mois_campagne").agg(F.count("*").alias("n"), F.count_if(classes.is_dry("lib_ecoul3mod")).alias("dry"))
    newest = lambda value: F.max_by(value, "Mois_campagne")
    routine = months.groupBy(REGION).agg(F.sum("n").alias("n_stations"), F.max("Mois_campagne").alias("routine_month"), newest("n").alias("n_visited"), newest("dry").alias("n_dry"))
    extra = complementary.groupBy(REGION).agg(F.max("Mois_campagne").alias("complementary_month"), F.count("*").alias("n_complementary"))
    found = regions.join(routine, REGION, "left").join(extra, REGION, "left").fillna(0, ["n_stations", "n_visited", "n_dry", "n_complementary"])
    pct_dry = F.when(F.col("n_visited") > 0, percent("n_dry", "n_visited"))
    return found.select(REGION, "n_stations", "routine_month", "n_visited", "n_dry", pct_dry.alias("pct_dry"), "complementary_month", "n_complementary")


def regional_bulletins(spark: SparkSession, root: str, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Store every product of every region as ``folder/<product>/code_region=<region>``; return the headline figures.

    A region is a non-null ``code_region`` with all its departments. Rows with another or no department are in none.
    """
    departments = read_table(spark, root, "departments").where(F.col(REGION).isNotNull())
    of = departments.select(REGION, F.col("code_insee").alias("__department")).distinct()
    placed = lambda rows, department: rows.join(of, F.col(department) == F.col("__department")).drop("__department")
    tables = (read_table(spark, root, name) for name in ("observations", "campaigns", "stations"))
    observations, campaigns, stations = within_bounds(*tables, as_of=as_of)
    zones = placed(R.alert_zones_selected(read_table(spark, root, "alert_zones"), departments), "dpt")
    stored = store_run(placed(observations, "code_departement"), campaigns, placed(stations, "code_departement"), zones, folder, run_id=folder.rsplit("/", 1)[-1], by=[REGION])
    return headline(departments.select(REGION).distinct(), stored["latest_routine"], stored["latest_complementary"])
