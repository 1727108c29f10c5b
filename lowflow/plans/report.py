"""Tables behind the report page: periods, area layers and legends."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowflow.functions import classes
from lowflow.functions.dates import month_start, month_year_text
from lowflow.operators.joins import semi_join

# Alert zone type of surface-water zones.
SURFACE_WATER = "SUP"


def report_periods(latest: DataFrame, latest_comp: DataFrame, shares: DataFrame, grid: DataFrame, spells: DataFrame) -> DataFrame:
    """The months and years each product refers to, as display text.

    One row per distinct (product, period); an empty product gives no row.
    """

    def months(df: DataFrame, product: str) -> DataFrame:
        return df.select(F.lit(product).alias("product"), month_year_text("Mois_campagne").alias("period"))

    def year_range(df: DataFrame, product: str) -> DataFrame:
        span = df.agg(F.min("Annee").alias("lo"), F.max("Annee").alias("hi")).where(F.col("lo").isNotNull())
        return span.select(F.lit(product).alias("product"), F.concat_ws("-", "lo", "hi").alias("period"))

    parts = [
        months(latest, "latest_routine"),
        months(latest_comp, "latest_complementary"),
        shares.select(F.lit("class_shares").alias("product"), F.col("Annee").cast("string").alias("period")),
        year_range(grid, "monthly_dry_grid"),
        year_range(spells, "dry_spell_distribution"),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("period").isNotNull()).distinct()


def report_periods_from_history(history: DataFrame) -> DataFrame:
    """``report_periods`` read straight off the classified history.

    The same rows as building the five products and taking their periods, in
    one pass over the history: one aggregate per station name holds its latest
    routine month and the extremes every other period needs, and a roll-up of
    these gives the periods.  The latest complementary month is the largest
    complementary month; the class-share year is the largest routine year when
    it has a summer visit; the grid and the dry spells both span the years of
    routine summer visits.
    """
    kind = F.col("libelle_type_campagne")
    routine_rows = kind == classes.ROUTINE
    season_rows = routine_rows & F.col("Mois").isin(list(classes.SEASON_MONTHS))
    month = month_start("date_campagne")
    by_name = history.groupBy("libelle_station").agg(
        F.max(F.when(routine_rows, month)).alias("routine_month"),
        F.max(F.when(kind != classes.ROUTINE, month)).alias("comp_month"),
        F.max(F.when(routine_rows, F.col("Annee"))).alias("routine_year"),
        F.min(F.when(season_rows, F.col("Annee"))).alias("lo"),
        F.max(F.when(season_rows, F.col("Annee"))).alias("hi"),
    )
    ext = by_name.agg(
        F.collect_set("routine_month").alias("routine_months"),
        F.max("comp_month").alias("comp_month"),
        F.max("routine_year").alias("routine_year"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )

    def period(product: str, text: F.Column) -> F.Column:
        return F.struct(F.lit(product).alias("product"), text.alias("period"))

    span = F.when(F.col("lo").isNotNull(), F.concat_ws("-", "lo", "hi"))
    others = F.array(
        period("latest_complementary", month_year_text("comp_month")),
        period("class_shares", F.when(F.col("hi") == F.col("routine_year"), F.col("routine_year").cast("string"))),
        period("monthly_dry_grid", span),
        period("dry_spell_distribution", span),
    )
    months = F.transform("routine_months", lambda m: period("latest_routine", month_year_text(m)))
    return ext.select(F.inline(F.concat(months, others))).where(F.col("period").isNotNull())


def alert_zones_selected(zones: DataFrame, departments: Sequence[str] | DataFrame) -> DataFrame:
    """Surface-water alert zones of the chosen departments.

    ``type`` must be exactly 'SUP' and ``dpt`` exactly one of the codes; a
    zone listing two departments or none does not match.  ``departments`` is
    a list of codes or a DataFrame with a ``code_insee`` column.
    """
    surface = zones.where(F.col("type") == SURFACE_WATER)
    if isinstance(departments, DataFrame):
        codes = departments.select(F.col("code_insee").alias("dpt")).where(F.col("dpt").isNotNull())
        return semi_join(surface, codes, ["dpt"])
    return surface.where(F.col("dpt").isin([str(d) for d in departments]))


def departments_with_stations(departments: DataFrame, points: DataFrame) -> DataFrame:
    """Department outlines of departments holding at least one mapped station."""
    codes = points.select(F.col("code_departement").alias("code_insee"))
    return semi_join(departments, codes, ["code_insee"])
