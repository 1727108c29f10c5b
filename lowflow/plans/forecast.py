"""Forecast whether routine summer visits will find the stream dry, from earlier months alone.

A logistic regression learns from the visits of earlier years.  What it knows of a
visit are shares of dry visits in the months before: of the station itself, of its
department and of all stations; at any time, this summer, last month, and in the
same month of other years.  How much drier this summer has been than usual tells a
drought year, and the station's own record how its stream takes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowflow.functions import classes
from lowflow.operators.joins import natural_join
from lowflow.plans.history import routine

#: Visits that a share of few visits is drawn towards the wider share with.
WEIGHT = 2.0
#: Share of dry visits to assume before there are any.
USUALLY_DRY = 0.2
#: By what stations are pooled, from the narrowest; each share is drawn towards the next wider one.
POOLS = {"station": ["code_station"], "department": ["code_departement"], "all": []}
_COUNTS = ("ever", "summer", "usual", "last", "month")
_VISIT = ("obs_seq", "code_station", "code_departement", "date_campagne", "year", "month", "dry")


def _earlier_counts(rows: DataFrame, pool: str, keys: list[str]) -> DataFrame:
    """``rows`` (one or more a month, each of ``n`` visits, ``d`` of them dry) with the visits and dry ones that their pool
    had before their month: all, this summer's, the same month's of earlier years, last month's, and what the months of
    this summer so far had in earlier years."""
    time = F.col("year") * 12 + F.col("month")
    before = lambda window: window.rangeBetween(Window.unboundedPreceding, -1)
    of_year = Window.partitionBy(*keys, "year").orderBy("month")
    total = lambda c, window: F.coalesce(F.sum(c).over(window), F.lit(0))
    named = lambda name, window: [total(c, window).alias(f"{pool}_{name}_{c}") for c in "nd"]
    # Dealt by the pool alone first, rows stay in place for the windows after it.
    found = rows.select("*", *named("ever", before(Window.partitionBy(*keys).orderBy(time))))
    found = found.select("*", *named("month", before(Window.partitionBy(*keys, "month").orderBy("year"))))
    opens = ~F.lag("month").over(of_year).eqNullSafe(F.col("month"))  # a month counts once, however many rows it has
    found = found.select("*", *named("summer", before(of_year)), *named("last", of_year.rangeBetween(-1, -1)), opens.alias("__opens"))
    usual = [total(F.when(F.col("__opens"), F.col(f"{pool}_month_{c}")), before(of_year)).alias(f"{pool}_usual_{c}") for c in "nd"]
    return found.select("*", *usual).drop("n", "d", "__opens")


def _logit(share: Column) -> Column:
    share = F.greatest(F.least(share, F.lit(0.995)), F.lit(0.005))
    return F.log(share / (1 - share))


def visit_features(history: DataFrame, year: int | None = None, store: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows) -> DataFrame:
    """Routine summer visits up to ``year`` (default: all), each with what the months before it tell, named f_...

    ``store`` may keep a table under a name and return it read back; then ``history`` is worked out only once.
    """
    rows = routine(history).where(F.col("Mois").isin(list(classes.SEASON_MONTHS)))
    visits = rows.select(
        "obs_seq", "code_station", "code_departement", "date_campagne", F.col("Annee").alias("year"),
        F.col("Mois").cast("int").alias("month"), classes.is_dry("lib_ecoul3mod").cast("int").alias("dry"),
    )
    visits = visits if year is None else visits.where(F.col("year") <= year)
    narrowest, *wider = POOLS
    known = visits = store(_earlier_counts(visits.select("*", F.lit(1).alias("n"), F.col("dry").alias("d")), narrowest, POOLS[narrowest]), narrowest)
    for pool in wider:  # so few that their counts by month are small beside the visits
        by = [*POOLS[pool], "year", "month"]
        months = visits.groupBy(*by).agg(F.count("*").alias("n"), F.sum("dry").alias("d"))
        known = natural_join(known, store(_earlier_counts(months, pool, POOLS[pool]), pool), by)
    shares = {}
    for pool in reversed(POOLS):
        for name in _COUNTS:
            n, d = (F.col(f"{pool}_{name}_{c}") for c in "nd")
            shares[name] = (d + WEIGHT * shares.get(name, F.lit(USUALLY_DRY))) / (n + WEIGHT)
            known = known.withColumn(f"f_{pool}_{name}", _logit(shares[name]))
    in_month = [(F.col("month") == int(m)).cast("double").alias(f"f_month_{m}") for m in classes.SEASON_MONTHS[1:]]
    return known.select(*_VISIT, *[c for c in known.columns if c.startswith("f_")], *in_month)


def forecast(known: DataFrame, year: int | None = None) -> DataFrame:
    """Probability that each visit of ``year`` (default: the latest) finds its stream dry.

    ``known`` is ``visit_features``, best made from stored tables since learning passes over it several times.
    Classes of a month or a later one change no forecast for that month. Stations without a record get what
    their department's suggests. Where no earlier year has visits, each forecast is one half.
    """
    year = known.agg(F.max("year")).first()[0] if year is None else year
    names = [c for c in known.columns if c.startswith("f_")]
    earlier, wanted = known.where(F.col("year") < F.lit(year)), known.where(F.col("year") == F.lit(year))
    if earlier.isEmpty():
        chance = F.lit(0.5)
    else:
        learnt = VectorAssembler(inputCols=names, outputCol="features").transform(earlier)
        model = LogisticRegression(labelCol="dry", regParam=1e-3, maxIter=30).fit(learnt)
        score = sum((F.col(c) * float(w) for c, w in zip(names, model.coefficients)), F.lit(float(model.intercept)))
        chance = 1 / (1 + F.exp(-score))
    return wanted.select("obs_seq", "code_station", "date_campagne", (F.col("dry") == 1).alias("dry"), chance.alias("p_dry"))
