"""What was known of each station on any past day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lowflow.functions.dates import utc_day
from lowflow.plans import history as H
from lowflow.plans.quality import distinct_rows


def station_state_as_known(observations: DataFrame, campaigns: DataFrame, stations: DataFrame) -> DataFrame:
    """Each station's state over time as the rows landed by then showed it, one row per unbroken stretch of days.

    Of each visit the highest revision known by a day's end counts, and of a station's visits the one of the
    latest campaign.  A visit that is not the latest when it lands never becomes so, hence late rows about
    older visits change nothing.  ``known_until`` is null for the state that still holds.
    """
    wide = H.assemble(distinct_rows(observations), campaigns.distinct(), stations)
    rows = H.routine(H.classify(wide, by=["code_campagne", "revision", "landed_at"])).where(F.col("date_campagne").isNotNull())
    visit = ["code_station", "date_campagne", "code_campagne"]
    newest = F.max(F.struct("revision", "obs_seq", "lib_ecoul3mod"))
    days = rows.groupBy(*visit, utc_day("landed_at").alias("day")).agg(newest.alias("report"))

    up_to_day = lambda *keys: Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select(*visit, "day", F.max("report").over(up_to_day(*visit))["lib_ecoul3mod"].alias("lib_ecoul3mod"))
    latest = F.max(F.struct("date_campagne", "code_campagne")).over(up_to_day("code_station"))
    days = days.withColumn("latest", latest).where(F.struct("date_campagne", "code_campagne") == F.col("latest"))

    order = Window.partitionBy("code_station").orderBy("day")
    state = F.struct("date_campagne", "lib_ecoul3mod")
    changes = days.withColumn("before", F.lag(state).over(order)).where(~F.col("before").eqNullSafe(state))
    return changes.select("code_station", F.col("day").alias("known_from"), F.date_sub(F.lead("day").over(order), 1).alias("known_until"), "date_campagne", "lib_ecoul3mod")
