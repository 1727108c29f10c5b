"""Audits of the landed survey tables: references, revisions, replays and labels.

Observations arrive as a log: a correction repeats a visit with a higher
revision, a replay is an exact copy of an earlier row.  These jobs reduce the
log to its current state and report what breaks the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowflow import schemas
from lowflow.functions import classes
from lowflow.functions.dates import utc_day
from lowflow.functions.text import fold_text, folded_text, name_key
from lowflow.operators.nearest import nearest_in_time
from lowflow.operators.similar import similar_texts

# Largest gap, in days, between a visit and its campaign's date.
MAX_VISIT_GAP_DAYS = 7
# Default delay, in days, after which a landed observation counts as late.
LATE_AFTER_DAYS = 30


def current_observations(observations: DataFrame) -> DataFrame:
    """One row per visit (station, campaign, department; null matches null).

    The kept row has the highest revision, ties to the highest source
    position, so exact copies count once and the result does not depend on
    arrival order.  ``max_by`` aggregates partially before the shuffle, so
    a visit replayed many times costs one row per task.
    """
    keys = list(schemas.VISIT_KEYS)
    rest = [c for c in observations.columns if c not in keys]
    best = observations.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct("revision", "obs_seq")).alias("__row")
    )
    return best.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*observations.columns)


def revision_changes(observations: DataFrame) -> DataFrame:
    """Visits reported under more than one revision, with first and current class.

    ``changed`` is true when the two classes differ, a null against a value
    included.  Exact copies do not add revisions.
    """
    keys = list(schemas.VISIT_KEYS)
    agg = observations.groupBy(*keys).agg(
        F.count_distinct("revision").alias("n_revisions"),
        F.min_by("libelle_ecoulement", F.struct("revision", "obs_seq")).alias("first_class"),
        F.max_by("libelle_ecoulement", F.struct("revision", "obs_seq")).alias("current_class"),
    )
    return agg.where(F.col("n_revisions") > 1).withColumn(
        "changed", ~F.col("first_class").eqNullSafe(F.col("current_class"))
    )


def distinct_rows(observations: DataFrame) -> DataFrame:
    """Observations with exact copies removed.

    Rows sharing a source position are copies, so deduplicating on
    ``obs_seq`` alone is exact and shuffles only the columns in use.
    """
    return observations.dropDuplicates(["obs_seq"])


def late_arrivals(observations: DataFrame, lag_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per department and year of visit, observations landed more than ``lag_days`` late.

    The delay is the number of whole days from the visit date to the UTC day
    the row landed; ``max_lag_days`` may be negative.
    """
    rows = distinct_rows(observations.select("obs_seq", "code_departement", "date_observation", "landed_at"))
    rows = rows.where(F.col("date_observation").isNotNull()).withColumn(
        "lag", F.datediff(utc_day("landed_at"), F.col("date_observation"))
    )
    return rows.groupBy("code_departement", F.year("date_observation").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag") > lag_days).alias("n_late"),
        F.max("lag").cast("long").alias("max_lag_days"),
    )


def replay_summary(observations: DataFrame) -> DataFrame:
    """Per department, stored rows, distinct rows and rows that arrived again.

    Counted in two aggregation steps keyed by source position, so each step
    combines map-side and no row travels whole.
    """
    per_seq = observations.groupBy("code_departement", "obs_seq").agg(F.count(F.lit(1)).alias("copies"))
    agg = per_seq.groupBy("code_departement").agg(
        F.sum("copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return agg.withColumn("n_replayed", F.col("n_rows") - F.col("n_distinct"))


def validate_observations(observations: DataFrame, stations: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Observation rows that break a rule, one reason per row, replays included.

    Reasons by priority: unknown_station, unknown_campaign, null_department,
    null_date, unknown_class (not exactly a known class), date_far (more than
    7 days from the campaign date).  Stations and campaigns are matched on
    their codes alone; campaign copies are collapsed first.
    """
    known_stations = stations.select("code_station").distinct().withColumn("__station_known", F.lit(True))
    campaign_dates = campaigns.groupBy("code_campagne").agg(
        F.min("date_campagne").alias("__campaign_date"), F.lit(True).alias("__campaign_known")
    )
    rows = observations.join(known_stations, "code_station", "left").join(campaign_dates, "code_campagne", "left")
    gap = F.abs(F.datediff("date_observation", "__campaign_date"))
    reason = (
        F.when(F.col("__station_known").isNull(), "unknown_station")
        .when(F.col("__campaign_known").isNull(), "unknown_campaign")
        .when(F.col("code_departement").isNull(), "null_department")
        .when(F.col("date_observation").isNull(), "null_date")
        .when(
            F.col("libelle_ecoulement").isNotNull() & ~F.col("libelle_ecoulement").isin(list(classes.KNOWN_CLASSES)),
            "unknown_class",
        )
        .when(gap > MAX_VISIT_GAP_DAYS, "date_far")
    )
    return rows.select("obs_seq", "code_station", "code_campagne", reason.alias("reason")).where(F.col("reason").isNotNull())


def unknown_class_audit(observations: DataFrame) -> DataFrame:
    """Flow class texts outside the known list, with counts and a likely class.

    ``canonical`` is the known class equal to the text once both are trimmed,
    blanks collapsed, lower-cased and stripped of accents; null if none.  The
    texts are counted first, so normalisation runs once per distinct text.
    """
    cls = F.col("libelle_ecoulement")
    unknown = observations.where(cls.isNotNull() & ~cls.isin(list(classes.KNOWN_CLASSES)))
    counts = unknown.groupBy("libelle_ecoulement").agg(F.count(F.lit(1)).alias("n_rows"))
    folded = folded_text("libelle_ecoulement")
    canonical = F.lit(None).cast("string")
    for known in reversed(classes.KNOWN_CLASSES):
        canonical = F.when(folded == fold_text(known), F.lit(known)).otherwise(canonical)
    return counts.select("libelle_ecoulement", "n_rows", canonical.alias("canonical"))


def station_name_conflicts(stations: DataFrame) -> DataFrame:
    """Station names carried by two or more station codes, with the sorted codes."""
    named = stations.where(F.col("libelle_station").isNotNull())
    agg = named.groupBy("libelle_station").agg(F.sort_array(F.collect_set("code_station")).alias("codes"))
    return agg.select("libelle_station", F.size("codes").cast("long").alias("n_codes"), "codes").where(F.col("n_codes") >= 2)


def station_name_variants(stations: DataFrame) -> DataFrame:
    """Groups of distinct names that differ only by case, blanks or Unicode form.

    Names are counted per exact text first; the normal form (NFC, trimmed,
    blanks collapsed, lower case) is computed once per distinct name.
    """
    per_name = (
        stations.where(F.col("libelle_station").isNotNull())
        .groupBy("libelle_station")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("name_key", name_key("libelle_station"))
    )
    agg = per_name.groupBy("name_key").agg(
        F.sort_array(F.collect_list("libelle_station")).alias("variants"), F.sum("n").cast("long").alias("n_stations")
    )
    return agg.where(F.size("variants") >= 2)



def reattach_visits(current: DataFrame, campaigns: DataFrame, stations: DataFrame) -> DataFrame:
    """The likeliest campaign of every visit that matches none by its code and department.

    ``current`` holds one row per visit.  A visit without a department takes its station's.  In that
    department the campaign of the visit's own code is taken if there is one, otherwise the one nearest in
    time, earlier or later; ties go to the earlier and then to the smaller code.
    """
    campaigns = campaigns.select("code_campagne", "code_departement", "date_campagne", "libelle_type_campagne").distinct()
    known = campaigns.select("code_campagne", "code_departement")
    home = stations.select("code_station", F.col("code_departement").alias("__home"))
    lost = current.join(known, ["code_campagne", "code_departement"], "left_anti").join(home, "code_station", "left").select(
        "obs_seq", "code_station", "code_campagne", F.coalesce("code_departement", "__home").alias("departement"), "date_observation"
    )
    found = F.struct(F.col("code_campagne").alias("found_campagne"), "date_campagne", "libelle_type_campagne")
    listed = campaigns.select(F.col("code_departement").alias("departement"), "code_campagne", "date_campagne", found.alias("found"))
    by_day = listed.groupBy("departement", "date_campagne").agg(F.min_by("found", "code_campagne").alias("nearest"))
    lost = nearest_in_time(lost, by_day, ["departement"], "date_observation", "date_campagne", "nearest")
    lost = lost.join(listed.select("departement", "code_campagne", F.col("found").alias("own")), ["departement", "code_campagne"], "left")
    lost = lost.withColumn("found", F.coalesce("own", F.when(F.col("departement").isNotNull(), F.col("nearest"))))
    return lost.select("obs_seq", "code_station", "code_campagne", "departement", "found.*", F.datediff("date_observation", "found.date_campagne").cast("long").alias("days_off"))


def match_station_names(typed: DataFrame, stations: DataFrame, max_distance: int = 2) -> DataFrame:
    """The stored names nearest to each name of ``typed``, in letters inserted, deleted or replaced.

    Case, outer and repeated blanks and the form of accents do not count.  Names with the same normal form
    are one, with the codes of all its stations; equally near names give a row each.  A typed name that
    nothing is within ``max_distance`` of has one row with nulls.
    """
    stored = stations.where(F.col("libelle_station").isNotNull()).groupBy("libelle_station").agg(F.collect_set("code_station").alias("codes"))
    stored = stored.groupBy(name_key("libelle_station").alias("name_key")).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("codes")))).alias("codes"))
    typed = typed.select("typed").distinct().withColumn("typed_key", name_key("typed"))
    pairs = similar_texts(typed.select("typed_key").distinct(), stored.select("name_key"), "typed_key", "name_key", max_distance)
    nearest = pairs.groupBy("typed_key").agg(F.min("distance").alias("distance"))
    best = pairs.join(nearest, ["typed_key", "distance"]).join(stored, "name_key")
    return typed.join(best, "typed_key", "left").select("typed", "name_key", "distance", "codes")
