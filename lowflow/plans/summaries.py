"""Dryness indicators: per station, per month and department, per year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lowflow.functions import classes
from lowflow.functions.numbers import percent, ratio_text, whole_percent_text
from lowflow.operators.grids import complete_grid
from lowflow.operators.joins import natural_join, semi_join
from lowflow.operators.ranking import top_k_per_group
from lowflow.operators.runs import run_position
from lowflow.operators.shares import count_with_flag, share_within, stack_offsets
from lowflow.plans.history import in_season, routine, routine_season


def _dry():
    return classes.is_dry("lib_ecoul3mod")


def dry_frequency(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of routine summer visits that found each station dry, over all years.

    Denominators count every visit, 'NA' and impossible observations included;
    the percentage is rounded half to even to 2 decimals and ``taille_point``
    is its square root.
    """
    counts = count_with_flag(routine_season(history), [*by, "code_station", "libelle_station"], _dry(), "n_donnees", "n_assecs")
    return counts.withColumn("pourcentage_assecs", percent("n_assecs", "n_donnees")).withColumn(
        "taille_point", F.sqrt("pourcentage_assecs")
    )


def _class_shares(history: DataFrame, class_col: str, levels, by: Sequence[str]) -> DataFrame:
    keys = [*by, "Mois", "Annee", "code_departement"]
    counts = routine(history).groupBy(*keys, F.col(class_col).alias("class_raw")).agg(F.count(F.lit(1)).alias("NB"))
    # A year's counts are at most months x departments x classes, whatever the number of visits.
    years = counts.groupBy(*by, "Annee").agg(F.collect_list(F.struct(*counts.columns)).alias("counts"))
    latest = years.groupBy(*by).agg(F.max_by("counts", "Annee").alias("counts"))
    counts = in_season(latest.select(F.inline("counts")))
    rank = classes.level_rank("class_raw", levels)
    return counts.select(
        *keys,
        F.when(rank.isNotNull(), F.col("class_raw")).alias(class_col),
        "class_raw",
        rank.alias("class_rank"),
        "NB",
        share_within("NB", keys, 100.0).alias("frq"),
        F.col("NB").cast("string").alias("Label"),
    ).withColumn("Label_p", whole_percent_text("frq"))


def class_shares_3(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Latest year's routine summer visits by month, department and three classes.

    The latest year is the largest routine year, taken before the season
    filter, so a routine survey in April of a new year empties the result.
    'NA' and 'Observation impossible' stay separate rows with a null class.
    """
    return _class_shares(history, "lib_ecoul3mod", classes.LEVELS_3, by)


def class_shares_4(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """As ``class_shares_3`` with the four-class recoding."""
    return _class_shares(history, "lib_ecoul4mod", classes.LEVELS_4, by)


def monthly_dry_grid(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of routine summer visits found dry per year and month, gaps included.

    Every pair of an observed year and an observed month is present; added
    cells have null measures and empty labels.  The percentage is rounded to
    2 decimals and then again to a whole number for its label.
    """
    counts = count_with_flag(routine_season(history), [*by, "Annee", "Mois"], _dry(), "n_donnees", "n_assecs")
    cells = counts.withColumn("pourcentage_assecs", percent("n_assecs", "n_donnees")).withColumn(
        "taille_point", F.sqrt(F.col("pourcentage_assecs") + 1)
    )
    grid = complete_grid(cells, "Annee", "Mois", by)
    return grid.withColumn("Label", ratio_text("n_assecs", "n_donnees")).withColumn(
        "Label_p", F.coalesce(whole_percent_text("pourcentage_assecs"), F.lit(""))
    )


def _visit_order():
    """Order of a station's visits: campaign date, department, source position."""
    return [F.col("date_campagne"), F.col("code_departement"), F.col("obs_seq")]


def longest_runs_by_year(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Longest run of consecutive dry routine summer visits per station and year.

    Runs count visits, not calendar months: a skipped month does not break a
    run, any other class ('NA' included) does, and runs restart each year.
    """
    rows = routine_season(history)
    positioned = run_position(rows, [*by, "code_station", "Annee"], _visit_order(), _dry(), "run_pos")
    return positioned.groupBy(*by, "code_station", "Annee").agg(F.max("run_pos").alias("max_nb_mois_assec"))


def duration_label(n: str) -> F.Column:
    """'0 mois', '1 mois', otherwise '{n} mois consécutifs'."""
    col = F.col(n)
    return F.when(col <= 1, F.concat(col.cast("string"), F.lit(" mois"))).otherwise(
        F.concat(col.cast("string"), F.lit(" mois consécutifs"))
    )


def dry_spell_distribution(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per year, how many stations had a longest dry run of each length.

    ``pct`` is the share of that year's stations (0 to 1, unrounded).
    """
    runs = longest_runs_by_year(history, by)
    dist = runs.groupBy(*by, "Annee", "max_nb_mois_assec").agg(F.count(F.lit(1)).alias("nb_station"))
    return dist.withColumn("pct", share_within("nb_station", [*by, "Annee"])).withColumn(
        "label", duration_label("max_nb_mois_assec")
    )


def dry_spell_shares_nonzero(distribution: DataFrame) -> DataFrame:
    """Dry-spell distribution without the never-dry bucket, with stacking offsets.

    Shares are not rescaled; segments stack from the longest run down.
    """
    nonzero = distribution.where(F.col("max_nb_mois_assec") > 0)
    stacked = stack_offsets(nonzero, "pct", ["Annee"], [F.col("max_nb_mois_assec").desc()], "pct")
    return stacked.select(*distribution.columns, "pct_start", "pct_end", "pct_mid")


def class_share_stack_offsets(shares: DataFrame) -> DataFrame:
    """Stacking positions of class shares within each month and department."""
    order = [F.col("class_rank").asc_nulls_last(), F.col("class_raw").asc_nulls_last()]
    stacked = stack_offsets(shares, "frq", ["Mois", "Annee", "code_departement"], order, "frq")
    return stacked.select(
        "Mois", "Annee", "code_departement", "class_raw", "class_rank", "frq", "frq_start", "frq_end", "frq_mid"
    )


def duration_legend_labels(distribution: DataFrame) -> DataFrame:
    """Distinct duration labels in descending code-point order, numbered from 1.

    The labels are few (one per run length), so numbering them in a single
    ordered window is cheap.
    """
    labels = distribution.select("label").distinct()
    return labels.select(F.row_number().over(Window.orderBy(F.col("label").desc())).cast("int").alias("position"), "label")


def dry_onset(history: DataFrame) -> DataFrame:
    """Per station and year, the first and last routine summer visit found dry."""
    dry = routine_season(history).where(_dry() & F.col("date_campagne").isNotNull())
    return dry.groupBy("code_station", "Annee").agg(
        F.min("date_campagne").alias("first_dry"),
        F.max("date_campagne").alias("last_dry"),
        F.count(F.lit(1)).alias("n_dry"),
    )


def department_dry_share_by_year(history: DataFrame) -> DataFrame:
    """Per department and year, the share of routine summer visits found dry."""
    rows = routine_season(history).where(F.col("Annee").isNotNull())
    # Counted per station first, then rolled up: both steps combine map-side
    # and the distinct station count needs no expansion of the rows.
    per_station = rows.groupBy("code_departement", "Annee", "code_station").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_dry()).alias("n_dry")
    )
    counts = per_station.groupBy("code_departement", "Annee").agg(
        F.sum("n").cast("long").alias("n_donnees"),
        F.sum("n_dry").cast("long").alias("n_assecs"),
        F.count("code_station").alias("n_stations"),
    )
    return counts.withColumn("pourcentage_assecs", percent("n_assecs", "n_donnees"))


def department_season_profile(history: DataFrame) -> DataFrame:
    """Per department and season month, the dry share of a typical year.

    Each year's share of routine visits found dry in that month and
    department counts once, whatever the number of visits: ``mean_pct`` is
    their mean, with the driest and wettest years beside it, so a month of a
    new season can be read against its usual level.  Shares are computed
    unrounded and the results rounded half to even to 2 decimals.
    """
    rows = routine_season(history).where(F.col("Annee").isNotNull())
    per_year = rows.groupBy("code_departement", "Mois", "Annee").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_dry()).alias("n_dry")
    ).withColumn("pct", percent("n_dry", "n", digits=None))
    profile = per_year.groupBy("code_departement", "Mois").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.sum("n").cast("long").alias("n_donnees"),
        F.avg("pct").alias("mean_pct"),
        F.min("pct").alias("min_pct"),
        F.max("pct").alias("max_pct"),
        F.min_by("Annee", F.struct(-F.col("pct"), F.col("Annee"))).alias("driest_year"),
    )
    return profile.select(
        "code_departement",
        "Mois",
        "n_years",
        "n_donnees",
        F.bround("mean_pct", 2).alias("mean_pct"),
        F.bround("min_pct", 2).alias("min_pct"),
        F.bround("max_pct", 2).alias("max_pct"),
        F.col("driest_year").cast("int").alias("driest_year"),
    )


def station_class_transitions(history: DataFrame) -> DataFrame:
    """How often consecutive routine summer visits move from one flow class to another.

    Pairs are consecutive visits of one station within one department and
    year (three classes, 'NA' included), in visit order.  Per department,
    year and pair of classes: ``n_transitions`` and ``share``, the fraction
    of the transitions leaving ``from_class`` that go to ``to_class`` (0 to
    1, unrounded), an estimate of the chance that a stream in one state is
    found in the other at the next visit.  The pairing sorts each station's
    year of visits in one task; the counts then combine map-side.
    """
    rows = routine_season(history).where(F.col("Annee").isNotNull())
    w = Window.partitionBy("code_departement", "code_station", "Annee").orderBy(*_visit_order())
    pairs = rows.select(
        "code_departement",
        "Annee",
        F.lag("lib_ecoul3mod").over(w).alias("from_class"),
        F.col("lib_ecoul3mod").alias("to_class"),
        (F.row_number().over(w) > 1).alias("__has_previous"),
    ).where("__has_previous")
    counts = pairs.groupBy("code_departement", "Annee", "from_class", "to_class").agg(
        F.count(F.lit(1)).alias("n_transitions")
    )
    return counts.withColumn("share", share_within("n_transitions", ["code_departement", "Annee", "from_class"]))


def station_newly_dry(history: DataFrame) -> DataFrame:
    """Stations whose latest routine visit found them dry right after one that found them flowing.

    ``history`` holds one row per visit.  Any month counts; visits without a
    date do not.  Both dates are returned for the alert list.
    """
    rows = history.where((F.col("libelle_type_campagne") == "usuelle") & F.col("date_campagne").isNotNull())
    latest_first = Window.partitionBy("code_station").orderBy(F.desc("date_campagne"), F.desc("obs_seq"))
    last_two = rows.withColumn("place", F.row_number().over(latest_first)).where("place <= 2")

    def at(place: int, column: str) -> F.Column:
        return F.max(F.when(F.col("place") == place, F.col(column)))

    pairs = last_two.groupBy("code_station").agg(
        at(1, "libelle_station").alias("libelle_station"),
        at(1, "code_departement").alias("code_departement"),
        at(2, "date_campagne").alias("flowing_date"),
        at(1, "date_campagne").alias("dry_date"),
        at(2, "lib_ecoul3mod").alias("before"),
        at(1, "lib_ecoul3mod").alias("now"),
    )
    return pairs.where((F.col("now") == "Assec") & (F.col("before") == "Ecoulement visible")).drop("before", "now")


def station_recovery(history: DataFrame) -> DataFrame:
    """Stations whose latest routine visit found them flowing, when before that they were last flowing or dry, and dry.

    ``history`` holds one row per visit.  Visits in between with any other class, such as standing water, do not matter.
    """
    rows = routine(history).where(F.col("date_campagne").isNotNull())
    order = Window.partitionBy("code_station").orderBy("date_campagne", "obs_seq")
    settled = F.when(F.col("lib_ecoul3mod").isin(classes.VISIBLE, classes.DRY), F.struct("lib_ecoul3mod", "date_campagne"))
    before = F.last(settled, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    last = rows.select("*", before.alias("before"), F.lead("obs_seq").over(order).alias("later")).where(F.col("later").isNull())
    found = last.where((F.col("lib_ecoul3mod") == classes.VISIBLE) & (F.col("before.lib_ecoul3mod") == classes.DRY))
    return found.select("code_station", "libelle_station", "code_departement", F.col("before.date_campagne").alias("dry_date"), F.col("date_campagne").alias("flowing_date"))


def dry_share_change(by_year: DataFrame) -> DataFrame:
    """Change in each department's summer dry share from one year to the next.

    Only years whose previous calendar year also has a row are returned.
    """
    w = Window.partitionBy("code_departement").orderBy("Annee")
    prev = by_year.select(
        "code_departement",
        "Annee",
        F.lag("Annee").over(w).alias("prev_year"),
        F.lag("pourcentage_assecs").over(w).alias("prev_pct"),
        F.col("pourcentage_assecs").alias("pct"),
    )
    return prev.where(F.col("prev_year") == F.col("Annee") - 1).select(
        "code_departement", "Annee", "prev_pct", "pct", (F.col("pct") - F.col("prev_pct")).alias("delta")
    )


def longest_dry_run_overall(history: DataFrame) -> DataFrame:
    """Each station's longest run of consecutive dry routine summer visits, all years.

    Runs cross year ends here.  ``run_start`` and ``run_end`` date the first
    longest run (earliest start); a station never dry has 0 and null dates.

    Visits are ordered within each station and year only.  A run is either
    inside one year or joins the dry run ending one year, the wholly dry
    years after it and the dry run opening the next.  Each year is reduced
    to a summary row (its best inside run, opening and closing dry runs,
    visits) and a per-station window over those rows chains them, so no
    task sorts more than one station-year and every step runs once: one
    large shuffle for the visit order, one small one per station.
    """
    rows = routine_season(history).where(F.col("date_campagne").isNotNull())
    positioned = run_position(rows, ["code_station", "Annee"], _visit_order(), _dry(), "run_pos", run_key="run_id")
    date, run_id = F.col("date_campagne"), F.col("run_id")
    # One row per dry run of a station-year, and one for its visits not dry (null run_id).
    runs = positioned.groupBy("code_station", "Annee", "run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(date).alias("start"),
        F.max(date).alias("end"),
        F.max(F.struct(*_visit_order())).alias("last_key"),
        F.max("run_pos").alias("last_pos"),
    )
    run = F.struct(F.col("n").cast("long").alias("length"), "start", "end")
    years = runs.groupBy("code_station", "Annee").agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(run_id.isNull(), F.col("n"))), F.lit(0)).alias("n_not_dry"),
        F.coalesce(F.max(F.when(run_id == 0, F.col("n"))), F.lit(0)).alias("lead"),
        F.max(F.when(run_id == 0, F.col("end"))).alias("lead_end"),
        F.min("start").alias("first_date"),
        F.max("end").alias("last_date"),
        F.max_by("last_pos", "last_key").alias("trail"),
        F.max_by("start", run_id).alias("trail_start"),
        F.min_by(F.when(run_id.isNotNull(), run), F.when(run_id.isNotNull(), F.struct(-F.col("n"), F.col("start")))).alias("inside"),
    )
    order = Window.partitionBy("code_station").orderBy("Annee")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    broken = F.col("n_not_dry") > 0

    def at_last_break(col: F.Column) -> F.Column:
        """``col`` of the latest earlier year holding a visit that was not dry."""
        return F.last(F.when(broken, col), ignorenulls=True).over(before)

    years = years.withColumn("cum_n", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "next_first", F.lead("first_date").over(order)
    )
    has_break = F.max(F.when(broken, F.lit(1))).over(before).isNotNull()
    trail_b = at_last_break(F.col("trail"))
    # Dry visits running into this year: the closing run of the last year with
    # a visit not dry, then every visit of the wholly dry years after it.
    carry = F.when(has_break, trail_b).otherwise(F.lit(0)) + (
        F.coalesce(F.sum("n").over(before), F.lit(0)) - F.coalesce(at_last_break(F.col("cum_n")), F.lit(0))
    )
    carry_start = (
        F.when(has_break & (trail_b > 0), at_last_break(F.col("trail_start")))
        .when(has_break, at_last_break(F.col("next_first")))
        .otherwise(F.first("first_date").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    chained = years.select(
        "code_station",
        "n",
        "lead",
        "lead_end",
        "first_date",
        "last_date",
        "inside",
        broken.alias("broken"),
        carry.alias("carry"),
        carry_start.alias("carry_start"),
        F.lag("last_date").over(order).alias("prev_last"),
        F.lead("Annee").over(order).isNull().alias("is_last"),
    )
    c = F.col
    # A run entering a year with a visit not dry ends with that year's opening run.
    entering = F.when(
        c("broken") & (c("carry") > 0),
        F.struct(
            (c("carry") + c("lead")).cast("long").alias("length"),
            c("carry_start").alias("start"),
            F.when(c("lead") > 0, c("lead_end")).otherwise(c("prev_last")).alias("end"),
        ),
    )
    # A run still going at the last visit, when the last year was wholly dry.
    open_end = F.when(
        ~c("broken") & c("is_last"),
        F.struct(
            (c("carry") + c("n")).cast("long").alias("length"),
            F.when(c("carry") > 0, c("carry_start")).otherwise(c("first_date")).alias("start"),
            c("last_date").alias("end"),
        ),
    )
    never = F.struct(F.lit(0).cast("long").alias("length"), F.lit(None).cast("date").alias("start"), F.lit(None).cast("date").alias("end"))
    candidates = chained.select(
        "code_station", F.explode(F.filter(F.array(c("inside"), entering, open_end, never), lambda x: x.isNotNull())).alias("cand")
    )
    best = candidates.groupBy("code_station").agg(
        F.min_by(c("cand"), F.struct(-c("cand.length"), c("cand.start"))).alias("best")
    )
    return best.select(
        "code_station",
        F.col("best.length").alias("longest_run"),
        F.col("best.start").alias("run_start"),
        F.col("best.end").alias("run_end"),
    )


def stations_with_department(frequency: DataFrame, stations: DataFrame, min_visits: int) -> DataFrame:
    """Dry frequency rows with at least ``min_visits`` visits and their department."""
    depts = stations.select("code_station", "code_departement")
    return frequency.where(F.col("n_donnees") >= min_visits).join(depts, "code_station")


def driest_stations_by_department(frequency: DataFrame, stations: DataFrame, k: int = 10, min_visits: int = 5) -> DataFrame:
    """The ``k`` stations with the highest summer dry share in each department.

    Ties go to more visits, then the smaller station code.
    """
    rows = stations_with_department(frequency, stations, min_visits)
    order = [F.col("pourcentage_assecs").desc(), F.col("n_donnees").desc(), F.col("code_station").asc()]
    top = top_k_per_group(rows, ["code_departement"], order, k)
    return top.select(
        "code_departement",
        F.col("rank").cast("int").alias("rank"),
        "code_station",
        "libelle_station",
        "n_donnees",
        "pourcentage_assecs",
    )


def approx_dry_share_quantiles(frequency: DataFrame, stations: DataFrame, min_visits: int = 5, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of station summer dry share per department.

    ``percentile_approx`` keeps a mergeable summary per department, so the
    cost does not depend on how many stations a department holds; with the
    default accuracy a returned value's rank is within n/10000 of the exact one.
    """
    rows = stations_with_department(frequency, stations, min_visits)
    q = F.percentile_approx("pourcentage_assecs", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("code_departement").agg(F.count(F.lit(1)).alias("n_stations"), q.alias("q"))
    return agg.select(
        "code_departement", "n_stations", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def approx_stations_per_department(observations: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct stations observed per department and year.

    A HyperLogLog sketch per group (lgConfigK 12: about 1.6% relative standard
    error) is merged across tasks; small groups stay in the sketch's exact
    list mode.  Sketches could also be stored and merged across days.
    """
    rows = observations.where(F.col("date_observation").isNotNull()).withColumn(
        "year", F.year("date_observation").cast("int")
    )
    sketch = F.hll_sketch_agg("code_station", lg_config_k)
    return rows.groupBy("code_departement", "year").agg(F.hll_sketch_estimate(sketch).alias("n_stations_approx"))


def station_dry_streak_current(history: DataFrame) -> DataFrame:
    """Per station, the run of consecutive dry routine summer visits ending at its latest visit.

    ``current_streak`` is 0 when the latest visit was not dry; runs cross
    year ends.  An early-warning list: stations dry at every recent visit.

    Visits are ordered within each station and year only.  Each year is
    summarised (visits, visits not dry, dry run at its end), and the streak
    is the dry run ending the last year with a visit that was not dry plus
    every visit of the wholly dry years after it; so no task sorts more
    than one station-year, and the rest is aggregation over at most one row
    per year.
    """
    rows = routine_season(history).where(F.col("date_campagne").isNotNull())
    positioned = run_position(rows, ["code_station", "Annee"], _visit_order(), _dry(), "run_pos")
    years = positioned.groupBy("code_station", "Annee").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("run_pos") == 0).alias("n_not_dry"),
        F.max_by(F.struct("date_campagne", "run_pos"), F.struct(*_visit_order(), "run_pos")).alias("last"),
    )
    last_break = F.max(F.when(F.col("n_not_dry") > 0, F.col("Annee"))).over(Window.partitionBy("code_station"))
    years = years.withColumn("break_year", last_break)
    after_break = F.col("break_year").isNull() | (F.col("Annee") > F.col("break_year"))
    streak = F.coalesce(F.sum(F.when(after_break, F.col("n"))), F.lit(0)) + F.coalesce(
        F.max(F.when(F.col("Annee") == F.col("break_year"), F.col("last.run_pos"))), F.lit(0)
    )
    return years.groupBy("code_station").agg(
        F.max_by("last.date_campagne", "Annee").alias("last_visit"), streak.cast("long").alias("current_streak")
    )


def campaign_coverage(observations: DataFrame, campaigns: DataFrame, stations: DataFrame) -> DataFrame:
    """Per campaign, active stations visited against all active stations of its department.

    Complementary campaigns often visit part of the network only; coverage
    shows how much, from 0 to 1 (null where a department has no active
    station).  Visits count distinct stations, so replays and corrections
    count once; inactive stations count on neither side.
    """
    in_use = stations.where(F.col("etat_station") == "Active").select("code_station", "code_departement")
    visited = semi_join(observations, in_use, ["code_station", "code_departement"]).groupBy("code_campagne", "code_departement").agg(
        F.count_distinct("code_station").alias("n_visited")
    )
    active = in_use.groupBy("code_departement").agg(F.count(F.lit(1)).alias("n_active"))
    camps = campaigns.select("code_campagne", "code_departement", "date_campagne", "libelle_type_campagne").distinct()
    joined = natural_join(natural_join(camps, visited, ["code_campagne", "code_departement"]), active, ["code_departement"])
    return joined.select(
        "code_campagne",
        "code_departement",
        "date_campagne",
        "libelle_type_campagne",
        F.coalesce("n_visited", F.lit(0)).cast("long").alias("n_visited"),
        F.coalesce("n_active", F.lit(0)).cast("long").alias("n_active"),
        F.try_divide(F.coalesce("n_visited", F.lit(0)).cast("double"), F.col("n_active")).alias("coverage"),
    )
