"""Daily full rebuild: every report product stored as its own table.

Products are built in dependency order.  In a stored run each product is
written and then read back before the next one uses it, so the history is
computed once and a lost executor only repeats the step it was in, never
the whole lineage back to the raw tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowflow.operators.ranking import sorted_by
from lowflow.plans import history as H
from lowflow.plans import latest as L
from lowflow.plans import report as R
from lowflow.plans import summaries as S
from lowflow.plans import timelines as T
from lowflow.sources import sinks
from lowflow.sources.scans import DEFAULT_AS_OF, HISTORY_START, in_dates, in_departments
from lowflow.sources.tables import read_table

PRODUCTS = (
    "assemble",
    "classified_history",
    "latest_routine",
    "latest_complementary",
    "dry_frequency",
    "station_points",
    "station_timeline_3",
    "station_timeline_4",
    "class_shares_3",
    "class_shares_4",
    "monthly_dry_grid",
    "dry_spell_distribution",
    "alert_zones_selected",
)

# ``keep`` receives one wave of products at a time, by name, and returns the
# DataFrames later waves build on.
Keep = Callable[[dict[str, DataFrame]], dict[str, DataFrame]]


def build_products(observations: DataFrame, campaigns: DataFrame, stations: DataFrame, zones: DataFrame, keep: Keep, by: Sequence[str] = ()) -> None:
    """Build every product in dependency order, handing them to ``keep`` in waves.

    Products of one wave depend only on earlier waves, so ``keep`` may store
    them concurrently.  It returns either the lazy plans themselves or the
    products as stored and read back.  With ``by``, columns that observations,
    stations and zones have, each of its groups gets products of its own, in
    the same tables.
    """
    wide = keep({"assemble": H.assemble(observations, campaigns, stations, by), "alert_zones_selected": zones})["assemble"]
    hist = keep({"classified_history": H.classify(sorted_by(wide, by), by)})["classified_history"]
    first = keep(
        {
            "latest_routine": L.latest_routine(hist, by),
            "latest_complementary": L.latest_complementary(hist, by),
            "dry_frequency": S.dry_frequency(hist, by),
            "class_shares_3": S.class_shares_3(hist, by),
            "class_shares_4": S.class_shares_4(hist, by),
            "monthly_dry_grid": S.monthly_dry_grid(hist, by),
            "dry_spell_distribution": S.dry_spell_distribution(hist, by),
        }
    )
    points = keep({"station_points": L.station_points(first["latest_routine"], first["dry_frequency"], by)})["station_points"]
    unmapped = keep({"unmapped_stations": T.unmapped_stations(hist, points, by)})["unmapped_stations"]
    keep({f"station_timeline_{n}": T.station_timeline(hist, points, n, by=by, unmapped=unmapped) for n in (3, 4)})


def lazy_products(observations: DataFrame, campaigns: DataFrame, stations: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """All products as lazy DataFrames, by name."""
    products: dict[str, DataFrame] = {}

    def keep(wave: dict[str, DataFrame]) -> dict[str, DataFrame]:
        products.update(wave)
        return wave

    build_products(observations, campaigns, stations, zones, keep)
    return {name: products[name] for name in PRODUCTS}


def within_bounds(
    observations: DataFrame,
    campaigns: DataFrame,
    stations: DataFrame,
    departments: Sequence[str] | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    start: dt.date = HISTORY_START,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three survey tables cut to ``departments`` (None: all) and to [start, as_of]; null dates stay."""
    observations = observations.where(in_dates("date_observation", start, as_of, keep_null=True))
    campaigns = campaigns.where(in_dates("date_campagne", start, as_of, keep_null=True))
    if departments is None:
        return observations, campaigns, stations
    chosen = in_departments("code_departement", departments)
    return observations.where(chosen), campaigns.where(chosen), stations.where(chosen)


def bounded_inputs(
    spark: SparkSession,
    root: str,
    departments: Sequence[str] | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    start: dt.date = HISTORY_START,
):
    """The survey tables cut to the departments and to [start, as_of].

    Observations and campaigns dated outside the range are left out; rows
    with null dates stay.  ``departments=None`` keeps every department.
    """
    tables = (read_table(spark, root, name) for name in ("observations", "campaigns", "stations"))
    chosen = read_table(spark, root, "departments") if departments is None else departments
    return *within_bounds(*tables, departments, as_of, start), R.alert_zones_selected(read_table(spark, root, "alert_zones"), chosen)


def store_run(
    observations: DataFrame,
    campaigns: DataFrame,
    stations: DataFrame,
    zones: DataFrame,
    folder: str,
    run_id: str,
    snapshots: str | None = None,
    run_time: dt.datetime | None = None,
    concurrent_jobs: int = 4,
    written_before: Mapping[str, Mapping] | None = None,
    by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Store every product as ``folder/<product>``, then the manifest; return them read back.

    Each product is built from the stored copies of the ones before it, and
    its row count and fingerprint are taken while it is written.  The
    products of a wave, and the CSV snapshot of the wide table (written to
    ``snapshots`` when given, stamped with ``run_time``), run as up to
    ``concurrent_jobs`` Spark jobs at once, so small products fill the
    cluster side by side instead of queueing.  If any write fails, the
    manifest is not written and the run never counts as finished.  Tables
    of the same folder ``written_before``, by name with what was observed of
    them, are listed as well.  With ``by``, each of its groups has products of
    its own, in folders of their own.
    """
    spark = observations.sparkSession
    stored: dict[str, DataFrame] = {}
    written: dict[str, dict] = {}
    with ThreadPoolExecutor(max_workers=concurrent_jobs) as pool:
        side_jobs = []

        def keep(wave: dict[str, DataFrame]) -> dict[str, DataFrame]:
            jobs = {name: pool.submit(sinks.write_observed, df, f"{folder}/{name}", by) for name, df in wave.items()}
            for name, job in jobs.items():
                stored[name], written[name] = job.result()
            if "assemble" in wave and snapshots is not None:
                stamp = run_time or dt.datetime.now(dt.timezone.utc)
                side_jobs.append(pool.submit(sinks.write_csv_snapshot, stored["assemble"], snapshots, stamp))
            return {name: stored[name] for name in wave}

        build_products(observations, campaigns, stations, zones, keep, by)
        for job in side_jobs:
            job.result()
    sinks.write_manifest(spark, folder, run_id, dict(written_before or {}) | {name: written[name] for name in PRODUCTS})
    return {name: stored[name] for name in PRODUCTS}


def store_products(
    observations: DataFrame,
    campaigns: DataFrame,
    stations: DataFrame,
    zones: DataFrame,
    output: str,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Store every product of one run under ``output``; return (product, n_rows).

    Layout: ``output/runs/<run_id>/<product>`` Parquet tables with the
    manifest written last, and ``snapshots/assemble_<minute>.csv`` beside them,
    so runs within one minute do not meet.
    """
    spark = observations.sparkSession
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    run_id = f"{run_time:%Y-%m-%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    folder = f"{output.rstrip('/')}/runs/{run_id}"
    store_run(observations, campaigns, stations, zones, folder, run_id, f"{folder}/snapshots", run_time)
    return sinks.read_manifest(spark, folder).select("product", "n_rows")


def refresh_full(
    spark: SparkSession,
    root: str,
    output: str,
    departments: Sequence[str] | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild and store all products for ``departments`` as of ``as_of``."""
    obs, camp, st, zones = bounded_inputs(spark, root, departments, as_of)
    return store_products(obs, camp, st, zones, output, run_time)


def latest_run(spark: SparkSession, output: str) -> str:
    """Folder of the most recent finished run under ``output``."""
    try:
        manifests = spark.read.schema("run_id string").json(f"{output.rstrip('/')}/runs/*/{sinks.MANIFEST}")
    except AnalysisException as err:
        raise FileNotFoundError(f"no finished run under {output}") from err
    run_id = manifests.agg(F.max("run_id")).first()[0]
    if run_id is None:
        raise FileNotFoundError(f"no finished run under {output}")
    return f"{output.rstrip('/')}/runs/{run_id}"
