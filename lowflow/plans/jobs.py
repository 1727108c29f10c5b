"""Each product bound to a folder of survey tables: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding one Parquet table per survey table
(``observations``, ``campaigns``, ``stations``, ``departments``,
``alert_zones``, ``landed_pages``).  Every job reads whole tables and returns
a lazy DataFrame; jobs that store results write under the session's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lowflow.operators.ranking import sort_rows
from lowflow.plans import history as H
from lowflow.plans import latest as L
from lowflow.plans import quality as Q
from lowflow.plans import report as R
from lowflow.plans import summaries as S
from lowflow.plans import timelines as T
from lowflow.plans import zones as Z
from lowflow.sources import scans
from lowflow.sources.tables import SurveyTables, area_layers, read_table


def _history(spark: SparkSession, root: str) -> DataFrame:
    t = SurveyTables.load(spark, root)
    return H.classified_history(t.observations, t.campaigns, t.stations)


def _current_history(spark: SparkSession, root: str) -> DataFrame:
    """The classified history with one row per visit: no replays, no replaced revisions, no repeated campaigns."""
    t = SurveyTables.load(spark, root)
    return H.classified_history(Q.current_observations(t.observations), t.campaigns.distinct(), t.stations)


def assemble(spark: SparkSession, root: str) -> DataFrame:
    t = SurveyTables.load(spark, root)
    return H.assemble(t.observations, t.campaigns, t.stations)


def classified_history(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root)


def latest_routine(spark: SparkSession, root: str) -> DataFrame:
    return L.latest_routine(_history(spark, root))


def latest_complementary(spark: SparkSession, root: str) -> DataFrame:
    return L.latest_complementary(_history(spark, root))


def dry_frequency(spark: SparkSession, root: str) -> DataFrame:
    return S.dry_frequency(_history(spark, root))


def station_points(spark: SparkSession, root: str) -> DataFrame:
    return L.map_points(L.latest_routine_with_frequency(_history(spark, root)))


def station_status(spark: SparkSession, root: str) -> DataFrame:
    return L.status_from_history(_history(spark, root))


def station_timeline_3(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return T.station_timeline(h, L.latest_routine(h), 3)


def station_timeline_4(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return T.station_timeline(h, L.latest_routine(h), 4)


def station_history_nested(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return T.station_history_nested(T.station_timeline(h, L.latest_routine(h), 3))


def station_year_span(spark: SparkSession, root: str) -> DataFrame:
    return T.station_year_span(_history(spark, root))


def class_shares_3(spark: SparkSession, root: str) -> DataFrame:
    return S.class_shares_3(_history(spark, root))


def class_shares_4(spark: SparkSession, root: str) -> DataFrame:
    return S.class_shares_4(_history(spark, root))


def class_share_stack_offsets(spark: SparkSession, root: str) -> DataFrame:
    return S.class_share_stack_offsets(S.class_shares_3(_history(spark, root)))


def monthly_dry_grid(spark: SparkSession, root: str) -> DataFrame:
    return S.monthly_dry_grid(_history(spark, root))


def dry_spell_distribution(spark: SparkSession, root: str) -> DataFrame:
    return S.dry_spell_distribution(_history(spark, root))


def dry_spell_shares_nonzero(spark: SparkSession, root: str) -> DataFrame:
    return S.dry_spell_shares_nonzero(S.dry_spell_distribution(_history(spark, root)))


def duration_legend_labels(spark: SparkSession, root: str) -> DataFrame:
    return S.duration_legend_labels(S.dry_spell_distribution(_history(spark, root)))


def complementary_coverage(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return L.complementary_coverage(L.status_from_history(h), L.latest_complementary(h))


def report_periods(spark: SparkSession, root: str) -> DataFrame:
    return R.report_periods_from_history(_history(spark, root))


def alert_zones_selected(spark: SparkSession, root: str, departments=None) -> DataFrame:
    """Surface-water zones of ``departments`` (default: every department code)."""
    zones = read_table(spark, root, "alert_zones")
    chosen = read_table(spark, root, "departments") if departments is None else departments
    return R.alert_zones_selected(zones, chosen)


def departments_with_stations(spark: SparkSession, root: str) -> DataFrame:
    return R.departments_with_stations(read_table(spark, root, "departments"), L.latest_routine(_history(spark, root)))


def dry_onset(spark: SparkSession, root: str) -> DataFrame:
    return S.dry_onset(_history(spark, root))


def department_dry_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    return S.department_dry_share_by_year(_history(spark, root))


def department_season_profile(spark: SparkSession, root: str) -> DataFrame:
    return S.department_season_profile(_history(spark, root))


def station_class_transitions(spark: SparkSession, root: str) -> DataFrame:
    return S.station_class_transitions(_current_history(spark, root))


def dry_share_change(spark: SparkSession, root: str) -> DataFrame:
    return S.dry_share_change(S.department_dry_share_by_year(_history(spark, root)))


def longest_dry_run_overall(spark: SparkSession, root: str) -> DataFrame:
    return S.longest_dry_run_overall(_history(spark, root))


def driest_stations_by_department(spark: SparkSession, root: str, k: int = 10, min_visits: int = 5) -> DataFrame:
    stations = read_table(spark, root, "stations")
    return S.driest_stations_by_department(S.dry_frequency(_history(spark, root)), stations, k, min_visits)


def approx_dry_share_quantiles(spark: SparkSession, root: str) -> DataFrame:
    stations = read_table(spark, root, "stations")
    return S.approx_dry_share_quantiles(S.dry_frequency(_history(spark, root)), stations)


def approx_stations_per_department(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_stations_per_department(read_table(spark, root, "observations"))


def reproject_stations(spark: SparkSession, root: str) -> DataFrame:
    from lowflow.functions import geo

    st = read_table(spark, root, "stations")
    x, y = "coordonnee_x_station", "coordonnee_y_station"
    return st.select("code_station", geo.lambert93_to_lon(x, y).alias("lon"), geo.lambert93_to_lat(x, y).alias("lat"))


def scan_observations(spark: SparkSession, root: str) -> DataFrame:
    return scans.scan_observations(spark, root)


def scan_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return scans.scan_campaigns(spark, root)


def scan_stations(spark: SparkSession, root: str) -> DataFrame:
    return scans.scan_stations(spark, root)


def ingest_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    from lowflow.sources import landed

    return landed.ingest_landed_pages(read_table(spark, root, "landed_pages"))


def quarantine_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    from lowflow.sources import landed

    return landed.quarantine_landed_pages(read_table(spark, root, "landed_pages"))


def _observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def current_observations(spark: SparkSession, root: str) -> DataFrame:
    from lowflow.plans import quality

    return quality.current_observations(_observations(spark, root))


def revision_changes(spark: SparkSession, root: str) -> DataFrame:
    from lowflow.plans import quality

    return quality.revision_changes(_observations(spark, root))


def late_arrivals(spark: SparkSession, root: str, lag_days: int = 30) -> DataFrame:
    from lowflow.plans import quality

    return quality.late_arrivals(_observations(spark, root), lag_days)


def replay_summary(spark: SparkSession, root: str) -> DataFrame:
    from lowflow.plans import quality

    return quality.replay_summary(_observations(spark, root))


def validate_observations(spark: SparkSession, root: str) -> DataFrame:
    from lowflow.plans import quality

    t = SurveyTables.load(spark, root)
    return quality.validate_observations(t.observations, t.stations, t.campaigns)


def unknown_class_audit(spark: SparkSession, root: str) -> DataFrame:
    from lowflow.plans import quality

    return quality.unknown_class_audit(_observations(spark, root))


def station_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    from lowflow.plans import quality

    return quality.station_name_conflicts(read_table(spark, root, "stations"))


def station_name_variants(spark: SparkSession, root: str) -> DataFrame:
    from lowflow.plans import quality

    return quality.station_name_variants(read_table(spark, root, "stations"))


# Jobs that store results write to a fresh folder under the session's shared
# folder and return what they stored, read back.


def snapshot_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the wide table as a CSV snapshot stamped with the run minute, by department, station and date; read it back as text."""
    import datetime as dt

    from lowflow.session import new_run_folder
    from lowflow.sources import sinks

    wide = assemble(spark, root)
    ordered = sort_rows(wide, ["code_departement", "code_station", "date_campagne", "obs_seq"])
    path = sinks.write_csv_snapshot(ordered, new_run_folder(spark, "snapshots"), dt.datetime.now(dt.timezone.utc))
    return sinks.read_csv_snapshot(spark, path, wide.columns)


def bundle_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Store the products of a full rebuild as a bundle, read it back and compare."""
    from lowflow.plans import refresh
    from lowflow.session import new_run_folder
    from lowflow.sources import sinks

    folder = new_run_folder(spark, "bundles")
    refresh.store_run(*refresh.bounded_inputs(spark, root), folder, run_id=folder.rsplit("/", 1)[-1])
    return sinks.verify_bundle(spark, folder)


def refresh_full(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild for every department as of the default date; (product, n_rows)."""
    from lowflow.plans import refresh
    from lowflow.session import new_run_folder

    return refresh.refresh_full(spark, root, new_run_folder(spark, "refresh"))


def refresh_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Stream the observations table into a fresh log; return the current revisions.

    Products are rebuilt from the current rows into the same state folder.
    """
    from lowflow.session import new_run_folder
    from lowflow.streaming import arrival

    landing, files = arrival.landing_of(spark, root)
    return arrival.refresh_on_arrival(spark, landing, new_run_folder(spark, "arrival"), survey_root=root, file_glob=files)


def landings_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Stream the observations table; rows landed per UTC day and department."""
    from lowflow.session import new_run_folder
    from lowflow.streaming import arrival

    landing, files = arrival.landing_of(spark, root)
    return arrival.landings_per_day(spark, landing, new_run_folder(spark, "landings"), file_glob=files)


def station_chart_images(spark: SparkSession, root: str) -> DataFrame:
    """One SVG history chart per mapped station, in three flow classes."""
    from lowflow.plans import render

    h = _history(spark, root)
    return render.station_chart_images(T.station_timeline(h, L.latest_routine(h), 3))


def drought_map_page(spark: SparkSession, root: str) -> DataFrame:
    """The report page as ordered HTML fragments, from the stored products of a run.

    Products are stored as a bundle first (under the shared folder) and the
    page is assembled from the stored tables.
    """
    from lowflow.plans import refresh, render
    from lowflow.session import new_run_folder

    folder = new_run_folder(spark, "pages")
    stored = refresh.store_run(*refresh.bounded_inputs(spark, root), folder, run_id=folder.rsplit("/", 1)[-1])
    latest = stored["latest_routine"]
    status = L.station_status(stored["station_points"], latest)
    periods = R.report_periods(
        latest, stored["latest_complementary"], stored["class_shares_3"], stored["monthly_dry_grid"], stored["dry_spell_distribution"]
    )
    return render.drought_map_page(
        status, periods, stored["class_shares_3"], stored["class_shares_4"], stored["monthly_dry_grid"], stored["dry_spell_distribution"]
    )


def station_dry_streak_current(spark: SparkSession, root: str) -> DataFrame:
    return S.station_dry_streak_current(_current_history(spark, root))


def campaign_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = SurveyTables.load(spark, root)
    return S.campaign_coverage(t.observations, t.campaigns, t.stations)


def station_newly_dry(spark: SparkSession, root: str) -> DataFrame:
    return S.station_newly_dry(_current_history(spark, root))


def one_station_history(spark: SparkSession, root: str, code_station: str | None = None) -> DataFrame:
    """The history of ``code_station`` (default: the smallest code that has one)."""
    h = _history(spark, root)
    return T.one_station_history(h, h.agg({"code_station": "min"}).first()[0] if code_station is None else code_station)


def alert_zone_status(spark: SparkSession, root: str) -> DataFrame:
    return Z.alert_zone_status(read_table(spark, root, "alert_zones"), _current_history(spark, root))


def report_map_layers(spark: SparkSession, root: str) -> DataFrame:
    """Write every layer of the two maps as GeoJSON; return the features with their vertices.

    What both maps need of the history, a row a station, is stored first.
    """
    from lowflow.plans import layers
    from lowflow.session import new_run_folder
    from lowflow.sources import sinks

    folder = new_run_folder(spark, "maps")
    h = _history(spark, root)
    latest = sinks.write_table(L.latest_routine_with_frequency(h), f"{folder}/latest_routine")
    complementary = sinks.write_table(L.latest_complementary(h), f"{folder}/latest_complementary")
    status = L.with_status_label(L.map_points(latest, keep=["Couleur", "date_campagne"]))
    zones, outlines = area_layers(spark, root)
    departments = R.departments_with_stations(outlines, latest)
    features = layers.map_features(departments, R.alert_zones_selected(zones, outlines), status, L.complementary_coverage(status, complementary))
    features = sinks.write_table(features, f"{folder}/features")
    sinks.write_geojson(features, f"{folder}/geojson")
    return layers.with_points(features)


def merge_landed_observations(spark: SparkSession, root: str) -> DataFrame:
    """Fold the landed pages into the stored observations; store the result, and what could not be read with the reason."""
    from lowflow.plans import merging
    from lowflow.session import new_run_folder

    pages = read_table(spark, root, "landed_pages")
    return merging.store_merged(Q.current_observations(_observations(spark, root)), pages, new_run_folder(spark, "merged"))


def publish_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Stream the observations table into a fresh state folder and publish the current rows and all products."""
    from lowflow.session import new_run_folder
    from lowflow.streaming import arrival, publishing

    landing, files = arrival.landing_of(spark, root)
    return publishing.publish_on_arrival(spark, landing, new_run_folder(spark, "published"), root, file_glob=files)


def dry_visit_forecast(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """How likely each routine summer visit of ``year`` (default: the latest) is to find its stream dry."""
    from lowflow.plans import forecast
    from lowflow.session import new_run_folder
    from lowflow.sources import sinks

    folder = new_run_folder(spark, "forecasts")
    known = forecast.visit_features(_current_history(spark, root), year, lambda rows, name: sinks.write_table(rows, f"{folder}/{name}"))
    return forecast.forecast(known, year)


def regional_bulletins(spark: SparkSession, root: str) -> DataFrame:
    """Store every region's own products in one run; return each region's headline figures."""
    from lowflow.plans import regions
    from lowflow.session import new_run_folder

    return regions.regional_bulletins(spark, root, new_run_folder(spark, "regions"))


def station_recovery(spark: SparkSession, root: str) -> DataFrame:
    return S.station_recovery(_current_history(spark, root))


def unvisited_station_estimates(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Estimates for the stations that the latest complementary survey missed; its visits, a row a station, are stored first."""
    from lowflow.session import new_run_folder
    from lowflow.sources import sinks

    h = _history(spark, root)
    visited = sinks.write_table(L.latest_complementary(h), f"{new_run_folder(spark, 'estimates')}/latest_complementary")
    return L.unvisited_station_estimates(L.complementary_coverage(L.status_from_history(h), visited), visited, read_table(spark, root, "stations"), k)


def reattach_visits(spark: SparkSession, root: str) -> DataFrame:
    t = SurveyTables.load(spark, root)
    return Q.reattach_visits(Q.current_observations(t.observations), t.campaigns, t.stations)


def dry_areas_by_month(spark: SparkSession, root: str, reach: float = 10_000.0) -> DataFrame:
    from lowflow.plans import spread
    from lowflow.session import new_run_folder
    from lowflow.sources import sinks

    folder = new_run_folder(spark, "areas")
    return spread.dry_areas_by_month(_current_history(spark, root), lambda rows, name: sinks.write_table(rows, f"{folder}/{name}"), reach)


def station_state_as_known(spark: SparkSession, root: str) -> DataFrame:
    from lowflow.plans import knowledge

    t = SurveyTables.load(spark, root)
    return knowledge.station_state_as_known(t.observations, t.campaigns, t.stations)


def update_report_products(spark: SparkSession, root: str, since: str = "2026-10-01 00:00:00") -> DataFrame:
    """Publish the products as of ``since`` (UTC), then bring them up to date; how much of each changed."""
    from pyspark.sql import functions as F

    from lowflow.session import new_run_folder
    from lowflow.streaming import publishing

    state = new_run_folder(spark, "updates")
    observations = _observations(spark, root)
    earlier = observations.where(F.unix_micros("landed_at") < F.unix_micros(F.lit(f"{since}+00:00").cast("timestamp")))
    publishing.publish(spark, state, Q.current_observations(earlier), root)
    return publishing.update_products(spark, state, Q.current_observations(observations), root)
