"""Reference SQL of the products, for checking the Spark jobs with DuckDB.

Each statement restates one product over the raw tables registered as views
under their own names (observations, campaigns, stations, departments,
alert_zones).  They are written independently of the DataFrame code, often
with a different algorithm (gaps and islands for dry runs, a cross join for
the grid, DISTINCT over all columns for copies), so agreement between the two
is evidence that both read the rules the same way.  Dialect: DuckDB.
"""

from __future__ import annotations

import math

from lowflow.functions import classes, geo

SEASON = ", ".join(f"'{m}'" for m in classes.SEASON_MONTHS)
KNOWN = ", ".join(f"'{c}'" for c in classes.KNOWN_CLASSES)


def _wrap(x: str) -> str:
    return rf"array_to_string(regexp_extract_all({x}, '(\S(?:.{{0,10}}\S)?|\S+)(?: +|$)', 1), chr(10))"


def _colour(x: str, palette) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in palette.items())
    return f"COALESCE(CASE {x} {cases} END, {_wrap(x)})"


def _map_colour(x: str) -> str:
    """Blanks of any kind at the ends, and repeated blanks, do not count."""
    return _colour(rf"regexp_replace(regexp_replace({x}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ' {{2,}}', ' ', 'g')", classes.PALETTE_3)


def _rank(x: str, levels) -> str:
    cases = " ".join(f"WHEN '{v}' THEN {i}" for i, v in enumerate(levels, 1))
    return f"CAST(CASE {x} {cases} END AS INTEGER)"


def _lon(x: str, y: str) -> str:
    return f"({geo.LON_0} + degrees(atan2({x} - {geo.FALSE_EASTING}, {geo.Y_POLE!r} - {y}) / {geo.N!r}))"


def _lat(x: str, y: str) -> str:
    chi = (
        f"({math.pi / 2!r} - 2 * atan(pow(sqrt(pow({x} - {geo.FALSE_EASTING}, 2) + pow({geo.Y_POLE!r} - {y}, 2))"
        f" / {geo.C!r}, {1 / geo.N!r})))"
    )
    terms = " + ".join(f"{k!r} * sin({m} * {chi})" for k, m in ((geo._K2, 2), (geo._K4, 4), (geo._K6, 6), (geo._K8, 8)))
    return f"degrees({chi} + {terms})"


def _na(x: str) -> str:
    return f"COALESCE(CAST({x} AS VARCHAR), 'NA')"


def _iso(x: str) -> str:
    return f"strftime({x}, '%Y-%m-%d')"


def _current(sql: str) -> str:
    """``sql`` over one row per visit: its highest revision, and each campaign once."""
    visits = (
        "(SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY code_station, code_campagne,"
        " code_departement ORDER BY revision DESC, obs_seq DESC) = 1) o"
    )
    return sql.replace("observations o", visits).replace("JOIN campaigns c", "JOIN (SELECT DISTINCT * FROM campaigns) c")


def _with(ctes: list[tuple[str, str]], body: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes) + "\n" + body


JOINS = """
FROM observations o
LEFT JOIN campaigns c ON o.code_campagne IS NOT DISTINCT FROM c.code_campagne
                     AND o.code_departement IS NOT DISTINCT FROM c.code_departement
LEFT JOIN stations s ON o.code_station IS NOT DISTINCT FROM s.code_station
                    AND o.code_departement IS NOT DISTINCT FROM s.code_departement"""

ASSEMBLE = f"""
SELECT o.obs_seq, o.code_station, o.code_campagne, o.code_departement, o.date_observation,
       o.libelle_ecoulement, o.revision, o.landed_at, c.date_campagne, c.code_type_campagne,
       c.libelle_type_campagne, c.libelle_reseau, c.uri_reseau, s.libelle_station, s.etat_station,
       s.coordonnee_x_station, s.coordonnee_y_station, s.uri_station, s.uri_cours_eau,
       s.code_projection_station, s.date_maj_station, CAST(year(c.date_campagne) AS INTEGER) AS Annee
{JOINS}"""

CLASSIFIED_HISTORY = f"""
SELECT o.code_station, s.libelle_station, c.date_campagne,
       CAST(year(c.date_campagne) AS INTEGER) AS Annee,
       strftime(c.date_campagne, '%m') AS Mois,
       COALESCE(CASE WHEN o.libelle_ecoulement IN ('{classes.VISIBLE_ACCEPTABLE}', '{classes.VISIBLE_WEAK}')
                     THEN '{classes.VISIBLE}' ELSE o.libelle_ecoulement END, 'NA') AS lib_ecoul3mod,
       COALESCE(CASE WHEN o.libelle_ecoulement = '{classes.VISIBLE}'
                     THEN '{classes.VISIBLE_ACCEPTABLE}' ELSE o.libelle_ecoulement END, 'NA') AS lib_ecoul4mod,
       c.libelle_type_campagne, s.coordonnee_x_station, s.coordonnee_y_station, o.code_departement, o.obs_seq
{JOINS}
WHERE s.etat_station = 'Active'"""

H = ("h", CLASSIFIED_HISTORY)
RS = ("rs", f"SELECT * FROM h WHERE libelle_type_campagne = 'usuelle' AND Mois IN ({SEASON})")

HIST_COLS = (
    "code_station, libelle_station, date_campagne, Annee, Mois, lib_ecoul3mod, lib_ecoul4mod, "
    "libelle_type_campagne, coordonnee_x_station, coordonnee_y_station, code_departement, obs_seq"
)


def _latest(where: str) -> str:
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY libelle_station
                               ORDER BY Mois_campagne DESC, code_station, code_departement, obs_seq) AS rn
  FROM (SELECT *, CAST(date_trunc('month', date_campagne) AS DATE) AS Mois_campagne FROM h
        WHERE {where} AND date_campagne IS NOT NULL)
) WHERE rn = 1"""


ROUTINE_ONLY = "libelle_type_campagne = 'usuelle'"
LR = ("lr", f"SELECT {HIST_COLS}, Mois_campagne, {_map_colour('lib_ecoul3mod')} AS Couleur FROM ({_latest(ROUTINE_ONLY)})")
LC0 = ("lc0", _latest("libelle_type_campagne IS NOT NULL AND libelle_type_campagne <> 'usuelle'"))
X, Y = "coordonnee_x_station", "coordonnee_y_station"
LC = (
    "lc",
    f"""
SELECT code_station, libelle_station, date_campagne, Annee, Mois, lib_ecoul3mod, lib_ecoul4mod,
       libelle_type_campagne, code_departement, obs_seq, Mois_campagne,
       {_map_colour('lib_ecoul3mod')} AS Couleur, {_lon(X, Y)} AS lon, {_lat(X, Y)} AS lat,
       {_na('libelle_station')} || '; ' || lib_ecoul3mod || ' (dern. obs.: ' || {_na(_iso('date_campagne'))} || ')' AS label_point
FROM lc0 WHERE Mois_campagne = (SELECT max(Mois_campagne) FROM lc0)""",
)
DF = (
    "df",
    """
SELECT code_station, libelle_station, n_donnees, n_assecs,
       round_even(n_assecs / n_donnees * 100, 2) AS pourcentage_assecs,
       sqrt(round_even(n_assecs / n_donnees * 100, 2)) AS taille_point
FROM (SELECT code_station, libelle_station, count(*) AS n_donnees,
             count(*) FILTER (WHERE lib_ecoul3mod = 'Assec') AS n_assecs
      FROM rs GROUP BY code_station, libelle_station)""",
)
SP = (
    "sp",
    f"""
SELECT lr.code_station, lr.libelle_station, lr.code_departement,
       {_lon('lr.' + X, 'lr.' + Y)} AS lon, {_lat('lr.' + X, 'lr.' + Y)} AS lat,
       df.n_donnees, df.n_assecs, COALESCE(df.pourcentage_assecs, 0) AS pourcentage_assecs, df.taille_point,
       {_na('lr.libelle_station')} || ' (' || lr.code_station || ')' AS label
FROM lr LEFT JOIN df ON lr.code_station IS NOT DISTINCT FROM df.code_station
                    AND lr.libelle_station IS NOT DISTINCT FROM df.libelle_station""",
)
SS = (
    "ss",
    f"""
SELECT sp.*, lr.Couleur, lr.date_campagne,
       {_na('sp.libelle_station')} || '; dern. obs.:' || {_na(_iso('lr.date_campagne'))} AS label_point
FROM sp LEFT JOIN lr ON sp.code_station = lr.code_station""",
)


def _timeline(modalite: str, colour: str) -> str:
    label_sta = f"{_na('libelle_station')} || ' (' || code_station || ')'"
    return f"""
SELECT code_station, obs_seq, date_campagne, Annee, CAST(month(date_campagne) AS INTEGER) AS mois_num,
       libelle_type_campagne, {modalite} AS modalite, {colour} AS Couleur,
       {_na('libelle_type_campagne')} || chr(10) || {modalite} || chr(10) || {_na(_iso('date_campagne'))} AS label_p,
       {label_sta} AS label_sta,
       'ONDE_dpt' || {_na('code_departement')} || '_' || {label_sta} AS label_png
FROM h WHERE code_station IN (SELECT code_station FROM sp)"""


def _class_shares(col: str, levels) -> str:
    in_levels = ", ".join(f"'{v}'" for v in levels)
    return f"""
SELECT Mois, Annee, code_departement, CASE WHEN class_raw IN ({in_levels}) THEN class_raw END AS {col},
       class_raw, {_rank('class_raw', levels)} AS class_rank, NB, frq, CAST(NB AS VARCHAR) AS Label,
       CAST(CAST(round_even(frq, 0) AS BIGINT) AS VARCHAR) || '%' AS Label_p
FROM (
  SELECT *, NB / sum(NB) OVER (PARTITION BY Mois, Annee, code_departement) * 100 AS frq
  FROM (SELECT Mois, Annee, code_departement, {col} AS class_raw, count(*) AS NB
        FROM rs WHERE Annee = (SELECT max(Annee) FROM h WHERE libelle_type_campagne = 'usuelle')
        GROUP BY Mois, Annee, code_departement, {col}))"""


CS3 = ("cs3", _class_shares("lib_ecoul3mod", classes.LEVELS_3))
CS4 = ("cs4", _class_shares("lib_ecoul4mod", classes.LEVELS_4))
GRID = (
    "grid",
    """
SELECT g.Annee, g.Mois, c.n_donnees, c.n_assecs, c.pourcentage_assecs, sqrt(c.pourcentage_assecs + 1) AS taille_point,
       COALESCE(c.n_assecs || '/' || c.n_donnees, '') AS Label,
       COALESCE(CAST(CAST(round_even(c.pourcentage_assecs, 0) AS BIGINT) AS VARCHAR) || '%', '') AS Label_p
FROM (SELECT y.Annee, m.Mois FROM (SELECT DISTINCT Annee FROM rs) y CROSS JOIN (SELECT DISTINCT Mois FROM rs) m) g
LEFT JOIN (SELECT Annee, Mois, n_donnees, n_assecs, round_even(n_assecs / n_donnees * 100, 2) AS pourcentage_assecs
           FROM (SELECT Annee, Mois, count(*) AS n_donnees, count(*) FILTER (WHERE lib_ecoul3mod = 'Assec') AS n_assecs
                 FROM rs GROUP BY Annee, Mois)) c
  ON g.Annee IS NOT DISTINCT FROM c.Annee AND g.Mois = c.Mois""",
)

# Dry runs by gaps and islands: within a sequence, consecutive rows of equal
# state share (row number - row number within the state).
ISLANDS = (
    "isl",
    """
SELECT *, rn - row_number() OVER (PARTITION BY code_station, Annee, dry ORDER BY rn) AS grp
FROM (SELECT code_station, Annee, date_campagne, lib_ecoul3mod = 'Assec' AS dry,
             row_number() OVER (PARTITION BY code_station, Annee
                                ORDER BY date_campagne, code_departement, obs_seq) AS rn
      FROM rs)""",
)
DS = (
    "ds",
    """
SELECT Annee, max_nb_mois_assec, nb_station, nb_station / sum(nb_station) OVER (PARTITION BY Annee) AS pct,
       CASE WHEN max_nb_mois_assec <= 1 THEN max_nb_mois_assec || ' mois'
            ELSE max_nb_mois_assec || ' mois consécutifs' END AS label
FROM (SELECT Annee, max_nb_mois_assec, count(*) AS nb_station
      FROM (SELECT s.code_station, s.Annee, CAST(COALESCE(max(r.len), 0) AS BIGINT) AS max_nb_mois_assec
            FROM (SELECT DISTINCT code_station, Annee FROM isl) s
            LEFT JOIN (SELECT code_station, Annee, grp, count(*) AS len FROM isl WHERE dry GROUP BY ALL) r
              ON s.code_station = r.code_station AND s.Annee = r.Annee
            GROUP BY s.code_station, s.Annee)
      GROUP BY Annee, max_nb_mois_assec)""",
)
DDY = (
    "ddy",
    """
SELECT code_departement, Annee, count(*) AS n_donnees,
       count(*) FILTER (WHERE lib_ecoul3mod = 'Assec') AS n_assecs, count(DISTINCT code_station) AS n_stations,
       round_even(count(*) FILTER (WHERE lib_ecoul3mod = 'Assec') / count(*) * 100, 2) AS pourcentage_assecs
FROM rs WHERE Annee IS NOT NULL GROUP BY code_departement, Annee""",
)

UTC_DAY = "CAST(timezone('UTC', landed_at) AS DATE)"
CURRENT = """
SELECT obs_seq, code_station, code_campagne, code_departement, date_observation, libelle_ecoulement, revision, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY code_station, code_campagne, code_departement
                                   ORDER BY revision DESC, obs_seq DESC) AS rn FROM observations)
WHERE rn = 1"""


def _q(ctes, body):
    return _with(list(ctes), body)


def reference_queries() -> dict[str, str]:
    """DuckDB SQL per product name."""
    base = [H, RS, LR, LC0, LC, DF, SP, SS]
    q = {
        "assemble": ASSEMBLE,
        "classified_history": CLASSIFIED_HISTORY,
        "latest_routine": _q([H, LR], "SELECT * FROM lr"),
        "latest_complementary": _q([H, LC0, LC], "SELECT * FROM lc"),
        "dry_frequency": _q([H, RS, DF], "SELECT * FROM df"),
        "station_points": _q([H, RS, LR, DF, SP], "SELECT * FROM sp"),
        "station_status": _q([H, RS, LR, DF, SP, SS], "SELECT * FROM ss"),
        "station_timeline_3": _q([H, RS, LR, DF, SP], _timeline("lib_ecoul3mod", _map_colour("lib_ecoul3mod"))),
        "station_timeline_4": _q([H, RS, LR, DF, SP], _timeline("lib_ecoul4mod", _colour("lib_ecoul4mod", classes.PALETTE_4))),
        "class_shares_3": _q([H, RS, CS3], "SELECT * FROM cs3"),
        "class_shares_4": _q([H, RS, CS4], "SELECT * FROM cs4"),
        "monthly_dry_grid": _q([H, RS, GRID], "SELECT * FROM grid"),
        "dry_spell_distribution": _q([H, RS, ISLANDS, DS], "SELECT * FROM ds"),
        "complementary_coverage": _q(
            base,
            """
SELECT code_station, libelle_station, lon, lat, true AS visited, Couleur, label_point FROM lc
UNION ALL
SELECT code_station, libelle_station, lon, lat, false, 'grey50', libelle_station FROM ss
WHERE NOT EXISTS (SELECT 1 FROM lc WHERE lc.libelle_station IS NOT DISTINCT FROM ss.libelle_station)""",
        ),
        "report_periods": _q(
            [H, RS, LR, LC0, LC, CS3, GRID, ISLANDS, DS],
            """
SELECT DISTINCT product, period FROM (
  SELECT 'latest_routine' AS product, strftime(Mois_campagne, '%m/%Y') AS period FROM lr
  UNION ALL SELECT 'latest_complementary', strftime(Mois_campagne, '%m/%Y') FROM lc
  UNION ALL SELECT 'class_shares', CAST(Annee AS VARCHAR) FROM cs3
  UNION ALL SELECT 'monthly_dry_grid', min(Annee) || '-' || max(Annee) FROM grid HAVING min(Annee) IS NOT NULL
  UNION ALL SELECT 'dry_spell_distribution', min(Annee) || '-' || max(Annee) FROM ds HAVING min(Annee) IS NOT NULL
) WHERE period IS NOT NULL""",
        ),
        "alert_zones_selected": "SELECT * FROM alert_zones WHERE type = 'SUP' AND dpt IN (SELECT code_insee FROM departments)",
        "departments_with_stations": _q(
            [H, RS, LR, DF, SP], "SELECT * FROM departments WHERE code_insee IN (SELECT code_departement FROM sp)"
        ),
        "dry_spell_shares_nonzero": _q(
            [H, RS, ISLANDS, DS],
            """
SELECT Annee, max_nb_mois_assec, nb_station, pct, label, pct_end - pct AS pct_start, pct_end, pct_end - pct / 2 AS pct_mid
FROM (SELECT *, sum(pct) OVER (PARTITION BY Annee ORDER BY max_nb_mois_assec DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pct_end
      FROM ds WHERE max_nb_mois_assec > 0)""",
        ),
        "class_share_stack_offsets": _q(
            [H, RS, CS3],
            """
SELECT Mois, Annee, code_departement, class_raw, class_rank, frq, frq_end - frq AS frq_start, frq_end,
       frq_end - frq / 2 AS frq_mid
FROM (SELECT *, sum(frq) OVER (PARTITION BY Mois, Annee, code_departement
                               ORDER BY class_rank ASC NULLS LAST, class_raw ASC NULLS LAST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS frq_end FROM cs3)""",
        ),
        "duration_legend_labels": _q(
            [H, RS, ISLANDS, DS],
            "SELECT CAST(row_number() OVER (ORDER BY label DESC) AS INTEGER) AS position, label FROM (SELECT DISTINCT label FROM ds)",
        ),
        "dry_onset": _q(
            [H, RS],
            """
SELECT code_station, Annee, min(date_campagne) AS first_dry, max(date_campagne) AS last_dry, count(*) AS n_dry
FROM rs WHERE lib_ecoul3mod = 'Assec' AND date_campagne IS NOT NULL GROUP BY code_station, Annee""",
        ),
        "driest_stations_by_department": _q(
            [H, RS, DF],
            """
SELECT code_departement, CAST(r AS INTEGER) AS rank, code_station, libelle_station, n_donnees, pourcentage_assecs
FROM (SELECT df.*, s.code_departement,
             row_number() OVER (PARTITION BY s.code_departement
                                ORDER BY df.pourcentage_assecs DESC, df.n_donnees DESC, df.code_station) AS r
      FROM df JOIN stations s ON df.code_station = s.code_station WHERE df.n_donnees >= 5)
WHERE r <= 10""",
        ),
        "department_dry_share_by_year": _q([H, RS, DDY], "SELECT * FROM ddy"),
        "station_class_transitions": _current(_q(
            [H, RS],
            """
SELECT code_departement, Annee, from_class, to_class, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY code_departement, Annee, from_class) AS share
FROM (SELECT code_departement, Annee, lib_ecoul3mod AS to_class,
             lag(lib_ecoul3mod) OVER w AS from_class, row_number() OVER w AS rn
      FROM rs WHERE Annee IS NOT NULL
      WINDOW w AS (PARTITION BY code_departement, code_station, Annee ORDER BY date_campagne, obs_seq))
WHERE rn > 1
GROUP BY code_departement, Annee, from_class, to_class""",
        )),
        "department_season_profile": _q(
            [H, RS],
            """
SELECT code_departement, Mois, n_years, n_donnees, round_even(mean_pct, 2) AS mean_pct,
       round_even(min_pct, 2) AS min_pct, round_even(max_pct, 2) AS max_pct, CAST(driest_year AS INTEGER) AS driest_year
FROM (SELECT code_departement, Mois, count(*) OVER w AS n_years, sum(n) OVER w AS n_donnees,
             avg(pct) OVER w AS mean_pct, min(pct) OVER w AS min_pct, max(pct) OVER w AS max_pct,
             Annee AS driest_year, row_number() OVER (w ORDER BY pct DESC, Annee) AS rn
      FROM (SELECT code_departement, Mois, Annee, count(*) AS n,
                   count(*) FILTER (WHERE lib_ecoul3mod = 'Assec') / count(*) * 100 AS pct
            FROM rs WHERE Annee IS NOT NULL GROUP BY code_departement, Mois, Annee)
      WINDOW w AS (PARTITION BY code_departement, Mois))
WHERE rn = 1""",
        ),
        "dry_share_change": _q(
            [H, RS, DDY],
            """
SELECT cur.code_departement, cur.Annee, prev.pourcentage_assecs AS prev_pct, cur.pourcentage_assecs AS pct,
       cur.pourcentage_assecs - prev.pourcentage_assecs AS delta
FROM ddy cur JOIN ddy prev ON cur.code_departement IS NOT DISTINCT FROM prev.code_departement
                          AND prev.Annee = cur.Annee - 1""",
        ),
        "longest_dry_run_overall": _q(
            [H, RS],
            """
, seq AS (
  SELECT *, rn - row_number() OVER (PARTITION BY code_station, dry ORDER BY rn) AS grp
  FROM (SELECT code_station, date_campagne, lib_ecoul3mod = 'Assec' AS dry,
               row_number() OVER (PARTITION BY code_station ORDER BY date_campagne, code_departement, obs_seq) AS rn
        FROM rs WHERE date_campagne IS NOT NULL)
), runs AS (
  SELECT code_station, grp, count(*) AS len, min(date_campagne) AS s, max(date_campagne) AS e
  FROM seq WHERE dry GROUP BY code_station, grp
), best AS (
  SELECT *, row_number() OVER (PARTITION BY code_station ORDER BY len DESC, s) AS r FROM runs
)
SELECT st.code_station, COALESCE(b.len, 0) AS longest_run, b.s AS run_start, b.e AS run_end
FROM (SELECT DISTINCT code_station FROM seq) st LEFT JOIN best b ON b.code_station = st.code_station AND b.r = 1""",
        ),
        "station_year_span": _q(
            [H],
            """
, c AS (SELECT code_station, Annee AS year, count(*) AS n FROM h WHERE Annee IS NOT NULL GROUP BY code_station, Annee)
, y AS (SELECT code_station, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS year
        FROM (SELECT code_station, min(year) AS lo, max(year) AS hi FROM c GROUP BY code_station))
SELECT y.code_station, y.year, COALESCE(c.n, 0) AS n_obs FROM y LEFT JOIN c USING (code_station, year)""",
        ),
        "reproject_stations": f"SELECT code_station, {_lon(X, Y)} AS lon, {_lat(X, Y)} AS lat FROM stations",
        "scan_observations": "SELECT * FROM observations WHERE code_departement IS NOT NULL "
        "AND date_observation BETWEEN DATE '2012-01-01' AND DATE '2026-12-31'",
        "scan_campaigns": "SELECT * FROM campaigns WHERE code_departement IS NOT NULL "
        "AND date_campagne BETWEEN DATE '2012-01-01' AND DATE '2026-12-31'",
        "scan_stations": "SELECT code_station, libelle_station, code_departement, etat_station FROM stations "
        "WHERE code_departement IS NOT NULL",
        "current_observations": CURRENT,
        "refresh_on_arrival": CURRENT,
        "merge_department_extracts": "SELECT * FROM observations",
        "revision_changes": """
SELECT code_station, code_campagne, code_departement, count(DISTINCT revision) AS n_revisions,
       min(fc) AS first_class, min(cc) AS current_class, min(fc) IS DISTINCT FROM min(cc) AS changed
FROM (SELECT *,
        first_value(libelle_ecoulement) OVER (PARTITION BY code_station, code_campagne, code_departement
          ORDER BY revision, obs_seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fc,
        first_value(libelle_ecoulement) OVER (PARTITION BY code_station, code_campagne, code_departement
          ORDER BY revision DESC, obs_seq DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS cc
      FROM observations)
GROUP BY code_station, code_campagne, code_departement HAVING count(DISTINCT revision) > 1""",
        "late_arrivals": f"""
SELECT code_departement, year, count(*) AS n_rows, count(*) FILTER (WHERE lag > 30) AS n_late,
       CAST(max(lag) AS BIGINT) AS max_lag_days
FROM (SELECT code_departement, CAST(year(date_observation) AS INTEGER) AS year,
             date_diff('day', date_observation, {UTC_DAY}) AS lag
      FROM (SELECT DISTINCT * FROM observations) WHERE date_observation IS NOT NULL)
GROUP BY code_departement, year""",
        "replay_summary": """
SELECT a.code_departement, a.n_rows, b.n_distinct, a.n_rows - b.n_distinct AS n_replayed
FROM (SELECT code_departement, count(*) AS n_rows FROM observations GROUP BY 1) a
JOIN (SELECT code_departement, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM observations) GROUP BY 1) b
  ON a.code_departement IS NOT DISTINCT FROM b.code_departement""",
        "validate_observations": f"""
SELECT obs_seq, code_station, code_campagne, reason FROM (
  SELECT o.obs_seq, o.code_station, o.code_campagne,
    CASE WHEN NOT EXISTS (SELECT 1 FROM stations s WHERE s.code_station = o.code_station) THEN 'unknown_station'
         WHEN NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.code_campagne = o.code_campagne) THEN 'unknown_campaign'
         WHEN o.code_departement IS NULL THEN 'null_department'
         WHEN o.date_observation IS NULL THEN 'null_date'
         WHEN o.libelle_ecoulement IS NOT NULL AND o.libelle_ecoulement NOT IN ({KNOWN}) THEN 'unknown_class'
         WHEN abs(date_diff('day', (SELECT min(c.date_campagne) FROM campaigns c WHERE c.code_campagne = o.code_campagne),
                            o.date_observation)) > 7 THEN 'date_far'
    END AS reason
  FROM observations o)
WHERE reason IS NOT NULL""",
        "station_name_conflicts": """
SELECT libelle_station, count(DISTINCT code_station) AS n_codes, list_sort(list(DISTINCT code_station)) AS codes
FROM stations WHERE libelle_station IS NOT NULL GROUP BY libelle_station HAVING count(DISTINCT code_station) >= 2""",
        "station_name_variants": r"""
SELECT k AS name_key, list_sort(list(DISTINCT libelle_station)) AS variants, count(*) AS n_stations
FROM (SELECT libelle_station, lower(trim(regexp_replace(nfc_normalize(libelle_station), '\s+', ' ', 'g'))) AS k
      FROM stations WHERE libelle_station IS NOT NULL)
GROUP BY k HAVING count(DISTINCT libelle_station) >= 2""",
        "landings_per_day": f"""
SELECT {UTC_DAY} AS landing_day, code_departement, count(*) AS n_rows, count(DISTINCT code_station) AS n_stations
FROM observations GROUP BY ALL""",
        "station_dry_streak_current": _current(_q(
            [H, RS],
            """
, seq AS (
  SELECT code_station, date_campagne, lib_ecoul3mod = 'Assec' AS dry,
         row_number() OVER (PARTITION BY code_station ORDER BY date_campagne, code_departement, obs_seq) AS rn,
         count(*) OVER (PARTITION BY code_station) AS n
  FROM rs WHERE date_campagne IS NOT NULL
)
SELECT l.code_station, l.date_campagne AS last_visit,
       CASE WHEN l.dry THEN l.rn - COALESCE((SELECT max(p.rn) FROM seq p WHERE p.code_station = l.code_station AND NOT p.dry), 0)
            ELSE 0 END AS current_streak
FROM seq l WHERE l.rn = l.n""",
        )),
        "station_newly_dry": _current(_q(
            [H],
            """
SELECT code_station, libelle_station, code_departement, before_date AS flowing_date, date_campagne AS dry_date
FROM (SELECT *, lag(date_campagne) OVER w AS before_date, lag(lib_ecoul3mod) OVER w AS before,
             lead(obs_seq) OVER w AS later
      FROM h WHERE libelle_type_campagne = 'usuelle' AND date_campagne IS NOT NULL
      WINDOW w AS (PARTITION BY code_station ORDER BY date_campagne, obs_seq))
WHERE later IS NULL AND lib_ecoul3mod = 'Assec' AND before = 'Ecoulement visible'""",
        )),
        "campaign_coverage": """
SELECT c.code_campagne, c.code_departement, c.date_campagne, c.libelle_type_campagne,
       COALESCE(v.n_visited, 0) AS n_visited, COALESCE(a.n_active, 0) AS n_active,
       COALESCE(v.n_visited, 0) / a.n_active AS coverage
FROM (SELECT DISTINCT code_campagne, code_departement, date_campagne, libelle_type_campagne FROM campaigns) c
LEFT JOIN (SELECT code_campagne, code_departement, count(DISTINCT code_station) AS n_visited
           FROM observations JOIN stations USING (code_station, code_departement)
           WHERE etat_station = 'Active' GROUP BY ALL) v
  ON c.code_campagne = v.code_campagne AND c.code_departement IS NOT DISTINCT FROM v.code_departement
LEFT JOIN (SELECT code_departement, count(*) AS n_active FROM stations WHERE etat_station = 'Active' GROUP BY ALL) a
  ON c.code_departement IS NOT DISTINCT FROM a.code_departement""",
    }
    return q
