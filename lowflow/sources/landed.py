"""Raw pages fetched from the survey service, parsed into typed records.

Each page body is JSON ``{"count": n, "first": ..., "data": [records]}``.
Bodies are parsed once into Spark's VARIANT type: ``try_parse_json`` yields
null for a cut-off body, and ``schema_of_variant`` tells a JSON number from a
string, which a parse straight into a struct would silently coerce.  Pages
landed twice (same endpoint, department, page number and body) count once, as
the copy with the lowest ``page_id``.  Bodies are parsed where they lie and
compared by a 256-bit hash, so they are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowflow import schemas

STATION_ENDPOINT = "stations"
OBSERVATION_ENDPOINT = "observations"

OBSERVATION_FIELDS = ("code_campagne", "date_observation", "libelle_ecoulement")
STATION_FIELDS = ("libelle_station", "etat_station", "coordonnee_x_station", "coordonnee_y_station")
COORDINATES = ("coordonnee_x_station", "coordonnee_y_station")

RECORD_COLUMNS = [
    "page_id",
    "endpoint",
    "dept",
    "rec_no",
    "code_station",
    "code_departement",
    "code_campagne",
    "date_observation",
    "libelle_ecoulement",
    "libelle_station",
    "etat_station",
    "coordonnee_x_station",
    "coordonnee_y_station",
]

# Dates in records are ISO calendar dates.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def repeated_pages(pages: DataFrame) -> DataFrame:
    """``page_id`` of every page that landed before under a lower ``page_id``."""
    slim = pages.select("page_id", "endpoint", "dept", "page_no", F.sha2("body", 256).alias("digest"))
    first = F.min("page_id").over(Window.partitionBy("endpoint", "dept", "page_no", "digest"))
    return slim.withColumn("first", first).where(F.col("page_id") > F.col("first")).select("page_id")


def _without_repeats(found: DataFrame, pages: DataFrame) -> DataFrame:
    """Rows of ``found`` that do not come from a repeated page.

    An outer join and a filter: Spark would move an anti join below the parsing, where it carries the bodies.
    """
    repeats = repeated_pages(pages).select(F.col("page_id").alias("__repeat"))
    joined = found.join(repeats, F.col("page_id") == F.col("__repeat"), "left")
    return joined.where(F.col("__repeat").isNull()).drop("__repeat")


def _field(rec: Column, name: str) -> Column:
    """A record field as a variant; null when absent or JSON null."""
    value = F.try_variant_get(rec, f"$.{name}", "variant")
    return F.when(~F.is_variant_null(value), value)


def _text(rec: Column, name: str) -> Column:
    return F.try_variant_get(_field(rec, name), "$", "string")


def _is_number(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _records(pages: DataFrame) -> DataFrame:
    """One row per record of each page with its fault, and one without ``rec_no`` per page that is not JSON."""
    parsed = pages.withColumn("doc", F.try_parse_json("body"))
    exploded = parsed.select(
        "page_id",
        "endpoint",
        "dept",
        "page_no",
        "landed_at",
        F.col("doc").isNull().alias("cut_off"),
        F.posexplode_outer(F.try_variant_get("doc", "$.data", "array<variant>")).alias("pos", "rec"),
    ).where(F.col("cut_off") | F.col("pos").isNotNull())
    rec = F.col("rec")
    date_text = _text(rec, "date_observation")
    date_value = F.when(date_text.rlike(ISO_DATE), F.try_to_date(date_text, "yyyy-MM-dd"))
    bad_date = _field(rec, "date_observation").isNotNull() & date_value.isNull()
    bad_number = F.lit(False)
    for name in COORDINATES:
        v = _field(rec, name)
        bad_number = bad_number | (v.isNotNull() & ~_is_number(v))
    is_obs = F.col("endpoint") == OBSERVATION_ENDPOINT
    is_station = F.col("endpoint") == STATION_ENDPOINT

    def only(cond: Column, value: Column) -> Column:
        return F.when(cond, value)

    return exploded.select(
        "page_id",
        "endpoint",
        "dept",
        "page_no",
        "landed_at",
        (F.col("pos") + 1).cast("int").alias("rec_no"),
        _text(rec, "code_station").alias("code_station"),
        _text(rec, "code_departement").alias("code_departement"),
        only(is_obs, _text(rec, "code_campagne")).alias("code_campagne"),
        only(is_obs, date_value).alias("date_observation"),
        only(is_obs, _text(rec, "libelle_ecoulement")).alias("libelle_ecoulement"),
        only(is_station, _text(rec, "libelle_station")).alias("libelle_station"),
        only(is_station, _text(rec, "etat_station")).alias("etat_station"),
        only(is_station, F.try_variant_get(_field(rec, "coordonnee_x_station"), "$", "double")).alias("coordonnee_x_station"),
        only(is_station, F.try_variant_get(_field(rec, "coordonnee_y_station"), "$", "double")).alias("coordonnee_y_station"),
        F.when(F.col("cut_off"), "bad_json").when(bad_date, "bad_date").when(bad_number, "bad_number").alias("fault"),
    )


def ingest_landed_pages(pages: DataFrame) -> DataFrame:
    """Typed station and observation records of the valid landed pages.

    A cut-off page yields nothing; a record with a malformed date or a
    coordinate that is not a JSON number is left out.  Fields of the other
    endpoint are null.  Text keeps its exact characters, escapes decoded.
    """
    return _without_repeats(_records(pages).where(F.col("fault").isNull()).select(*RECORD_COLUMNS), pages)


def quarantine_landed_pages(pages: DataFrame) -> DataFrame:
    """Pages and records that cannot be ingested, with the reason.

    A cut-off page gives one row with a null ``rec_no`` and reason 'bad_json';
    a record gives 'bad_date' or 'bad_number' (a date fault wins).
    """
    faults = _records(pages).where(F.col("fault").isNotNull())
    return _without_repeats(faults.select("page_id", "endpoint", "dept", "page_no", "rec_no", F.col("fault").alias("reason")), pages)


def landed_visits(pages: DataFrame) -> DataFrame:
    """The newest valid observation record of every visit: its keys, date, class and the page's ``landed_at``.

    A page that landed again counts at each landing. Among records that landed together the highest
    ``page_id`` wins, then the last on the page.
    """
    records = _records(pages).where(F.col("fault").isNull() & (F.col("endpoint") == OBSERVATION_ENDPOINT))
    newest = F.max_by(F.struct("date_observation", "libelle_ecoulement", "landed_at"), F.struct("landed_at", "page_id", "rec_no"))
    return records.groupBy(*schemas.VISIT_KEYS).agg(newest.alias("newest")).select(*schemas.VISIT_KEYS, "newest.*")
