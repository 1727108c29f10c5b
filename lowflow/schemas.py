"""Declared schemas of the survey tables.

Schemas are always declared, never inferred: inference would turn department
codes such as ``02`` into integers and change types from one file to the next.
"""

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
L = T.LongType()
DBL = T.DoubleType()
TS = T.TimestampType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


OBSERVATIONS = _schema(
    ("obs_seq", L),
    ("code_station", S),
    ("code_campagne", S),
    ("code_departement", S),
    ("date_observation", D),
    ("libelle_ecoulement", S),
    ("revision", L),
    ("landed_at", TS),
)

CAMPAIGNS = _schema(
    ("code_campagne", S),
    ("code_departement", S),
    ("date_campagne", D),
    ("code_type_campagne", S),
    ("libelle_type_campagne", S),
    ("libelle_reseau", S),
    ("uri_reseau", S),
)

STATIONS = _schema(
    ("code_station", S),
    ("libelle_station", S),
    ("code_departement", S),
    ("etat_station", S),
    ("coordonnee_x_station", DBL),
    ("coordonnee_y_station", DBL),
    ("uri_station", S),
    ("uri_cours_eau", S),
    ("code_projection_station", S),
    ("date_maj_station", S),
)

DEPARTMENTS = _schema(
    ("code_insee", S),
    ("libelle_departement", S),
    ("code_region", S),
    ("geometry", S),
)

ALERT_ZONES = _schema(
    ("code_zone", S),
    ("type", S),
    ("dpt", S),
    ("libel", S),
    ("geometry", S),
)

LANDED_PAGES = _schema(
    ("page_id", L),
    ("endpoint", S),
    ("dept", S),
    ("page_no", T.IntegerType()),
    ("landed_at", TS),
    ("body", S),
)

TABLES = {
    "observations": OBSERVATIONS,
    "campaigns": CAMPAIGNS,
    "stations": STATIONS,
    "departments": DEPARTMENTS,
    "alert_zones": ALERT_ZONES,
    "landed_pages": LANDED_PAGES,
}

# Keys of the two dimension joins of the wide table.
CAMPAIGN_KEYS = ("code_campagne", "code_departement")
STATION_KEYS = ("code_station", "code_departement")
# One field visit: a station in a campaign.
VISIT_KEYS = ("code_station", "code_campagne", "code_departement")
