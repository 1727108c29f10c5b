"""A small hand-built survey with known answers.

Eight stations, two sharing a name, one inactive; 21 observations covering a
run restarting with the year, a skipped month, a null class breaking a run,
an out-of-season visit, an unknown campaign and an unknown station.  All
names and codes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

ROUTINE, COMPLEMENTARY = "usuelle", "complémentaire"

STATIONS = [
    ("S1", "Aube", "77", "Active", 700000.0, 6600000.0),
    ("S2", "Bievre", "78", "Active", 652000.0, 6862000.0),
    ("S3", "Bievre", "91", "Active", 640000.0, 6820000.0),
    ("S4", "Coudre", "77", "Inactive", 700000.0, 6600000.0),
    ("S5", "Drouette", "78", "Active", 700000.0, 6600000.0),
    ("S6", "Epte", "77", "Active", 700000.0, 6600000.0),
    ("S7", "Fusain", "77", "Active", 700000.0, 6600000.0),
    ("S8", "Grivette", "77", "Active", 700000.0, 6600000.0),
]
DEPT = {s[0]: s[2] for s in STATIONS} | {"S9": "77"}

# (obs_seq, station, date, campaign type U/C/X, class)
OBSERVATIONS = [
    (1, "S1", "2021-08-25", "U", "Assec"),
    (2, "S1", "2021-09-25", "U", "Assec"),
    (3, "S1", "2022-05-25", "U", "Assec"),
    (4, "S1", "2022-06-25", "U", "Ecoulement visible faible"),
    (5, "S1", "2022-07-25", "U", "Assec"),
    (6, "S1", "2022-09-25", "U", "Assec"),
    (7, "S2", "2022-06-25", "U", "Ecoulement visible"),
    (8, "S2", "2022-07-25", "U", "Assec"),
    (9, "S3", "2022-08-25", "U", "Ecoulement non visible"),
    (10, "S4", "2022-07-25", "U", "Assec"),
    (11, "S5", "2022-04-25", "U", "Ecoulement visible acceptable"),
    (12, "S6", "2022-08-05", "C", "Assec"),
    (13, "S6", "2022-08-19", "C", "Ecoulement visible"),
    (14, "S1", "2022-07-10", "C", "Assec"),
    (15, "S7", "2022-05-25", "U", "Assec"),
    (16, "S7", "2022-06-25", "U", None),
    (17, "S7", "2022-07-25", "U", "Assec"),
    (18, "S8", "2022-06-25", "U", "Observation impossible"),
    (19, "S7", "2022-08-05", "C", "Ecoulement non visible"),
    (20, "S1", "2022-10-01", "X", "Assec"),
    (21, "S9", "2022-07-25", "U", "Assec"),
]
