"""Fold newly fetched observation records into the stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowflow import schemas
from lowflow.sources import landed, sinks

VALUES = ("date_observation", "libelle_ecoulement", "landed_at")


def merge_visits(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """One row per visit of either side, with date, class and landing time from the side that landed later.

    Both sides hold each visit once; null keys match null. ``change`` says how they compare: 'new' or
    'unlisted' for a visit that only the fetched or only the stored side has, else 'same' or 'changed'.
    The stored side wins ties, so folding the same records in again changes nothing.
    """
    side = lambda rows, is_stored: rows.select(*schemas.VISIT_KEYS, F.struct(*VALUES).alias("v"), F.lit(is_stored).alias("stored"))
    of = lambda is_stored: F.max(F.when(F.col("stored") == is_stored, F.col("v")))
    both = side(stored, True).unionByName(side(fetched, False)).groupBy(*schemas.VISIT_KEYS)
    merged = both.agg(F.max_by("v", F.struct("v.landed_at", "stored")).alias("v"), of(True).alias("old"), of(False).alias("new"))
    agree = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in VALUES[:2]]
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "unlisted").when(agree[0] & agree[1], "same").otherwise("changed")
    return merged.select(*schemas.VISIT_KEYS, "v.*", change.alias("change"))


def store_merged(stored: DataFrame, pages: DataFrame, folder: str) -> DataFrame:
    """Fold the records of ``pages`` into ``stored`` (one row per visit) and keep the result under ``folder``.

    ``folder/visits`` is the stored side of the next run; ``folder/quarantine`` lists unreadable pages and
    bad records with the reason.
    """
    sinks.write_table(landed.quarantine_landed_pages(pages), f"{folder}/quarantine")
    return sinks.write_table(merge_visits(stored, landed.landed_visits(pages)), f"{folder}/visits")
