"""Reading the survey tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lowflow import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    ``root`` holds one ``<name>.parquet`` file or folder per table.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SurveyTables:
    """The three survey tables a report is built from."""

    observations: DataFrame
    campaigns: DataFrame
    stations: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "SurveyTables":
        return cls(
            observations=read_table(spark, root, "observations"),
            campaigns=read_table(spark, root, "campaigns"),
            stations=read_table(spark, root, "stations"),
        )


def area_layers(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The (alert_zones, departments) layers; geometry stays WKT text."""
    return read_table(spark, root, "alert_zones"), read_table(spark, root, "departments")
