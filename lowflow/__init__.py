"""lowflow: low-flow and drought monitoring of small streams on Apache Spark.

Field surveys record, station by station, whether a stream flows or runs dry.
This package turns the survey tables (stations, campaigns, observations) into
the indicators of a drought report: each station's latest state and position,
how often it runs dry in summer, the monthly mix of flow classes, year-by-month
dryness grids and the length of dry spells.  Every function maps DataFrames to
DataFrames and leaves planning to Spark; nothing is collected to the driver.
"""

__all__ = ["schemas"]
