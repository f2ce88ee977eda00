"""Readers for the stored tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables a data folder holds.
TABLE_NAMES = (
    "subdaily_obs", "subdaily_meta", "daily_obs", "daily_meta", "crosswalk",
    "subdaily_raw", "daily_raw", "fetch_requests",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, read lazily so Catalyst can prune columns and push filters."""
    return spark.read.parquet(table_path(folder, name))
