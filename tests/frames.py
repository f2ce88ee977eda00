"""Building small DataFrames for tests from readable rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc

SUBDAILY_OBS_SCHEMA = (
    "Station_ID string, Date_Time_Local timestamp, air_temp double, "
    "dew_point_temperature double, relative_humidity double, wind_speed double, "
    "wind_direction double, wind_gust double, sea_level_pressure double, precip double, "
    "received_at timestamp")
SUBDAILY_META_SCHEMA = (
    "Station_ID string, Station_Name string, latitude double, longitude double, "
    "elevation_ft double, state string, local_timezone string")
DAILY_OBS_SCHEMA = (
    "GHCN_ID string, date date, tmin double, tmax double, precip double, snow double, "
    "snwd double, tavg double")
DAILY_META_SCHEMA = "GHCN_ID string, latitude double, longitude double, elevation double, name string"
CROSSWALK_SCHEMA = "Station_ID string, GHCN_ID string"


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM[:SS]``."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def subdaily_obs(spark: SparkSession, rows) -> DataFrame:
    """Rows ``(station, time, air_temp, precip[, received_at[, extra measures]])``."""
    full = []
    for r in rows:
        station, t, air, precip = r[:4]
        received = ts(r[4]) if len(r) > 4 and r[4] else ts(t)
        extra = dict(r[5]) if len(r) > 5 else {}
        full.append((station, ts(t), air, extra.get("dew_point_temperature"),
                     extra.get("relative_humidity"), extra.get("wind_speed"),
                     extra.get("wind_direction"), extra.get("wind_gust"),
                     extra.get("sea_level_pressure"), precip, received))
    return spark.createDataFrame(full, SUBDAILY_OBS_SCHEMA)


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def daily_obs(spark: SparkSession, rows) -> DataFrame:
    """Rows ``(id, date, tmin, tmax, precip[, snow, snwd, tavg])``."""
    full = []
    for r in rows:
        r = list(r) + [None] * (8 - len(r))
        full.append((r[0], d(r[1]), *r[2:8]))
    return spark.createDataFrame(full, DAILY_OBS_SCHEMA)


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Rows as tuples of the given columns (all by default), sorted with nulls first."""
    columns = columns or tuple(df.columns)
    rows = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    return sorted(rows, key=lambda t: tuple((v is not None, v) for v in t))
