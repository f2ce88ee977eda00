"""Rolling sub-daily readings up to station-local days and UTC hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.numeric import nan_to_null
from meteoframe.functions.time import floor_utc_hour, local_date
from meteoframe.schemas import DATE, DEFAULT_ZONE, READING_TIME, STATION_ID

ZONE = "zone"


def exact_sum(value) -> Column:
    """Sum of doubles through a decimal, so the total does not depend on row order.

    Values are rounded to nine decimals before adding; the result is a double.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(value.cast("decimal(28,9)")).cast("double")


def station_zones(subdaily_meta: DataFrame) -> DataFrame:
    """Each station's zone: the smallest non-null ``local_timezone`` of its rows."""
    return (subdaily_meta.groupBy(STATION_ID)
            .agg(F.min("local_timezone").alias(ZONE)))


def with_station_zone(obs: DataFrame, subdaily_meta: DataFrame) -> DataFrame:
    """Adds ``zone`` to readings; stations without a named zone use UTC."""
    zones = station_zones(subdaily_meta)
    return (obs.join(zones, STATION_ID, "left")
            .withColumn(ZONE, F.coalesce(F.col(ZONE), F.lit(DEFAULT_ZONE))))


def with_local_date(obs: DataFrame, subdaily_meta: DataFrame) -> DataFrame:
    """Adds ``zone`` and ``date``, the station-local calendar date of each reading."""
    return (with_station_zone(obs, subdaily_meta)
            .withColumn(DATE, local_date(READING_TIME, F.col(ZONE))))


def rollup_daily(obs: DataFrame, subdaily_meta: DataFrame) -> DataFrame:
    """One row per station and station-local day: min and max air temperature,
    summed precipitation and the number of rows (repeats count; NaN is null)."""
    return (with_local_date(obs.select(STATION_ID, READING_TIME, "air_temp", "precip"),
                            subdaily_meta)
            .groupBy(STATION_ID, DATE)
            .agg(F.min(nan_to_null("air_temp")).alias("tmin"),
                 F.max(nan_to_null("air_temp")).alias("tmax"),
                 exact_sum(nan_to_null("precip")).alias("precip"),
                 F.count(F.lit(1)).alias("n_rows")))


def hourly_rollup(obs: DataFrame) -> DataFrame:
    """One row per station and UTC hour with counts and measure summaries."""
    air = nan_to_null("air_temp")
    return (obs.withColumn("hour_start", floor_utc_hour(READING_TIME))
            .groupBy(STATION_ID, "hour_start")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg(air).alias("air_temp_mean"),
                 F.min(air).alias("air_temp_min"),
                 F.max(air).alias("air_temp_max"),
                 exact_sum(nan_to_null("precip")).alias("precip_sum"),
                 F.max(nan_to_null("wind_speed")).alias("wind_speed_max")))
