"""Water at a station: what the soil holds day by day, and how much rain must be reckoned with."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions.numeric import nan_to_null
from meteoframe.functions.time import utc_date
from meteoframe.operators.merge import latest_versions
from meteoframe.plans.unify import unified_observations, unified_stations
from meteoframe.schemas import DATE, READING_TIME, STATION_ID
from meteoframe.sources.tables import read_table

#: Water (mm) that the soil can hold.
SOIL_CAPACITY = 100.0
#: Solar constant in MJ/m² per minute, and the depth of water (mm) that one MJ/m² evaporates.
SOLAR_CONSTANT, MM_PER_MJ = 0.0820, 0.408
#: Durations (hours) over which rain is summed.
RAIN_HOURS = (1, 6, 24)
#: Return periods in years.
RETURN_YEARS = (10, 100)


def extraterrestrial_radiation(latitude: Column, date: Column) -> Column:
    """Sunshine above the atmosphere in MJ/m² per day (FAO Irrigation Paper 56, equations 21, 23-25)."""
    phi, turn = F.radians(latitude), 2 * math.pi / 365 * F.dayofyear(date)
    distance = 1 + 0.033 * F.cos(turn)
    declination = 0.409 * F.sin(turn - 1.39)
    # Beyond the polar circles the sun may stay up or down all day.
    sunset = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), -F.tan(phi) * F.tan(declination))))
    return 24 * 60 / math.pi * SOLAR_CONSTANT * distance * (
        sunset * F.sin(phi) * F.sin(declination) + F.cos(phi) * F.cos(declination) * F.sin(sunset))


def reference_evaporation(tmin: Column, tmax: Column, latitude: Column, date: Column) -> Column:
    """Daily evaporation (mm) from the day's temperatures by the Hargreaves formula, at least 0."""
    spread = F.greatest(tmax - tmin, F.lit(0.0))
    amount = 0.0023 * ((tmin + tmax) / 2 + 17.8) * F.sqrt(spread) * MM_PER_MJ * extraterrestrial_radiation(latitude, date)
    return F.greatest(amount, F.lit(0.0))


def _limited(value: Column, low, high) -> Column:
    return F.least(F.greatest(value, low), high)


def soil_water_balance(unified: DataFrame, stations: DataFrame, capacity: float = SOIL_CAPACITY) -> DataFrame:
    """Water in the soil after each day with temperatures and rain; it starts full.

    What a stretch of days does to the storage is always "add an amount, then stay between two
    limits", whatever it started from. So the effect of each year is found by itself, a pass
    over the years gives the storage at the start of each, and then all years are followed day
    by day at once. No task needs a station's whole record.
    """
    empty, full = F.lit(0.0), F.lit(float(capacity))
    latitudes = (stations.groupBy(STATION_ID).agg(F.min(nan_to_null("latitude")).alias("latitude"))
                 .filter("latitude IS NOT NULL"))
    days = (unified.select(STATION_ID, DATE, *(nan_to_null(m).alias(m) for m in ("tmin", "tmax", "precip")))
            .dropna(subset=["tmin", "tmax", "precip"]).join(latitudes, STATION_ID)
            .withColumn("et0", reference_evaporation(F.col("tmin"), F.col("tmax"), F.col("latitude"), F.col(DATE))))
    years = days.groupBy(STATION_ID, F.year(DATE).alias("year")).agg(
        F.array_sort(F.collect_list(F.struct(DATE, "precip", "et0"))).alias("days"))

    def then(effect: Column, day: Column) -> Column:
        change = day["precip"] - day["et0"]
        return F.struct((effect["added"] + change).alias("added"),
                        _limited(effect["low"] + change, empty, full).alias("low"),
                        _limited(effect["high"] + change, empty, full).alias("high"))

    unlimited = F.struct(F.lit(0.0).alias("added"), F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high"))
    earlier = Window.partitionBy(STATION_ID).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    started = (years.withColumn("effect", F.aggregate("days", unlimited, then))
               .withColumn("start", F.aggregate(F.collect_list("effect").over(earlier), full,
                                                lambda water, e: _limited(water + e["added"], e["low"], e["high"]))))

    def follow(state: Column, day: Column) -> Column:
        level = state["storage"] + day["precip"] - day["et0"]
        row = F.struct(day[DATE].alias(DATE), day["precip"].alias("precip"), day["et0"].alias("et0"), level.alias("level"))
        return F.struct(_limited(level, empty, full).alias("storage"), F.concat(state["rows"], F.array(row)).alias("rows"))

    none_yet = F.array().cast("array<struct<date:date,precip:double,et0:double,level:double>>")
    followed = F.aggregate("days", F.struct(F.col("start").alias("storage"), none_yet.alias("rows")), follow, lambda s: s["rows"])
    level = F.col("level")
    return started.select(STATION_ID, F.inline(followed)).select(
        STATION_ID, DATE, "precip", "et0", _limited(level, empty, full).alias("storage"),
        F.greatest(level - full, empty).alias("runoff"), F.greatest(-level, empty).alias("shortage"))


def rain_totals(obs: DataFrame, hours: Sequence[int] = RAIN_HOURS) -> DataFrame:
    """``Station_ID, date, hours, total``: rain of the last hours at each reading, up to a day.

    A total is the difference of two running sums, so its cost does not depend on how many
    readings its hours hold. The ordered work runs per station and month; readings of a
    month's last day also go to the next month, whose first totals need them.
    """
    amount = nan_to_null("precip")
    # Decimals make the sums exact; no gauge reads more than they hold (1e19 mm).
    rain = (latest_versions(obs)
            .select(STATION_ID, READING_TIME, amount.try_cast("decimal(28,9)").alias("precip"), amount.alias("real"))
            .filter("real >= 0").withColumn(DATE, utc_date(READING_TIME)))
    own, following = F.trunc(DATE, "month"), F.trunc(F.date_add(DATE, 1), "month")
    spread = rain.select(STATION_ID, DATE, "precip", own.alias("own"), F.unix_micros(READING_TIME).alias("at"),
                         F.explode(F.array_distinct(F.array(own, following))).alias("month"))
    month = Window.partitionBy(STATION_ID, "month").orderBy("at")
    summed = spread.withColumn("sum", F.sum("precip").over(month.rangeBetween(Window.unboundedPreceding, 0)))
    before = lambda h: F.max("sum").over(month.rangeBetween(Window.unboundedPreceding, -h * 3_600_000_000))
    totals = [F.struct(F.lit(h).alias("hours"), (F.col("sum") - F.coalesce(before(h), F.lit(0))).cast("double").alias("total"))
              for h in hours]
    return (summed.withColumn("totals", F.array(*totals)).filter(F.col("month") == F.col("own"))
            .select(STATION_ID, DATE, F.inline("totals")))


def return_level(mean: Column, deviation: Column, years: int) -> Column:
    """Amount exceeded once in ``years`` years if yearly maxima follow a Gumbel distribution."""
    return mean - deviation * (math.sqrt(6) / math.pi * (0.5772 + math.log(-math.log(1 - 1 / years))))


def rainfall_return_levels(obs: DataFrame, hours: Sequence[int] = RAIN_HOURS) -> DataFrame:
    """Greatest rain on record per station and duration, and the levels to expect in 10 and 100 years.

    The levels are null for a station with readings in fewer than two years.
    """
    yearly = rain_totals(obs, hours).groupBy(STATION_ID, "hours", F.year(DATE).alias("year")).agg(F.max("total").alias("most"))
    # The sample deviation of a single year is null.
    levels = [return_level(F.avg("most"), F.stddev_samp("most"), t).alias(f"level_{t}y") for t in RETURN_YEARS]
    return yearly.groupBy(STATION_ID, "hours").agg(
        F.count(F.lit(1)).alias("n_years"), F.max("most").alias("max_total"), *levels)


def run_soil_water_balance(spark: SparkSession, tables: str) -> DataFrame:
    sub_obs, sub_meta, daily_obs, daily_meta, crosswalk = (
        read_table(spark, tables, n) for n in ("subdaily_obs", "subdaily_meta", "daily_obs", "daily_meta", "crosswalk"))
    return soil_water_balance(unified_observations(sub_obs, sub_meta, daily_obs, crosswalk),
                              unified_stations(sub_meta, daily_meta, crosswalk))


def run_rainfall_return_levels(spark: SparkSession, tables: str) -> DataFrame:
    return rainfall_return_levels(read_table(spark, tables, "subdaily_obs"))
