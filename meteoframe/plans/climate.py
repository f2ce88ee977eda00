"""Climate summaries of daily-network stations.

Every job first merges repeated ``(GHCN_ID, date)`` rows, each measure taking
its largest non-null value. A merged daily series has at most one row per
station and calendar day; windows below are bounded by the days of one month,
year or calendar day across years, never by a station's whole record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.operators.merge import merge_daily_repeats
from meteoframe.operators.rank import top_ranked
from meteoframe.operators.rollup import exact_sum
from meteoframe.operators.sequence import runs, year_bucket
from meteoframe.schemas import DATE, GHCN_ID
from meteoframe.sources.tables import read_table

#: Base temperature for heating and cooling degree days (°C).
DEGREE_DAY_BASE = 18.3
#: Growing degree days: base and cap (°C).
GDD_BASE, GDD_CAP = 10.0, 30.0
#: A hot day for the yearly count (°C).
HOT_DAY_TMAX = 32.2
#: A heat-wave day (°C) and the shortest heat wave (days).
HEAT_TMAX, HEAT_MIN_DAYS = 35.0, 3
#: The shortest dry spell (days).
DRY_MIN_DAYS = 7
#: Daily precipitation of a wet day (mm).
WET_DAY_PRECIP = 1.0


def _ym(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year(DATE)).withColumn("month", F.month(DATE))


def monthly_summary(daily_obs: DataFrame) -> DataFrame:
    """Mean extremes, precipitation total, wet days and snow per station and month."""
    merged = _ym(merge_daily_repeats(daily_obs))
    return merged.groupBy(GHCN_ID, "year", "month").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("tmax").alias("tmax_mean"), F.avg("tmin").alias("tmin_mean"),
        exact_sum("precip").alias("precip_total"),
        F.count(F.when(F.col("precip") >= WET_DAY_PRECIP, 1)).alias("wet_days"),
        exact_sum("snow").alias("snow_total"))


def annual_summary(daily_obs: DataFrame) -> DataFrame:
    """Yearly extremes, precipitation total, hot days and frost days per station."""
    merged = merge_daily_repeats(daily_obs).withColumn("year", F.year(DATE))
    return merged.groupBy(GHCN_ID, "year").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max("tmax").alias("tmax_max"), F.min("tmin").alias("tmin_min"),
        exact_sum("precip").alias("precip_total"),
        F.count(F.when(F.col("tmax") >= HOT_DAY_TMAX, 1)).alias("hot_days"),
        F.count(F.when(F.col("tmin") < 0, 1)).alias("frost_days"))


def climate_normals_doy(daily_obs: DataFrame) -> DataFrame:
    """Per station and calendar day (29 February included), means over all years."""
    merged = merge_daily_repeats(daily_obs).withColumn("month", F.month(DATE)) \
        .withColumn("day", F.dayofmonth(DATE))
    return merged.groupBy(GHCN_ID, "month", "day").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.avg("tmax").alias("tmax_normal"), F.avg("tmin").alias("tmin_normal"),
        F.avg("precip").alias("precip_normal"))


def daily_anomalies(daily_obs: DataFrame) -> DataFrame:
    """Each day's maximum temperature against the station's normal for that calendar day."""
    merged = merge_daily_repeats(daily_obs)
    normals = climate_normals_doy(daily_obs).select(GHCN_ID, "month", "day", "tmax_normal", "n_years")
    days = (merged.filter(F.col("tmax").isNotNull())
            .withColumn("month", F.month(DATE)).withColumn("day", F.dayofmonth(DATE)))
    return (days.join(normals, [GHCN_ID, "month", "day"])
            .select(GHCN_ID, DATE, "tmax", "tmax_normal",
                    (F.col("tmax") - F.col("tmax_normal")).alias("anomaly"), "n_years"))


def rolling_precip_7day(daily_obs: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day precipitation total for every station and recorded date.

    Each day's value is sent to the ``days`` dates whose window holds it and
    summed there, an aggregation instead of an ordered window per station.
    """
    merged = merge_daily_repeats(daily_obs).select(GHCN_ID, DATE, "precip")
    spread = (merged.filter(F.col("precip").isNotNull())
              .select(GHCN_ID, F.explode(F.sequence(F.col(DATE), F.date_add(DATE, days - 1)))
                      .alias(DATE), "precip"))
    totals = spread.groupBy(GHCN_ID, DATE).agg(
        exact_sum("precip").alias("precip_7d"), F.count(F.lit(1)).alias("n_days_7d"))
    return (merged.select(GHCN_ID, DATE).join(totals, [GHCN_ID, DATE], "left")
            .select(GHCN_ID, DATE, "precip_7d",
                    F.coalesce("n_days_7d", F.lit(0)).cast("long").alias("n_days_7d")))


def consecutive_day_runs(days: DataFrame, key: str = GHCN_ID, date: str = DATE) -> DataFrame:
    """Numbers runs of consecutive calendar dates within each key (``run_id``).

    A day starts a run when the day before is not in ``days``, found with an
    anti-join; runs are then numbered by a running count of starts.
    """
    previous = days.select(key, F.date_add(date, 1).alias(date)).withColumn("_prev", F.lit(True))
    flagged = days.join(previous, [key, date], "left")
    return runs(flagged, [key], date, F.col("_prev").isNull(), bucket=year_bucket(date)).drop("_prev")


def dry_spells(daily_obs: DataFrame, min_days: int = DRY_MIN_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with zero precipitation."""
    dry = merge_daily_repeats(daily_obs).filter(F.col("precip") == 0).select(GHCN_ID, DATE)
    spells = consecutive_day_runs(dry).groupBy(GHCN_ID, "run_id").agg(
        F.min(DATE).alias("start_date"), F.max(DATE).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"))
    return spells.filter(F.col("n_days") >= min_days).drop("run_id")


def heat_spells(daily_obs: DataFrame, threshold: float = HEAT_TMAX,
                min_days: int = HEAT_MIN_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with ``tmax >= threshold``."""
    hot = merge_daily_repeats(daily_obs).filter(F.col("tmax") >= threshold) \
        .select(GHCN_ID, DATE, "tmax")
    spells = consecutive_day_runs(hot).groupBy(GHCN_ID, "run_id").agg(
        F.min(DATE).alias("start_date"), F.max(DATE).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"), F.max("tmax").alias("peak_tmax"))
    return spells.filter(F.col("n_days") >= min_days).drop("run_id")


def _daily_mean(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("tmin").isNotNull() & F.col("tmax").isNotNull())
            .withColumn("_mean", (F.col("tmin") + F.col("tmax")) / 2))


def degree_days_monthly(daily_obs: DataFrame, base: float = DEGREE_DAY_BASE) -> DataFrame:
    """Heating and cooling degree days per station and month."""
    days = _ym(_daily_mean(merge_daily_repeats(daily_obs)))
    return days.groupBy(GHCN_ID, "year", "month").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum(F.greatest(F.lit(0.0), F.lit(base) - F.col("_mean"))).alias("hdd"),
        F.sum(F.greatest(F.lit(0.0), F.col("_mean") - F.lit(base))).alias("cdd"))


def growing_degree_days(daily_obs: DataFrame, base: float = GDD_BASE,
                        cap: float = GDD_CAP) -> DataFrame:
    """Daily growing degree days and their total since 1 January of the same year."""
    days = merge_daily_repeats(daily_obs).filter(
        F.col("tmin").isNotNull() & F.col("tmax").isNotNull())
    gdd = F.greatest(F.lit(0.0),
                     (F.least(F.col("tmax"), F.lit(cap)) + F.greatest(F.col("tmin"), F.lit(base))) / 2
                     - F.lit(base))
    season = (Window.partitionBy(GHCN_ID, F.year(DATE)).orderBy(DATE)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (days.select(GHCN_ID, DATE, gdd.alias("gdd"))
            .withColumn("gdd_cum", F.sum("gdd").over(season)))


def diurnal_range_stats(daily_obs: DataFrame) -> DataFrame:
    """Monthly statistics of the daily temperature range."""
    days = _ym(merge_daily_repeats(daily_obs)).filter(
        F.col("tmin").isNotNull() & F.col("tmax").isNotNull() & (F.col("tmin") <= F.col("tmax")))
    rng = F.col("tmax") - F.col("tmin")
    return days.groupBy(GHCN_ID, "year", "month").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg(rng).alias("range_mean"),
        F.min(rng).alias("range_min"), F.max(rng).alias("range_max"),
        F.stddev_samp(rng).alias("range_stddev"))


def record_highs(daily_obs: DataFrame) -> DataFrame:
    """Days whose maximum beat every earlier year's value for that calendar day."""
    days = (merge_daily_repeats(daily_obs).filter(F.col("tmax").isNotNull())
            .withColumn("year", F.year(DATE)).withColumn("_md", F.date_format(DATE, "MM-dd")))
    earlier = (Window.partitionBy(GHCN_ID, "_md").orderBy("year")
               .rowsBetween(Window.unboundedPreceding, -1))
    best = F.max(F.struct(F.col("tmax").alias("t"), F.col("year").alias("y"))).over(earlier)
    with_best = days.withColumn("_best", best)
    return (with_best.filter(F.col("_best").isNotNull() & (F.col("tmax") > F.col("_best.t")))
            .select(GHCN_ID, DATE, "tmax", F.col("_best.t").alias("previous_record"),
                    F.col("_best.y").cast("int").alias("previous_year")))


def top_hottest_days(daily_obs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hottest days of each station (ties to the earlier date)."""
    days = merge_daily_repeats(daily_obs).filter(F.col("tmax").isNotNull()).select(GHCN_ID, DATE, "tmax")
    ranked = top_ranked(days, [GHCN_ID], [F.col("tmax").desc(), F.col(DATE)], k)
    return ranked.select(GHCN_ID, F.col("rank").cast("int"), DATE, "tmax")


def hottest_stations_per_day(daily_obs: DataFrame, k: int = 3) -> DataFrame:
    """For every date, the stations ranked 1..k by maximum temperature, ties sharing a rank."""
    days = merge_daily_repeats(daily_obs).filter(F.col("tmax").isNotNull()).select(DATE, GHCN_ID, "tmax")
    ranked = top_ranked(days, [DATE], [F.col("tmax").desc()], k, ties=True)
    return ranked.select(DATE, GHCN_ID, F.col("rank").cast("int"), "tmax")


def frost_dates(daily_obs: DataFrame, frost: float = 0.0) -> DataFrame:
    """Last spring frost, first autumn frost and the frost-free days between, per year."""
    days = merge_daily_repeats(daily_obs).withColumn("year", F.year(DATE))
    is_frost = F.col("tmin").isNotNull() & (F.col("tmin") <= frost)
    spring = F.max(F.when(is_frost & (F.month(DATE) <= 6), F.col(DATE)))
    autumn = F.min(F.when(is_frost & (F.month(DATE) >= 7), F.col(DATE)))
    per_year = days.groupBy(GHCN_ID, "year").agg(spring.alias("last_spring_frost"),
                                                  autumn.alias("first_autumn_frost"))
    return per_year.withColumn(
        "frost_free_days",
        (F.datediff("first_autumn_frost", "last_spring_frost") - 1).cast("int"))


def daily_station_inventory(daily_obs: DataFrame, daily_meta: DataFrame) -> DataFrame:
    """First and last date, day count and per-measure counts of each daily station."""
    merged = merge_daily_repeats(daily_obs)
    counts = merged.groupBy(GHCN_ID).agg(
        F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        *[F.count(m).alias(f"n_{m}") for m in ("tmin", "tmax", "precip", "snow")])
    known = daily_meta.select(GHCN_ID).distinct().withColumn("has_meta", F.lit(True))
    return (counts.join(known, GHCN_ID, "left")
            .withColumn("has_meta", F.coalesce("has_meta", F.lit(False))))


def _daily(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "daily_obs")


def run_monthly_summary(spark, tables):
    return monthly_summary(_daily(spark, tables))


def run_annual_summary(spark, tables):
    return annual_summary(_daily(spark, tables))


def run_climate_normals_doy(spark, tables):
    return climate_normals_doy(_daily(spark, tables))


def run_daily_anomalies(spark, tables):
    return daily_anomalies(_daily(spark, tables))


def run_rolling_precip_7day(spark, tables):
    return rolling_precip_7day(_daily(spark, tables))


def run_dry_spells(spark, tables):
    return dry_spells(_daily(spark, tables))


def run_heat_spells(spark, tables):
    return heat_spells(_daily(spark, tables))


def run_degree_days_monthly(spark, tables):
    return degree_days_monthly(_daily(spark, tables))


def run_growing_degree_days(spark, tables):
    return growing_degree_days(_daily(spark, tables))


def run_diurnal_range_stats(spark, tables):
    return diurnal_range_stats(_daily(spark, tables))


def run_record_highs(spark, tables):
    return record_highs(_daily(spark, tables))


def run_top_hottest_days(spark, tables):
    return top_hottest_days(_daily(spark, tables))


def run_hottest_stations_per_day(spark, tables):
    return hottest_stations_per_day(_daily(spark, tables))


def run_frost_dates(spark, tables):
    return frost_dates(_daily(spark, tables))


def run_daily_station_inventory(spark, tables):
    return daily_station_inventory(_daily(spark, tables), read_table(spark, tables, "daily_meta"))
