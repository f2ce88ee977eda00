"""The unified daily record from readings and daily values that pass quality control.

Checks look at the tables as given, never at values that another check has cleaned. What
they reject is stored with its reasons, so a user can see why a value is missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.numeric import is_measured, nan_to_null
from meteoframe.operators.joins import broadcast_if_small
from meteoframe.operators.merge import latest_versions
from meteoframe.operators.rollup import with_local_date
from meteoframe.plans.quality import reason_list
from meteoframe.plans.series import daily_completeness, spike_readings, stuck_readings
from meteoframe.plans.unify import build_unified, daily_measures
from meteoframe.schemas import DATE, GHCN_ID, READING_TIME, RECEIVED_AT, STATION_ID
from meteoframe.session import scratch_path
from meteoframe.sources.store import StoreLayout, read_observations
from meteoframe.sources.tables import read_table

#: Air temperatures (°C) outside this range cannot be right.
TEMPERATURE_RANGE = (-80.0, 60.0)
#: A station-day counts with at least this share of the readings expected.
MIN_COMPLETENESS = 0.75

REJECTED_SCHEMA = "network string, station string, instant timestamp, date date, measure string, value double, reasons array<string>"


def _impossible(value: str) -> Column:
    return is_measured(value) & ~F.col(value).between(*TEMPERATURE_RANGE)


def judged_readings(obs: DataFrame, subdaily_meta: DataFrame) -> DataFrame:
    """Every reading with the reasons against its values; ``obs`` holds one version of each.

    ``air_temp_reasons`` and ``precip_reasons`` concern one value, ``row_reasons`` the reading.
    """
    spikes = broadcast_if_small(spike_readings(obs).select(STATION_ID, READING_TIME, F.lit(True).alias("spike")))
    stuck = broadcast_if_small(stuck_readings(obs).withColumn("stuck", F.lit(True)))
    complete = broadcast_if_small(daily_completeness(obs, subdaily_meta).select(STATION_ID, DATE, "completeness"))
    rows = with_local_date(obs, subdaily_meta)
    return (rows.join(spikes, [STATION_ID, READING_TIME], "left").join(stuck, [STATION_ID, READING_TIME], "left")
            .join(complete, [STATION_ID, DATE], "left")
            .select(STATION_ID, READING_TIME, DATE, nan_to_null("air_temp").alias("air_temp"), nan_to_null("precip").alias("precip"),
                    reason_list([("out_of_range", _impossible("air_temp")), ("spike", F.col("spike")),
                                 ("stuck_sensor", F.col("stuck"))]).alias("air_temp_reasons"),
                    reason_list([("negative", F.col("precip") < 0)]).alias("precip_reasons"),
                    reason_list([("incomplete_day", F.coalesce(F.col("completeness") < MIN_COMPLETENESS, F.lit(True)))])
                    .alias("row_reasons")))


def judged_daily(daily_obs: DataFrame) -> DataFrame:
    """Daily rows with the reasons against each value in ``<measure>_reasons``."""
    crossed = ("tmin_above_tmax", F.col("tmin") > F.col("tmax"))
    known = {m: F.col(m) if m in daily_obs.columns else F.lit(None).cast("double") for m in daily_measures(daily_obs)}
    # NaN is greater than any number, but it is no value to compare with.
    rows = daily_obs.select(GHCN_ID, DATE, *(nan_to_null(value).alias(m) for m, value in known.items()))
    rules = {"tmin": [("out_of_range", _impossible("tmin")), crossed], "tmax": [("out_of_range", _impossible("tmax")), crossed]}
    rules |= {m: [("negative", F.col(m) < 0)] for m in ("precip", "snow", "snwd")}
    return rows.select("*", *(reason_list(r).alias(f"{m}_reasons") for m, r in rules.items()))


def _accepted(measure: str) -> Column:
    return F.when(F.size(f"{measure}_reasons") == 0, F.col(measure)).alias(measure)


def _rejected(judged: DataFrame, network: str, station: str, instant: Column, measures: list[str]) -> DataFrame:
    """One row per rejected value; a reading rejected as a whole gives one per value it holds."""
    whole = F.col("row_reasons") if "row_reasons" in judged.columns else F.array().cast("array<string>")
    values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"),
                                F.concat(f"{m}_reasons", whole).alias("reasons")) for m in measures))
    bad = F.filter(values, lambda v: v["value"].isNotNull() & (F.size(v["reasons"]) > 0))
    # Most rows have no reason at all and need no list of their values.
    doubted = reduce(Column.__or__, (F.size(c) > 0 for c in judged.columns if c.endswith("_reasons")))
    return judged.filter(doubted).select(F.lit(network).alias("network"), F.col(station).alias("station"),
                         instant.cast("timestamp").alias("instant"), DATE, F.inline(bad))


def build_checked_unified(subdaily_obs: DataFrame, subdaily_meta: DataFrame, daily_obs: DataFrame,
                          daily_meta: DataFrame, crosswalk: DataFrame, root: str) -> StoreLayout:
    """Builds the unified store under ``root`` from values that pass, each reading counted once.

    Rejected values and the values of rejected readings go to ``<root>/rejected`` with their
    reasons. A day whose values are all rejected keeps its row.
    """
    spark, layout = subdaily_obs.sparkSession, StoreLayout(root)
    # Every check looks at the current versions, so these are worked out once.
    latest_versions(subdaily_obs).select(STATION_ID, READING_TIME, "air_temp", "precip", RECEIVED_AT) \
        .write.parquet(layout.path("current_readings"))
    current = spark.read.parquet(layout.path("current_readings"))
    # The judged tables feed both the record and the rejects, so they are stored first.
    judged_readings(current, subdaily_meta).write.parquet(layout.path("judged_readings"))
    judged_daily(daily_obs).write.parquet(layout.path("judged_daily"))
    readings, daily = (spark.read.parquet(layout.path(n)) for n in ("judged_readings", "judged_daily"))
    checked = [m.removesuffix("_reasons") for m in daily.columns if m.endswith("_reasons")]
    rejected = _rejected(readings, "subdaily", STATION_ID, F.col(READING_TIME), ["air_temp", "precip"]).unionByName(
        _rejected(daily, "daily", GHCN_ID, F.lit(None), checked))
    rejected.write.parquet(layout.path("rejected"))
    build_unified(
        readings.filter(F.size("row_reasons") == 0).select(STATION_ID, READING_TIME, _accepted("air_temp"), _accepted("precip")),
        subdaily_meta,
        daily.select(GHCN_ID, DATE, *(_accepted(m) if m in checked else F.col(m) for m in daily_measures(daily_obs))),
        daily_meta, crosswalk, root)
    return layout


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """The rejected values of a checked store, with their reasons."""
    return spark.read.schema(REJECTED_SCHEMA).parquet(StoreLayout(root).path("rejected"))


def run_build_checked_unified(spark: SparkSession, tables: str) -> DataFrame:
    """Builds the checked store from the stored tables and returns its observations."""
    names = ("subdaily_obs", "subdaily_meta", "daily_obs", "daily_meta", "crosswalk")
    layout = build_checked_unified(*(read_table(spark, tables, n) for n in names), root=scratch_path(spark, "checked"))
    return read_observations(spark, layout.unified_obs)
