"""Approximate summaries and sampling for quick exploration of large reading tables.

Both approximate aggregates keep a small mergeable sketch per group and task,
so they cost one pass and a shuffle of sketches, never of raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.numeric import is_measured
from meteoframe.functions.time import utc_date
from meteoframe.schemas import READING_TIME, RECEIVED_AT, STATION_ID
from meteoframe.sources.tables import read_table

#: Percentile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
#: Share of rows a sample keeps, and the default seed that makes it repeatable.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240801


def approx_temp_quantiles(obs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of air temperature per station."""
    measured = obs.filter(is_measured("air_temp")).select(STATION_ID, "air_temp")
    q = F.percentile_approx("air_temp", [0.05, 0.5, 0.95], accuracy)
    return (measured.groupBy(STATION_ID)
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
            .select(STATION_ID, "n_values", F.col("_q")[0].alias("p05"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")))


def approx_distinct_stations_daily(obs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day: exact row count and an estimate of the distinct reporting stations."""
    return (obs.select(utc_date(READING_TIME).alias("date"), STATION_ID)
            .groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"),
                                 F.approx_count_distinct(STATION_ID, rsd).alias("n_stations_est")))


def sample_readings(obs: DataFrame, fraction: float = SAMPLE_FRACTION,
                    seed: int = SAMPLE_SEED) -> DataFrame:
    """Each reading kept independently with probability ``fraction`` (Bernoulli sampling)."""
    return (obs.select(STATION_ID, READING_TIME, "air_temp", "precip", RECEIVED_AT)
            .sample(withReplacement=False, fraction=fraction, seed=seed))


def run_approx_temp_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return approx_temp_quantiles(read_table(spark, tables, "subdaily_obs"))


def run_approx_distinct_stations_daily(spark: SparkSession, tables: str) -> DataFrame:
    return approx_distinct_stations_daily(read_table(spark, tables, "subdaily_obs"))


def run_sample_readings(spark: SparkSession, tables: str) -> DataFrame:
    return sample_readings(read_table(spark, tables, "subdaily_obs"))
