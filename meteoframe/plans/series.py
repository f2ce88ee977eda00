"""Time-series jobs over sub-daily readings.

Ordered work (previous and next readings, runs) goes through
``operators.sequence``, which spreads each station over its days. Hour grids
are built by sending each reading to the few hour marks it can serve and
aggregating there, so no job gathers a whole station into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions.numeric import is_measured, nan_to_null
from meteoframe.functions.time import (
    hours_between,
    local_day_seconds,
    local_wall_clock,
    utc_date,
    utc_wall_clock,
)
from meteoframe.operators.joins import broadcast_if_small
from meteoframe.operators.merge import latest_values
from meteoframe.operators.rollup import ZONE, exact_sum, with_local_date
from meteoframe.operators.sequence import runs, with_neighbors
from meteoframe.schemas import DATE, READING_TIME, RECEIVED_AT, STATION_ID
from meteoframe.sources.tables import read_table

HOUR_MICROS = 3_600_000_000
#: An outage is a silence longer than this many hours.
GAP_HOURS = 6.0
#: Storm events are separated by at least this many dry hours.
STORM_GAP_HOURS = 6.0
#: The grid uses readings at most this many hours before each hour mark.
ASOF_MAX_HOURS = 2
#: Interpolation bridges at most this many hours between readings.
INTERPOLATION_MAX_HOURS = 3.0
#: A stuck sensor repeats one value at least this many times.
STUCK_MIN_READINGS = 12
#: A spike differs from both neighbours by more than this (°C) ...
SPIKE_DELTA = 15.0
#: ... and both neighbours lie within this many hours.
SPIKE_NEIGHBOUR_HOURS = 2.0

#: Compass sectors of 22.5 degrees, clockwise from north.
SECTORS = ("N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
           "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW")
#: Wind speed classes (m/s): lower bound inclusive, label.
SPEED_CLASSES = ((0.5, "0.5-2"), (2.0, "2-4"), (4.0, "4-6"), (6.0, "6-8"), (8.0, "8+"))
#: Wind below this speed (m/s) is calm.
CALM_SPEED = 0.5


def readings_by_instant(obs: DataFrame) -> DataFrame:
    """The air_temp of each station and instant: latest received, ties to the greatest."""
    return latest_values(obs, "air_temp")


def _current_by_day(readings: DataFrame) -> DataFrame:
    """One air_temp per station, ``day`` and instant, by the rule of ``readings_by_instant``.

    The sort that finds it also serves later windows over a station's day in order of time.
    """
    versions = Window.partitionBy(STATION_ID, "day").orderBy(READING_TIME, RECEIVED_AT, "air_temp")
    at, following = F.col(READING_TIME), F.col("_following")
    return (readings.withColumn("_following", F.lead(READING_TIME).over(versions))
            .filter(at.isNotNull() & (following.isNull() | (following > at)))
            .select(STATION_ID, "day", READING_TIME, "air_temp"))


def reading_gaps(obs: DataFrame, min_hours: float = GAP_HOURS) -> DataFrame:
    """Silences longer than ``min_hours`` between consecutive distinct instants."""
    instants = obs.select(STATION_ID, READING_TIME).distinct()
    paired = with_neighbors(instants, [STATION_ID], READING_TIME)
    gap = hours_between(f"next_{READING_TIME}", READING_TIME)
    return (paired.filter(gap > min_hours)
            .select(STATION_ID, F.col(READING_TIME).alias("gap_start"),
                    F.col(f"next_{READING_TIME}").alias("gap_end"), gap.alias("gap_hours")))


def reporting_intervals(instants: DataFrame) -> DataFrame:
    """Each station's usual interval: the most common gap between consecutive instants
    (ties to the smallest), in microseconds.

    Gaps within a UTC day are counted there; then only the first and last instant of each day
    are needed for the gaps between days.
    """
    gap = lambda later, earlier: F.unix_micros(later) - F.unix_micros(earlier)
    in_day = Window.partitionBy(STATION_ID, "day").orderBy(READING_TIME)
    per_day = (instants.select(STATION_ID, READING_TIME, utc_date(READING_TIME).alias("day"))
               .withColumn("_step", gap(F.col(READING_TIME), F.lag(READING_TIME).over(in_day)))
               .groupBy(STATION_ID, "day", "_step").agg(
                   F.count(F.lit(1)).alias("_n"), F.min(READING_TIME).alias("_first"), F.max(READING_TIME).alias("_last"))
               .withColumn("_last", F.max("_last").over(Window.partitionBy(STATION_ID, "day"))))
    # A day's first instant has no step yet; only these rows are ordered over a station's days.
    over_days = Window.partitionBy(STATION_ID, "_inside").orderBy("day")
    counts = (per_day.withColumn("_inside", F.when(F.col("_step").isNotNull(), F.col("day")))
              .withColumn("_step", F.coalesce("_step", gap(F.col("_first"), F.lag("_last").over(over_days))))
              .filter(F.col("_step").isNotNull())
              .groupBy(STATION_ID, "_step").agg(F.sum("_n").alias("_n")))
    return counts.groupBy(STATION_ID).agg(
        F.max_by("_step", F.struct("_n", (-F.col("_step")).alias("_neg"))).alias("interval_micros"))


def daily_completeness(obs: DataFrame, subdaily_meta: DataFrame) -> DataFrame:
    """Share of expected readings each station delivered on each local day."""
    instants = obs.select(STATION_ID, READING_TIME).distinct()
    intervals = reporting_intervals(instants)
    per_day = (with_local_date(instants, subdaily_meta)
               .groupBy(STATION_ID, DATE, ZONE).agg(F.count(F.lit(1)).alias("n_instants")))
    day_seconds = local_day_seconds(F.col(DATE), F.col(ZONE))
    interval_seconds = F.col("interval_micros") / 1e6
    expected = F.greatest(F.lit(1), F.floor(day_seconds / interval_seconds)).cast("long")
    return (per_day.join(intervals, STATION_ID)
            .select(STATION_ID, DATE,
                    F.floor(interval_seconds).cast("long").alias("interval_seconds"),
                    "n_instants", expected.alias("expected"))
            .withColumn("completeness",
                        F.least(F.lit(1.0), F.col("n_instants") / F.col("expected"))))


def hourly_asof_grid(obs: DataFrame, max_hours: int = ASOF_MAX_HOURS) -> DataFrame:
    """Each station on UTC hour marks, with the latest reading at or before the hour.

    A reading can serve only the hour marks from its own time to ``max_hours``
    later, so it is sent to those few marks and the latest one per mark wins.
    """
    readings = readings_by_instant(obs).select(STATION_ID, READING_TIME, "air_temp")
    t = F.unix_micros(READING_TIME)
    first_mark = F.when(F.pmod(t, F.lit(HOUR_MICROS)) == 0, t) \
        .otherwise(t - F.pmod(t, F.lit(HOUR_MICROS)) + HOUR_MICROS)
    marks = F.sequence(first_mark, first_mark + max_hours * HOUR_MICROS, F.lit(HOUR_MICROS))
    offered = (readings.select("*", F.explode(marks).alias("_mark"))
               .filter(F.col("_mark") - t <= max_hours * HOUR_MICROS))
    best = offered.groupBy(STATION_ID, "_mark").agg(
        F.max_by(F.struct(F.col(READING_TIME).alias("reading_time"), "air_temp"),
                 F.col(READING_TIME)).alias("_r"))
    last = (readings.groupBy(STATION_ID).agg(
        F.unix_micros(F.max(READING_TIME)).alias("_last")))
    return (best.join(last, STATION_ID).filter(F.col("_mark") <= F.col("_last"))
            .select(STATION_ID, F.timestamp_micros("_mark").alias("hour"),
                    "_r.reading_time", "_r.air_temp"))


def hourly_interpolated_temp(obs: DataFrame,
                             max_hours: float = INTERPOLATION_MAX_HOURS) -> DataFrame:
    """Air temperature at UTC hour marks, interpolated between neighbouring readings."""
    readings = (readings_by_instant(obs).filter(is_measured("air_temp"))
                .select(STATION_ID, READING_TIME, "air_temp"))
    paired = with_neighbors(readings, [STATION_ID], READING_TIME, ["air_temp"])
    t0 = F.unix_micros(READING_TIME)
    exact = (paired.filter(F.pmod(t0, F.lit(HOUR_MICROS)) == 0)
             .select(STATION_ID, F.col(READING_TIME).alias("hour"), "air_temp"))
    t1 = F.unix_micros(f"next_{READING_TIME}")
    bridged = paired.filter(F.col(f"next_{READING_TIME}").isNotNull()
                            & ((t1 - t0) <= F.lit(int(max_hours * HOUR_MICROS))))
    first_inside = t0 - F.pmod(t0, F.lit(HOUR_MICROS)) + HOUR_MICROS
    inside = (bridged.select("*", F.explode(F.sequence(
        first_inside, first_inside + int(max_hours) * HOUR_MICROS, F.lit(HOUR_MICROS))).alias("_h"))
        .filter(F.col("_h") < t1))
    v0, v1 = F.col("air_temp"), F.col("next_air_temp")
    value = v0 + (v1 - v0) * (F.col("_h") - t0) / (t1 - t0)
    between = inside.select(STATION_ID, F.timestamp_micros("_h").alias("hour"), value.alias("air_temp"))
    return exact.unionByName(between)


def stuck_sensor_runs(obs: DataFrame, min_readings: int = STUCK_MIN_READINGS) -> DataFrame:
    """Runs of at least ``min_readings`` consecutive readings with one exact air temperature.

    Each UTC day is cut into runs by itself. Only its first and last run can go on in another
    day, so of the others those that are too short are dropped before days are joined up.
    """
    air = F.col("air_temp")
    same = lambda before: F.coalesce(is_measured(air) & (air == before), F.lit(False))
    in_day = Window.partitionBy(STATION_ID, "day").orderBy(READING_TIME)
    pieces = (_current_by_day(obs.select(STATION_ID, READING_TIME, RECEIVED_AT, "air_temp", utc_date(READING_TIME).alias("day")))
              .withColumn("starts", (~same(F.lag("air_temp").over(in_day))).cast("long"))
              .withColumn("run", F.sum("starts").over(in_day))
              .groupBy(STATION_ID, "day", "run").agg(
                  F.min(READING_TIME).alias("run_start"), F.max(READING_TIME).alias("run_end"),
                  F.count(F.lit(1)).alias("n_readings"), F.min("air_temp").alias("air_temp")))
    at_edge = (F.col("run") == 1) | F.lead("run").over(Window.partitionBy(STATION_ID, "day").orderBy("run")).isNull()
    # Runs inside a day keep to it; the others are ordered over the days of their station.
    kept = (pieces.withColumn("inside", F.when(~at_edge, F.col("day")))
            .filter(F.col("inside").isNull() | (F.col("n_readings") >= min_readings)))
    over_days = Window.partitionBy(STATION_ID, "inside").orderBy("run_start")
    goes_on = same(F.lag("air_temp").over(over_days)) & (F.lag("day").over(over_days) < F.col("day"))
    return (kept.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("long"))
            .withColumn("run", F.sum("starts").over(over_days))
            .groupBy(STATION_ID, "inside", "run").agg(
                F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
                F.sum("n_readings").alias("n_readings"), F.min("air_temp").alias("air_temp"))
            .filter((F.col("n_readings") >= min_readings) & is_measured("air_temp")).drop("inside", "run"))


def stuck_readings(obs: DataFrame, min_readings: int = STUCK_MIN_READINGS) -> DataFrame:
    """The readings of all stuck runs."""
    days = F.sequence(utc_date("run_start"), utc_date("run_end"))
    stuck = stuck_sensor_runs(obs, min_readings).select(STATION_ID, "run_start", "run_end", F.explode(days).alias("day"))
    return (obs.select(STATION_ID, READING_TIME, utc_date(READING_TIME).alias("day"))
            .join(broadcast_if_small(stuck), [STATION_ID, "day"])
            .filter(F.col(READING_TIME).between(F.col("run_start"), F.col("run_end")))
            .select(STATION_ID, READING_TIME).distinct())


def spike_readings(obs: DataFrame, delta: float = SPIKE_DELTA,
                   window_hours: float = SPIKE_NEIGHBOUR_HOURS) -> DataFrame:
    """Readings that jump away from both close neighbours by more than ``delta``.

    A reading is sent to every UTC day that lies within ``window_hours`` of it, so each day
    holds all neighbours that can matter to its readings.
    """
    reach, t = int(window_hours * HOUR_MICROS), F.unix_micros(READING_TIME)
    days = F.sequence(utc_date(F.timestamp_micros(t - reach)), utc_date(F.timestamp_micros(t + reach)))
    readings = _current_by_day(obs.select(STATION_ID, READING_TIME, RECEIVED_AT, "air_temp", F.explode(days).alias("day")))
    in_day = Window.partitionBy(STATION_ID, "day").orderBy(READING_TIME)
    row = F.struct(READING_TIME, "air_temp")
    paired = (readings.filter(is_measured("air_temp"))
              .select("*", F.lag(row).over(in_day).alias("prev"), F.lead(row).over(in_day).alias("next"))
              .filter(F.col("day") == utc_date(READING_TIME)))
    air = F.col("air_temp")
    near_prev = hours_between(READING_TIME, f"prev.{READING_TIME}") <= window_hours
    near_next = hours_between(f"next.{READING_TIME}", READING_TIME) <= window_hours
    jump = (F.abs(air - F.col("prev.air_temp")) > delta) & (F.abs(air - F.col("next.air_temp")) > delta)
    return (paired.filter(near_prev & near_next & jump)
            .select(STATION_ID, READING_TIME, "air_temp", F.col("prev.air_temp").alias("prev_air_temp"),
                    F.col("next.air_temp").alias("next_air_temp")))


def storm_events(obs: DataFrame, dry_hours: float = STORM_GAP_HOURS) -> DataFrame:
    """Precipitation grouped into events separated by at least ``dry_hours`` without rain."""
    wet = latest_values(obs, "precip").filter(is_measured("precip") & (F.col("precip") > 0))
    paired = with_neighbors(wet, [STATION_ID], READING_TIME)
    starts = (F.col(f"prev_{READING_TIME}").isNull()
              | (hours_between(READING_TIME, f"prev_{READING_TIME}") >= dry_hours))
    numbered = runs(paired, [STATION_ID], READING_TIME, starts)
    return numbered.groupBy(STATION_ID, "run_id").agg(
        F.min(READING_TIME).alias("event_start"), F.max(READING_TIME).alias("event_end"),
        F.count(F.lit(1)).alias("n_readings"), exact_sum("precip").alias("total_precip"),
        F.max("precip").alias("max_precip")).drop("run_id")


def time_of_daily_max(obs: DataFrame, subdaily_meta: DataFrame) -> DataFrame:
    """When, on the station's clock, each local day's highest air temperature occurred."""
    dated = with_local_date(obs.filter(is_measured("air_temp"))
                            .select(STATION_ID, READING_TIME, "air_temp"), subdaily_meta)
    order = F.struct(F.col("air_temp"), (-F.unix_micros(READING_TIME)).alias("_early"))
    per_day = dated.groupBy(STATION_ID, DATE, ZONE).agg(
        F.max("air_temp").alias("tmax"), F.max_by(READING_TIME, order).alias("max_at"))
    return per_day.select(STATION_ID, DATE, "tmax", "max_at",
                          local_wall_clock("max_at", F.col(ZONE)).alias("max_local"))


def wind_rose(obs: DataFrame) -> DataFrame:
    """Share of each station's wind readings by direction sector and speed class."""
    speed, direction = F.col("wind_speed"), F.col("wind_direction")
    calm = speed < CALM_SPEED
    index = F.pmod(F.floor((direction + 11.25) / 22.5), F.lit(16)).cast("int")
    sector = F.when(calm, F.lit("calm")).otherwise(
        F.element_at(F.array(*[F.lit(s) for s in SECTORS]), index + 1))
    speed_class = F.lit("calm")
    for low, label in SPEED_CLASSES:
        speed_class = F.when(speed >= low, F.lit(label)).otherwise(speed_class)
    counted = obs.filter(is_measured(speed) & (calm | is_measured(direction)))
    cells = (counted.select(STATION_ID, sector.alias("sector"), speed_class.alias("speed_class"))
             .groupBy(STATION_ID, "sector", "speed_class").agg(F.count(F.lit(1)).alias("n_rows")))
    total = F.sum("n_rows").over(Window.partitionBy(STATION_ID))
    return cells.withColumn("share", F.col("n_rows") / total)


def state_month_precip_rollup(obs: DataFrame, subdaily_meta: DataFrame) -> DataFrame:
    """Precipitation by state and UTC month, with state subtotals and a grand total."""
    states = subdaily_meta.groupBy(STATION_ID).agg(F.min("state").alias("state"))
    month = F.date_format(utc_wall_clock(READING_TIME), "yyyy-MM")
    rows = (obs.select(STATION_ID, READING_TIME, nan_to_null("precip").alias("precip"))
            .join(states, STATION_ID, "left").withColumn("month", month))
    rolled = rows.rollup("state", "month").agg(
        F.grouping_id().alias("_level"), exact_sum("precip").alias("precip_total"),
        F.count_distinct(STATION_ID).alias("n_stations"))
    level = (F.when(F.col("_level") == 0, "state_month").when(F.col("_level") == 1, "state")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "state", "month", "precip_total", "n_stations")


def _obs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "subdaily_obs")


def _meta(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "subdaily_meta")


def run_reading_gaps(spark, tables):
    return reading_gaps(_obs(spark, tables))


def run_daily_completeness(spark, tables):
    return daily_completeness(_obs(spark, tables), _meta(spark, tables))


def run_hourly_asof_grid(spark, tables):
    return hourly_asof_grid(_obs(spark, tables))


def run_hourly_interpolated_temp(spark, tables):
    return hourly_interpolated_temp(_obs(spark, tables))


def run_stuck_sensor_runs(spark, tables):
    return stuck_sensor_runs(_obs(spark, tables))


def run_spike_readings(spark, tables):
    return spike_readings(_obs(spark, tables))


def run_storm_events(spark, tables):
    return storm_events(_obs(spark, tables))


def run_time_of_daily_max(spark, tables):
    return time_of_daily_max(_obs(spark, tables), _meta(spark, tables))


def run_wind_rose(spark, tables):
    return wind_rose(_obs(spark, tables))


def run_state_month_precip_rollup(spark, tables):
    return state_month_precip_rollup(_obs(spark, tables), _meta(spark, tables))
