"""Structured Streaming over arriving sub-daily readings.

A rollup group (a station's local day, or a UTC hour) has a *closing instant* that
follows from the reading itself: 48 hours after the day ends, or 6 hours after the
hour ends. A reading counts only if it was received by then, a rule that depends on
the row alone, so results do not depend on how rows are cut into micro-batches.

No event-time watermark is kept: a station whose clock runs ahead would move it and
drop the readings of all others. Each micro-batch adds its partial results to those of
the groups still open and writes a group as closed once a reading received after its
closing instant has been seen. If a counted reading is delivered later still, it makes
another partial result, which reading the store adds to the first.

A micro-batch is written to a folder of its own, whose success marker makes it visible.
A restarted query that replays it finds the marker and leaves it, or writes a new folder.
A store and its checkpoint belong together: start both afresh, or neither.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoframe.functions.numeric import nan_to_null
from meteoframe.functions.time import (
    floor_utc_hour,
    hours_between,
    local_date,
    next_local_midnight,
)
from meteoframe.operators.rollup import ZONE, station_zones
from meteoframe.plans.incremental import add_readings
from meteoframe.schemas import DATE, DEFAULT_ZONE, READING_TIME, RECEIVED_AT, STATION_ID
from meteoframe.sources.files import matching_paths
from meteoframe.sources.tables import read_table

#: A local day closes this long after it ends.
DAY_CLOSE_HOURS = 48
#: An hour window closes this long after it ends.
HOUR_CLOSE_HOURS = 6

READING_STREAM_SCHEMA = (
    "Station_ID string, Date_Time_Local timestamp, air_temp double, "
    "dew_point_temperature double, relative_humidity double, wind_speed double, "
    "wind_direction double, wind_gust double, sea_level_pressure double, precip double, "
    "received_at timestamp")


@dataclass(frozen=True)
class Partials:
    """Partial results of groups: how rows give them and how several become one."""

    schema: str
    keys: tuple[str, ...]
    from_rows: Callable[[], dict[str, Column]]
    merge: dict[str, Callable[[str], Column]]

    def of_rows(self, rows: DataFrame, *more: Column) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*(c.alias(name) for name, c in self.from_rows().items()), *more)

    def merged(self, groups: DataFrame, *more: Column) -> DataFrame:
        return groups.groupBy(*self.keys).agg(*(f(name).alias(name) for name, f in self.merge.items()), *more)


#: Partial sums stay decimals, so a total does not depend on how rows were cut.
DAY_PARTIALS = Partials(
    "Station_ID string, date date, close timestamp, tmin double, tmax double, "
    "precip decimal(38,9), n_rows long, open int",
    (STATION_ID, DATE, "close"),
    lambda: {"tmin": F.min(nan_to_null("air_temp")), "tmax": F.max(nan_to_null("air_temp")),
             "precip": F.sum(nan_to_null("precip").cast("decimal(28,9)")), "n_rows": F.count(F.lit(1))},
    {"tmin": F.min, "tmax": F.max, "precip": F.sum, "n_rows": F.sum})
HOUR_PARTIALS = Partials(
    "Station_ID string, window_start timestamp, window_end timestamp, close timestamp, "
    "n_rows long, n_temps long, sum_temps double, open int",
    (STATION_ID, "window_start", "window_end", "close"),
    lambda: {"n_rows": F.count(F.lit(1)), "n_temps": F.count(nan_to_null("air_temp")),
             "sum_temps": F.sum(nan_to_null("air_temp"))},
    {"n_rows": F.sum, "n_temps": F.sum, "sum_temps": F.sum})


def reading_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1,
                   schema: str = READING_STREAM_SCHEMA) -> DataFrame:
    """Readings arriving as Parquet files in ``folder``, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def _start(frame: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    return (frame.writeStream.foreachBatch(handler).outputMode("update")
            .option("checkpointLocation", checkpoint).queryName(name)
            .trigger(availableNow=True).start())


def _finished_batches(spark: SparkSession, store: str) -> dict[int, str]:
    """The folder of each micro-batch that was written to its end."""
    return {int(path.split("/batch=")[-1].split("/")[0]): path.rsplit("/", 1)[0]
            for path in matching_paths(spark, f"{store.rstrip('/')}/batch=*/attempt=*/_SUCCESS")}


def _read_batches(spark: SparkSession, store: str, folders: list[str], parts: Partials) -> DataFrame:
    return spark.read.schema(parts.schema).option("basePath", store).parquet(*folders)


def _add_batch(spark: SparkSession, store: str, batch_id: int, rows: DataFrame, parts: Partials) -> None:
    """Adds counted ``rows`` to the groups still open and writes these, open and closed ones apart."""
    finished = _finished_batches(spark, store)
    if batch_id in finished:
        return
    # Stored once, as the latest receipt must be known before groups are marked as closed.
    counted = parts.of_rows(rows, F.max(F.unix_micros(RECEIVED_AT)).alias("latest")).checkpoint()
    latest = counted.agg(F.max("latest")).first()[0]
    groups = counted.drop("latest")
    if finished:
        before = _read_batches(spark, store, [finished[max(finished)]], parts).filter("open = 1")
        groups = parts.merged(groups.unionByName(before.select(*groups.columns)))
    groups = groups.withColumn("open", F.when(F.unix_micros("close") < F.lit(latest), 0).otherwise(1))
    groups.write.partitionBy("open").parquet(f"{store.rstrip('/')}/batch={batch_id}/attempt=t{uuid.uuid4().hex}")


def _read_groups(spark: SparkSession, store: str, parts: Partials) -> DataFrame:
    """One row per group, with ``open`` true while more readings may count."""
    finished = _finished_batches(spark, store)
    if not finished:
        return spark.createDataFrame([], parts.schema).withColumn("open", F.col("open") == 1)
    rows = _read_batches(spark, store, list(finished.values()), parts)
    current = rows.filter((F.col("open") == 0) | (F.col("batch") == max(finished)))
    return parts.merged(current, F.max("open").cast("boolean").alias("open"))


def ingest_stream(stream: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Upserts arriving readings into a store keyed by station and instant (latest received wins)."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_readings(spark, store, batch)

    return _start(stream, merge, checkpoint, f"ingest-{uuid.uuid4().hex[:8]}")


def with_day_close(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds the station-local ``date`` and ``close``, 48 hours after that day ends."""
    dated = (readings.join(zones, STATION_ID, "left")
             .withColumn(ZONE, F.coalesce(F.col(ZONE), F.lit(DEFAULT_ZONE))))
    dated = dated.withColumn(DATE, local_date(READING_TIME, F.col(ZONE)))
    close = next_local_midnight(F.col(DATE), F.col(ZONE)) + F.expr(f"INTERVAL {DAY_CLOSE_HOURS} HOURS")
    return dated.withColumn("close", close)


def late_readings(obs: DataFrame, subdaily_meta: DataFrame) -> DataFrame:
    """Readings received more than 48 hours after their local day ended."""
    zones = station_zones(subdaily_meta)
    dated = with_day_close(obs.select(STATION_ID, READING_TIME, RECEIVED_AT), zones)
    return (dated.filter(F.col(RECEIVED_AT) > F.col("close"))
            .select(STATION_ID, READING_TIME, RECEIVED_AT, DATE,
                    hours_between(RECEIVED_AT, READING_TIME).alias("hours_late")))


def daily_rollup_stream(stream: DataFrame, subdaily_meta: DataFrame, store: str,
                        checkpoint: str, late_store: str | None = None) -> StreamingQuery:
    """Rolls arriving readings up to station-local days, each closing 48 hours after it ends.

    Late readings (received after their day closed) are dropped from the
    rollup and, with ``late_store``, appended there instead. ``read_daily_rollup``
    returns the days.
    """
    spark = stream.sparkSession
    zones = station_zones(subdaily_meta)
    dated = with_day_close(stream.select(STATION_ID, READING_TIME, "air_temp", "precip", RECEIVED_AT),
                           zones)

    def add(batch: DataFrame, batch_id: int) -> None:
        _add_batch(spark, store, batch_id, batch, DAY_PARTIALS)

    query = _start(dated.filter(F.col(RECEIVED_AT) <= F.col("close")), add, checkpoint,
                   f"daily-rollup-{uuid.uuid4().hex[:8]}")
    if late_store is not None:
        late = (dated.filter(F.col(RECEIVED_AT) > F.col("close"))
                .select(STATION_ID, READING_TIME, RECEIVED_AT, DATE,
                        hours_between(RECEIVED_AT, READING_TIME).alias("hours_late")))
        (late.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{checkpoint.rstrip('/')}_late")
         .trigger(availableNow=True).start(late_store).awaitTermination())
    return query


def read_daily_rollup(spark: SparkSession, store: str) -> DataFrame:
    """``Station_ID, date, tmin, tmax, precip, n_rows, open`` of the days in a rollup store."""
    return (_read_groups(spark, store, DAY_PARTIALS)
            .select(STATION_ID, DATE, "tmin", "tmax", F.col("precip").cast("double").alias("precip"), "n_rows", "open"))


def hourly_counts_stream(stream: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Per station and UTC hour: readings received by six hours after the hour, and their mean.

    ``read_hourly_counts`` returns the hours.
    """
    spark = stream.sparkSession
    start = floor_utc_hour(READING_TIME)
    windows = (stream.select(STATION_ID, READING_TIME, "air_temp", RECEIVED_AT)
               .withColumn("window_start", start)
               .withColumn("window_end", start + F.expr("INTERVAL 1 HOURS"))
               .withColumn("close", F.col("window_end") + F.expr(f"INTERVAL {HOUR_CLOSE_HOURS} HOURS"))
               .filter(F.col(RECEIVED_AT) <= F.col("close")))

    def add(batch: DataFrame, batch_id: int) -> None:
        _add_batch(spark, store, batch_id, batch, HOUR_PARTIALS)

    return _start(windows, add, checkpoint, f"hourly-counts-{uuid.uuid4().hex[:8]}")


def read_hourly_counts(spark: SparkSession, store: str) -> DataFrame:
    """``Station_ID, window_start, window_end, n_rows, mean_air_temp, open`` of the hours in a store."""
    mean = F.when(F.col("n_temps") > 0, F.col("sum_temps") / F.col("n_temps"))
    return (_read_groups(spark, store, HOUR_PARTIALS)
            .select(STATION_ID, "window_start", "window_end", "n_rows", mean.alias("mean_air_temp"), "open"))


def run_stream_late_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings of the stored table that a daily rollup stream drops as too late."""
    return late_readings(read_table(spark, tables, "subdaily_obs"),
                         read_table(spark, tables, "subdaily_meta"))
