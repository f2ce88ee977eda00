"""The history of readings: every version of each one, with the time it was current.

A reading may be sent again, corrected, or arrive months late. The store keeps what was
received, one row per station, instant and time of receipt, in partitions by month received.
A batch therefore touches only the months in which its rows came in, however old the readings
are, and versions follow from the rows when they are read. So neither the order of batches nor
a batch that is loaded twice makes a difference.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions.time import utc_date
from meteoframe.operators.merge import latest_versions
from meteoframe.plans.incremental import ROWS, merge_batch, stage_merge
from meteoframe.schemas import READING_TIME, RECEIVED_AT, STATION_ID, SUBDAILY_MEASURES
from meteoframe.session import scratch_path
from meteoframe.sources.tables import read_table
from meteoframe.sources.versions import VersionedStore, Written

RECEIVED_PARTITION = "received_month"
#: Months that are written at the same time.
MONTHS_AT_ONCE = 8
_READING = (STATION_ID, READING_TIME)


def _with_month(obs: DataFrame) -> DataFrame:
    month = F.trunc(utc_date(RECEIVED_AT), "month")
    return obs.select(*_READING, RECEIVED_AT, *SUBDAILY_MEASURES, month.alias(RECEIVED_PARTITION))


def _one_per_receipt(rows: DataFrame) -> DataFrame:
    """Of rows that give one reading at the same moment, that with the greatest measures.

    They are compared in the order of ``SUBDAILY_MEASURES``, null lowest and NaN highest.
    """
    return latest_versions(rows, keys=(*_READING, RECEIVED_AT, RECEIVED_PARTITION))


def add_to_history(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Adds received readings to the history at ``root``; readers see all of them or none."""
    merge_batch(spark, root, _with_month(batch), RECEIVED_PARTITION, _one_per_receipt)


def load_history(spark: SparkSession, root: str, obs: DataFrame) -> None:
    """Adds ``obs`` to the history in one batch per month received, the oldest first.

    Several months are written at once, as they share no partition, but each becomes visible
    by itself. A run that stops has loaded whole months; run again, it gives the same store.
    """
    store = VersionedStore(spark, root)
    rows = _with_month(obs)
    months = [r[0] for r in rows.select(RECEIVED_PARTITION).distinct().orderBy(RECEIVED_PARTITION).collect()]

    def stage(month: dt.date) -> Written:
        start = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
        end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
        # A plain range on the stored column lets the scan skip what came in other months.
        batch = rows.filter((F.col(RECEIVED_AT) >= F.lit(start)) & (F.col(RECEIVED_AT) < F.lit(end)))
        return stage_merge(store, batch, RECEIVED_PARTITION, [f"{RECEIVED_PARTITION}={month}"], _one_per_receipt)

    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        for written in pool.map(stage, months):
            store.publish(replaced=[written])


def _received(spark: SparkSession, root: str) -> DataFrame:
    return VersionedStore(spark, root).read(ROWS)


def reading_versions(received: DataFrame) -> DataFrame:
    """Versions of each reading with the time from and until which each was current.

    A row that repeats the values before it starts no version; null equals null and NaN
    equals NaN. ``valid_to`` is null for the current version.
    """
    in_order = Window.partitionBy(*_READING).orderBy(RECEIVED_AT)
    values = F.struct(*SUBDAILY_MEASURES)
    started = received.withColumn("_changed", ~values.eqNullSafe(F.lag(values).over(in_order))).filter("_changed")
    return started.select(
        *_READING, F.row_number().over(in_order).alias("version"), *SUBDAILY_MEASURES,
        F.col(RECEIVED_AT).alias("valid_from"), F.lead(RECEIVED_AT).over(in_order).alias("valid_to"))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every reading in the history at ``root``."""
    return reading_versions(_received(spark, root))


def read_as_of(spark: SparkSession, root: str, moment: dt.datetime) -> DataFrame:
    """The readings as they were known at ``moment``, one row each; later months are not read."""
    moment = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    last_month = moment.astimezone(dt.timezone.utc).date().replace(day=1).isoformat()
    store = VersionedStore(spark, root)
    months = [p for p in store.tables()[ROWS]["parts"] if p.split("=")[1] <= last_month]
    known = store.read(ROWS, months).drop(RECEIVED_PARTITION).filter(F.col(RECEIVED_AT) <= F.lit(moment))
    return latest_versions(known)


def run_reading_history(spark: SparkSession, tables: str) -> DataFrame:
    """Loads the stored readings by month received and returns all of their versions."""
    root = scratch_path(spark, "reading-history")
    load_history(spark, root, read_table(spark, tables, "subdaily_obs"))
    return read_history(spark, root)
