"""Keeping stores up to date without rebuilding them.

Each job changes a ``VersionedStore`` in one step, so a run that stops midway leaves the
store as it was and can simply be run again.

* ``append_station_files`` loads raw station files that no earlier run has loaded. Readings,
  station rows and the list of loaded files become visible together.
* ``upsert_subdaily`` / ``upsert_daily`` merge a batch into a keyed table. Only the months
  (years for daily rows) that the batch touches are written anew. Merging does not depend on
  order, and applying a batch twice changes nothing. A few readings for a large month are
  stored beside it and merged when read, until they are as many as the month's own rows; so a
  late reading does not cost a rewrite of its month.
* ``add_readings`` takes small batches that keep coming for the same months. It stores them beside
  the rows of their month, so that the cost of a reading does not grow with the number of batches.
* ``refresh_unified`` recomputes the unified station-days touched by late or new readings and
  replaces the months that hold them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.time import utc_date
from meteoframe.operators.merge import latest_versions, merge_daily_repeats
from meteoframe.operators.rollup import with_local_date
from meteoframe.plans.unify import unified_observations
from meteoframe.schemas import DAILY_MEASURES, DATE, GHCN_ID, READING_TIME, STATION_ID
from meteoframe.sources.raw_subdaily import parse_subdaily_lines
from meteoframe.sources.versions import VersionedStore, Written, partition_folders

MONTH_PARTITION = "obs_month"
YEAR_PARTITION = "obs_year"
#: The one table of a keyed store.
ROWS = "rows"
#: Tasks that the readings of one month are dealt to when it is written, and when it is read:
#: more, as even tasks matter there and no files come of them.
MONTH_SLOTS = 8
READ_SLOTS = 256
#: Arriving batches that a month collects before its readings are merged in the store.
BATCHES_BESIDE = 64
#: From this many new readings on, a month may get a file from each task that holds some.
ROWS_FOR_FILES = 20_000


# --- loading newly arrived station files -----------------------------------------------

def stage_new_files(spark: SparkSession, lines: DataFrame, root: str) -> list[Written]:
    """Parses and writes the files not loaded yet; readers see them once they are published."""
    store = VersionedStore(spark, root)
    station_lines = lines.filter(F.col("file_name").endswith(".csv"))
    names = station_lines.select("file_name").distinct()
    if "files" in store.tables():
        names = names.join(store.read("files"), "file_name", "left_anti")
    # The written list decides which lines are loaded, also if more files arrive meanwhile.
    files = store.write("files", names)
    loaded = parse_subdaily_lines(station_lines.join(store.read_written(files), "file_name", "left_semi"))
    readings = loaded.readings.drop("line_no").withColumn(YEAR_PARTITION, F.year(utc_date(READING_TIME)))
    return [files, store.write("readings", readings, YEAR_PARTITION), store.write("stations", loaded.stations)]


def append_station_files(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Loads every ``.csv`` file of ``lines`` not loaded before into the store at ``root``."""
    VersionedStore(spark, root).publish(added=stage_new_files(spark, lines, root))


def loaded_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings of all loaded files, with the file each came from."""
    return VersionedStore(spark, root).read("readings").drop(YEAR_PARTITION)


def loaded_stations(spark: SparkSession, root: str) -> DataFrame:
    """One station row per loaded file."""
    return VersionedStore(spark, root).read("stations")


# --- keyed upserts ------------------------------------------------------------------------

def stage_merge(store: VersionedStore, batch: DataFrame, partition: str, touched: Sequence[str], merge,
                gathered: bool = False) -> Written:
    """Writes ``merge`` of the rows of ``batch`` and those of the partitions ``touched``, which hold all its keys."""
    if ROWS in store.tables():
        batch = store.read(ROWS, touched).select(*batch.columns).unionByName(batch)
    return store.write(ROWS, merge(batch), partition, gathered)


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, partition: str, merge) -> None:
    """Replaces the partitions that ``batch`` touches by ``merge`` of their rows and the batch's."""
    store = VersionedStore(spark, root)
    touched = partition_folders(batch, partition)
    if touched:
        store.publish(replaced=[stage_merge(store, batch, partition, touched, merge)])


def _current_readings(rows: DataFrame, slots: int = MONTH_SLOTS) -> DataFrame:
    """The current version of every reading, after one shuffle that also places rows for writing."""
    slot = F.pmod(F.xxhash64(STATION_ID, READING_TIME), F.lit(slots))
    dealt = rows.withColumn("_slot", slot).repartition(MONTH_PARTITION, "_slot")
    return latest_versions(dealt, keys=(MONTH_PARTITION, STATION_ID, READING_TIME, "_slot")).drop("_slot")


def upsert_subdaily(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Merges readings into the store at ``root``, keyed by station and instant.

    Per key the row with the latest ``received_at`` wins (ties to the greatest
    air temperature, null lowest and NaN highest). An empty batch changes nothing.
    """
    batch = batch.withColumn(MONTH_PARTITION, F.trunc(utc_date(READING_TIME), "month"))
    new = {f"{MONTH_PARTITION}={month}": n for month, n in batch.groupBy(MONTH_PARTITION).count().collect()}
    if not new:
        return
    store = VersionedStore(spark, root)
    stored = store.run_sizes(ROWS, MONTH_PARTITION, new)
    beside = {m for m, sizes in stored.items() if new[m] + sum(sizes) < 2 * max(sizes)}
    written = stage_merge(store, batch, MONTH_PARTITION, sorted(new.keys() - beside), _current_readings, gathered=True)
    store.publish(replaced=[replace(written, parts=tuple(p for p in written.parts if p not in beside))],
                  added=[replace(written, parts=tuple(p for p in written.parts if p in beside))])


def add_readings(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """``upsert_subdaily`` for one of many small batches, such as those of a stream.

    Readings of a month that the store already has are written beside it as they are, without a
    shuffle, and merged when read. Once a month has collected ``BATCHES_BESIDE`` batches, and for
    months that are new, ``upsert_subdaily`` takes them. Adding a batch twice changes nothing.
    """
    batch = batch.withColumn(MONTH_PARTITION, F.trunc(utc_date(READING_TIME), "month"))
    store = VersionedStore(spark, root)
    runs = store.tables().get(ROWS, {"parts": {}})["parts"]
    new = {month: n for month, n in batch.groupBy(MONTH_PARTITION).count().collect()}
    beside = {m: n for m, n in new.items() if 0 < len(runs.get(f"{MONTH_PARTITION}={m}", [])) <= BATCHES_BESIDE}
    large = [m for m, n in beside.items() if n >= ROWS_FOR_FILES]
    written = [store.write(ROWS, batch.filter(F.col(MONTH_PARTITION).isin(months)), MONTH_PARTITION, gathered)
               for months, gathered in ((large, True), (list(beside.keys() - large), False)) if months]
    if written:
        store.publish(added=written)
    rest = list(new.keys() - beside.keys())
    if rest:
        upsert_subdaily(spark, root, batch.filter(F.col(MONTH_PARTITION).isin(rest)))


def upsert_daily(spark: SparkSession, root: str, batch: DataFrame,
                 measures: Sequence[str] = DAILY_MEASURES) -> None:
    """Merges daily-network rows into the store at ``root``, keyed by station and date.

    Each measure keeps its largest non-null value among all rows of a key.
    An empty batch changes nothing.
    """
    batch = batch.select(GHCN_ID, DATE, *measures).withColumn(YEAR_PARTITION, F.year(DATE))
    merge_batch(spark, root, batch, YEAR_PARTITION, lambda rows: merge_daily_repeats(
        rows, keys=(GHCN_ID, DATE, YEAR_PARTITION), measures=measures))


def read_keyed_store(spark: SparkSession, root: str) -> DataFrame:
    """The current rows of a store that an upsert or ``write_unified`` made."""
    store = VersionedStore(spark, root)
    parts = store.tables().get(ROWS, {"parts": {}})["parts"]
    # Only readings are stored beside the rows that they update.
    waiting = [part for part, runs in parts.items() if len(runs) > 1]
    rows = store.read(ROWS) if not waiting else store.read(ROWS, parts.keys() - waiting).unionByName(
        _current_readings(store.read(ROWS, waiting), READ_SLOTS))
    return rows.drop(MONTH_PARTITION, YEAR_PARTITION)


# --- refreshing the unified record --------------------------------------------------------

def _with_month(days: DataFrame) -> DataFrame:
    return days.withColumn(MONTH_PARTITION, F.trunc(DATE, "month"))


def write_unified(unified: DataFrame, root: str) -> None:
    """Writes unified observations as a store that ``refresh_unified`` can update."""
    store = VersionedStore(unified.sparkSession, root)
    store.publish(replaced=[store.write(ROWS, _with_month(unified), MONTH_PARTITION)])


def refresh_unified(spark: SparkSession, root: str, subdaily_obs: DataFrame, new_rows: DataFrame,
                    subdaily_meta: DataFrame, daily_obs: DataFrame, crosswalk: DataFrame) -> None:
    """Brings the unified observations at ``root`` up to date with ``new_rows``.

    ``subdaily_obs`` holds every reading, the new ones included. Station-days
    touched by ``new_rows`` are recomputed from all of their readings; a
    station that gains its first readings has every day recomputed, since
    its daily-only measures drop out. Other station-days keep their values.
    """
    new_days = with_local_date(new_rows.select(STATION_ID, READING_TIME), subdaily_meta) \
        .select(STATION_ID, DATE).distinct()
    old_stations = subdaily_obs.join(new_rows.select(STATION_ID, READING_TIME, "received_at"),
                                     [STATION_ID, READING_TIME, "received_at"], "left_anti") \
        .select(STATION_ID).distinct()
    first_time = new_rows.select(STATION_ID).distinct().join(old_stations, STATION_ID, "left_anti")
    store = VersionedStore(spark, root)
    whole = store.read(ROWS).join(first_time, STATION_ID, "left_semi").select(STATION_ID, DATE)
    touched = new_days.unionByName(whole).distinct().checkpoint()

    stations = touched.select(STATION_ID).distinct()
    recomputed = unified_observations(
        subdaily_obs.join(stations, STATION_ID, "left_semi"), subdaily_meta,
        daily_obs, crosswalk.join(stations, STATION_ID, "left_semi"))
    recomputed = _with_month(recomputed.join(touched, [STATION_ID, DATE], "left_semi"))
    months = partition_folders(_with_month(touched), MONTH_PARTITION)
    if months:
        kept = store.read(ROWS, months).join(touched, [STATION_ID, DATE], "left_anti")
        merged = kept.unionByName(recomputed.select(*kept.columns))
        store.publish(replaced=[store.write(ROWS, merged, MONTH_PARTITION)])
