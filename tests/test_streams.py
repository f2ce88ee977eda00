"""Rollup streams over a few made-up readings that arrive in files."""

from __future__ import annotations

import pytest

from meteoframe.plans import incremental
from meteoframe.streaming import jobs
from tests.frames import SUBDAILY_META_SCHEMA, d, frame, sorted_rows, subdaily_obs, ts

ARRIVALS = [
    # The second station's clock runs a year ahead.
    [("A", "2024-03-01 10:00", 5.0, 0.1), ("AHEAD", "2025-03-01 10:00", 1.0, None, "2024-03-01 10:05")],
    [("A", "2024-03-01 11:00", 7.0, 0.2), ("A", "2024-03-02 10:00", float("nan"), None)],
    # Closes March 1; the last row comes too late for it.
    [("A", "2024-03-04 09:00", 3.0, 0.0), ("A", "2024-03-01 12:00", 99.0, 9.0, "2024-03-04 08:00")],
    [("A", "2024-03-04 10:00", 4.0, 0.5)],
]


@pytest.fixture()
def arrive(spark, scratch):
    """Runs a rollup once after each arrival, from one checkpoint."""

    def run(start, after_each=lambda: None):
        for rows in ARRIVALS:
            subdaily_obs(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/incoming")
            start(jobs.reading_stream(spark, f"{scratch}/incoming"), f"{scratch}/store", f"{scratch}/state").awaitTermination()
            after_each()
        return f"{scratch}/store"

    return run


def test_days_close_once_and_a_fast_clock_loses_no_reading(spark, arrive):
    meta = frame(spark, SUBDAILY_META_SCHEMA, [])
    store = arrive(lambda stream, out, state: jobs.daily_rollup_stream(stream, meta, out, state))
    assert sorted_rows(jobs.read_daily_rollup(spark, store)) == [
        ("A", d("2024-03-01"), 5.0, 7.0, 0.3, 2, False),
        ("A", d("2024-03-02"), None, None, None, 1, True),
        ("A", d("2024-03-04"), 3.0, 4.0, 0.5, 2, True),
        ("AHEAD", d("2025-03-01"), 1.0, 1.0, None, 1, True),
    ]
    closed = spark.read.parquet(store).filter("open = 0")
    assert sorted_rows(closed, "Station_ID", "date", "batch") == [("A", d("2024-03-01"), 2)]


def test_hours_count_readings_received_in_time(spark, arrive):
    store = arrive(jobs.hourly_counts_stream)
    rows = {(r.Station_ID, r.window_start.strftime("%m-%d %H")): (r.n_rows, r.mean_air_temp, r.open)
            for r in jobs.read_hourly_counts(spark, store).collect()}
    assert rows == {("A", "03-01 10"): (1, 5.0, False), ("A", "03-01 11"): (1, 7.0, False),
                    ("A", "03-02 10"): (1, None, False), ("A", "03-04 09"): (1, 3.0, True),
                    ("A", "03-04 10"): (1, 4.0, True), ("AHEAD", "03-01 10"): (1, 1.0, True)}


def test_a_replayed_batch_and_an_unfinished_one_change_nothing(spark, scratch):
    rows = subdaily_obs(spark, ARRIVALS[0]).withColumn("date", jobs.F.to_date("Date_Time_Local")) \
        .withColumn("close", jobs.F.lit(ts("2024-03-04 00:00")))
    store = f"{scratch}/store"
    assert jobs.read_daily_rollup(spark, store).count() == 0
    jobs._add_batch(spark, store, 0, rows, jobs.DAY_PARTIALS)
    want = sorted_rows(jobs.read_daily_rollup(spark, store))
    jobs._add_batch(spark, store, 0, rows, jobs.DAY_PARTIALS)
    # A folder without its success marker, as a stopped write leaves it.
    jobs.DAY_PARTIALS.of_rows(rows).withColumn("open", jobs.F.lit(1)).write.partitionBy("open") \
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/batch=1/attempt=t1")
    assert sorted_rows(jobs.read_daily_rollup(spark, store)) == want


def test_a_micro_batch_is_read_once(spark, scratch):
    rows = subdaily_obs(spark, [("A", f"2024-01-0{d} 00:00", 1.0, 1.0) for d in (1, 2, 3)]).selectExpr(
        "*", "to_date(Date_Time_Local) AS date", "Date_Time_Local + INTERVAL 3 DAYS AS close")
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    jobs._add_batch(spark, f"{scratch}/days", 0, rows.mapInPandas(count, rows.schema), jobs.DAY_PARTIALS)
    assert seen.value == 3 and jobs.read_daily_rollup(spark, f"{scratch}/days").count() == 3


def test_ingested_readings_are_not_written_again_with_each_batch(spark, scratch, monkeypatch):
    def ingest(day, air):
        rows = [("A", f"2024-01-{day:02} 00:00", air, None), ("A", "2024-01-31 00:00", air, None, f"2024-02-{day:02} 00:00")]
        subdaily_obs(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/incoming")
        jobs.ingest_stream(jobs.reading_stream(spark, f"{scratch}/incoming"), store, f"{scratch}/state").awaitTermination()

    store = f"{scratch}/store"
    read = lambda: [r.air_temp for r in incremental.read_keyed_store(spark, store).orderBy("Date_Time_Local").collect()]
    runs = lambda: len(incremental.VersionedStore(spark, store).tables()["rows"]["parts"]["obs_month=2024-01-01"])
    for day in (1, 2, 3, 4):
        ingest(day, float(day))
    assert read() == [1.0, 2.0, 3.0, 4.0, 4.0]
    assert spark.read.parquet(f"{store}/rows").count() == 8
    monkeypatch.setattr(incremental, "BATCHES_BESIDE", 3)
    ingest(5, 5.0)
    assert runs() == 1 and read() == [1.0, 2.0, 3.0, 4.0, 5.0, 5.0]
