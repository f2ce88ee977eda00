"""Updates of stores that stop at any step: run again, they give the store of an undisturbed run.

The readings are made up for these tests.
"""

from __future__ import annotations

import pytest

from meteoframe.plans import history, incremental
from meteoframe.sources import versions
from meteoframe.sources.versions import VersionedStore
from tests.frames import  frame, sorted_rows, subdaily_obs, ts


class Stopped(Exception):
    """Stands for the loss of the driver."""


@pytest.fixture()
def stops(monkeypatch):
    """Runs ``job`` once for each step at which it can stop, then to its end."""

    def run(job, check_unchanged):
        for owner, name, finished in [(VersionedStore, "write", False), (VersionedStore, "write", True),
                                      (VersionedStore, "publish", False), (versions, "write_whole_text", False)]:
            original = getattr(owner, name)

            def stop(*args, **named):
                if finished:
                    original(*args, **named)
                raise Stopped

            monkeypatch.setattr(owner, name, stop)
            with pytest.raises(Stopped):
                job()
            monkeypatch.setattr(owner, name, original)
            check_unchanged()
        job()

    return run


LINES = {
    "a.csv": ["# STATION: A", "Station_ID,Date_Time,air_temp", "A,2024-01-01T00:00:00+0000,1", "A,2024-01-01T00:00:00+0000,1"],
    "b.csv": ["# STATION: B", "Station_ID,Date_Time,precip", "B,2023-06-01T00:00:00+0000,2", "B,never,3"],
    "c.csv": ["# STATION: C", "Station_ID,Date_Time,precip"],
    "a.csv.bak": ["# STATION: A", "Station_ID,Date_Time,air_temp", "A,2020-01-01T00:00:00+0000,1"],
}


def _lines(spark, *names):
    return frame(spark, "file_name string, line_no int, line string",
                 [(n, i, text) for n in names for i, text in enumerate(LINES[n], 1)])


def test_files_are_loaded_once_however_often_a_run_stops(spark, scratch, stops):
    load = lambda *names: incremental.append_station_files(spark, _lines(spark, *names), scratch)
    rows = lambda: sorted_rows(incremental.loaded_readings(spark, scratch), "file_name", "Station_ID", "air_temp", "precip")
    load("a.csv", "a.csv.bak")
    first = [("a.csv", "A", 1.0, None)] * 2
    assert rows() == first

    def unchanged():
        assert rows() == first

    stops(lambda: load("a.csv", "b.csv", "c.csv"), unchanged)
    want = first + [("b.csv", "B", None, 2.0)]
    assert rows() == want
    load("a.csv", "b.csv", "c.csv")
    assert rows() == want
    assert sorted(r.Station_ID for r in incremental.loaded_stations(spark, scratch).collect()) == ["A", "B", "C"]


def test_an_upsert_replaces_only_the_months_it_touches(spark, scratch, stops):
    store = VersionedStore(spark, scratch)
    first = subdaily_obs(spark, [("A", "2024-01-31 23:59", 1.0, None), ("A", "2024-02-01 00:00", 2.0, None),
                                 ("a", "2024-02-01 00:00", 9.0, None)])
    incremental.upsert_subdaily(spark, scratch, first)
    before = store.tables()["rows"]["parts"]
    read = lambda: [(r.Station_ID, r.air_temp) for r in incremental.read_keyed_store(spark, scratch)
                    .orderBy("Station_ID", "Date_Time_Local").collect()]
    batch = subdaily_obs(spark, [("A", "2024-02-01 00:00", 3.0, None, "2024-02-03 00:00"),
                                 ("A", "2024-02-01 00:00", 8.0, None, "2024-01-03 00:00")])

    def unchanged():
        assert read() == [("A", 1.0), ("A", 2.0), ("a", 9.0)]

    stops(lambda: incremental.upsert_subdaily(spark, scratch, batch), unchanged)
    for _ in range(2):
        assert read() == [("A", 1.0), ("A", 3.0), ("a", 9.0)]
        incremental.upsert_subdaily(spark, scratch, batch)
    after = store.tables()["rows"]["parts"]
    assert after["obs_month=2024-01-01"] == before["obs_month=2024-01-01"]
    assert after["obs_month=2024-02-01"] != before["obs_month=2024-02-01"]
    incremental.upsert_subdaily(spark, scratch, batch.limit(0))
    assert store.tables()["rows"]["parts"] == after


def test_history_keeps_every_version_whatever_the_order_of_batches(spark, scratch, stops):
    nan = float("nan")
    rows = [("A", "2024-01-01 00:00", 1.0, None, "2024-01-01 01:00"), ("A", "2024-01-01 00:00", 1.0, None, "2024-01-02 00:00"),
            ("A", "2024-01-01 00:00", 2.0, None, "2024-03-01 00:00"), ("A", "2024-01-01 00:00", None, 5.0, "2024-03-01 00:00"),
            ("A", "2024-01-01 00:00", 1.0, None, "2024-12-31 23:59"), ("a", "2024-01-01 00:00", nan, nan, "2024-01-05 00:00"),
            ("a", "2024-01-01 00:00", nan, nan, "2024-02-05 00:00"), ("N", "2024-01-01 00:00", None, None, "2024-01-05 00:00")]
    read = lambda root: [(r.Station_ID, r.version, str(r.air_temp), f"{r.valid_from:%m-%d}", r.valid_to and f"{r.valid_to:%m-%d}")
                         for r in history.read_history(spark, root).orderBy("Station_ID", "version").collect()]
    want = [("A", 1, "1.0", "01-01", "03-01"), ("A", 2, "2.0", "03-01", "12-31"), ("A", 3, "1.0", "12-31", None),
            ("N", 1, "None", "01-05", None), ("a", 1, "nan", "01-05", None)]

    late_first = f"{scratch}/late-first"
    history.add_to_history(spark, late_first, subdaily_obs(spark, rows[3:]))
    before = read(late_first)
    assert before[0] == ("A", 1, "None", "03-01", "12-31")

    def unchanged():
        assert read(late_first) == before

    stops(lambda: history.load_history(spark, late_first, subdaily_obs(spark, rows[:3])), unchanged)
    assert read(late_first) == want
    at_once = f"{scratch}/at-once"
    for _ in range(2):
        history.load_history(spark, at_once, subdaily_obs(spark, rows))
        assert read(at_once) == want

    known = lambda moment: {r.Station_ID: str(r.air_temp) for r in history.read_as_of(spark, at_once, ts(moment)).collect()}
    assert known("2024-01-01 00:59") == {}
    assert known("2024-02-29 23:59") == {"A": "1.0", "N": "None", "a": "nan"}
    assert known("2024-03-01 00:00")["A"] == "2.0"


def test_a_table_may_gain_columns_and_a_snapshot_is_published_once(spark, scratch):
    store = VersionedStore(spark, scratch)
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.publish(added=[store.write("t", spark.sql("SELECT 1 AS a"))])
    store.publish(added=[store.write("t", spark.sql("SELECT 2 AS a, 'x' AS b"))])
    assert sorted(map(tuple, store.read("t").collect())) == [(1, None), (2, "x")]
    with pytest.raises(FileExistsError):
        versions.write_whole_text(spark, f"{scratch}/_snapshots/0000000001.json", "{}")


def test_a_late_reading_does_not_rewrite_its_month(spark, scratch):
    month = subdaily_obs(spark, [("A", f"2024-01-{day:02} 00:00", 1.0, None) for day in range(1, 21)])
    late = lambda day, air: subdaily_obs(spark, [("A", f"2024-01-{day:02} 00:00", air, None, "2024-03-01 00:00")])
    runs = lambda: VersionedStore(spark, scratch).tables()["rows"]["parts"]["obs_month=2024-01-01"]
    incremental.upsert_subdaily(spark, scratch, month)
    first = runs()
    for day in (3, 25, 3):
        incremental.upsert_subdaily(spark, scratch, late(day, 7.0))
    assert runs()[0] == first[0] and len(runs()) == 4
    want = [1.0, 1.0, 7.0] + [1.0] * 17 + [7.0]
    read = lambda: [r.air_temp for r in incremental.read_keyed_store(spark, scratch).orderBy("Date_Time_Local").collect()]
    assert read() == want
    incremental.upsert_subdaily(spark, scratch, month)  # as many rows as the month has, so it is merged
    assert len(runs()) == 1 and read() == want


def test_merged_readings_are_shuffled_once_and_carried_once(spark):
    rows = subdaily_obs(spark, [("A", "2024-01-01 00:00", 1.0, None)]).selectExpr("*", "to_date(Date_Time_Local) AS obs_month")
    plan = incremental._current_readings(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "max_by" not in plan
