"""Skew-safe operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from meteoframe.operators.graph import connected_components
from meteoframe.operators.rank import top_ranked
from tests.frames import sorted_rows, subdaily_obs, ts

UTC = dt.timezone.utc


def _readings(spark):
    rng = random.Random(7)
    rows = []
    start = dt.datetime(2024, 3, 9, 20, 0, tzinfo=UTC)
    # One hot station with readings across several days, a sparse one with a
    # multi-day hole, and a station with a single reading.
    for i in range(400):
        rows.append(("HOT", start + dt.timedelta(minutes=7 * i + rng.randint(0, 3)), rng.random()))
    for i in (0, 1, 2, 90, 91):
        rows.append(("SPARSE", start + dt.timedelta(hours=i), float(i)))
    rows.append(("ONE", start, None))
    return spark.createDataFrame(rows, "sid string, t timestamp, v double").dropDuplicates(["sid", "t"])


def test_salted_top_k_matches_plain_ranking(spark):
    rng = random.Random(3)
    rows = [("g1" if i % 5 else "g2", i, float(rng.randint(0, 20))) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, id int, x double")
    for ties in (False, True):
        order = [F.col("x").desc()] if ties else [F.col("x").desc(), F.col("id")]
        got = top_ranked(df, ["g"], order, 3, ties=ties, buckets=16).select("g", "id", "rank")
        fn = F.rank() if ties else F.row_number()
        want = (df.withColumn("rank", fn.over(Window.partitionBy("g").orderBy(*order)))
                .filter("rank <= 3").select("g", "id", "rank"))
        assert sorted(got.collect()) == sorted(want.collect())


def _points(seed, n, prefix):
    rng = random.Random(seed)
    pts = [(f"{prefix}{i}", 39.0 + rng.random() * 0.5, -105.0 + rng.random() * 0.5) for i in range(n)]
    pts.append((f"{prefix}pole", 89.99, 10.0))
    pts.append((f"{prefix}dateline", 10.0, 179.99))
    return pts



def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000 + i, 5000) for i in range(40)] + [(5000, 5000), (None, 7)]
    found = dict(map(tuple, connected_components(
        spark.createDataFrame(chain + star, "left long, right long")).collect()))
    assert found == {**{i: 0 for i in range(301)}, **{1000 + i: 1000 for i in range(40)}, 5000: 1000}


def test_station_groups_match_union_find(spark):
    from meteoframe.plans.network import linked_station_groups

    edges = [("s1", "g1"), ("s2", "g1"), ("s3", "g2"), ("s4", "g3"), ("s2", "g4"), ("s5", "g4"), ("s9", "g9")]
    lone = ["s7"]
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, g in edges:
        parent[find(("daily", g))] = find(("subdaily", s))
    members: dict = {}
    for node in ([("subdaily", s) for s, _ in edges] + [("daily", g) for _, g in edges]
                 + [("subdaily", s) for s in lone]):
        members.setdefault(find(node), set()).add(node)
    want = {}
    for group in members.values():
        label = min(name for kind, name in group if kind == "subdaily")
        want.update({node: (label, len(group)) for node in group})
    crosswalk = spark.createDataFrame(edges + [(s, None) for s in lone], "Station_ID string, GHCN_ID string")
    got = {(r["kind"], r["node_id"]): (r["group_id"], r["group_size"])
           for r in linked_station_groups(crosswalk).collect()}
    assert got == want


def test_stuck_runs_go_on_over_midnight_without_a_join(spark):
    from meteoframe.plans.series import stuck_readings, stuck_sensor_runs

    steady = lambda day, hours, air: [("S", f"2024-01-{day:02} {h:02}:00", air, None) for h in hours]
    obs = subdaily_obs(spark, [
        *steady(1, range(18, 24), 5.0), *steady(2, range(6), 5.0),                             # 12 over midnight
        *steady(4, range(3), 1.0), *steady(4, range(3, 16), 2.0), *steady(4, range(16, 24), 1.0),  # 13 within a day
        *steady(5, range(3), 1.0), ("S", "2024-01-05 03:00", None, None), *steady(5, range(4, 9), 1.0)])
    runs = stuck_sensor_runs(obs)
    assert sorted((r.run_start.isoformat(" "), r.n_readings, r.air_temp) for r in runs.collect()) == [
        ("2024-01-01 18:00:00", 12, 5.0), ("2024-01-04 03:00:00", 13, 2.0)]
    assert "Join" not in runs._jdf.queryExecution().executedPlan().toString()
    stuck = stuck_readings(obs.unionByName(obs))
    assert stuck.count() == 25 and "SortMergeJoin" not in stuck._jdf.queryExecution().executedPlan().toString()


def test_spikes_and_intervals_look_over_midnight_without_a_join(spark):
    from meteoframe.plans.series import reporting_intervals, spike_readings

    obs = subdaily_obs(spark, [
        ("S", "2024-01-01 22:30", 1.0, None), ("S", "2024-01-02 00:00", 20.0, None), ("S", "2024-01-02 00:30", None, None),
        ("S", "2024-01-02 01:30", 2.0, None), ("S", "2024-01-02 23:30", 30.0, None), ("S", "2024-01-03 01:00", 3.0, None),
        ("S", "2024-01-03 01:00", 40.0, None, "2024-01-04 00:00"), ("S", "2024-01-03 02:30", 4.0, None)])
    spikes = spike_readings(obs)
    assert sorted_rows(spikes, "Date_Time_Local", "air_temp", "prev_air_temp", "next_air_temp") == [
        (ts("2024-01-02 00:00").replace(tzinfo=None), 20.0, 1.0, 2.0)]
    intervals = reporting_intervals(obs)
    assert [tuple(r) for r in intervals.collect()] == [("S", 90 * 60 * 1_000_000)]
    for found in (spikes, intervals):
        assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
