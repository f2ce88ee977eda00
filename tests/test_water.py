"""Soil water and rain levels on made-up days, against plain loops and published values."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from meteoframe.plans import water
from tests.frames import frame, subdaily_obs

UNIFIED = "Station_ID string, date date, tmin double, tmax double, precip double"


def test_radiation_matches_published_values(spark):
    """The worked example of FAO Irrigation Paper 56: 20° south on 3 September has 32.2 MJ/m²."""
    days = frame(spark, "latitude double, date date", [(-20.0, dt.date(2023, 9, 3)), (80.0, dt.date(2023, 12, 21)),
                                                       (90.0, dt.date(2023, 6, 21))])
    south, dark, light = [r[0] for r in days.select(
        water.extraterrestrial_radiation(F.col("latitude"), F.col("date"))).collect()]
    assert south == pytest.approx(32.2, abs=0.05)
    assert dark == pytest.approx(0.0, abs=1e-9) and light > 40


def test_soil_storage_follows_the_days_in_order(spark):
    """Several years with long dry and wet spells, so that both limits are met again and again."""
    rng = random.Random(5)
    start, rows = dt.date(2020, 11, 1), []
    for i in range(900):
        wet = (i // 60) % 3 == 0
        rows.append(("S", start + dt.timedelta(days=i), 10.0, 10.0 + 25 * rng.random(), rng.choice([0.0, 0.0, 30.0]) if wet else 0.0))
    kept = [r for r in rows if r[1].month != 2]
    odd = [("S", dt.date(2021, 2, 1), None, 20.0, 5.0), ("S", dt.date(2021, 2, 2), 1.0, float("nan"), 5.0),
           ("ELSEWHERE", start, 1.0, 2.0, 3.0), ("COLD", start, -40.0, -30.0, 0.0), ("COLD", dt.date(2024, 1, 1), 9.0, 5.0, 7.0)]
    stations = frame(spark, "Station_ID string, latitude double", [("S", 41.0), ("S", 40.0), ("S", None), ("ELSEWHERE", None), ("COLD", 60.0)])
    found = water.soil_water_balance(frame(spark, UNIFIED, kept + odd), stations).orderBy("Station_ID", "date").collect()

    cold, found = [r for r in found if r.Station_ID == "COLD"], [r for r in found if r.Station_ID == "S"]
    assert [(r.et0, r.storage, r.runoff) for r in cold] == [(0.0, 100.0, 0.0), (0.0, 100.0, 7.0)]
    assert [r.date for r in found] == [r[1] for r in kept]
    storage, total = 100.0, 100.0
    for r in found:
        level = storage + r.precip - r.et0
        storage = min(max(level, 0.0), 100.0)
        assert (r.storage, r.runoff, r.shortage) == pytest.approx((storage, max(level - 100, 0), max(-level, 0)), abs=1e-9)
        total += r.precip - r.et0 - r.runoff + r.shortage
        assert total == pytest.approx(r.storage, abs=1e-6)
    assert any(r.runoff > 0 for r in found) and any(r.shortage > 0 for r in found)


def test_rain_is_summed_over_the_hours_before_a_reading(spark):
    rows = [("A", "2023-12-31 23:30", None, 4.0), ("A", "2024-01-01 00:00", None, 1.0), ("A", "2024-01-01 00:30", None, 2.0),
            ("A", "2024-01-01 05:30", None, 3.0), ("A", "2024-01-01 23:29", None, 0.0), ("A", "2024-01-01 12:00", None, -9.0),
            ("A", "2024-01-01 13:00", None, float("nan")), ("A", "2024-01-01 00:00", None, 50.0, "2023-01-01 00:00"),
            ("B", "2024-01-01 00:00", None, 0.0), ("DRY", "2024-01-01 00:00", 1.0, None)]
    found = {(r.Station_ID, r.hours): r for r in water.rainfall_return_levels(subdaily_obs(spark, rows + rows[:3])).collect()}
    # 00:30 lies an hour after 23:30, which no longer counts for it. 05:30 has lost 23:30 in the same way.
    assert [found["A", h].max_total for h in (1, 6, 24)] == [5.0, 7.0, 10.0]
    assert found["A", 1].n_years == 2
    # Yearly maxima 4 and 10: mean 7, deviation 4.2426; factors 1.3046 and 3.1367.
    assert found["A", 24].level_10y == pytest.approx(7 + 1.30463 * 4.24264, abs=1e-3)
    assert found["A", 24].level_100y == pytest.approx(7 + 3.13668 * 4.24264, abs=1e-3)
    assert tuple(found["B", 6])[2:] == (1, 0.0, None, None)
    assert not any(station == "DRY" for station, _ in found)


def test_rain_totals_cross_months_and_add_each_reading_once(spark):
    totals = water.rain_totals(subdaily_obs(spark, [
        ("S", "2024-01-31 12:00", None, 1.0), ("S", "2024-01-31 12:01", None, 2.0), ("S", "2024-02-01 12:00", None, 4.0)]))
    got = {(str(r.date), r.hours): r.total for r in totals.groupBy("date", "hours").agg({"total": "max"}).toDF("date", "hours", "total").collect()}
    assert got == {("2024-01-31", 1): 3.0, ("2024-01-31", 6): 3.0, ("2024-01-31", 24): 3.0,
                   ("2024-02-01", 1): 4.0, ("2024-02-01", 6): 4.0, ("2024-02-01", 24): 6.0}
    # A frame that slides would add up its readings anew for each row.
    frames = re.findall(r"RangeFrame, ([^,]+),", totals._jdf.queryExecution().analyzed().toString())
    assert frames and set(frames) == {"unboundedpreceding$()"}
