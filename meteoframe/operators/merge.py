"""Collapsing repeated rows: daily repeats and re-sent sub-daily versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.schemas import DAILY_MEASURES, DATE, GHCN_ID, READING_TIME, RECEIVED_AT, STATION_ID


def merge_daily_repeats(daily: DataFrame, keys: Sequence[str] = (GHCN_ID, DATE),
                        measures: Sequence[str] = DAILY_MEASURES) -> DataFrame:
    """One row per key; each measure takes its largest non-null value.

    A plain aggregation: partial maxima are combined map-side, so a hot
    station costs no more than its share of rows.
    """
    present = [m for m in measures if m in daily.columns]
    return daily.groupBy(*keys).agg(*[F.max(m).alias(m) for m in present])


def latest_versions(obs: DataFrame, tie_break: str = "air_temp",
                    keys: Sequence[str] = (STATION_ID, READING_TIME)) -> DataFrame:
    """One row per station and instant: the latest ``received_at`` wins.

    Ties go to the greatest ``tie_break`` value, then to the greatest other columns in their
    order (null lowest, NaN highest). A version is one struct in this order, so its maximum is
    the winner and a row travels once.
    """
    first = [c for c in (RECEIVED_AT, tie_break) if c not in keys]
    version = F.struct(*first, *(c for c in obs.columns if c not in (*keys, *first)))
    return (obs.groupBy(*keys).agg(F.max(version).alias("w"))
            .select(*keys, "w.*").select(*obs.columns))


def latest_values(obs: DataFrame, measure: str) -> DataFrame:
    """One value of ``measure`` per station and instant, by the rule of ``latest_versions``.

    Reads four columns, and both steps are hash aggregations.
    """
    received = obs.groupBy(STATION_ID, READING_TIME, RECEIVED_AT).agg(F.max(measure).alias(measure))
    return received.groupBy(STATION_ID, READING_TIME).agg(
        F.max_by(measure, F.struct(RECEIVED_AT)).alias(measure))
