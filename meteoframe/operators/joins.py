"""Joins between observations, station tables and the crosswalk.

Small sides carry no hint: adaptive execution broadcasts them from their measured size. It
can only do so after both sides were shuffled, so a side that meets all readings is counted
first (``broadcast_if_small``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.schemas import GHCN_ID, STATION_ID

#: Rows of a few short columns up to which a table is sent to every executor (some 50 MB).
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, computed once, marked for a broadcast join if it has at most ``max_rows`` rows.

    The other side then stays where it is. A larger ``df`` comes back unmarked and joins by a
    shuffle.
    """
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= max_rows else df


def linked_pairs(crosswalk: DataFrame) -> DataFrame:
    """Distinct crosswalk pairs with a daily-network ID; IDs as written."""
    return (crosswalk.select(STATION_ID, GHCN_ID)
            .filter(F.col(GHCN_ID).isNotNull())
            .distinct())


def attach_station_meta(obs: DataFrame, stations: DataFrame, key: str = STATION_ID) -> DataFrame:
    """Adds station attributes to observations.

    Observations without a station row keep null attributes; stations without
    observations do not appear.
    """
    return obs.join(stations, key, "left")


def annotate_crosswalk(subdaily_meta: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every distinct sub-daily station row with each daily-network ID linked to it.

    A station with two linked IDs gives two rows; an unlisted one keeps a
    single row with a null ``GHCN_ID``.
    """
    return subdaily_meta.distinct().join(
        linked_pairs(crosswalk), STATION_ID, "left")


def restrict_to_crosswalk(daily: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Daily-network rows whose station the crosswalk names (a semi-join)."""
    ids = crosswalk.select(GHCN_ID).filter(F.col(GHCN_ID).isNotNull()).distinct()
    return daily.join(ids, GHCN_ID, "left_semi")


def missing_stations(crosswalk: DataFrame, daily_meta: DataFrame, daily_obs: DataFrame,
                     daily_rows: DataFrame | None = None) -> DataFrame:
    """Crosswalk pairs whose daily-network station has no data anywhere yet.

    ``daily_rows`` are raw daily rows already reduced to station-file rows
    (``STATION`` column); their stations count as present.
    """
    known = daily_meta.select(GHCN_ID).union(daily_obs.select(GHCN_ID))
    if daily_rows is not None:
        known = known.union(daily_rows.select(F.col("STATION").alias(GHCN_ID)))
    return linked_pairs(crosswalk).join(known.distinct(), GHCN_ID, "left_anti") \
        .select(STATION_ID, GHCN_ID)
