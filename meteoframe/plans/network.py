"""Jobs across the two networks: agreement of linked stations, link checks and proposals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.geo import FEET_TO_METRES, haversine_km
from meteoframe.operators.graph import connected_components
from meteoframe.operators.joins import linked_pairs
from meteoframe.operators.merge import merge_daily_repeats
from meteoframe.operators.rollup import rollup_daily
from meteoframe.operators.spatial import nearest, pairs_within, station_locations
from meteoframe.schemas import DATE, GHCN_ID, STATION_ID
from meteoframe.sources.tables import read_table

#: A crosswalk link farther apart than this (km) is suspect.
SUSPECT_LINK_KM = 5.0
#: Radius (km) for proposing crosswalk links.
CANDIDATE_RADIUS_KM = 10.0
#: Radius (km) of the neighbours used to fill a missing maximum temperature.
GAP_FILL_RADIUS_KM = 50.0
#: A day's precipitation totals disagree when they differ by more than this (mm) ...
PRECIP_MISMATCH_MM = 2.0
#: ... and by more than this share of the larger total.
PRECIP_MISMATCH_SHARE = 0.25


def linked_days(subdaily_obs: DataFrame, subdaily_meta: DataFrame, daily_obs: DataFrame,
                crosswalk: DataFrame) -> DataFrame:
    """Rolled-up sub-daily days beside the linked daily station's merged values.

    Columns: ``Station_ID, GHCN_ID, date`` and ``r_*`` / ``d_*`` measures.
    """
    rolled = rollup_daily(subdaily_obs, subdaily_meta).select(
        STATION_ID, DATE, *[F.col(m).alias(f"r_{m}") for m in ("tmin", "tmax", "precip")])
    daily = merge_daily_repeats(daily_obs).select(
        GHCN_ID, DATE, *[F.col(m).alias(f"d_{m}") for m in ("tmin", "tmax", "precip")])
    pairs = linked_pairs(crosswalk)
    return rolled.join(pairs, STATION_ID).join(daily, [GHCN_ID, DATE])


def network_bias(subdaily_obs: DataFrame, subdaily_meta: DataFrame, daily_obs: DataFrame,
                 crosswalk: DataFrame) -> DataFrame:
    """Mean difference between rolled-up and daily-network extremes per linked pair."""
    days = linked_days(subdaily_obs, subdaily_meta, daily_obs, crosswalk)
    tmax = F.col("r_tmax") - F.col("d_tmax")
    tmin = F.col("r_tmin") - F.col("d_tmin")
    bias = days.groupBy(STATION_ID, GHCN_ID).agg(
        F.count(tmax).alias("n_tmax_days"), F.avg(tmax).alias("tmax_bias"),
        F.count(tmin).alias("n_tmin_days"), F.avg(tmin).alias("tmin_bias"))
    return bias.filter((F.col("n_tmax_days") > 0) | (F.col("n_tmin_days") > 0))


def daily_precip_reconciliation(subdaily_obs: DataFrame, subdaily_meta: DataFrame,
                                daily_obs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Day-by-day comparison of summed sub-daily and daily-network precipitation."""
    days = linked_days(subdaily_obs, subdaily_meta, daily_obs, crosswalk).filter(
        F.col("r_precip").isNotNull() & F.col("d_precip").isNotNull())
    diff = F.col("subdaily_precip") - F.col("daily_precip")
    return (days.select(STATION_ID, GHCN_ID, DATE, F.col("r_precip").alias("subdaily_precip"),
                        F.col("d_precip").alias("daily_precip"))
            .withColumn("diff", diff)
            .withColumn("mismatch", (F.abs("diff") > PRECIP_MISMATCH_MM)
                        & (F.abs("diff") > PRECIP_MISMATCH_SHARE
                           * F.greatest("subdaily_precip", "daily_precip"))))


def crosswalk_distance_check(crosswalk: DataFrame, subdaily_meta: DataFrame,
                             daily_meta: DataFrame) -> DataFrame:
    """Distance and elevation mismatch of each linked pair; far links are suspect."""
    sub = (subdaily_meta.select(STATION_ID, F.col("latitude").alias("_lat1"),
                                F.col("longitude").alias("_lon1"), "elevation_ft")
           .filter(F.col("_lat1").isNotNull() & F.col("_lon1").isNotNull()).distinct())
    daily = (daily_meta.select(GHCN_ID, F.col("latitude").alias("_lat2"),
                               F.col("longitude").alias("_lon2"), "elevation")
             .filter(F.col("_lat2").isNotNull() & F.col("_lon2").isNotNull()).distinct())
    combos = linked_pairs(crosswalk).join(sub, STATION_ID).join(daily, GHCN_ID)
    distance = haversine_km("_lat1", "_lon1", "_lat2", "_lon2")
    elevation_diff = F.col("elevation_ft") * FEET_TO_METRES - F.col("elevation")
    scored = combos.select(STATION_ID, GHCN_ID, distance.alias("d"), elevation_diff.alias("e"))
    best = scored.groupBy(STATION_ID, GHCN_ID).agg(F.min_by(
        F.struct("d", "e"), F.struct("d", F.col("e").isNull(), F.abs("e"))).alias("_b"))
    return best.select(STATION_ID, GHCN_ID, F.col("_b.d").alias("distance_km"),
                       F.col("_b.e").alias("elevation_diff_m"),
                       (F.col("_b.d") > SUSPECT_LINK_KM).alias("suspect"))


def nearest_daily_station(subdaily_meta: DataFrame, daily_meta: DataFrame) -> DataFrame:
    """The nearest daily-network station of every located sub-daily station."""
    return nearest(station_locations(subdaily_meta, STATION_ID),
                   station_locations(daily_meta, GHCN_ID), STATION_ID, GHCN_ID)


def crosswalk_candidates(subdaily_meta: DataFrame, daily_meta: DataFrame, crosswalk: DataFrame,
                         radius_km: float = CANDIDATE_RADIUS_KM) -> DataFrame:
    """Every sub-daily/daily station pair within ``radius_km``, marked if already linked."""
    pairs = pairs_within(station_locations(subdaily_meta, STATION_ID),
                         station_locations(daily_meta, GHCN_ID), STATION_ID, GHCN_ID, radius_km)
    linked = linked_pairs(crosswalk).withColumn("linked", F.lit(True))
    return (pairs.join(linked, [STATION_ID, GHCN_ID], "left")
            .withColumn("linked", F.coalesce("linked", F.lit(False))))


def neighbor_gap_fill(daily_obs: DataFrame, daily_meta: DataFrame,
                      radius_km: float = GAP_FILL_RADIUS_KM) -> DataFrame:
    """Inverse-distance-squared estimates of missing daily maximum temperatures."""
    merged = merge_daily_repeats(daily_obs).select(GHCN_ID, DATE, "tmax")
    locations = station_locations(daily_meta, GHCN_ID)
    near = (pairs_within(locations, locations.withColumnRenamed(GHCN_ID, "_nbr"), GHCN_ID, "_nbr",
                         radius_km)
            .filter(F.col(GHCN_ID) != F.col("_nbr")))
    missing = merged.filter(F.col("tmax").isNull()).select(GHCN_ID, DATE)
    known = merged.filter(F.col("tmax").isNotNull()).select(
        F.col(GHCN_ID).alias("_nbr"), DATE, F.col("tmax").alias("_t"))
    votes = missing.join(near, GHCN_ID).join(known, ["_nbr", DATE])
    d = F.col("distance_km")
    at_zero = d == 0
    weighted = F.sum(F.when(~at_zero, F.col("_t") / (d * d))) / F.sum(F.when(~at_zero, 1 / (d * d)))
    estimate = F.when(F.count(F.when(at_zero, 1)) > 0, F.avg(F.when(at_zero, F.col("_t")))) \
        .otherwise(weighted)
    return votes.groupBy(GHCN_ID, DATE).agg(estimate.alias("tmax_est"),
                                            F.count(F.lit(1)).alias("n_neighbors"))


def linked_station_groups(crosswalk: DataFrame) -> DataFrame:
    """Stations grouped by crosswalk links, directly or through shared partners."""
    # Sub-daily stations sort first, so a group is named for its smallest one.
    node = lambda order, column: F.struct(F.lit(order).alias("order"), F.col(column).alias("id"))
    edges = linked_pairs(crosswalk).filter(F.col(STATION_ID).isNotNull()).select(
        node(0, STATION_ID).alias("left"), node(1, GHCN_ID).alias("right"))
    linked = connected_components(edges)
    alone = (crosswalk.select(node(0, STATION_ID).alias("node")).filter("node.id IS NOT NULL").distinct()
             .join(linked, "node", "left_anti").withColumn("component", F.col("node")))
    nodes = linked.unionByName(alone).select(
        F.col("node.id").alias("node_id"),
        F.when(F.col("node.order") == 0, "subdaily").otherwise("daily").alias("kind"),
        F.col("component.id").alias("group_id"))
    sizes = nodes.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return nodes.join(sizes, "group_id").select("node_id", "kind", "group_id", "group_size")


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def _four(spark, tables):
    return [_t(spark, tables, n) for n in ("subdaily_obs", "subdaily_meta", "daily_obs", "crosswalk")]


def run_network_bias(spark, tables):
    return network_bias(*_four(spark, tables))


def run_daily_precip_reconciliation(spark, tables):
    return daily_precip_reconciliation(*_four(spark, tables))


def run_crosswalk_distance_check(spark, tables):
    return crosswalk_distance_check(_t(spark, tables, "crosswalk"), _t(spark, tables, "subdaily_meta"),
                                    _t(spark, tables, "daily_meta"))


def run_nearest_daily_station(spark, tables):
    return nearest_daily_station(_t(spark, tables, "subdaily_meta"), _t(spark, tables, "daily_meta"))


def run_crosswalk_candidates(spark, tables):
    return crosswalk_candidates(_t(spark, tables, "subdaily_meta"), _t(spark, tables, "daily_meta"),
                                _t(spark, tables, "crosswalk"))


def run_neighbor_gap_fill(spark, tables):
    return neighbor_gap_fill(_t(spark, tables, "daily_obs"), _t(spark, tables, "daily_meta"))


def run_linked_station_groups(spark, tables):
    return linked_station_groups(_t(spark, tables, "crosswalk"))
