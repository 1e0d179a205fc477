"""Measures and comparisons of routes, per trip, pair and fleet.

Route totals are summed in path order over each route's steps (a route's steps
are bounded by its length, never by data volume), so a route's length is the
same number however its steps were partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.operators.routing import PAIR


def _ordered_sum(values_col: str) -> F.Column:
    ordered = F.array_sort(F.collect_list(F.struct(F.col("step"), F.col(values_col).alias("x"))))
    return F.aggregate(ordered, F.lit(0.0), lambda acc, s: acc + s["x"])


def pair_metrics(pair_routes: DataFrame, steps: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Per pair of ends and profile: total length, plain mean edge danger, edge
    count and travel time; zeros for a path without steps."""
    per_route = steps.groupBy(*PAIR).agg(
        _ordered_sum("length_m").alias("length_m"),
        _ordered_sum("danger_weight").alias("danger_sum"),
        F.count(F.lit(1)).alias("edge_count"),
    )
    length = F.coalesce(F.col("length_m"), F.lit(0.0))
    return pair_routes.select(*PAIR, "reachable").join(per_route, PAIR, "left").select(
        *PAIR,
        "reachable",
        length.alias("length_m"),
        F.coalesce(F.col("danger_sum") / F.col("edge_count"), F.lit(0.0)).alias("mean_danger"),
        F.coalesce(F.col("edge_count"), F.lit(0)).cast("bigint").alias("edge_count"),
        (length / F.lit(config.speed_mps)).alias("travel_time_s"),
    )


def _filled(trips: DataFrame, measures: DataFrame, keys: list[str], first: list[str]) -> DataFrame:
    """``trips`` with the measures of their pair; a trip without one gets false and zeros."""
    names = [c for c in measures.columns if c not in keys]
    nothing = {c: F.lit(False) if t == "boolean" else F.lit(0).cast(t) for c, t in measures.dtypes}
    return trips.select("trip_id", *keys).join(measures, keys, "left").select(
        *first, *[F.coalesce(F.col(c), nothing[c]).alias(c) for c in names]
    )


def route_metrics(routes: DataFrame, metrics: DataFrame) -> DataFrame:
    """The metrics of every trip and profile, from those of its pair of ends."""
    return _filled(routes, metrics, PAIR, ["trip_id", "profile"])


def compare_pairs(metrics: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """One row per pair of ends: the safest route against the shortest."""

    def pick(profile: str, column: str):
        return F.max(F.when(F.col("profile") == F.lit(profile), F.col(column)))

    wide = metrics.groupBy("origin_node", "dest_node").agg(
        pick("shortest", "reachable").alias("reachable"),
        pick("shortest", "length_m").alias("s_len"),
        pick("safest", "length_m").alias("f_len"),
        pick("shortest", "mean_danger").alias("s_dng"),
        pick("safest", "mean_danger").alias("f_dng"),
        pick("shortest", "edge_count").alias("s_edges"),
    )
    s_len, f_len, s_dng, f_dng = (F.col(c) for c in ("s_len", "f_len", "s_dng", "f_dng"))
    time_s = (f_len - s_len) / F.lit(config.speed_mps)
    return wide.select(
        "origin_node",
        "dest_node",
        "reachable",
        s_len.alias("shortest_length_m"),
        f_len.alias("safest_length_m"),
        s_dng.alias("shortest_mean_danger"),
        f_dng.alias("safest_mean_danger"),
        F.when(s_dng != 0, (s_dng - f_dng) / s_dng * 100).otherwise(F.lit(0.0)).alias("danger_reduction_pct"),
        F.when(s_len != 0, (f_len - s_len) / s_len * 100).otherwise(F.lit(0.0)).alias("distance_overhead_pct"),
        time_s.alias("time_overhead_s"),
        (time_s / 60).alias("time_overhead_min"),
        "s_edges",
    )


def compare_routes(snapped: DataFrame, comparison: DataFrame) -> DataFrame:
    """One row per trip: the comparison of its pair of ends."""
    return _filled(snapped, comparison, ["origin_node", "dest_node"], ["trip_id"])


COMPARISON_COLUMNS = [
    "trip_id",
    "reachable",
    "shortest_length_m",
    "safest_length_m",
    "shortest_mean_danger",
    "safest_mean_danger",
    "danger_reduction_pct",
    "distance_overhead_pct",
    "time_overhead_s",
    "time_overhead_min",
]


def route_geometry(routes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Ordered (lat, lon) of each non-empty path."""
    points = routes.where(F.size("path") > 0).select("trip_id", "profile", F.posexplode("path").alias("pos", "node_id"))
    located = points.join(nodes.select("node_id", "lat", "lon"), "node_id")
    return located.groupBy("trip_id", "profile").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", "lat", "lon"))),
            lambda s: F.struct(s["lat"].alias("lat"), s["lon"].alias("lon")),
        ).alias("coords")
    )


def unreachable_trips(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips whose shortest route is missing, with the reason."""
    shortest = routes.where((F.col("profile") == "shortest") & ~F.col("reachable"))
    missing = (
        F.col("origin_lat").isNull() | F.col("origin_lon").isNull() | F.col("dest_lat").isNull() | F.col("dest_lon").isNull()
    )
    return shortest.join(trips.select("trip_id", missing.alias("missing")), "trip_id").select(
        "trip_id",
        F.when(F.col("missing"), F.lit("missing_end")).otherwise(F.lit("no_route")).alias("reason"),
        "origin_node",
        "dest_node",
    )


def steps_on_hotspots(steps: DataFrame, hot_edges: DataFrame) -> DataFrame:
    """The steps that use a hotspot edge, with its cell.

    Sizes are estimated from the stored paths, of which steps are many times as large,
    so Spark is told not to send the steps to every task."""
    cells = hot_edges.select(F.col("edge_u").alias("from_node"), F.col("edge_v").alias("to_node"), "edge_key", "lat_idx", "lon_idx")
    return steps.hint("merge").join(cells, ["from_node", "to_node", "edge_key"])


def route_hotspot_exposure(routes: DataFrame, steps: DataFrame, hot_edges: DataFrame) -> DataFrame:
    """Per trip and profile: steps on hotspot edges, their metres and distinct
    cells, measured once per pair of ends."""
    per_route = steps_on_hotspots(steps, hot_edges).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("hotspot_steps"),
        _ordered_sum("length_m").alias("hotspot_length_m"),
        F.count_distinct("lat_idx", "lon_idx").alias("hotspot_cells"),
    )
    return _filled(routes, per_route, PAIR, ["trip_id", "profile"])


def hotspot_repair_gain(hot: DataFrame, hot_edges: DataFrame, snapped: DataFrame, steps: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Per hotspot cell: trips whose shortest route drives over it, their steps and
    metres there, and the danger these steps lose if the cell falls back to the base
    danger.  Hotspots off all routes get zeros.

    Steps are summed per pair of ends and then counted for each trip that asks for it.
    """
    ends, cell = PAIR[1:], ["lat_idx", "lon_idx"]
    on_hot = steps_on_hotspots(steps.where(F.col("profile") == F.lit("shortest")), hot_edges)
    per_pair = on_hot.groupBy(*ends, *cell).agg(F.count(F.lit(1)).alias("steps"), F.sum("length_m").alias("metres"))
    asked = snapped.groupBy(*ends).agg(F.count(F.lit(1)).alias("trips"))
    per_cell = per_pair.join(asked, ends).groupBy(*cell).agg(
        F.sum("trips").alias("trip_count"), F.sum(F.col("trips") * F.col("steps")).alias("step_count"), F.sum(F.col("trips") * F.col("metres")).alias("driven_m")
    )
    joined = hot.select(*cell, "cell_danger_score").join(per_cell, cell, "left").na.fill(0, ["trip_count", "step_count", "driven_m"])
    spared = F.col("step_count") * (F.col("cell_danger_score") - F.lit(config.base_danger))
    return joined.select(*cell, "trip_count", "step_count", "driven_m", spared.alias("danger_spared"))


def fleet_route_summary(comparison: DataFrame) -> DataFrame:
    """One row over all trips: reachability, mean gains and costs, totals."""
    counted = F.col("reachable") & (F.col("s_edges") >= 1)
    return comparison.agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("reachable")).alias("reachable_trips"),
        F.avg(F.when(counted, F.col("danger_reduction_pct"))).alias("mean_danger_reduction_pct"),
        F.avg(F.when(counted, F.col("distance_overhead_pct"))).alias("mean_distance_overhead_pct"),
        F.coalesce(F.sum("time_overhead_s"), F.lit(0.0)).alias("total_time_overhead_s"),
        F.count_if(F.col("danger_reduction_pct") > 0).alias("safer_trips"),
        F.count_if(F.col("danger_reduction_pct") < 0).alias("riskier_trips"),
    )


def od_route_summary(snapped: DataFrame, comparison: DataFrame) -> DataFrame:
    """Per snapped (origin, dest) node pair: trips asking for it and the comparison."""
    asked = snapped.groupBy("origin_node", "dest_node").agg(F.count(F.lit(1)).alias("trip_count"))
    return asked.join(comparison, ["origin_node", "dest_node"]).select(
        "origin_node",
        "dest_node",
        "trip_count",
        "reachable",
        "shortest_length_m",
        "safest_length_m",
        "danger_reduction_pct",
        "distance_overhead_pct",
    )
