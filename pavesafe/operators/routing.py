"""Shortest and safest routes for whole tables of trips.

Routes, their steps and all that is measured on them are worked out once per
distinct pair of snapped ends and profile, then joined to the trips that ask for
the pair.  Per profile and node pair only the lightest parallel edge counts;
weights are whole numbers (millimetres of length, units of 1e-9 danger), so sums
are exact and ties are the same on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavesafe.operators import route_search

PROFILES = ("shortest", "safest")
LENGTH_UNITS = 1000.0  # millimetres per metre
DANGER_UNITS = 1e9  # danger units per unit of danger_weight
PAIR = ["profile", "origin_node", "dest_node"]


def routing_graph(scored_edges: DataFrame) -> DataFrame:
    """(profile_id, u, v, w): per profile the lightest parallel edge, integer weight.
    Self-loops can never shorten a route and are left out."""
    base = scored_edges.where(F.col("edge_u") != F.col("edge_v"))
    by_length = base.select(
        F.lit(0).cast("tinyint").alias("profile_id"),
        F.col("edge_u").alias("u"),
        F.col("edge_v").alias("v"),
        F.round(F.col("length_m") * F.lit(LENGTH_UNITS)).cast("bigint").alias("w"),
    )
    by_danger = base.select(
        F.lit(1).cast("tinyint").alias("profile_id"),
        F.col("edge_u").alias("u"),
        F.col("edge_v").alias("v"),
        F.round(F.col("danger_weight") * F.lit(DANGER_UNITS)).cast("bigint").alias("w"),
    )
    graph = by_length.unionByName(by_danger).groupBy("profile_id", "u", "v").agg(F.min("w").alias("w"))
    return graph.withColumn(
        "w", F.when(F.col("w") >= 0, F.col("w")).otherwise(F.raise_error(F.lit("negative edge weight")))
    )


def road_index(scored_edges: DataFrame, nodes: DataFrame) -> route_search.RoadIndex:
    """The scored network made ready for routes, to be shared by many tables of trips."""
    return route_search.index_roads(routing_graph(scored_edges), nodes)


def route_pairs(
    snapped: DataFrame, scored_edges: DataFrame, nodes: DataFrame, roads: route_search.RoadIndex | None = None
) -> DataFrame:
    """Routes of both profiles for every distinct snapped (origin, dest) pair:
    profile, origin_node, dest_node, reachable, path, cost.  ``roads`` is the
    network's :func:`road_index`, if there is one already."""
    pairs = (
        snapped.where(F.col("origin_node").isNotNull() & F.col("dest_node").isNotNull())
        .select(F.col("origin_node").alias("origin"), F.col("dest_node").alias("dest"))
        .distinct()
    )
    wanted = pairs.withColumn("profile_id", F.explode(F.array(*[F.lit(i).cast("tinyint") for i in (0, 1)])))
    paths = route_search.indexed_routes(roads or road_index(scored_edges, nodes), wanted)
    scale = F.when(F.col("profile_id") == 0, F.lit(LENGTH_UNITS)).otherwise(F.lit(DANGER_UNITS))
    # Stored paths are many times as large in memory, too much to send to every task.
    routed = wanted.join(paths.hint("merge"), ["profile_id", "origin", "dest"], "left")
    return routed.select(
        F.when(F.col("profile_id") == 0, F.lit("shortest")).otherwise(F.lit("safest")).alias("profile"),
        F.col("origin").alias("origin_node"),
        F.col("dest").alias("dest_node"),
        F.col("path").isNotNull().alias("reachable"),
        F.coalesce(F.col("path"), F.array().cast("array<bigint>")).alias("path"),
        F.coalesce(F.col("cost") / scale, F.lit(0.0)).alias("cost"),
    )


def trip_routes(snapped: DataFrame, pair_routes: DataFrame) -> DataFrame:
    """One row per trip and profile; unsnapped ends are unreachable with an empty path."""
    per_trip = snapped.select(
        "trip_id", "origin_node", "dest_node", F.explode(F.array(*[F.lit(p) for p in PROFILES])).alias("profile")
    )
    joined = per_trip.join(
        pair_routes.hint("merge"),
        (per_trip["profile"] == pair_routes["profile"])
        & (per_trip["origin_node"] == pair_routes["origin_node"])
        & (per_trip["dest_node"] == pair_routes["dest_node"]),
        "left",
    )
    return joined.select(
        per_trip["trip_id"],
        per_trip["profile"],
        per_trip["origin_node"],
        per_trip["dest_node"],
        F.coalesce(pair_routes["reachable"], F.lit(False)).alias("reachable"),
        F.coalesce(pair_routes["path"], F.array().cast("array<bigint>")).alias("path"),
        F.coalesce(pair_routes["cost"], F.lit(0.0)).alias("cost"),
    )


def pair_steps(pair_routes: DataFrame, scored_edges: DataFrame) -> DataFrame:
    """One row per consecutive node pair of each pair's path, with the edge used:
    least length, then smallest key, among the parallel edges."""
    n = F.size("path")
    hops = F.when(
        n >= 2,
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.struct(
                F.element_at("path", i).alias("from_node"), F.element_at("path", i + 1).alias("to_node")
            ),
        ),
    )
    steps = pair_routes.select(*PAIR, F.posexplode(hops)).select(
        *PAIR, (F.col("pos") + 1).cast("int").alias("step"), "col.from_node", "col.to_node"
    )
    best = (
        scored_edges.select(
            F.col("edge_u").alias("from_node"),
            F.col("edge_v").alias("to_node"),
            F.struct("length_m", "edge_key", "danger_weight").alias("e"),
        )
        .groupBy("from_node", "to_node")
        .agg(F.min("e").alias("e"))
    )
    return steps.join(best, ["from_node", "to_node"]).select(
        *PAIR, "step", "from_node", "to_node", "e.edge_key", "e.length_m", "e.danger_weight"
    )


def trip_steps(routes: DataFrame, steps: DataFrame) -> DataFrame:
    """The steps of every trip's routes, from those of its pair of ends."""
    return routes.select("trip_id", *PAIR).join(steps.hint("merge"), PAIR).drop("origin_node", "dest_node").select(
        "trip_id", "profile", "step", "from_node", "to_node", "edge_key", "length_m", "danger_weight"
    )
