"""Road network operators: flattened edges, midpoints and danger weights.

An edge's danger comes from the hotspot cell under its midpoint (the mean of
its two end nodes; road shape is ignored), or a base danger when that cell is
not a hotspot, plus a small epsilon so no weight is zero.  Every join here is
an equi-join on node ids or cell indices; Spark's adaptive execution broadcasts
the node table or the hotspots when they are small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.functions.grid import cell_index

EDGE_KEY = ["edge_u", "edge_v", "edge_key"]


def edge_attributes(edges: DataFrame, extra=()) -> DataFrame:
    """Missing length becomes 0; the road-class list becomes its first item,
    or ``unclassified`` when the list is null or empty."""
    return edges.select(
        *EDGE_KEY,
        F.coalesce(F.col("length_m"), F.lit(0.0)).alias("length_m"),
        F.coalesce(F.try_element_at("highway", F.lit(1)), F.lit("unclassified")).alias("highway"),
        *extra,
    )


def _located_edges(edges: DataFrame, nodes: DataFrame, config: HazardConfig, extra=()) -> DataFrame:
    """Edges whose two ends are known nodes, with attributes, midpoint and cell."""
    u = nodes.select(F.col("node_id").alias("edge_u"), F.col("lat").alias("u_lat"), F.col("lon").alias("u_lon"))
    v = nodes.select(F.col("node_id").alias("edge_v"), F.col("lat").alias("v_lat"), F.col("lon").alias("v_lon"))
    attrs = edge_attributes(edges, extra)
    mid = attrs.join(u, "edge_u").join(v, "edge_v").select(
        *EDGE_KEY,
        "length_m",
        "highway",
        *extra,
        ((F.col("u_lat") + F.col("v_lat")) / 2).alias("mid_lat"),
        ((F.col("u_lon") + F.col("v_lon")) / 2).alias("mid_lon"),
    )
    return mid.withColumns(
        {
            "lat_idx": cell_index("mid_lat", config.grid_precision),
            "lon_idx": cell_index("mid_lon", config.grid_precision),
        }
    )


def edge_midpoints(edges: DataFrame, nodes: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Midpoint and its grid cell for every edge whose two ends are known nodes."""
    return _located_edges(edges, nodes, config).select(*EDGE_KEY, "mid_lat", "mid_lon", "lat_idx", "lon_idx")


def edges_with_cells(edges: DataFrame, nodes: DataFrame, hot: DataFrame, config: HazardConfig = DEFAULT, extra=()):
    """Kept edges with attributes, midpoint cell and the cell's score (null when
    the cell is not a hotspot).  Every edge with both ends known is kept."""
    scores = hot.select("lat_idx", "lon_idx", "cell_danger_score")
    return _located_edges(edges, nodes, config, extra).join(scores, ["lat_idx", "lon_idx"], "left")


def score_edges(edges: DataFrame, nodes: DataFrame, hot: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Scored edges: hotspot score under the midpoint, else the base danger,
    plus epsilon."""
    joined = edges_with_cells(edges, nodes, hot, config)
    return joined.select(
        *EDGE_KEY,
        "length_m",
        (F.coalesce(F.col("cell_danger_score"), F.lit(config.base_danger)) + F.lit(config.epsilon)).alias(
            "danger_weight"
        ),
        "highway",
    )


def hotspot_edges(edges: DataFrame, nodes: DataFrame, hot: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Edges whose midpoint cell is a hotspot, with that cell and its score."""
    joined = edges_with_cells(edges, nodes, hot, config).where(F.col("cell_danger_score").isNotNull())
    return joined.select(*EDGE_KEY, "lat_idx", "lon_idx", "cell_danger_score", "length_m", "highway")


def network_summary(nodes: DataFrame, edges: DataFrame, hot: DataFrame, config: HazardConfig = DEFAULT):
    """One row: nodes, scored edges, and edges on a hotspot (weight before
    epsilon above the base danger)."""
    joined = edges_with_cells(edges, nodes, hot, config)
    danger = F.coalesce(F.col("cell_danger_score"), F.lit(config.base_danger))
    edge_counts = joined.agg(
        F.count(F.lit(1)).alias("edge_count"), F.count_if(danger > F.lit(config.base_danger)).alias("hotspot_edges")
    )
    node_count = nodes.agg(F.count(F.lit(1))).scalar()
    return edge_counts.select(node_count.alias("node_count"), "edge_count", "hotspot_edges")


def highway_exposure(edges: DataFrame, nodes: DataFrame, hot: DataFrame, config: HazardConfig = DEFAULT):
    """Per road class: edges, hotspot edges, total and hotspot length, mean weight."""
    joined = edges_with_cells(edges, nodes, hot, config)
    on_hot = F.col("cell_danger_score").isNotNull()
    weight = F.coalesce(F.col("cell_danger_score"), F.lit(config.base_danger)) + F.lit(config.epsilon)
    return joined.groupBy("highway").agg(
        F.count(F.lit(1)).alias("edge_count"),
        F.count_if(on_hot).alias("hotspot_edge_count"),
        F.sum("length_m").alias("total_length_m"),
        F.coalesce(F.sum(F.when(on_hot, F.col("length_m"))), F.lit(0.0)).alias("hotspot_length_m"),
        F.avg(weight).alias("mean_danger_weight"),
    )


def street_danger_ranking(edges: DataFrame, nodes: DataFrame, hot: DataFrame, config: HazardConfig = DEFAULT):
    """Per street name: edges, hotspot edges, total length, highest weight."""
    named = edges.where(F.col("name").isNotNull())
    joined = edges_with_cells(named, nodes, hot, config, extra=("name",))
    on_hot = F.col("cell_danger_score").isNotNull()
    weight = F.coalesce(F.col("cell_danger_score"), F.lit(config.base_danger)) + F.lit(config.epsilon)
    return joined.groupBy("name").agg(
        F.count(F.lit(1)).alias("edge_count"),
        F.count_if(on_hot).alias("hotspot_edge_count"),
        F.sum("length_m").alias("total_length_m"),
        F.max(weight).alias("max_danger_weight"),
    )


def edge_weight_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Edges whose danger weight differs between two scorings of the network."""
    b = before.select(*EDGE_KEY, F.col("danger_weight").alias("weight_before"))
    a = after.select(*EDGE_KEY, F.col("danger_weight").alias("weight_after"))
    return b.join(a, EDGE_KEY).where(F.col("weight_before") != F.col("weight_after"))
