"""Queries over the road network weighted by the hotspots of the damage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.operators import components, network, streets
from pavesafe.plans.reports import (
    PARSED_REPORTS_SQL,
    SCORED_CELLS_SQL,
    as_of_hotspots_sql,
    clean_reports,
    hotspot_scoring,
    hotspots_as_of,
)
from pavesafe.sources.files import read_road_network, table_path


def road_network(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_road_network(spark, table_path(folder, "road_nodes"), table_path(folder, "road_edges"))


def edge_attributes(spark: SparkSession, folder: str) -> DataFrame:
    _, edges = road_network(spark, folder)
    return network.edge_attributes(edges)


def edge_midpoints(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    nodes, edges = road_network(spark, folder)
    return network.edge_midpoints(edges, nodes, config)


def edge_danger_scoring(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    nodes, edges = road_network(spark, folder)
    return network.score_edges(edges, nodes, hotspot_scoring(spark, folder, config), config)


def network_summary(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    nodes, edges = road_network(spark, folder)
    return network.network_summary(nodes, edges, hotspot_scoring(spark, folder, config), config)


def hotspot_edges(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    nodes, edges = road_network(spark, folder)
    return network.hotspot_edges(edges, nodes, hotspot_scoring(spark, folder, config), config)


def highway_exposure(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    nodes, edges = road_network(spark, folder)
    return network.highway_exposure(edges, nodes, hotspot_scoring(spark, folder, config), config)


def street_danger_ranking(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    nodes, edges = road_network(spark, folder)
    return network.street_danger_ranking(edges, nodes, hotspot_scoring(spark, folder, config), config)


def edge_weight_changes(
    spark: SparkSession,
    folder: str,
    t1: str = "2024-01-01 00:00:00",
    t2: str = "2025-01-01 00:00:00",
    config: HazardConfig = DEFAULT,
) -> DataFrame:
    nodes, edges = road_network(spark, folder)
    before = network.score_edges(edges, nodes, hotspots_as_of(spark, folder, t1, config), config)
    after = network.score_edges(edges, nodes, hotspots_as_of(spark, folder, t2, config), config)
    return network.edge_weight_changes(before, after)


def street_repair_list(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    """Damage per street, from the clean reports nearest to it."""
    nodes, edges = road_network(spark, folder)
    return streets.street_repair_list(clean_reports(spark, folder, config), edges, nodes, config=config)


def network_components(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    nodes, _ = road_network(spark, folder)
    arcs = edge_danger_scoring(spark, folder, config).select(F.col("edge_u").alias("src"), F.col("edge_v").alias("dst"))
    return components.strongly_connected_components(nodes, arcs)


EDGE_ATTRIBUTES_SQL = """
SELECT edge_u, edge_v, edge_key, COALESCE(length_m, 0.0) AS length_m,
       COALESCE(highway[1], 'unclassified') AS highway
FROM road_edges
"""

EDGE_MIDPOINTS_SQL = """
SELECT e.edge_u, e.edge_v, e.edge_key,
       (u.lat + v.lat) / 2 AS mid_lat, (u.lon + v.lon) / 2 AS mid_lon,
       CAST(floor(((u.lat + v.lat) / 2) / 1e-3) AS BIGINT) AS lat_idx,
       CAST(floor(((u.lon + v.lon) / 2) / 1e-3) AS BIGINT) AS lon_idx
FROM road_edges e JOIN road_nodes u ON e.edge_u = u.node_id JOIN road_nodes v ON e.edge_v = v.node_id
"""

# Edges with both ends known, their midpoint cell, the hotspot score of that
# cell (null off hotspots) and the danger weight: that score or 0.05, plus 1e-9.
SCORED_EDGES_SQL = SCORED_CELLS_SQL + """,
mids AS (
  SELECT e.edge_u, e.edge_v, e.edge_key, COALESCE(e.length_m, 0.0) AS length_m,
         COALESCE(e.highway[1], 'unclassified') AS highway, e.name,
         CAST(floor(((u.lat + v.lat) / 2) / 1e-3) AS BIGINT) AS lat_idx,
         CAST(floor(((u.lon + v.lon) / 2) / 1e-3) AS BIGINT) AS lon_idx
  FROM road_edges e JOIN road_nodes u ON e.edge_u = u.node_id JOIN road_nodes v ON e.edge_v = v.node_id),
edges AS (
  SELECT m.*, s.cell_danger_score, COALESCE(s.cell_danger_score, 0.05) + 1e-9 AS danger_weight
  FROM mids m LEFT JOIN scored s ON m.lat_idx = s.lat_idx AND m.lon_idx = s.lon_idx)
"""

EDGE_DANGER_SCORING_SQL = "WITH " + SCORED_EDGES_SQL + """
SELECT edge_u, edge_v, edge_key, length_m, danger_weight, highway FROM edges
"""

HOTSPOT_EDGES_SQL = "WITH " + SCORED_EDGES_SQL + """
SELECT edge_u, edge_v, edge_key, lat_idx, lon_idx, cell_danger_score, length_m, highway
FROM edges WHERE cell_danger_score IS NOT NULL
"""

HIGHWAY_EXPOSURE_SQL = "WITH " + SCORED_EDGES_SQL + """
SELECT highway, COUNT(*) AS edge_count,
       COUNT(*) FILTER (WHERE cell_danger_score IS NOT NULL) AS hotspot_edge_count,
       SUM(length_m) AS total_length_m,
       COALESCE(SUM(length_m) FILTER (WHERE cell_danger_score IS NOT NULL), 0.0) AS hotspot_length_m,
       AVG(danger_weight) AS mean_danger_weight
FROM edges GROUP BY highway
"""

STREET_DANGER_RANKING_SQL = "WITH " + SCORED_EDGES_SQL + """
SELECT name, COUNT(*) AS edge_count,
       COUNT(*) FILTER (WHERE cell_danger_score IS NOT NULL) AS hotspot_edge_count,
       SUM(length_m) AS total_length_m, MAX(danger_weight) AS max_danger_weight
FROM edges WHERE name IS NOT NULL GROUP BY name
"""

NETWORK_SUMMARY_SQL = "WITH " + SCORED_EDGES_SQL + """
SELECT (SELECT COUNT(*) FROM road_nodes) AS node_count, COUNT(*) AS edge_count,
       COUNT(*) FILTER (WHERE cell_danger_score IS NOT NULL) AS hotspot_edges
FROM edges
"""

# Edge weights with the hotspots as of 2024-01-01 and as of 2025-01-01 (the
# defaults of ``edge_weight_changes``); edges whose weight differs.
EDGE_WEIGHT_CHANGES_SQL = "WITH " + PARSED_REPORTS_SQL + "," + as_of_hotspots_sql(
    "before", "2024-01-01 00:00:00"
) + "," + as_of_hotspots_sql("after", "2025-01-01 00:00:00") + """,
mids AS (
  SELECT e.edge_u, e.edge_v, e.edge_key,
         CAST(floor(((u.lat + v.lat) / 2) / 1e-3) AS BIGINT) AS lat_idx,
         CAST(floor(((u.lon + v.lon) / 2) / 1e-3) AS BIGINT) AS lon_idx
  FROM road_edges e JOIN road_nodes u ON e.edge_u = u.node_id JOIN road_nodes v ON e.edge_v = v.node_id),
weights AS (
  SELECT m.edge_u, m.edge_v, m.edge_key,
         COALESCE(b.cell_danger_score, 0.05) + 1e-9 AS weight_before,
         COALESCE(a.cell_danger_score, 0.05) + 1e-9 AS weight_after
  FROM mids m
  LEFT JOIN before_scored b ON m.lat_idx = b.lat_idx AND m.lon_idx = b.lon_idx
  LEFT JOIN after_scored a ON m.lat_idx = a.lat_idx AND m.lon_idx = a.lon_idx)
SELECT edge_u, edge_v, edge_key, weight_before, weight_after FROM weights WHERE weight_before <> weight_after
"""
