"""Queries over trips routed on the scored road network."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.operators import detours, nearest, network, route_reports, routing
from pavesafe.operators.route_search import RoadIndex
from pavesafe.plans.network import edge_danger_scoring, hotspot_edges, road_network
from pavesafe.plans.reports import hotspot_scoring
from pavesafe.sources.files import read_trips, table_path
from pavesafe.sources.workspace import stored


@dataclass
class RoutedTrips:
    """What the route reports share.  Pairs and steps are per distinct pair of
    snapped ends and profile; routes are per trip."""

    trips: DataFrame
    snapped: DataFrame
    pairs: DataFrame
    steps: DataFrame
    config: HazardConfig

    @property
    def routes(self) -> DataFrame:
        return routing.trip_routes(self.snapped, self.pairs)

    @property
    def metrics(self) -> DataFrame:
        return route_reports.pair_metrics(self.pairs, self.steps, self.config)

    @property
    def pair_comparison(self) -> DataFrame:
        return route_reports.compare_pairs(self.metrics, self.config)

    @property
    def comparison(self) -> DataFrame:
        return route_reports.compare_routes(self.snapped, self.pair_comparison)


def route_trips(
    trips: DataFrame, nodes: DataFrame, scored: DataFrame, config: HazardConfig = DEFAULT, roads: RoadIndex | None = None
) -> RoutedTrips:
    """Snap any table of trips to the network and find both routes of every pair of ends."""
    snapped = stored(nearest.snap_trips(trips, nodes, config), "snapped-trips")
    pairs = stored(routing.route_pairs(snapped, scored, nodes, roads), "route-pairs")
    return RoutedTrips(trips, snapped, pairs, routing.pair_steps(pairs, scored), config)


def routed_trips(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> RoutedTrips:
    nodes, _ = road_network(spark, folder)
    scored = stored(edge_danger_scoring(spark, folder, config), "scored-edges")
    return route_trips(read_trips(spark, table_path(folder, "trips")), nodes, scored, config)


def trip_nearest_nodes(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    nodes, _ = road_network(spark, folder)
    return nearest.snap_trips(read_trips(spark, table_path(folder, "trips")), nodes, config)


def _profile(spark, folder, profile, config):
    return routed_trips(spark, folder, config).routes.where(F.col("profile") == F.lit(profile))


def shortest_routes(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return _profile(spark, folder, "shortest", config)


def safest_routes(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return _profile(spark, folder, "safest", config)


def route_edge_steps(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    r = routed_trips(spark, folder, config)
    return routing.trip_steps(r.routes, r.steps)


def route_geometry(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    nodes, _ = road_network(spark, folder)
    return route_reports.route_geometry(routed_trips(spark, folder, config).routes, nodes)


def route_metrics(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    r = routed_trips(spark, folder, config)
    return route_reports.route_metrics(r.routes, r.metrics)


def trip_route_comparison(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return routed_trips(spark, folder, config).comparison.select(*route_reports.COMPARISON_COLUMNS)


def unreachable_trips(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    r = routed_trips(spark, folder, config)
    return route_reports.unreachable_trips(r.trips, r.routes)


def route_hotspot_exposure(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    r = routed_trips(spark, folder, config)
    return route_reports.route_hotspot_exposure(r.routes, r.steps, hotspot_edges(spark, folder, config))


def hotspot_repair_gain(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    """Which hotspots to repair first: the trips over each and the danger its repair spares them."""
    r = routed_trips(spark, folder, config)
    hot = stored(hotspot_scoring(spark, folder, config), "hotspots")
    on_hot = network.hotspot_edges(*reversed(road_network(spark, folder)), hot, config)
    return route_reports.hotspot_repair_gain(hot, on_hot, r.snapped, r.steps, config)


def route_alternatives(
    spark: SparkSession, folder: str, config: HazardConfig = DEFAULT, budgets: tuple[int, ...] = detours.BUDGETS
) -> DataFrame:
    """Per trip the safest route within each cap on extra distance, for choosing a detour budget."""
    nodes, _ = road_network(spark, folder)
    scored = stored(edge_danger_scoring(spark, folder, config), "scored-edges")
    snapped = stored(nearest.snap_trips(read_trips(spark, table_path(folder, "trips")), nodes, config), "snapped-trips")
    return detours.trip_alternatives(snapped, scored, nodes, budgets)


def fleet_route_summary(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return route_reports.fleet_route_summary(routed_trips(spark, folder, config).comparison)


def od_route_summary(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    r = routed_trips(spark, folder, config)
    return route_reports.od_route_summary(r.snapped, r.pair_comparison)


def compare_trips(
    trips: DataFrame, nodes: DataFrame, scored: DataFrame, config: HazardConfig = DEFAULT, roads: RoadIndex | None = None
) -> DataFrame:
    """Route comparison rows for any table of trips on given scored edges.  A caller with
    many tables prepares the network once, by ``routing.road_index``."""
    return route_trips(trips, nodes, scored, config, roads).comparison.select(*route_reports.COMPARISON_COLUMNS)
