"""The whole run: landed requests and the road network to scored hotspots,
scored edges and a route comparison for every trip.

Stages hand over through stored tables, as a data team would schedule them:
the seven-column report CSV, clean reports, hotspot cells and scored edges are
written (overwriting an earlier run) and each next stage reads them back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.operators import cleaning, hotspots, network, requests
from pavesafe.plans.routing import route_trips
from pavesafe.sources import files
from pavesafe.sources.workspace import cut_lineage


@dataclass(frozen=True)
class RunPaths:
    """Inputs and the output folder of one run."""

    requests: str  # landed request JSON Lines files
    nodes: str
    edges: str
    trips: str
    output: str

    def out(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"


@dataclass
class RunResult:
    summary: DataFrame
    funnel: DataFrame


def run_pipeline(spark: SparkSession, paths: RunPaths, config: HazardConfig = DEFAULT) -> RunResult:
    """Run every stage and return the per-trip summary and the five-stage funnel."""
    landed = files.read_requests(spark, paths.requests)
    current = cut_lineage(requests.current_requests(landed))
    raw_requests = requests.located(current).agg(F.count(F.lit(1)).alias("raw_requests"))

    # ingest: current requests as seven-column reports, written as CSV
    files.write_reports_csv(requests.drop_incomplete(requests.map_to_reports(current, config)), paths.out("reports_csv"))

    # cleaning: typed CSV scan, rules, dedup, typing; stored as Parquet
    reports = files.read_reports_csv(spark, paths.out("reports_csv"))
    files.write_table(cleaning.clean_reports(reports, config), paths.out("clean_reports"))
    clean = files.read_table(spark, paths.out("clean_reports"))

    # hotspots from the stored clean reports
    files.write_table(hotspots.hotspots(clean, config), paths.out("hotspot_cells"))
    hot = files.read_table(spark, paths.out("hotspot_cells"))

    # edge scoring from the stored hotspots
    nodes, edges = files.read_road_network(spark, paths.nodes, paths.edges)
    files.write_table(network.score_edges(edges, nodes, hot, config), paths.out("scored_edges"))
    scored = files.read_table(spark, paths.out("scored_edges"))

    # routing for every trip
    trips = files.read_trips(spark, paths.trips)
    comparison = route_trips(trips, nodes, scored, config).comparison

    summary = comparison.select(
        "trip_id",
        raw_requests.select("raw_requests").scalar().alias("raw_requests"),
        _row_count(clean).alias("clean_reports"),
        _row_count(hot).alias("hotspot_cells"),
        _row_count(scored).alias("scored_edges"),
        "danger_reduction_pct",
        "distance_overhead_pct",
        "time_overhead_s",
    )
    cleaned = cleaning.valid_reports(reports, config).agg(F.count(F.lit(1)).alias("n"))
    funnel = pipeline_funnel(raw_requests, cleaned, clean, hot, scored)
    return RunResult(summary, funnel)


def pipeline_funnel(raw_requests: DataFrame, cleaned: DataFrame, clean: DataFrame, hot: DataFrame, scored: DataFrame):
    """Five ordered counts: raw requests, rows passing all four rules, clean
    (deduplicated) reports, hotspot cells and scored edges."""
    spark = clean.sparkSession
    row = raw_requests.select(
        F.col("raw_requests").alias("raw"),
        cleaned.select("n").scalar().alias("cleaned"),
        _row_count(clean).alias("deduplicated"),
        _row_count(hot).alias("hotspots"),
        _row_count(scored).alias("edges"),
    )
    stages = spark.createDataFrame(
        [(1, "raw"), (2, "cleaned"), (3, "deduplicated"), (4, "hotspots"), (5, "edges")], "position int, stage string"
    )
    long = row.unpivot([], ["raw", "cleaned", "deduplicated", "hotspots", "edges"], "stage", "row_count")
    return stages.join(long, "stage").select("position", "stage", F.col("row_count").cast("bigint")).orderBy("position")


def cleaning_funnel(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    """The funnel of a run over the stored tables of one folder."""
    landed = files.landed_requests(spark, folder)
    current = requests.current_requests(landed)
    raw_requests = requests.located(current).agg(F.count(F.lit(1)).alias("raw_requests"))
    reports = requests.drop_incomplete(requests.map_to_reports(current, config))
    cleaned = cleaning.valid_reports(reports, config).agg(F.count(F.lit(1)).alias("n"))
    clean = cleaning.clean_reports(reports, config)
    hot = hotspots.hotspots(clean, config)
    nodes, edges = files.read_road_network(
        spark, files.table_path(folder, "road_nodes"), files.table_path(folder, "road_edges")
    )
    scored = network.score_edges(edges, nodes, hot, config)
    return pipeline_funnel(raw_requests, cleaned, clean, hot, scored)


def requests_to_report_csv(
    spark: SparkSession, requests_path: str, out_path: str, config: HazardConfig = DEFAULT
) -> DataFrame:
    """Ingest job: landed request files -> current versions -> seven-column
    reports written as CSV with a header (overwriting); returns the written
    file read back with the report schema."""
    current = requests.current_requests(files.read_requests(spark, requests_path))
    files.write_reports_csv(requests.drop_incomplete(requests.map_to_reports(current, config)), out_path)
    return files.read_reports_csv(spark, out_path)


def _row_count(df: DataFrame):
    """The row count of ``df`` as a scalar subquery column."""
    return df.agg(F.count(F.lit(1))).scalar()
