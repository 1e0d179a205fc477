"""The stages of a run as jobs of their own, for a scheduler to start one by one.

Every job reads files or the table that the stage before it stored, replaces its
own output table and returns it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.operators import cleaning, hotspots, network
from pavesafe.sources import files
from pavesafe.sources.workspace import stored


def _replaced(df: DataFrame, path: str) -> DataFrame:
    files.write_table(df, path)
    return files.read_table(df.sparkSession, path, df.schema)


def clean_report_files(spark: SparkSession, csv_path: str, out_path: str, audit_path: str,
                       config: HazardConfig = DEFAULT) -> DataFrame:
    """Clean reports from report CSV files, and beside them the number of rows
    that each rule removed.  The files are read once; the counts travel with the
    rows, so a task that runs again never counts twice."""
    groups = stored(cleaning.judged_groups(files.read_reports_csv(spark, csv_path), config), "judged-reports")
    files.write_table(cleaning.audit_of_groups(groups), audit_path)
    return _replaced(cleaning.survivors(groups), out_path)


def quarantine_report_files(spark: SparkSession, csv_path: str, out_path: str,
                            config: HazardConfig = DEFAULT) -> DataFrame:
    """The rows of report CSV files that break a rule, as they were sent."""
    return _replaced(cleaning.rejected_reports(files.read_reports_text_csv(spark, csv_path), config), out_path)


def score_hotspot_cells(spark: SparkSession, clean_path: str, out_path: str, config: HazardConfig = DEFAULT) -> DataFrame:
    """Scored hotspot cells from the stored clean reports."""
    return _replaced(hotspots.hotspots(files.read_table(spark, clean_path), config), out_path)


def score_road_edges(spark: SparkSession, nodes_path: str, edges_path: str, hotspots_path: str, out_path: str,
                     config: HazardConfig = DEFAULT) -> DataFrame:
    """Road edges with danger weights from the stored hotspot cells."""
    nodes, edges = files.read_road_network(spark, nodes_path, edges_path)
    return _replaced(network.score_edges(edges, nodes, files.read_table(spark, hotspots_path), config), out_path)


def roll_up_report_files(spark: SparkSession, csv_path: str, config: HazardConfig = DEFAULT) -> DataFrame:
    """Valid reports and their mean severity per grid cell, straight from report CSV files."""
    return hotspots.grid_rollup(cleaning.valid_reports(files.read_reports_csv(spark, csv_path), config), config)
