"""Profiles, distributions, samples and approximate sizing of report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavesafe import schemas
from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.functions.grid import cell_index
from pavesafe.functions.parsing import parse_report_time


def report_profile(reports: DataFrame) -> DataFrame:
    """One row: count, time range (zone-less) and bounding box, before range checks."""
    ts = parse_report_time("timestamp")
    return reports.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(ts).alias("min_timestamp"),
        F.max(ts).alias("max_timestamp"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
    )


def severity_distribution(reports: DataFrame) -> DataFrame:
    return reports.groupBy("severity").agg(F.count(F.lit(1)).alias("report_count")).orderBy("severity")


def reports_by_year(reports: DataFrame) -> DataFrame:
    year = F.year(parse_report_time("timestamp"))
    return (
        reports.select(year.alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("report_count"))
        .select(F.col("year").cast("int"), "report_count")
        .orderBy("year")
    )


def reports_by_month(clean: DataFrame) -> DataFrame:
    """Clean reports per calendar month: count, potholes, mean severity."""
    return (
        clean.where(F.col("timestamp").isNotNull())
        .select(F.trunc(F.to_date("timestamp"), "month").alias("month"), "severity", "is_pothole")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("report_count"),
            F.count_if(F.col("is_pothole")).alias("pothole_count"),
            F.avg("severity").alias("avg_severity"),
        )
        .orderBy("month")
    )


def sample_reports(reports: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, chosen by a seeded hash of each row.

    The hash depends only on the seed and the row's values, so the choice is
    the same whatever the partitioning; the limit plans as a top-k, holding
    ``n`` rows per task, never the whole table."""
    key = F.xxhash64(F.lit(config.sample_seed), *[F.col(c) for c in schemas.REPORT_COLUMNS])
    return (
        reports.withColumn("_h", key)
        .orderBy("_h", *schemas.REPORT_COLUMNS)
        .limit(config.sample_size)
        .select(*schemas.REPORT_COLUMNS)
    )


def approx_active_cells(valid: DataFrame, config: HazardConfig = DEFAULT, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct dedup cells and hotspot-grid cells."""
    dedup = F.struct(cell_index("lat", config.dedup_precision), cell_index("lon", config.dedup_precision))
    grid = F.struct(cell_index("lat", config.grid_precision), cell_index("lon", config.grid_precision))
    return valid.agg(
        F.approx_count_distinct(dedup, rsd).alias("dedup_cells"),
        F.approx_count_distinct(grid, rsd).alias("grid_cells"),
    )


def approx_score_quantiles(hot: DataFrame, quantiles=(0.1, 0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10_000):
    """Greenwald-Khanna quantiles of the danger scores (relative error 1/accuracy)."""
    qs = list(quantiles)
    est = hot.agg(F.percentile_approx("cell_danger_score", qs, accuracy)).scalar()
    spark = hot.sparkSession
    grid = spark.createDataFrame([(i, float(q)) for i, q in enumerate(qs)], "i int, quantile double")
    return grid.select("quantile", est[F.col("i")].alias("score")).orderBy("quantile")


def approx_heavy_cells(valid: DataFrame, config: HazardConfig = DEFAULT, support: float = 0.005) -> DataFrame:
    """Cells holding at least ``support`` of all valid rows.

    The per-cell counts come from one hash aggregate whose map-side combine
    folds a hot cell (a fallback location) into one row per task before the
    shuffle, so skew costs nothing; the number of cells is bounded by the area
    covered, not by the number of reports.  The counts are exact, which is
    within any error the sizing use allows; the total is a scalar subquery.
    """
    cells = valid.select(*_grid(config)).groupBy("lat_idx", "lon_idx").agg(F.count(F.lit(1)).alias("approx_count"))
    total = valid.agg(F.count(F.lit(1))).scalar()
    return cells.where(F.col("approx_count") >= F.lit(support) * total).select("lat_idx", "lon_idx", "approx_count")


def _grid(config: HazardConfig) -> list:
    return [
        cell_index("lat", config.grid_precision).alias("lat_idx"),
        cell_index("lon", config.grid_precision).alias("lon_idx"),
    ]
