"""Zones of neighbouring cells that stand out, so that one repair order covers one damaged area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.operators.components import strongly_connected_components
from pavesafe.operators.hotspots import cell_significance
from pavesafe.operators.regions import REGION_BITS
from pavesafe.sources.workspace import stored

MIN_Z_SCORE = 1.96  # 95% confidence
ROW = 2**32  # cell numbers go row by row


def hotspot_zones(
    cells: DataFrame, min_z_score: float = MIN_Z_SCORE, config: HazardConfig = DEFAULT, region_bits: int = REGION_BITS
) -> DataFrame:
    """One row per zone of significant ``cells`` (lat_idx, lon_idx, report_count, avg_severity)
    that a chain of touching cells links, corners included.

    A zone is named by its cell with the smallest lat_idx, then the smallest lon_idx.
    Its severity is the mean over its reports.
    """
    high = cell_significance(cells).where(F.col("z_score") >= min_z_score).select("lat_idx", "lon_idx")
    number = F.col("lat_idx") * ROW + F.col("lon_idx")
    kept = stored(cells.join(high, ["lat_idx", "lon_idx"]).withColumn("node_id", number), "significant-cells")
    around = [F.lit(i * ROW + j) for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j]
    links = kept.select(F.col("node_id").alias("src"), F.explode(F.array(*[F.col("node_id") + a for a in around])).alias("dst"))
    places = kept.select("node_id", *[(F.col(f"{axis}_idx") * config.grid_precision).alias(axis) for axis in ("lat", "lon")])
    zones = strongly_connected_components(places, links, region_bits)
    severity = F.round(F.col("avg_severity") * F.col("report_count"))  # the whole sum behind the mean
    return (
        kept.join(zones, "node_id")
        .groupBy("component_id")
        .agg(
            F.min(F.struct("lat_idx", "lon_idx")).alias("first"),
            F.count(F.lit(1)).alias("cell_count"),
            F.sum("report_count").alias("report_count"),
            F.sum(severity).alias("severity"),
        )
        .select("first.*", "cell_count", "report_count", (F.col("severity") / F.col("report_count")).alias("avg_severity"))
    )
