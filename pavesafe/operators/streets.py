"""Nearest street for each damage report, and the damage summed up per street.

A street is the straight line between two joined nodes.  It is entered in every grid
cell from which it can be within reach, band of latitude by band, so a long street
fills the cells along its line and not its whole bounding box.  A report then meets
only the streets of its own cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pavesafe.config import DEFAULT, HazardConfig

REACH_M = 100.0
TIE_M = 0.001
CELL = 0.001  # degrees; divides 360, so that cells close up at the 180th meridian


def streets(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row for each pair of different known nodes with an edge between them, in
    either direction: node_a (the smaller), node_b, name and the ends' coordinates."""
    pairs = (
        edges.where(F.col("edge_u") != F.col("edge_v"))
        .groupBy(F.least("edge_u", "edge_v").alias("node_a"), F.greatest("edge_u", "edge_v").alias("node_b"))
        .agg(F.min("name").alias("name"))
    )
    for end in "ab":
        pairs = pairs.join(
            nodes.select(F.col("node_id").alias(f"node_{end}"), F.col("lat").alias(f"lat_{end}"), F.col("lon").alias(f"lon_{end}")),
            f"node_{end}",
        )
    return pairs


def _short_way(degrees: Column) -> Column:
    """A difference of longitudes, between -180 and 180."""
    return F.pmod(degrees + 180.0, F.lit(360.0)) - 180.0


def street_cells(lines: DataFrame, reach_m: float, config: HazardConfig = DEFAULT) -> DataFrame:
    """``lines`` once for every cell (row, column) that holds a point within ``reach_m``."""
    pad = F.degrees(F.lit((reach_m + 10 * TIE_M) / config.earth_radius_m))
    ends = lines.withColumn("to_lon", F.col("lon_a") + _short_way(F.col("lon_b") - F.col("lon_a")))
    low, high = F.least("lat_a", "lat_b"), F.greatest("lat_a", "lat_b")
    bands = ends.withColumn("row", F.explode(F.sequence(F.floor((low - pad) / CELL), F.floor((high + pad) / CELL))))
    south, north = F.col("row") * CELL - pad, (F.col("row") + 1) * CELL + pad
    rise = F.col("lat_b") - F.col("lat_a")

    def lon_at(lat: Column) -> Column:
        """Where the line crosses a latitude, or its end if it does not get there."""
        share = F.when(rise != 0, (F.greatest(F.least(lat, high), low) - F.col("lat_a")) / rise)
        return F.col("lon_a") + share * (F.col("to_lon") - F.col("lon_a"))

    first, last = (F.coalesce(lon_at(lat), F.col(end)) for lat, end in ((south, "lon_a"), (north, "to_lon")))
    widest = F.cos(F.radians(F.least(F.greatest(F.abs(south), F.abs(north)), F.lit(89.9))))
    wide = F.least(pad / widest, F.lit(180.0))
    columns = F.sequence(F.floor((F.least(first, last) - wide) / CELL), F.floor((F.greatest(first, last) + wide) / CELL))
    around = F.lit(round(360 / CELL))
    return bands.withColumn("column", F.explode(F.array_distinct(F.transform(columns, lambda c: F.pmod(c, around))))).drop("to_lon")


def nearest_streets(points: DataFrame, lines: DataFrame, reach_m: float = REACH_M, config: HazardConfig = DEFAULT) -> DataFrame:
    """(lat, lon, node_a, node_b) of every distinct point with a street within ``reach_m``.

    Distances are taken on a flat map around the point.  Streets within a millimetre
    of the least distance tie; the smallest node_a, then node_b wins.
    """
    around = F.lit(round(360 / CELL))
    placed = points.select("lat", "lon").distinct().withColumns(
        {"row": F.floor(F.col("lat") / CELL), "column": F.pmod(F.floor(F.col("lon") / CELL), around)}
    )
    met = placed.join(street_cells(lines, reach_m, config), ["row", "column"])

    def east(lon: str) -> Column:
        return F.radians(_short_way(F.col(lon) - F.col("lon"))) * F.cos(F.radians("lat")) * config.earth_radius_m

    def north(lat: str) -> Column:
        return F.radians(F.col(lat) - F.col("lat")) * config.earth_radius_m

    met = met.select("lat", "lon", "node_a", "node_b", east("lon_a").alias("xa"), north("lat_a").alias("ya"), east("lon_b").alias("xb"), north("lat_b").alias("yb"))
    dx, dy = F.col("xb") - F.col("xa"), F.col("yb") - F.col("ya")
    along = F.coalesce(F.try_divide(-(F.col("xa") * dx + F.col("ya") * dy), dx * dx + dy * dy), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    distance = F.hypot(F.col("xa") + along * dx, F.col("ya") + along * dy)
    return (
        met.select("lat", "lon", "node_a", "node_b", distance.alias("m"))
        .withColumn("least", F.min("m").over(Window.partitionBy("lat", "lon")))
        .where((F.col("least") <= reach_m) & (F.col("m") <= F.col("least") + TIE_M))
        .groupBy("lat", "lon")
        .agg(F.min(F.struct("node_a", "node_b")).alias("street"))
        .select("lat", "lon", "street.*")
    )


def street_repair_list(
    clean: DataFrame, edges: DataFrame, nodes: DataFrame, reach_m: float = REACH_M, config: HazardConfig = DEFAULT
) -> DataFrame:
    """Damage per street: reports, potholes and severity of the clean reports nearest
    to it.  Reports without a street in reach share a row with null nodes and name."""
    lines = streets(edges, nodes)
    per_street = (
        clean.join(nearest_streets(clean, lines, reach_m, config), ["lat", "lon"], "left")
        .groupBy("node_a", "node_b")
        .agg(
            F.count(F.lit(1)).alias("report_count"),
            F.count_if("is_pothole").alias("pothole_count"),
            F.max("severity").alias("max_severity"),
            F.avg("severity").alias("avg_severity"),
        )
    )
    return per_street.join(lines.select("node_a", "node_b", "name"), ["node_a", "node_b"], "left").select(
        "node_a", "node_b", "name", "report_count", "pothole_count", "max_severity", "avg_severity"
    )
