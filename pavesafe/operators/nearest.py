"""Exact nearest road node for every point, with no distance cap.

Most points lie close to a road.  Nodes are keyed by their cell of 0.005 degrees,
and each point looks at its own cell and the eight around it.  The nearest
candidate is accepted only if it is closer than anything outside that 3x3 block can
be: the block's distance bound is the great-circle distance from the point to the
block's nearest latitude or longitude border.

The other points, however far off, go down a pyramid of boxes.  Nodes are places on
the unit sphere, in cubes that are sixteen times smaller at every level, each with the
box that its nodes fill.  The straight distances to the nearest and the farthest
corner of a box bound those to its nodes, so at every level only boxes open that can
hold the nearest node, and only nodes of the last open ones are measured.  Where few
points are left for a small network, measuring all its nodes is quicker than the pyramid.

Equal distances go to the smaller node id.  Points are deduplicated before the search,
so a hot origin shared by a large share of trips costs one search.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.functions.geo import haversine_m

CELL_DEGREES = 0.005
# Edges of the cubes on the unit sphere, from half its radius down to about 800 m
CUBES = [2.0**-k for k in (1, 5, 9, 13)]
AXES = ("x", "y", "z")
FEW_DISTANCES = 2**27  # so many are measured in less time than the pyramid takes to set up on a few cores
_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _block_bound_m(lat, lon, px, py, size: float, radius_m: float):
    """Least distance from the point to any place outside its 3x3 block."""
    inf = F.lit(float("inf"))
    south_edge = (px - 1) * F.lit(size)
    north_edge = (px + 2) * F.lit(size)
    south = F.when(south_edge <= -90.0, inf).otherwise(F.radians(lat - south_edge) * F.lit(radius_m))
    north = F.when(north_edge >= 90.0, inf).otherwise(F.radians(north_edge - lat) * F.lit(radius_m))
    if 3 * size >= 360.0:
        side = inf
    else:
        dlon = F.least(lon - (py - 1) * F.lit(size), (py + 2) * F.lit(size) - lon, F.lit(90.0))
        side = F.asin(F.least(F.lit(1.0), F.cos(F.radians(lat)) * F.sin(F.radians(dlon)))) * F.lit(radius_m)
    return F.least(south, north, side)


def close_nodes(points: DataFrame, nodes: DataFrame, radius: float, size: float = CELL_DEGREES) -> DataFrame:
    """``points`` with node_id and dist_m where the nearest node surely lies in the
    3x3 block of cells around the point, else nulls."""
    around = F.lit(round(360 / size))  # cells close up at the 180th meridian
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _OFFSETS])
    cells = nodes.select(
        "node_id",
        F.col("lat").alias("n_lat"),
        F.col("lon").alias("n_lon"),
        F.floor(F.col("lat") / F.lit(size)).alias("cx"),
        F.pmod(F.floor(F.col("lon") / F.lit(size)), around).alias("cy"),
    )
    probes = (
        points.withColumns(
            {"px": F.floor(F.col("point_lat") / F.lit(size)), "py": F.floor(F.col("point_lon") / F.lit(size))}
        )
        .withColumn("o", F.explode(offsets))
        .withColumns({"cx": F.col("px") + F.col("o.dx"), "cy": F.pmod(F.col("py") + F.col("o.dy"), around)})
    )
    dist = haversine_m(F.col("point_lat"), F.col("point_lon"), F.col("n_lat"), F.col("n_lon"), radius)
    best = (
        probes.join(cells, ["cx", "cy"], "left")
        .groupBy("point_lat", "point_lon", "px", "py")
        .agg(F.min(F.when(F.col("node_id").isNotNull(), F.struct(dist.alias("d"), F.col("node_id")))).alias("b"))
    )
    bound = _block_bound_m(F.col("point_lat"), F.col("point_lon"), F.col("px"), F.col("py"), size, radius)
    # a millimetre of slack absorbs rounding in the distance formulas
    ok = F.col("b.d") < bound - F.lit(1e-3)
    return best.select(
        "point_lat", "point_lon", F.when(ok, F.col("b.node_id")).alias("node_id"), F.when(ok, F.col("b.d")).alias("dist_m")
    )


def _on_sphere(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """``df`` with the place x, y, z of a coordinate on the unit sphere."""
    across = F.cos(F.radians(lat))
    return df.withColumns(
        {"x": across * F.cos(F.radians(lon)), "y": across * F.sin(F.radians(lon)), "z": F.sin(F.radians(lat))}
    )


def _cube(size: float, level: int) -> list:
    return [F.floor(F.col(a) / F.lit(size)).alias(f"{a}{level}") for a in AXES]


def far_nodes(points: DataFrame, nodes: DataFrame, radius: float, cubes=CUBES) -> DataFrame:
    """(point_lat, point_lon, node_id, dist_m) of the nearest node of every point,
    found by opening only boxes that can hold it."""
    placed = _on_sphere(nodes.select("node_id", "lat", "lon"), "lat", "lon")
    still = _on_sphere(points.select("point_lat", "point_lon"), "point_lat", "point_lon")
    for level, size in enumerate(cubes):
        own = [f"{a}{level}" for a in AXES]
        outer = [f"{a}{level - 1}" for a in AXES] if level else []
        boxes = (
            placed.select(*AXES, *_cube(size, level), *(_cube(cubes[level - 1], level - 1) if level else []))
            .groupBy(*own, *outer)
            .agg(*[f(a).alias(f"{a}_{end}") for a in AXES for f, end in ((F.min, "low"), (F.max, "high"))])
        )
        # The first level has fewer boxes than a sphere of radius 2 has unit cubes, however many nodes there are.
        still = still.join(boxes, outer) if level else still.join(F.broadcast(boxes), F.lit(True))
        nearer = [F.greatest(F.col(f"{a}_low") - F.col(a), F.col(a) - F.col(f"{a}_high"), F.lit(0.0)) for a in AXES]
        farther = [F.greatest(F.col(f"{a}_high") - F.col(a), F.col(a) - F.col(f"{a}_low")) for a in AXES]
        least, most = (F.sqrt(reduce(lambda p, q: p + q, [d * d for d in side])) for side in (nearer, farther))
        limit = F.min("most").over(Window.partitionBy("point_lat", "point_lon"))
        still = (
            still.select("point_lat", "point_lon", *AXES, *own, least.alias("least"), most.alias("most"))
            .withColumn("limit", limit)
            # room for rounding, some micrometres on the ground
            .where(F.col("least") <= F.col("limit") * (1 + 1e-9) + 1e-12)
            .select("point_lat", "point_lon", *AXES, *own)
        )
    last = len(cubes) - 1
    opened = placed.select("node_id", "lat", "lon", *_cube(cubes[last], last))
    dist = haversine_m(F.col("point_lat"), F.col("point_lon"), F.col("lat"), F.col("lon"), radius)
    return (
        still.drop(*AXES)
        .join(opened, [f"{a}{last}" for a in AXES])
        .groupBy("point_lat", "point_lon")
        .agg(F.min(F.struct(dist.alias("d"), F.col("node_id"))).alias("b"))
        .select("point_lat", "point_lon", "b.node_id", F.col("b.d").alias("dist_m"))
    )


def measured_nodes(points: DataFrame, nodes: DataFrame, radius: float) -> DataFrame:
    """The result of :func:`far_nodes`, from the distances of every point to every node."""
    dist = haversine_m(F.col("point_lat"), F.col("point_lon"), F.col("lat"), F.col("lon"), radius)
    return (
        points.select("point_lat", "point_lon")
        .crossJoin(nodes.select("node_id", "lat", "lon"))
        .groupBy("point_lat", "point_lon")
        .agg(F.min(F.struct(dist.alias("d"), F.col("node_id"))).alias("b"))
        .select("point_lat", "point_lon", "b.node_id", F.col("b.d").alias("dist_m"))
    )


def nearest_nodes(points: DataFrame, nodes: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """``points`` (point_lat, point_lon) -> the distinct points with node_id and
    dist_m, nulls if there are no nodes.  Points must have both coordinates."""
    radius = config.earth_radius_m
    near = close_nodes(points.select("point_lat", "point_lon").distinct(), nodes, radius).persist(StorageLevel.MEMORY_AND_DISK)
    left = near.where(F.col("node_id").isNull())
    count = left.count()
    if not count:
        return near
    rest = left.select("point_lat", "point_lon")
    search = measured_nodes if count * nodes.count() <= FEW_DISTANCES else far_nodes
    found = rest.join(search(rest, nodes, radius), ["point_lat", "point_lon"], "left")
    return near.where(F.col("node_id").isNotNull()).unionByName(found)


def snap_trips(trips: DataFrame, nodes: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Both ends of every trip snapped to their nearest node, with distances.
    An end with a missing coordinate gets nulls, and so does one that is no number."""
    ends = trips.select(F.col("origin_lat").alias("point_lat"), F.col("origin_lon").alias("point_lon")).unionByName(
        trips.select(F.col("dest_lat").alias("point_lat"), F.col("dest_lon").alias("point_lon"))
    )
    place = F.col("point_lat") + F.col("point_lon")
    ends = ends.where(place.isNotNull() & ~F.isnan(place))
    near = nearest_nodes(ends, nodes, config)
    o = near.select(
        F.col("point_lat").alias("origin_lat"),
        F.col("point_lon").alias("origin_lon"),
        F.col("node_id").alias("origin_node"),
        F.col("dist_m").alias("origin_snap_m"),
    )
    d = near.select(
        F.col("point_lat").alias("dest_lat"),
        F.col("point_lon").alias("dest_lon"),
        F.col("node_id").alias("dest_node"),
        F.col("dist_m").alias("dest_snap_m"),
    )
    return (
        trips.select("trip_id", "origin_lat", "origin_lon", "dest_lat", "dest_lon")
        .join(o, ["origin_lat", "origin_lon"], "left")
        .join(d, ["dest_lat", "dest_lon"], "left")
        .select("trip_id", "origin_node", "dest_node", "origin_snap_m", "dest_snap_m")
    )
