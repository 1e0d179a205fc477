"""Best routes on a road network of any size, searched region by region.

The network is cut into regions of bounded size (:mod:`pavesafe.operators.regions`).
The edges of a region are read once, to work out its shortcuts
(:mod:`pavesafe.operators.shortcuts`); all searches go by these.
What is known of a search is a table of labels: for each profile and origin the
best known arrival at every node where a route enters a region, and at every
destination.  A round takes the regions where an arrival improved, leads all
their entries on to their borders and destinations, and offers the arrivals
beyond the border to the neighbours.  So the rounds follow the regions a route
crosses, not its edges, and a task holds one region and some of the origins.

A label is ``(cost, hops, pred)``, least first: least cost, then fewest edges,
then the smallest predecessor, which together choose the smallest node list read
backwards.  Costs are integers, so ties are exact.  An arrival that costs more than the
dearest of the origin's destinations is not followed; only a destination that no
route reaches lets a search run on through all that its origin can reach.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pavesafe.operators.regions import REGION_BITS, by_group, node_regions, regional_arcs, runs
from pavesafe.operators.shortcuts import NO_WAY, ONE_COST, Shortcuts
from pavesafe.sources.workspace import stored

# The search functions travel by value, so executors need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORIGIN_BITS = 10  # at most 1,024 neighbouring origins share a task's copy of a region's shortcuts
NEVER = 2**62  # the cost of a destination that no route has reached yet
NOWHERE = -1  # the region before an origin

GROUP = ["profile_id", "region", "bucket"]
PLACE = [*GROUP, "origin", "node", "goal"]
LABEL = ["cost", "hops", "pred", "age", "prev", "prev_region", "path"]
MARKS = (
    "profile_id tinyint, region bigint, bucket bigint, origin bigint, node bigint, goal boolean, "
    "cost bigint, hops bigint, pred bigint, age bigint, prev bigint, prev_region bigint, path array<bigint>"
)


def region_shortcuts(arcs: DataFrame) -> DataFrame:
    """The shortcuts of every profile and region, and the arcs that leave it:
    profile_id, region, shortcuts, leaving."""

    def build(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        profile, region = (int(k) for k in key)
        rows = list(zip(*(own[c].tolist() for c in ("u", "v", "w", "v_region"))))
        place = dict(zip(own["u"].tolist(), own["place"].tolist()))
        inner = [(u, v, w) for u, v, w, r in rows if r == region]
        for u, v, _ in inner:
            place.setdefault(v, place[u])  # no way leads on from v
        leaving = [row for row in rows if row[3] != region]
        packed = Shortcuts(sorted(place, key=lambda node: (place[node], node)), inner).packed()
        return pd.DataFrame({"profile_id": [profile], "region": [region], "shortcuts": [packed], "leaving": [leaving]})

    return (
        by_group(arcs, ["profile_id", "region"])
        .groupBy("profile_id", "region")
        .applyInPandas(build, "profile_id tinyint, region bigint, shortcuts binary, "
                              "leaving array<struct<u:bigint,v:bigint,w:bigint,region:bigint>>")
    )


def way_back(goal: int, least: list, entries: dict, steps: list, names: list) -> tuple[list[int], int]:
    """The nodes from the entry to ``goal``, by number, and the name of the node before ``goal``.

    Of equally good nodes before a node the smallest name counts; an entry ends the
    way if that is the one it was entered from."""
    path, before = [goal], None
    while True:
        node = path[-1]
        tight = min(((names[u], u) for u, step in steps[node] if least[u] + step == least[node]), default=None)
        key, pred = entries.get(node, (None, None))
        if key == least[node] and (tight is None or pred <= tight[0]):
            return path[::-1], pred if before is None else before
        path.append(tight[1])
        before = tight[0] if before is None else before


def region_search(age: int, to_borders: bool):
    """The function for one group of marks and the shortcuts of its region."""

    def search(key: tuple, marks: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        profile, region, bucket = (int(k) for k in key)
        ways = Shortcuts.unpacked(found["shortcuts"][0]) if len(found) else Shortcuts([], [])
        names, number, steps = list(ways.nodes), dict(ways.number), ways.before()
        inside = len(names)
        for node in set(marks["node"].tolist()) - number.keys():  # no road leads here or away within the region
            number[node] = len(names)
            names.append(node)
            steps.append([])
        leaving = [(number[a["u"]], a["v"], a["w"], a["region"]) for a in found["leaving"][0]] if to_borders and len(found) else []
        by_origin: dict[int, tuple[list, list]] = {}
        for origin, node, goal, *label in zip(*(marks[c].tolist() for c in ("origin", "node", "goal", "cost", "hops", "pred", "prev_region"))):
            by_origin.setdefault(origin, ([], []))[goal].append((number[node], *label))
        rows = []
        for origin, (entered, goals) in by_origin.items():
            # Keys count from the least entry on, so that they stay small on long routes.
            cost_0, hops_0 = (min(e[i] for e in entered) for i in (1, 2))
            if max(e[2] for e in entered) - hops_0 >= ONE_COST // 2 or (max(e[1] for e in entered) - cost_0) * ONE_COST >= NO_WAY // 2:
                raise OverflowError("arrivals in one region lie too far apart")
            entries = {n: ((cost - cost_0) * ONE_COST + hops - hops_0, pred) for n, cost, hops, pred, _ in entered}
            came_from = {e[0]: e[4] for e in entered}
            least = ways.spread([(n, k) for n, (k, _) in entries.items() if n < inside])
            least += [entries.get(n, (NO_WAY,))[0] for n in range(inside, len(names))]
            best = {}
            for u, v, w, r in leaving:
                if least[u] < NO_WAY:
                    offer = (least[u] + w * ONE_COST + 1, names[u], r)
                    if v not in best or offer < best[v]:
                        best[v] = offer
            for v, (key_there, u, r) in best.items():
                cost, hops = divmod(key_there, ONE_COST)
                rows.append((profile, r, bucket, origin, v, False, cost + cost_0, hops + hops_0, u, age, u, region, []))
            for goal in {g[0] for g in goals if least[g[0]] < NO_WAY}:
                path, before = way_back(goal, least, entries, steps, names)
                cost, hops = divmod(least[goal], ONE_COST)
                rows.append((profile, region, bucket, origin, names[goal], True, cost + cost_0, hops + hops_0, before,
                             age, entries[path[0]][1], came_from[path[0]], [names[n] for n in path]))
        return pd.DataFrame(rows, columns=PLACE + LABEL)

    return search


def search_marks(marks: DataFrame, shortcuts: DataFrame, age: int, to_borders: bool) -> DataFrame:
    """Search every region that ``marks`` names, from its entries to its goals."""
    of_group = [f"of_{c}" for c in GROUP]
    needed = (
        marks.select(*[F.col(c).alias(f"of_{c}") for c in GROUP])
        .distinct()
        .join(shortcuts, (F.col("of_profile_id") == F.col("profile_id")) & (F.col("of_region") == F.col("region")))
        .select(*of_group, "shortcuts", "leaving")
    )
    return (
        by_group(marks.select(*PLACE, "cost", "hops", "pred", "prev_region"), GROUP)
        .groupBy(*GROUP)
        .cogroup(by_group(needed, of_group).groupBy(*of_group))
        .applyInPandas(region_search(age, to_borders), MARKS)
    )


def first_marks(wanted: DataFrame, regions: DataFrame) -> DataFrame:
    """Every origin as reached at no cost and every destination as not reached."""
    origins = stored(wanted.select(F.col("origin").alias("node_id")).distinct().join(regions, "node_id"), "route-origins")
    # Few origins are dealt out to all cores, many in buckets of fixed size.
    share = origins.count() // wanted.sparkSession.sparkContext.defaultParallelism
    placed = runs(origins, ["region", "node_id"], min(ORIGIN_BITS, math.ceil(math.log2(max(1, share)))), "bucket").drop("place")
    nothing = F.array().cast("array<bigint>").alias("path")
    zero = F.lit(0).cast("bigint")
    origins = wanted.select("profile_id", F.col("origin").alias("node_id")).distinct().join(placed, "node_id").select(
        "profile_id", "region", "bucket", F.col("node_id").alias("origin"), F.col("node_id").alias("node"),
        F.lit(False).alias("goal"), zero.alias("cost"), zero.alias("hops"), F.col("node_id").alias("pred"),
        zero.alias("age"), F.col("node_id").alias("prev"), F.lit(NOWHERE).cast("bigint").alias("prev_region"), nothing,
    )
    goals = (
        wanted.join(placed.select(F.col("node_id").alias("origin"), "bucket"), "origin")
        .join(regions.withColumnRenamed("node_id", "dest"), "dest")
        .select(
            "profile_id", "region", "bucket", "origin", F.col("dest").alias("node"), F.lit(True).alias("goal"),
            F.lit(NEVER).alias("cost"), zero.alias("hops"), F.col("dest").alias("pred"), zero.alias("age"),
            F.col("dest").alias("prev"), F.lit(NOWHERE).cast("bigint").alias("prev_region"), nothing,
        )
    )
    return origins.unionByName(goals)


def merge_marks(known: DataFrame, offers: DataFrame) -> DataFrame:
    """The least label of each place, with ``active`` set in the regions where an
    arrival improved that a destination may still need.  Of equal labels the
    latest counts, since its path follows from the latest entries."""
    def rank(name: str):
        return F.struct(*[F.col(f"{name}.{c}").alias(c) for c in ("cost", "hops", "pred")])

    def labelled(marks: DataFrame, is_known: bool) -> DataFrame:
        return marks.select(*PLACE, F.struct(*LABEL).alias("label"), F.lit(is_known).alias("known"))

    best = (
        labelled(known, True)
        .unionByName(labelled(offers, False))
        .repartition("profile_id", "origin")
        .groupBy(*PLACE)
        .agg(F.min("label").alias("label"), F.min(F.when(F.col("known"), rank("label"))).alias("was"))
    )
    improved = ~F.col("goal") & (F.col("was").isNull() | (rank("label") < F.col("was")))
    search = Window.partitionBy("profile_id", "origin")
    dearest = F.max(F.when(F.col("goal"), F.col("label.cost"))).over(search)
    return (
        best.withColumn("follow", improved & (F.col("label.cost") <= dearest))
        .withColumn("active", F.max("follow").over(Window.partitionBy("profile_id", "origin", "region")))
        .select(*PLACE, "label.*", "active")
    )


@dataclass
class RoadIndex:
    """A network cut into regions with their shortcuts, ready for any number of searches."""

    regions: DataFrame
    shortcuts: DataFrame


def index_roads(graph: DataFrame, nodes: DataFrame, region_bits: int = REGION_BITS) -> RoadIndex:
    """``graph`` has one arc (profile_id, u, v, w) per node pair, with whole weights
    of at least 0.  ``nodes`` (node_id, lat, lon) must hold all its nodes."""
    regions = node_regions(nodes, region_bits)
    return RoadIndex(regions, stored(region_shortcuts(regional_arcs(graph, regions)), "region-shortcuts"))


def indexed_routes(roads: RoadIndex, wanted: DataFrame) -> DataFrame:
    """(profile_id, origin, dest, cost, hops, path) of every wanted (profile_id,
    origin, dest) that has a route."""
    return whole_paths(settled_marks(roads.shortcuts, roads.regions, wanted), roads.shortcuts)


def best_routes(graph: DataFrame, nodes: DataFrame, wanted: DataFrame, region_bits: int = REGION_BITS) -> DataFrame:
    """The routes of :func:`indexed_routes` on a network that is searched only once."""
    return indexed_routes(index_roads(graph, nodes, region_bits), wanted)


def settled_marks(shortcuts: DataFrame, regions: DataFrame, wanted: DataFrame) -> DataFrame:
    """The best arrivals of every wanted search at its destinations and wherever a
    route enters a region.  Arrivals are final up to the cost of the dearest destination."""
    with_origin = F.max(~F.col("goal")).over(Window.partitionBy("profile_id", "origin", "region"))
    first = first_marks(wanted.distinct(), regions.drop("place"))
    marks = stored(first.withColumn("active", with_origin), "route-marks")
    age = 0
    while not (active := marks.where("active")).isEmpty():
        age -= 1
        marks = stored(merge_marks(marks.drop("active"), search_marks(active, shortcuts, age, True)), "route-marks")
    return marks


def whole_paths(marks: DataFrame, shortcuts: DataFrame) -> DataFrame:
    """Extend each destination's path back over the borders it crossed, one region a round."""
    reached = marks.where(F.col("goal") & (F.col("cost") < F.lit(NEVER)))
    routes = reached.select("profile_id", "bucket", "origin", F.col("node").alias("dest"), "cost", "hops", "prev",
                            "prev_region", "path")
    entries = marks.where(~F.col("goal")).drop("active")
    crossing = F.col("prev_region") != F.lit(NOWHERE)
    while not (open_routes := routes.where(crossing)).isEmpty():
        ends = open_routes.select("profile_id", F.col("prev_region").alias("region"), "bucket", "origin",
                                  F.col("prev").alias("node")).distinct()
        goals = ends.select(
            *GROUP, "origin", "node", F.lit(True).alias("goal"), F.lit(NEVER).alias("cost"),
            F.lit(0).cast("bigint").alias("hops"), F.col("node").alias("pred"), F.lit(0).cast("bigint").alias("age"),
            F.col("node").alias("prev"), F.lit(NOWHERE).cast("bigint").alias("prev_region"),
            F.array().cast("array<bigint>").alias("path"),
        )
        here = entries.join(ends.select(*GROUP, "origin").distinct(), [*GROUP, "origin"], "left_semi")
        pieces = search_marks(here.unionByName(goals), shortcuts, 0, False).select(
            "profile_id", "origin", F.col("node").alias("open"), F.col("prev").alias("piece_prev"),
            F.col("prev_region").alias("piece_region"), F.col("path").alias("piece"),
        )
        moved = F.col("piece").isNotNull()
        routes = stored(
            routes.withColumn("open", F.when(crossing, F.col("prev")))
            .join(pieces, ["profile_id", "origin", "open"], "left")
            .select(
                "profile_id", "bucket", "origin", "dest", "cost", "hops",
                F.when(moved, F.col("piece_prev")).otherwise(F.col("prev")).alias("prev"),
                F.when(moved, F.col("piece_region")).otherwise(F.col("prev_region")).alias("prev_region"),
                F.when(moved, F.concat("piece", "path")).otherwise(F.col("path")).alias("path"),
            ),
            "route-paths",
        )
    return routes.select("profile_id", "origin", "dest", "cost", "hops", "path")
