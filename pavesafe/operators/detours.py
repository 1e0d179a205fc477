"""The safest route within each of several caps on its length, for any number of trips.

A search with two costs keeps every way to a node that no other way beats in both
danger and length.  Searches backwards from the destinations
(:mod:`pavesafe.operators.route_search`) first give the least danger and the least
length still ahead of a node.  With these bounds a search drops every way that can
no longer end within a cap, or only with more danger than a route already found.

As in the other route searches a task leads a bucket of searches through one region
and hands on the ways that cross its border, so the rounds follow the regions that
routes cross.  A way is stored as its nodes read backwards.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pavesafe.operators.regions import REGION_BITS, by_group, node_regions, regional_arcs
from pavesafe.operators.route_search import NEVER, region_shortcuts, settled_marks
from pavesafe.operators.routing import DANGER_UNITS, LENGTH_UNITS
from pavesafe.sources.workspace import stored

# The search functions travel by value, so executors need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUDGETS = (0, 10, 25, 50)  # extra length allowed, in percent of the shortest route
ROAD, LENGTH_AHEAD, DANGER_AHEAD = 0, 1, 2  # what a row of a region's chart tells

SHARES = 16  # tasks that share the destinations of a bucket, since a search with two costs takes far longer

GROUP = ["region", "bucket"]
PAIR = ["origin", "dest"]
WAY = ["node", "goal", "danger", "length", "hops", "back"]
LEAST = ["shortest", "safest"]
WAYS = (
    "region bigint, bucket bigint, origin bigint, dest bigint, node bigint, goal boolean, danger bigint, "
    "length bigint, hops bigint, back array<bigint>, shortest bigint, safest bigint"
)


def two_cost_arcs(scored_edges: DataFrame) -> DataFrame:
    """(u, v, length, danger) of the shortest edge from u to v, in whole millimetres and
    units of 1e-9 danger."""
    return (
        scored_edges.where(F.col("edge_u") != F.col("edge_v"))
        .groupBy(F.col("edge_u").alias("u"), F.col("edge_v").alias("v"))
        .agg(F.min(F.struct("length_m", "edge_key", "danger_weight")).alias("e"))
        .select(
            "u", "v",
            F.round(F.col("e.length_m") * F.lit(LENGTH_UNITS)).cast("bigint").alias("length"),
            F.round(F.col("e.danger_weight") * F.lit(DANGER_UNITS)).cast("bigint").alias("danger"),
        )
    )


def least_ahead(known: list[tuple[int, int]], before: dict[int, list]) -> dict[int, int]:
    """The least cost from each node to the goal, from the (cost, node) known at some nodes."""
    least: dict[int, int] = {}
    heap = sorted(known)
    while heap:
        cost, node = heappop(heap)
        if node not in least:
            least[node] = cost
            for u, w in before.get(node, ()):
                if u not in least:
                    heappush(heap, (cost + w, u))
    return least


def lead_on(dest: int, entries: list, roads: dict, danger_ahead: dict, length_ahead: dict, least: tuple, limits: list, best: list):
    """Lead the ways of one search on through a region, least danger first.

    Yields (region or None at the destination, danger, length, hops, nodes backwards) of
    each way that reaches the destination or crosses the border.  ``limits`` are the
    allowed lengths, ascending, ``best`` the least danger known within each.
    """
    shortest, safest = least
    best, settled, heap = list(best), [], []

    def back(at: int) -> list[int]:
        nodes = []
        while at >= 0:
            node, at = settled[at]
            nodes.append(node)
        return nodes + list(entries[-1 - at][3][1:])

    for k, (danger, length, hops, nodes) in enumerate(entries):
        node = nodes[0]
        heap.append((danger + min(danger_ahead.get(node, safest), safest), length + min(length_ahead.get(node, shortest), shortest),
                     hops, nodes[1] if len(nodes) > 1 else node, node, danger, length, -1 - k))
    heapify(heap)
    least_length: dict[int, int] = {}
    while heap:
        # Ways come by danger, length, edges and node before, so an earlier way to a node wins unless it is longer.
        all_danger, all_length, hops, _, node, danger, length, before = heappop(heap)
        cap = bisect_left(limits, all_length)
        if length >= least_length.get(node, NEVER) or cap == len(limits) or all_danger > best[cap]:
            continue
        least_length[node] = length
        here = len(settled)
        settled.append((node, before))
        if node == dest:
            yield None, danger, length, hops, back(here)
            best = [min(b, danger - 1) if length <= limit else b for limit, b in zip(limits, best)]
            continue
        for v, more_length, more_danger, beyond in roads.get(node, ()):
            new_danger, new_length = danger + more_danger, length + more_length
            if beyond is not None:
                yield beyond, new_danger, new_length, hops + 1, [v, *back(here)]
            elif new_length < least_length.get(v, NEVER):
                total = new_length + min(length_ahead.get(v, shortest), shortest)
                risk = new_danger + min(danger_ahead.get(v, safest), safest)
                cap = bisect_left(limits, total)
                if cap < len(limits) and risk <= best[cap]:
                    heappush(heap, (risk, total, hops + 1, node, v, new_danger, new_length, here))


def region_search(budgets: tuple[int, ...]):
    """The function for a bucket of ways and the chart of their region."""

    def search(key: tuple, ways: pd.DataFrame, chart: pd.DataFrame) -> pd.DataFrame:
        region, bucket = (int(k) for k in key)
        roads: dict[int, list] = {}
        before: tuple[dict, dict] = ({}, {})
        ahead: dict[int, tuple[list, list]] = {}
        for kind, dest, u, v, v_region, length, danger in zip(*(chart[c].tolist() for c in CHART)):
            if kind == ROAD:
                roads.setdefault(u, []).append((v, length, danger, None if v_region == region else v_region))
                if v_region == region:
                    before[0].setdefault(v, []).append((u, length))
                    before[1].setdefault(v, []).append((u, danger))
            else:
                known = ahead.setdefault(dest, ([], []))
                known[kind == DANGER_AHEAD].append((danger if kind == DANGER_AHEAD else length, u))
        rows = []
        for dest, searches in ways.groupby("dest"):
            dest = int(dest)
            length_ahead, danger_ahead = (least_ahead(k, b) for k, b in zip(ahead.get(dest, ([], [])), before))
            for origin, own in searches.groupby("origin"):
                shortest, safest = int(own["shortest"].iloc[0]), int(own["safest"].iloc[0])
                entries = [(d, n, h, [int(x) for x in b]) for d, n, h, b in zip(*(own[c].tolist() for c in ("danger", "length", "hops", "back")))]
                limits = [(100 + b) * shortest // 100 for b in budgets]
                for beyond, danger, length, hops, back in lead_on(
                    dest, entries, roads, danger_ahead, length_ahead, (shortest, safest), limits, list(own["best"].iloc[0])
                ):
                    rows.append((region if beyond is None else beyond, bucket, int(origin), dest, back[0], beyond is None,
                                 danger, length, hops, back, shortest, safest))
        return pd.DataFrame(rows, columns=[*GROUP, *PAIR, *WAY, *LEAST])

    return search


CHART = ["kind", "dest", "u", "v", "v_region", "length", "danger"]


def merge_ways(known: DataFrame, offers: DataFrame, budgets: tuple[int, ...]) -> DataFrame:
    """The ways to each place that no other beats, with ``active`` set where a search got
    new ones in a region, and the least danger known within each cap as ``best``."""
    place = Window.partitionBy(*PAIR, "region", "node", "goal").orderBy("danger", "length", "hops", "back", "fresh")
    shorter = F.min("length").over(place.rowsBetween(Window.unboundedPreceding, -1))
    pair = Window.partitionBy(*PAIR)
    within = [F.col("goal") & (F.col("length") * 100 <= F.col("shortest") * (100 + b)) for b in budgets]
    return (
        known.withColumn("fresh", F.lit(False))
        .unionByName(offers.withColumn("fresh", F.lit(True)))
        .repartition(*PAIR)
        .withColumn("shorter", shorter)
        .where(F.col("shorter").isNull() | (F.col("length") < F.col("shorter")))
        .withColumn("best", F.array(*[F.coalesce(F.min(F.when(w, F.col("danger"))).over(pair), F.lit(NEVER)) for w in within]))
        .withColumn("active", F.max(F.col("fresh") & ~F.col("goal")).over(Window.partitionBy(*PAIR, "region")))
        .drop("fresh", "shorter")
    )


def safest_within(
    scored_edges: DataFrame, nodes: DataFrame, pairs: DataFrame, budgets: tuple[int, ...] = BUDGETS, region_bits: int = REGION_BITS
) -> DataFrame:
    """(origin, dest, budget_pct, path, length_m, total_danger) of every pair (origin, dest)
    that has a route: the safest one at most ``budget_pct`` percent longer than the shortest.

    Equally safe routes: the shortest counts, then the one with fewest edges, then the
    smallest node list read backwards.
    """
    budgets = tuple(sorted(set(budgets)))
    regions = node_regions(nodes, region_bits)
    arcs = stored(regional_arcs(two_cost_arcs(scored_edges), regions), "two-cost-arcs")
    costs = F.explode(F.array(*[F.struct(F.lit(i).cast("tinyint").alias("profile_id"), F.col(c).alias("w")) for i, c in enumerate(("length", "danger"))]))
    backwards = arcs.select(F.col("v").alias("u"), F.col("u").alias("v"), costs.alias("c")).select("u", "v", "c.*")
    shortcuts = stored(region_shortcuts(regional_arcs(backwards, regions)), "backward-shortcuts")
    wanted = pairs.select(
        F.col("dest").alias("origin"), F.col("origin").alias("dest"), F.explode(F.array(*[F.lit(i).cast("tinyint") for i in (0, 1)])).alias("profile_id")
    )
    share = F.pmod(F.xxhash64("origin"), F.lit(SHARES))  # searches go backwards, from the destination
    marks = settled_marks(shortcuts, regions, wanted).withColumn("bucket", F.col("bucket") * SHARES + share)

    def least(profile: int):
        return F.max(F.when(F.col("profile_id") == profile, F.col("cost")))

    zero = F.lit(0).cast("bigint")
    starts = (
        marks.where(F.col("goal") & (F.col("cost") < NEVER))
        .groupBy("region", "bucket", F.col("node").alias("origin"), F.col("origin").alias("dest"))
        .agg(least(0).alias("shortest"), least(1).alias("safest"))
        .select(*GROUP, *PAIR, F.col("origin").alias("node"), F.lit(False).alias("goal"), zero.alias("danger"), zero.alias("length"),
                zero.alias("hops"), F.array("origin").alias("back"), *LEAST)
    )
    is_length = F.col("profile_id") == 0
    bounds = marks.where(~F.col("goal")).select(
        *GROUP, F.when(is_length, LENGTH_AHEAD).otherwise(DANGER_AHEAD).alias("kind"), F.col("origin").alias("dest"), F.col("node").alias("u"),
        zero.alias("v"), zero.alias("v_region"), F.col("cost").alias("length"), F.col("cost").alias("danger"),
    )
    roads = arcs.select("region", F.lit(ROAD).alias("kind"), zero.alias("dest"), "u", "v", "v_region", "length", "danger")
    of_group = [f"of_{c}" for c in GROUP]
    ways = stored(merge_ways(starts.limit(0), starts, budgets), "two-cost-ways")
    while not (active := ways.where("active")).isEmpty():
        groups = active.select(*GROUP).distinct()
        chart = roads.join(groups, "region").unionByName(bounds.join(active.select(*GROUP, "dest").distinct(), [*GROUP, "dest"], "left_semi"))
        entries = active.where(~F.col("goal")).select(*GROUP, *PAIR, "danger", "length", "hops", "back", "best", *LEAST)
        chart = chart.select(*[F.col(c).alias(f"of_{c}") for c in GROUP], *CHART)
        offers = (
            by_group(entries, GROUP).groupBy(*GROUP)
            .cogroup(by_group(chart, of_group).groupBy(*of_group))
            .applyInPandas(region_search(budgets), WAYS)
        )
        ways = stored(merge_ways(ways.drop("active", "best"), offers, budgets), "two-cost-ways")
    return (
        ways.where("goal")
        .withColumn("budget_pct", F.explode(F.array(*[F.lit(b) for b in budgets])))
        .where(F.col("length") * 100 <= F.col("shortest") * (100 + F.col("budget_pct")))
        .groupBy(*PAIR, "budget_pct")
        .agg(F.min(F.struct("danger", "length", "hops", "back")).alias("r"))
        .select(*PAIR, "budget_pct", F.reverse("r.back").alias("path"), (F.col("r.length") / LENGTH_UNITS).alias("length_m"),
                (F.col("r.danger") / DANGER_UNITS).alias("total_danger"))
    )


def trip_alternatives(
    snapped: DataFrame, scored_edges: DataFrame, nodes: DataFrame, budgets: tuple[int, ...] = BUDGETS, region_bits: int = REGION_BITS
) -> DataFrame:
    """One row per trip and budget.  A trip without a route or without a snapped end is
    not reachable and has an empty path and zeros."""
    trips = snapped.select("trip_id", F.col("origin_node").alias("origin"), F.col("dest_node").alias("dest"))
    found = safest_within(scored_edges, nodes, trips.select(*PAIR).dropna().distinct(), budgets, region_bits)
    return (
        trips.withColumn("budget_pct", F.explode(F.array(*[F.lit(b) for b in sorted(set(budgets))])))
        .join(found, [*PAIR, "budget_pct"], "left")
        .select(
            "trip_id", "budget_pct", F.col("path").isNotNull().alias("reachable"),
            F.coalesce("path", F.array().cast("array<bigint>")).alias("path"),
            F.coalesce("length_m", F.lit(0.0)).alias("length_m"), F.coalesce("total_danger", F.lit(0.0)).alias("total_danger"),
        )
    )
