"""Strongly connected components of a directed road network of any size.

First every region of bounded size (:mod:`pavesafe.operators.regions`) is searched
in a task of its own.  Nodes that reach each other inside it become one part, named
by its smallest node.  Only a part that lies on a way through the region, from one
border to another, can belong to a larger component; all others are done.

The parts still open, a few per region, form a far smaller graph.  It is solved by
forward-backward colouring: every part takes the smallest id that reaches it; the
part whose own id is the colour is the root, and its component is the set of
same-coloured parts that reach the root.  Found components leave the graph and the
rest is coloured again.  Rounds follow the regions crossed, not single edges.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavesafe.operators.regions import REGION_BITS, by_group, node_regions, regional_arcs
from pavesafe.sources.workspace import cut_lineage, stored

# The search functions travel by value, so executors need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def finish_order(start, heads: dict, seen: set) -> list:
    """Nodes reached from ``start`` and not yet in ``seen``, each after all it leads to."""
    order = []
    for first in start:
        if first in seen:
            continue
        seen.add(first)
        stack = [(first, iter(heads.get(first, ())))]
        while stack:
            node, ahead = stack[-1]
            following = next((v for v in ahead if v not in seen), None)
            if following is None:
                order.append(node)
                stack.pop()
            else:
                seen.add(following)
                stack.append((following, iter(heads.get(following, ()))))
    return order


def region_parts(arcs: pd.DataFrame) -> pd.DataFrame:
    """(node_id, part, open) of the nodes in one region's arcs.  An arc without ``u``
    enters the region at ``v``; one without ``v`` leaves it at ``u``."""
    inside = arcs.dropna(subset=["u", "v"])
    heads, tails = {}, {}
    for u, v in zip(inside["u"].astype("int64").tolist(), inside["v"].astype("int64").tolist()):
        heads.setdefault(u, []).append(v)
        tails.setdefault(v, []).append(u)
    entered = arcs.loc[arcs["u"].isna(), "v"].astype("int64").tolist()
    left = arcs.loc[arcs["v"].isna(), "u"].astype("int64").tolist()
    through = set(finish_order(entered, heads, set())) & set(finish_order(left, tails, set()))
    rows, seen = [], set()
    for node in reversed(finish_order([*heads, *tails, *entered, *left], heads, set())):
        members = finish_order([node], tails, seen)
        part = min(members, default=None)
        rows += [(member, part, member in through) for member in members]
    return pd.DataFrame(rows, columns=["node_id", "part", "open"])


def parts_by_region(arcs: DataFrame) -> DataFrame:
    """(node_id, part, open) of every node that has an arc; ``arcs`` has u, v, region, v_region."""
    crossing = F.col("region") != F.col("v_region")
    nothing = F.lit(None).cast("bigint")
    borders = arcs.where(crossing).select(F.explode(F.array(
        F.struct("region", "u", nothing.alias("v")),
        F.struct(F.col("v_region").alias("region"), nothing.alias("u"), "v"),
    )).alias("end")).select("end.*").distinct()
    within = arcs.where(~crossing).select("region", "u", "v")
    return (
        by_group(within.unionByName(borders), ["region"])
        .groupBy("region")
        .applyInPandas(region_parts, "node_id bigint, part bigint, open boolean")
    )


def _keep(df: DataFrame, flag: str) -> tuple[DataFrame, int]:
    out = cut_lineage(df)
    return out, out.where(F.col(flag)).count()


def _forward_colours(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    colour, changed = _keep(nodes.select("node_id", F.col("node_id").alias("colour"), F.lit(True).alias("moved")), "moved")
    while changed:
        offers = (
            colour.where("moved")
            .join(edges, F.col("node_id") == F.col("src"))
            .groupBy(F.col("dst").alias("node_id"))
            .agg(F.min("colour").alias("offer"))
        )
        better = F.coalesce(F.col("offer") < F.col("colour"), F.lit(False))
        nxt = colour.join(offers, "node_id", "left").select(
            "node_id", F.when(better, F.col("offer")).otherwise(F.col("colour")).alias("colour"), better.alias("moved")
        )
        colour, changed = _keep(nxt, "moved")
    return colour.select("node_id", "colour")


def _backward_members(colour: DataFrame, edges: DataFrame) -> DataFrame:
    reached, grown = _keep(
        colour.where(F.col("node_id") == F.col("colour")).select("node_id", "colour", F.lit(True).alias("new")), "new"
    )
    while grown:
        preds = (
            reached.where("new")
            .select(F.col("node_id").alias("dst"), "colour")
            .join(edges, "dst")
            .select(F.col("src").alias("node_id"), "colour")
            .join(colour, ["node_id", "colour"])
            .distinct()
            .join(reached.select("node_id"), "node_id", "left_anti")
        )
        nxt = reached.select("node_id", "colour", F.lit(False).alias("new")).unionByName(
            preds.select("node_id", "colour", F.lit(True).alias("new"))
        )
        reached, grown = _keep(nxt, "new")
    return reached.select("node_id", "colour")


def coloured_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node_id, component_id) of every node of ``nodes``; ``edges`` has (src, dst)
    between them."""
    remaining, left = _keep(nodes.select("node_id", F.lit(True).alias("live")), "live")
    arcs = edges.select("src", "dst")
    out = remaining.select("node_id", F.col("node_id").alias("component_id")).limit(0)
    while left:
        colour = _forward_colours(remaining, arcs)
        members = cut_lineage(_backward_members(colour, arcs))
        out = out.unionByName(members.select("node_id", F.col("colour").alias("component_id")))
        remaining, left = _keep(remaining.join(members, "node_id", "left_anti"), "live")
        arcs = cut_lineage(
            arcs.join(remaining.select(F.col("node_id").alias("src")), "src", "left_semi").join(
                remaining.select(F.col("node_id").alias("dst")), "dst", "left_semi"
            )
        )
    return out


def strongly_connected_components(nodes: DataFrame, edges: DataFrame, region_bits: int = REGION_BITS) -> DataFrame:
    """(node_id, component_id, component_size) for every node of ``nodes``
    (node_id, lat, lon).  The component's id is its smallest node; a node without
    edges is its own.  ``edges`` (src, dst) may mention unknown nodes, which are
    ignored."""
    regions = node_regions(nodes, region_bits)
    pairs = edges.where(F.col("src") != F.col("dst")).select(F.col("src").alias("u"), F.col("dst").alias("v")).distinct()
    arcs = stored(regional_arcs(pairs, regions), "component-arcs")
    parts = stored(parts_by_region(arcs), "component-parts")
    still_open = parts.where("open")
    between = (
        arcs.join(still_open.select(F.col("node_id").alias("u"), F.col("part").alias("src")), "u")
        .join(still_open.select(F.col("node_id").alias("v"), F.col("part").alias("dst")), "v")
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
    )
    joined = coloured_components(still_open.select(F.col("part").alias("node_id")).distinct(), cut_lineage(between))
    found = (
        regions.join(parts, "node_id", "left")
        .join(joined.withColumnRenamed("node_id", "part"), "part", "left")
        .select("node_id", F.coalesce("component_id", "part", "node_id").alias("component_id"))
    )
    sizes = found.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(sizes, "component_id").select("node_id", "component_id", "component_size")
