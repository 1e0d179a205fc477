"""Cut a road network into regions of bounded size.

Nodes are sorted along a curve that keeps near places together (the bits of
latitude and longitude taken in turn) and cut into runs of equal length, so a
dense city gets many small regions and a desert few large ones.  No region holds
more than ``2**bits`` nodes, whatever the size of the network.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pavesafe.sources.workspace import stored

# At most 8,192 nodes: one region and its edges fit easily into one task
REGION_BITS = 13
_STEPS = 20  # halvings of the globe per axis, down to about 40 m


def place_on_curve(lat: str, lon: str) -> Column:
    """Position of a point on the curve; unknown coordinates count as zero."""

    def spread(column: str, span: float, offset: int) -> Column:
        share = (F.coalesce(F.nanvl(F.col(column), F.lit(0.0)), F.lit(0.0)) + span / 2) / span
        whole = F.floor(share * F.lit(float(2**_STEPS))).cast("bigint")
        bits = [F.shiftleft(F.shiftright(whole, i).bitwiseAND(F.lit(1)), 2 * i + offset) for i in range(_STEPS)]
        return reduce(lambda a, b: a + b, bits)

    return spread(lat, 180.0, 1) + spread(lon, 360.0, 0)


def runs(df: DataFrame, order: list, bits: int, name: str) -> DataFrame:
    """``df`` sorted by ``order`` with the number of its run of at most
    ``2**bits`` rows.  The numbers depend on the sort's partitions, so the result
    is stored once and read back."""
    numbered = df.orderBy(*order).withColumn(name, F.shiftright(F.monotonically_increasing_id(), bits))
    return stored(numbered, f"{name}-runs")


def node_regions(nodes: DataFrame, bits: int = REGION_BITS) -> DataFrame:
    """(node_id, region, place) of every node, ``place`` being its position on the
    curve; a repeated node counts once."""
    places = (
        nodes.where(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(F.min("lat").alias("lat"), F.min("lon").alias("lon"))
        .select("node_id", place_on_curve("lat", "lon").alias("place"))
    )
    return runs(places, ["place", "node_id"], bits, "region").select("node_id", "region", "place")


def regional_arcs(arcs: DataFrame, regions: DataFrame) -> DataFrame:
    """``arcs`` (u, v and more) with the regions of both ends, as region and v_region,
    and the place of u."""
    return arcs.join(regions.withColumnRenamed("node_id", "u"), "u").join(
        regions.select(F.col("node_id").alias("v"), F.col("region").alias("v_region")), "v"
    )


def by_group(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` dealt out by ``keys`` for work that costs far more than its rows
    weigh.  The number of partitions is explicit, since adaptive execution would
    fold such small input into a few tasks."""
    spark = df.sparkSession
    parts = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, *keys)
