"""Connected groups of linked items, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavesafe.sources.workspace import stored


def connected(links: DataFrame) -> DataFrame:
    """The group of every item that has a link: ``item`` and ``group``.

    ``links`` has the long columns ``a`` and ``b``.  Each round maps every item
    to its smallest neighbour, if that is smaller than itself, and replaces the
    links by those between the images.  Groups shrink until one item of each is
    left, so the number of rounds follows the logarithm of the group size.
    """
    left = stored(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    maps: list[DataFrame] = []
    while not left.isEmpty():
        both = left.select(F.col("a").alias("item"), F.col("b").alias("other")).union(left.select("b", "a"))
        to = stored(both.groupBy("item").agg(F.min("other").alias("other")).select("item", F.least("item", "other").alias("to")), "group-map")
        maps.append(to)
        ends = left
        for end in ("a", "b"):
            ends = ends.join(to.select(F.col("item").alias(end), F.col("to").alias(f"to_{end}")), end).drop(end).withColumnRenamed(f"to_{end}", end)
        left = stored(ends.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    if not maps:
        return left.select(F.col("a").alias("item"), F.col("b").alias("group"))
    found = maps[0].select("item", F.col("to").alias("group"))
    for step in maps[1:]:
        found = found.join(step.select(F.col("item").alias("group"), "to"), "group", "left").select("item", F.coalesce("to", "group").alias("group"))
    return found
