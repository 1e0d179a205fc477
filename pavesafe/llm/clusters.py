"""Clusters of vectors around centroids, in exact whole numbers.

Every vector keeps its distances to a few pivots.  They fix a point over the
simplex that the pivots span: the apex.  Two vectors are at least as far apart as
their apexes, and at most as far as one apex is from the mirror image of the
other.  So most centroids are ruled out on a handful of numbers, and only the rest
are compared component by component.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.llm.frames import table
from pavesafe.sources.workspace import stored

#: A pivot closer than this to the span of the others, against the largest distance, would only add rounding errors.
FLAT = 1e-3
#: Room for rounding errors in the bounds, against the distances that they come from.
SLACK = 1e-6


class Simplex:
    """The simplex that pivots span, built from the distances between them."""

    def __init__(self, pivots: np.ndarray):
        pivots = pivots.astype(np.float64)
        far = max((math.dist(a, b) for a in pivots for b in pivots), default=0.0)
        self.pivots, self.corners = pivots[:1], np.zeros((min(1, len(pivots)), 0))
        for pivot in pivots[1:]:
            apex = self.apexes(pivot[None])[0]
            if apex[-1] > FLAT * far:
                self.pivots = np.vstack([self.pivots, pivot])
                self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), apex])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector its place over the simplex: one coordinate per pivot, the last being its height."""
        squares = np.stack([((vectors - p) ** 2).sum(1) for p in self.pivots], 1)
        out = np.zeros((len(vectors), len(self.pivots)))
        for i in range(1, len(self.pivots)):
            corner = self.corners[i]
            seen = 2 * out[:, : i - 1] @ corner[: i - 1]
            out[:, i - 1] = (squares[:, 0] - squares[:, i] + corner @ corner - seen) / (2 * corner[i - 1])
        out[:, -1] = np.sqrt(np.maximum(squares[:, 0] - (out[:, :-1] ** 2).sum(1), 0))
        return out


def possible(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which centroids can be the nearest of each vector, by their apexes alone."""
    base = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(2)
    least = np.sqrt(base + (apexes[:, None, -1] - centres[None, :, -1]) ** 2)
    most = np.sqrt(base + (apexes[:, None, -1] + centres[None, :, -1]) ** 2)
    size = np.sqrt((apexes**2).sum(1)) + np.sqrt((centres**2).sum(1)).max()
    return least <= (most.min(1) + SLACK * (1 + size))[:, None]


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance; of equally near ones the first."""
    open_ = possible(apexes, simplex.apexes(centroids.astype(np.float64)))
    number, least = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, k])
        distance = ((vectors[rows] - centroid) ** 2).sum(1)
        closer = distance < least[rows]
        number[rows[closer]], least[rows[closer]] = k, distance[closer]
    return number, least


def whole_vectors(rows: DataFrame, key: str, vector: str, dims: int, scale: int) -> DataFrame:
    """``key`` and ``whole``, the components times ``scale`` rounded down, of vectors with ``dims`` finite components.

    Vectors with components so large that squared distances leave 64 bits are left out as well.
    """
    most = math.isqrt(2**62 // dims) // 2 - 1
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < most, F.lit(False)))
    return rows.filter((F.size(vector) == dims) & fits).select(F.col(key).alias("key"), whole.alias("whole"))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def cluster(
    rows: DataFrame, key: str, vector: str, order: Column, count: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024
) -> tuple[DataFrame, DataFrame]:
    """Cluster vectors by ``rounds`` rounds of k-means in whole numbers.

    Centroids start as the ``count`` vectors that come first by ``order``, equal
    ones by their components; fewer vectors make fewer centroids.  A round moves
    every centroid to the mean of its vectors, rounded down; one without vectors
    stays.  Equally near centroids: the smaller number wins.

    Returns ``key``, ``cluster`` and ``distance`` (squared) of every vector that
    ``whole_vectors`` keeps, repeated ones included, and per centroid ``cluster``,
    ``centroid``, ``size`` and ``inertia`` (the sum of its distances).  Other columns
    are ignored.  An empty table gives two empty results.
    """
    vectors = whole_vectors(rows, key, vector, dims, scale)
    first = whole_vectors(rows.select(order.alias("_order"), F.col(vector)), "_order", vector, dims, scale)
    seeds = np.array([r["whole"] for r in first.orderBy("key", "whole").limit(count).collect()], np.int64).reshape(-1, dims)
    key_type = vectors.schema["key"].dataType.simpleString()
    if not len(seeds):
        spark = rows.sparkSession
        return (
            spark.createDataFrame([], f"key {key_type}, cluster int, distance long"),
            spark.createDataFrame([], "cluster int, centroid array<long>, size long, inertia long"),
        )
    simplex = Simplex(seeds)

    def place(batches):
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch["whole"]).astype(np.float64))
            bounds = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * apexes.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(bounds, pa.array(apexes.ravel()))], ["key", "whole", "apex"])

    placed = stored(vectors.mapInArrow(place, f"key {key_type}, whole array<long>, apex array<double>"), "placed-vectors")
    centroids = seeds
    for _ in range(rounds):
        centroids = _moved(placed, centroids, simplex)

    def assign(batches):
        for batch in batches:
            number, distance = nearest(_matrix(batch["whole"]), _matrix(batch["apex"]), centroids, simplex)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(number.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    found = stored(placed.mapInArrow(assign, f"key {key_type}, cluster int, distance long"), "clustered-vectors")
    ends = rows.sparkSession.createDataFrame([(k, c.tolist()) for k, c in enumerate(centroids)], "cluster int, centroid array<long>")
    sums = found.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia"))
    return found, ends.join(sums, "cluster", "left").fillna(0, ["size", "inertia"])


def _moved(placed: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round.  Tasks send sums, so the driver gets one number per centroid and component."""

    def add(batches):
        sums, sizes = np.zeros(centroids.shape, object), np.zeros(len(centroids), object)
        for batch in batches:
            vectors = _matrix(batch["whole"])
            number, _ = nearest(vectors, _matrix(batch["apex"]), centroids, simplex)
            for k in np.unique(number):
                own = vectors[number == k]
                # Halves keep the sum of a batch within 64 bits; from there on the sums are Python numbers.
                sums[k] += ((own >> 16).sum(0).astype(object) << 16) + (own & 0xFFFF).sum(0).astype(object)
                sizes[k] += len(own)
        filled = [k for k in range(len(centroids)) if sizes[k]]
        yield pa.RecordBatch.from_pydict(
            {
                "cluster": pa.array(np.repeat(filled, centroids.shape[1]).astype(np.int32)),
                "at": pa.array(np.tile(np.arange(centroids.shape[1]), len(filled)).astype(np.int32)),
                "total": pa.array([int(v) for k in filled for v in sums[k]], pa.decimal128(38, 0)),
                "n": pa.array([int(sizes[k]) for k in filled for _ in range(centroids.shape[1])], pa.int64()),
            }
        )

    parts = placed.mapInArrow(add, "cluster int, at int, total decimal(38,0), n long")
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[r["cluster"], r["at"]] = int(r["total"]) // r["n"]
    return moved


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid and how tight the clusters are."""
    order = F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    found, centroids = cluster(table(spark, folder, "embeddings"), "vec_id", "embedding", order)
    total = centroids.agg(F.sum("inertia")).scalar()
    centroids = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return found.join(F.broadcast(centroids), "cluster").select(
        F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256"
    )
