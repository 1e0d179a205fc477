"""Near-duplicate texts: a similarity join on word shingles with MinHash banding.

Texts with the same shingles form one class from the start, so copies cost
nothing later on.  Classes meet in the buckets of their MinHash bands, and their
full shingle sets are compared there.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.llm.frames import broadcast_if_small, map_texts, table, with_row_key
from pavesafe.llm.groups import connected
from pavesafe.llm.words import mix, utf8, words
from pavesafe.sources.workspace import stored

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
#: A bucket with more sets or shingles than this is compared block by block.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 18


def banding(similarity: float, recall: float, most_hashes: int = 64) -> tuple[int, int]:
    """Bands and rows per band: the longest bands whose total stays within ``most_hashes`` and that find a pair at ``similarity`` with probability ``recall``."""
    found = (1, 1)
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > most_hashes:
            return found
        found = (bands, rows)
    return found


def shingles(column: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in order, and the bounds of the texts.

    A text of fewer words than ``width`` has one shingle of all its words.
    """
    found = words(*utf8(column))
    n = np.diff(found.first)
    h = np.concatenate([found.hash, np.zeros(width, np.uint64)])
    place = np.arange(len(found.hash))
    row = np.repeat(np.arange(len(n)), n)
    left = found.first[row + 1] - place
    grams = np.zeros(len(place), np.uint64)
    for k in range(width):
        grams = mix(grams * np.uint64(0x9FB21C651E98DF25) + np.where(left > k, h[k : k + len(place)], np.uint64(0)))
    whole = (left >= width) | (place == found.first[row])
    grams, row = grams[whole], row[whole]
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])]) if len(grams) else np.zeros(0, bool)
    return grams[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def signatures(grams: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """The band hashes of each set that isn't empty."""
    filled = first[:-1][np.diff(first) > 0]
    draws = np.random.RandomState(11).randint(1, 2**62, (bands * rows, 2), dtype=np.int64).astype(np.uint64)
    out = np.zeros((len(filled), bands), np.uint64)
    for k, (a, b) in enumerate(draws):
        least = np.minimum.reduceat((grams ^ b) * (a | np.uint64(1)), filled)
        out[:, k // rows] = mix(out[:, k // rows] + (least >> np.uint64(8)))
    return out


def _signed(docs: DataFrame, row: str, key: str, text: str, bands: int, rows: int) -> DataFrame:
    """Per text ``row``, ``key``, ``set`` (a hash of all its shingles), ``n`` shingles and band hashes; texts without words have none."""
    picked = docs.select(F.col(row).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batch: pa.RecordBatch):
        grams, first = shingles(batch["text"])
        n = np.diff(first)
        filled = np.flatnonzero(n)
        lists = pa.ListArray.from_arrays(
            pa.array((np.arange(len(filled) + 1) * bands).astype(np.int32)), pa.array(signatures(grams, first, bands, rows).ravel().view(np.int64))
        )
        batch = batch.take(pa.array(filled))
        yield pa.RecordBatch.from_arrays([batch["row"], batch["key"], pa.array(_set_hash(grams, first)), pa.array(n[filled]), lists], ["row", "key", "set", "n", "bands"])

    return map_texts(picked, "text", run, f"row long, key {picked.schema['key'].dataType.simpleString()}, set long, n long, bands array<long>")


def _set_hash(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set that isn't empty."""
    filled = first[:-1][np.diff(first) > 0]
    if not len(filled):
        return np.empty(0, np.int64)
    return mix(np.add.reduceat(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), filled)).view(np.int64)


def _sets(docs: DataFrame, wanted: DataFrame, row: str, text: str) -> DataFrame:
    """The shingle sets of the wanted rows: ``set`` and ``grams``, the sorted hashes as bytes."""
    picked = docs.select(F.col(row).alias("row"), F.col(text).alias("text")).join(broadcast_if_small(wanted.select("row")), "row")

    def run(batch: pa.RecordBatch):
        grams, first = shingles(batch["text"])
        sets = [grams[a:b].tobytes() for a, b in zip(first, first[1:]) if b > a]
        yield pa.RecordBatch.from_pydict({"set": _set_hash(grams, first), "grams": pa.array(sets, pa.binary())})

    return map_texts(picked, "text", run, "set long, grams binary")


def similar(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of the two lists have at least the Jaccard similarity, as a matrix."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    every = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    new = np.concatenate([[True], every[1:] != every[:-1]])
    number = np.cumsum(new) - 1
    shared = np.bincount(number) > 1
    keep = shared[number]
    number, owner = (np.cumsum(shared) - 1)[number[keep]], owner[keep]
    both = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for at in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(number, [at, at + width])
        held = np.zeros((len(left) + len(right), width), np.float32)
        held[owner[a:b], number[a:b] - at] = 1
        both += held[: len(left)] @ held[len(left) :].T
    return both >= similarity * (sizes[0][:, None] + sizes[1][None, :] - both) - 1e-4


def _compare(members: list[dict], similarity: float) -> list[tuple[int, int, int]]:
    """Set, linked texts and a set it hangs together with, for the members of one bucket or pair of blocks.

    A pair counts only in the first band that it shares, so no link counts twice.
    """
    low, high = members[0]["low"], members[0]["high"]
    sides = [[m for m in members if m["block"] == b] for b in (low, high)]
    if not all(sides):
        return []
    grams = [[np.frombuffer(m["grams"], np.uint64) for m in side] for side in sides]
    bands = [np.array([m["bands"] for m in side]) for side in sides]
    linked = similar(*grams, similarity)
    for k in range(members[0]["band"]):
        linked &= bands[0][:, k][:, None] != bands[1][:, k][None, :]
    if low == high:
        np.fill_diagonal(linked, False)
    copies = [np.array([m["copies"] for m in side]) for side in sides]
    ids = [np.array([m["set"] for m in side]) for side in sides]
    out = []
    for own, other, links in ((0, 1, linked), (1, 0, linked.T))[: 1 if low == high else 2]:
        for i in np.flatnonzero(links.any(1)):
            out.append((int(ids[own][i]), int(copies[other][links[i]].sum()), links[i], ids[other]))
    return _spanning(out)


def _spanning(rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> list[tuple[int, int, int]]:
    """Replace each set's partners by one set of its connected group, so that the output has one row per set."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for own, _, links, ids in rows:
        a = top(own)
        for other in ids[links].tolist():
            b = top(other)
            if a != b:
                root[max(a, b)] = min(a, b)
                a = min(a, b)
    return [(own, n, top(own)) for own, n, _, _ in rows]


def find_links(docs: DataFrame, classes: DataFrame, row: str, text: str, similarity: float) -> DataFrame:
    """Linked texts of each class of equal sets: ``set``, ``links`` and ``root``, a set of the same group."""
    banded = classes.select("set", "n", F.posexplode("bands").alias("band", "value"))
    of_members = [F.bit_xor(F.xxhash64("set", F.lit(k))).alias(f"members_{k}") for k in (0, 1)]
    buckets = banded.groupBy("band", "value").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles"), *of_members).filter("sets > 1")
    # Near copies meet in many buckets with just the same members.  A pair counts only in its first band, so the first of those is enough.
    buckets = buckets.groupBy("sets", "shingles", "members_0", "members_1").agg(F.min(F.struct("band", "value")).alias("first")).select("first.*", "sets", "shingles")
    blocks = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    buckets = stored(buckets.select("band", "value", blocks.alias("blocks")), "buckets")
    members = stored(banded.join(buckets, ["band", "value"]).select("set", "band", "value", "blocks"), "bucket-members")
    wanted = stored(classes.join(members.select("set").distinct(), "set").select("row", "set", "copies", "bands"), "candidates")
    sets = _sets(docs, wanted, row, text).join(wanted, "set")
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    spread = members.join(sets, "set").withColumn("block", block)
    # Every block meets every other block of its bucket, and itself.
    spread = spread.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.select("band", "value", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "set", "copies", "bands", "grams")
    place = ["band", "value", "low", "high"]

    def run(batches):
        held: list[dict] = []
        found: list[tuple[int, int, int]] = []

        def out():
            yield pa.RecordBatch.from_pydict({k: pa.array([f[i] for f in found], pa.int64()) for i, k in enumerate(("set", "links", "root"))})
            found.clear()

        for batch in batches:
            for at in range(0, len(batch), 256):
                for member in batch.slice(at, 256).to_pylist():
                    if held and any(member[p] != held[0][p] for p in place):
                        found.extend(_compare(held, similarity))
                        held = []
                    held.append(member)
            yield from out()
        if held:
            found.extend(_compare(held, similarity))
        yield from out()

    return spread.repartition(*place).sortWithinPartitions(*place).mapInArrow(run, "set long, links long, root long")


def classify(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[DataFrame, DataFrame, str]:
    """The class of every text, with the rows it belongs to and the name of their row key.

    The first result has ``row``, ``key``, ``class_id`` (the smallest key of all
    texts that hang together by links), ``n_links`` (other rows at least
    ``similarity`` alike) and ``first`` (true for one row of each class).  Texts
    without words are alone in their class.  Two texts whose similarity is just
    ``similarity`` are found with probability ``recall``, closer ones more surely.
    """
    docs, row = with_row_key(docs, key)
    signed = stored(_signed(docs, row, key, text, *banding(similarity, recall)), "signatures")
    classes = signed.groupBy("set", "n", "bands").agg(F.min("row").alias("row"), F.min("key").alias("key"), F.count("*").alias("copies"))
    classes = stored(classes, "classes")
    found = stored(find_links(docs, classes, row, text, similarity), "links-found")
    groups = connected(found.select(F.col("set").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("set").agg(F.sum("links").alias("links"))
    # Only classes with copies or links need anything but their own key.
    some = classes.join(links, "set", "left").filter("copies > 1 or links > 0")
    some = some.join(groups.withColumnRenamed("item", "set"), "set", "left").withColumn("group", F.coalesce("group", "set"))
    some = stored(some.select("set", "group", "row", "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "linked")
    heads = some.groupBy("group").agg(F.min("row").alias("head"), F.min("key").alias("class_id"))
    known = stored(some.select("set", "group", "n_links").join(heads, "group").select("set", "head", "class_id", "n_links"), "linked-classes")
    own = docs.select(F.col(row).alias("row"), F.col(key).alias("key"))
    linked = signed.select("row", "set").join(known, "set").drop("set")
    joined = own.join(linked, "row", "left")
    return (
        joined.select(
            "row",
            "key",
            F.when(F.col("head").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce(F.col("head") == F.col("row"), F.lit(True)).alias("first"),
        ),
        docs,
        row,
    )


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near-duplicate texts, unchanged."""
    found, rows, row = classify(docs, key, text)
    gone = stored(found.filter("not first").select(F.col("row").alias(row)), "near-duplicates")
    return rows.join(broadcast_if_small(gone), row, "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and how many documents are nearly the same."""
    found, _, _ = classify(table(spark, folder, "documents"))
    return found.select(F.col("key").alias("doc_id"), "class_id", "n_links")
