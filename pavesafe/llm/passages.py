"""Removal of passages that occur more than once, in one text or in several.

A passage is a window of so many words.  Each window is known by its anchor, the
stretch of words in it with the least hash, so neighbouring windows mostly share
one and equal windows have equal anchors.  A count-min sketch counts the anchors:
every partition adds up its own counters, and the sums over all partitions are
never too small.  Only windows whose anchor may occur twice are then grouped
exactly, so nothing that repeats is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.llm.frames import broadcast_if_small, map_texts, table, with_row_key
from pavesafe.llm.words import Words, mix, utf8, words
from pavesafe.sources.workspace import stored

WINDOW = 35
#: So many windows can share an anchor; on average half as many do.  One bit stands for each, so 63 is the limit.
SHARING = 24
#: Rows of the sketch and counters in a row.  Only counters in use are kept, so the sketch grows with the texts.
DEPTH, WIDTH = 2, 2**40

OCCURRENCE = "row long, anchor long, context long, first int, windows array<long>"


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def stretches(h: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` words from each word on, put together from stretches of 1, 2, 4 ... words."""
    out, at, part, size = np.zeros(len(h), np.uint64), 0, h, 1
    while size <= width:
        if width & size:
            out = mix(out * np.uint64(0x9FB21C651E98DF25) + _ahead(part, at))
            at += size
        part = mix(part * np.uint64(0xD6E8FEB86659FD93) + _ahead(part, size))
        size *= 2
    return out


def first_least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of the ``width`` values from each place on stands; of equal ones the first."""
    place, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        other = _ahead(place, step)
        place = np.where(values[other] < values[place], other, place)
        size += step
    return place


def anchored(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, Words]:
    """Windows of the texts of a batch, in runs that share an anchor.

    Per run the number of its text, its anchor, the first word of its first and its
    last window, and how far from the first the anchor is; then all words found.
    """
    found = words(*utf8(batch["text"]))
    n = np.maximum(np.diff(found.first) - width + 1, 0)
    starts = np.repeat(found.first[:-1] - np.cumsum(n) + n, n) + np.arange(n.sum())
    text = np.repeat(np.arange(len(n)), n)
    places = min(SHARING, width)
    grams = stretches(found.hash, width - places + 1)
    anchor = first_least(grams, places)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    head = np.flatnonzero(new)
    last = (np.append(head[1:], len(starts)) - 1)[: len(head)]
    return text[head], grams[anchor[head]], starts[head], starts[last], anchor[head] - starts[head], found


def _anchors(docs: DataFrame, width: int) -> DataFrame:
    def run(batch: pa.RecordBatch):
        yield pa.RecordBatch.from_pydict({"anchor": anchored(batch, width)[1].view(np.int64)})

    return map_texts(docs.select("text"), "text", run, "anchor long")


def _occurrences(docs: DataFrame, width: int) -> DataFrame:
    """Every run of windows with a common anchor.  ``context`` is a hash of all its words, ``first`` the number of its first word in the text."""

    def run(batch: pa.RecordBatch):
        text, anchor, first, last, offset, found = anchored(batch, width)
        hashes = stretches(found.hash, width)
        size = last - first + 1
        context = mix(hashes[first] * np.uint64(0x9FB21C651E98DF25) + mix(hashes[last] + (offset * 4096 + size).astype(np.uint64)))
        bounds = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(first - bounds[:-1], size) + np.arange(bounds[-1])
        yield pa.RecordBatch.from_arrays(
            [
                batch["row"].take(pa.array(text)),
                pa.array(anchor.view(np.int64)),
                pa.array(context.view(np.int64)),
                pa.array((first - found.first[text]).astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes[at].view(np.int64))),
            ],
            ["row", "anchor", "context", "first", "windows"],
        )

    return map_texts(docs, "text", run, OCCURRENCE)


def counter(line: int) -> Column:
    """The counter of an anchor in one row of the sketch."""
    return F.pmod(F.xxhash64("anchor", F.lit(line)), F.lit(WIDTH))


def sketch(anchors: DataFrame) -> DataFrame:
    """The counters above one of a count-min sketch: ``line`` and ``counter``.  Every task sums its own partition before the sums are merged."""
    counters = anchors.select(F.posexplode(F.array(*map(counter, range(DEPTH)))).alias("line", "counter"))
    return counters.groupBy("line", "counter").agg(F.count("*").alias("n")).filter("n > 1").drop("n")


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """``row``, ``first`` and ``repeats``: bit k is set if the window from word ``first + k`` on also starts elsewhere.

    ``docs`` has ``row`` and ``text``.  Windows are told apart by 128 bits of hashes.
    """
    crowded = stored(sketch(_anchors(docs, width)), "crowded-counters")
    found = _occurrences(docs, width)
    for line in range(DEPTH):
        full = crowded.filter(F.col("line") == line).select(F.col("counter").alias(f"line_{line}"))
        found = found.withColumn(f"line_{line}", counter(line)).join(broadcast_if_small(full), f"line_{line}", "left_semi").drop(f"line_{line}")
    found = stored(found, "anchored-windows")
    contexts = found.groupBy("anchor", "context").agg(F.count("*").alias("times"), F.first("windows").alias("windows"))
    contexts = stored(contexts, "window-contexts")
    # A context that occurs twice repeats whole.  One that occurs once may share windows with others of its anchor.
    mixed = contexts.groupBy("anchor").agg(F.count("*").alias("contexts"), F.min("times").alias("least")).filter("contexts > 1 and least = 1")
    single = stored(contexts.join(mixed.select("anchor"), "anchor").select("anchor", "context", "times", F.posexplode("windows").alias("at", "window")), "single-windows")
    shared = single.groupBy("anchor", "window").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    parts = single.filter("times = 1").join(shared, ["anchor", "window"]).groupBy("anchor", "context").agg(F.sum(F.expr("shiftleft(1L, at)")).alias("repeats"))
    whole = contexts.filter("times > 1").select("anchor", "context", F.expr("shiftleft(1L, size(windows)) - 1").alias("repeats"))
    return found.select("row", "anchor", "context", "first").join(whole.unionByName(parts), ["anchor", "context"]).select("row", "first", "repeats")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WINDOW) -> DataFrame:
    """Every text without the words of windows that also start anywhere else, first occurrences included.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept``, the words that are left
    with one space between them.  Windows are judged on the texts as they come.
    Texts shorter than a window lose nothing; a null text has no words.  Repeated
    rows count as texts of their own; other columns are ignored.
    """
    rows, row = with_row_key(docs, key)
    rows = rows.select(F.col(row).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    found = repeated_windows(rows.select("row", "text"), width)
    found = stored(found.groupBy("row").agg(F.collect_list("first").alias("first"), F.collect_list("repeats").alias("repeats")), "repeated-windows")

    def run(batch: pa.RecordBatch):
        n_words, n_removed, kept = [], [], []
        for value, first, repeats in zip(batch["text"], batch["first"], batch["repeats"]):
            own = (value.as_py() or "").encode().split()
            n_words.append(len(own))
            if first.is_valid:
                gone = _covered(first.values.to_numpy(), repeats.values.to_numpy(), len(own), width)
                own = [w for w, g in zip(own, gone.tolist()) if not g]
            n_removed.append(n_words[-1] - len(own))
            kept.append(b" ".join(own).decode())
        yield pa.RecordBatch.from_arrays([batch["key"], pa.array(n_words), pa.array(n_removed), pa.array(kept)], ["key", "n_words", "n_removed", "kept"])

    key_type = rows.schema["key"].dataType.simpleString()
    return map_texts(rows.join(found, "row", "left"), "text", run, f"key {key_type}, n_words long, n_removed long, kept string")


def _covered(first: np.ndarray, repeats: np.ndarray, n: int, width: int) -> np.ndarray:
    """Which of ``n`` words lie in a repeated window."""
    run, bit = np.nonzero(repeats[:, None] >> np.arange(min(SHARING, width)) & 1)
    starts = first[run] + bit
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + width, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in repeated passages, with a digest of the others."""
    found = without_repeats(table(spark, folder, "documents"))
    return found.select(F.col("key").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
