"""Spelling variants: words one edit apart, each led back to its common form.

The vocabulary is kept as a sorted list, where words with the same beginning stand
side by side.  A search goes down the list letter by letter with the three cells of
the edit matrix that one edit can reach.  The row for a beginning is worked out once
for all words that share it, as the common prefixes of neighbours in the list tell,
and a stretch of the list is skipped as soon as its beginning is over one edit away.

One edit leaves either the first or the last half of a word as it was.  So a word
is looked up in the stretch that begins like it, and in the list of all words
spelt backwards in the stretch that ends like it.  The lists are cut into runs of
bounded length, and a task compares one run with another.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavesafe.operators.regions import by_group, runs
from pavesafe.sources.workspace import stored

LETTERS = "a-zÀ-ÿ"
RUN_BITS = 15  # at most 32,768 words in a run
BLOCK = 4096  # words looked up at a time
_LAST = "\U0010ffff"
NEAR = pa.schema([("spelt", pa.string()), ("near", pa.int64()), ("best_n", pa.int64()), ("best_place", pa.int64()), ("best", pa.string())])


def count_words(docs: DataFrame, text: str, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` of runs of letters with A to Z in lower case, if long and frequent enough; null texts have none."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    found = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))).alias("word"))
    return found.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


class Spelt:
    """Words as code points in one array, with blanks after each so that reading past its end finds no letter."""

    def __init__(self, words: list[str]):
        self.words = words
        self.length = np.array([len(w) for w in words], np.int64)
        self.codes = np.frombuffer("".join(w + "\0\0" for w in words).encode("utf-32-le"), np.uint32)
        self.start = np.cumsum(self.length + 2) - self.length - 2

    def letter(self, word: np.ndarray, at: np.ndarray | int) -> np.ndarray:
        return self.codes[self.start[word] + np.minimum(at, self.length[word])]

    @cached_property
    def shared(self) -> np.ndarray:
        """How many letters each word has in common with the one before it."""
        out = np.zeros(len(self.words), np.int64)
        open_, at = np.arange(1, len(self.words)), 0
        while len(open_):
            own = self.letter(open_, at)
            open_ = open_[(own == self.letter(open_ - 1, at)) & (own > 0)]
            at += 1
            out[open_] = at
        return out


def search(listed: Spelt, asked: Spelt, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asked, listed) of words that are one edit apart and begin with the same ``kept`` letters."""
    begins = [w[:k] for w, k in zip(asked.words, kept)]
    low = np.array([bisect_left(listed.words, b) for b in begins], np.int64)
    high = np.array([bisect_right(listed.words, b + _LAST) for b in begins], np.int64)
    order = np.argsort(kept, kind="stable")
    order = order[low[order] < high[order]]
    # A listed word may be no more than the beginning itself.
    short = order[(listed.length[low[order]] == kept[order]) & (asked.length[order] == kept[order] + 1)]
    found = [(short, low[short])]
    word, lo, hi = (np.empty(0, np.int64) for _ in range(3))
    row = np.empty((3, 0), np.int64)
    depth = int(kept[order[0]]) if len(order) else 0
    while len(order) or len(word):
        new = order[: np.searchsorted(kept[order], depth, "right")]
        order = order[len(new) :]
        word, lo, hi = np.concatenate([word, new]), np.concatenate([lo, low[new]]), np.concatenate([hi, high[new]])
        row = np.concatenate([row, np.tile([[1], [0], [1]], len(new))], 1)
        # Where the list moves on to another beginning of depth + 1 letters.
        heads = np.flatnonzero((listed.shared <= depth) & (listed.length > depth))
        first, last = np.searchsorted(heads, lo), np.searchsorted(heads, hi)
        n = last - first
        of = np.repeat(np.arange(len(word)), n)
        at = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + first[of]
        word, lo, hi = word[of], heads[at], np.minimum(np.append(heads, len(listed.words))[at + 1], hi[of])
        letter = listed.letter(lo, depth)
        before, same, after = (row[k, of] + (letter != asked.letter(word, depth + k - 1)) for k in range(3))
        before = np.minimum(before, row[1, of] + 1)
        same = np.minimum(np.minimum(same, row[2, of] + 1), before + 1)
        row = np.stack([before, same, np.minimum(after, same + 1)])
        depth += 1
        longer = asked.length[word] - depth
        ends = np.flatnonzero((listed.length[lo] == depth) & (np.abs(longer) <= 1))
        ends = ends[row[longer[ends] + 1, ends] == 1]
        found.append((word[ends], lo[ends]))
        alive = row.min(0) <= 1
        word, lo, hi, row = word[alive], lo[alive], hi[alive], row[:, alive]
    return tuple(np.concatenate(side) for side in zip(*found))


def compare(asked: pa.Table, listed: pa.Table, backwards: bool) -> pa.Table:
    """Per asked word with near words in the list their number and the most frequent, of equally frequent ones the first by ``place``."""
    listed = listed.sort_by("spelt")
    near, n, place = Spelt(listed["spelt"].to_pylist()), listed["n"].to_numpy(), listed["place"].to_numpy()
    words, out = asked["spelt"].to_pylist(), []
    for at in range(0, len(words), BLOCK):
        part = Spelt(words[at : at + BLOCK])
        half = part.length // 2
        own, other = search(near, part, part.length - half if backwards else half)
        if backwards:
            # Words that begin alike as well were found in the list that isn't reversed.
            new = [not near.words[w].endswith(part.words[q][-half[q] :]) for q, w in zip(own.tolist(), other.tolist())]
            own, other = own[np.array(new, bool)], other[np.array(new, bool)]
        order = np.lexsort((place[other], -n[other], own))
        own, other = own[order], other[order]
        own, first, number = np.unique(own, return_index=True, return_counts=True)
        best = other[first]
        out.append(pa.table([[part.words[q] for q in own], number, n[best], place[best], [near.words[w] for w in best]], schema=NEAR))
    return pa.concat_tables(out)


def near_words(vocabulary: DataFrame, backwards: bool) -> DataFrame:
    """``word``, ``near``, ``best_n``, ``best_place`` and ``best`` of words with a near word that begins alike or, backwards, only ends alike."""
    spelt = F.reverse("word") if backwards else F.col("word")
    listed = runs(vocabulary.select(spelt.alias("spelt"), "n", "place"), ["spelt"], RUN_BITS, "run")
    heads = listed.groupBy("run").agg(F.min("spelt").alias("first")).orderBy("first").collect()  # one word per run
    numbers, firsts = [r["run"] for r in heads], [r["first"] for r in heads]

    def ask(batches):
        for batch in batches:
            rows, against = [], []
            for i, word in enumerate(batch["spelt"].to_pylist()):
                half = len(word) // 2
                begin = word[: len(word) - half if backwards else half]
                for k in range(max(0, bisect_right(firsts, begin) - 1), bisect_right(firsts, begin + _LAST)):
                    rows.append(i)
                    against.append(numbers[k])
            taken = batch.select(["spelt", "run"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(against, pa.int64())], ["spelt", "run", "against"])

    asked = stored(listed.mapInArrow(ask, "spelt string, run long, against long"), "asked-words")
    tiles = asked.select(F.col("run").alias("own"), F.col("against").alias("run")).distinct()
    lists = listed.join(tiles, "run").select("own", F.col("run").alias("other"), "spelt", "n", "place")
    found = (
        by_group(asked, ["run", "against"])
        .groupBy("run", "against")
        .cogroup(by_group(lists, ["own", "other"]).groupBy("own", "other"))
        .applyInArrow(lambda a, b: compare(a, b, backwards), "spelt string, near long, best_n long, best_place long, best string")
    )
    back = F.reverse if backwards else F.col
    return found.select(back("spelt").alias("word"), "near", "best_n", "best_place", back("best").alias("best"))


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Lead every spelling variant back to its common form.

    ``words`` has distinct ``word`` of two letters or more with their number ``n``.
    Two words are near if they differ by one inserted, deleted or replaced code
    point.  The ``form`` of a word is its most frequent near word (of equally
    frequent ones the first in code-point order) if that is at least ``ratio``
    times as frequent, else null; ``form_n`` is how often it occurs.  ``root`` is
    where forms lead to in the end, the word itself if it has none, and ``n_near``
    the number of near words.  No words give no rows.
    """
    vocabulary = stored(words.select("word", "n").orderBy("word").withColumn("place", F.monotonically_increasing_id()), "vocabulary")
    found = near_words(vocabulary, False).unionByName(near_words(vocabulary, True))
    best = F.min(F.struct((-F.col("best_n")).alias("n"), "best_place", "best")).alias("best")
    near = vocabulary.join(found.groupBy("word").agg(F.sum("near").alias("n_near"), best), "word", "left")
    common = -F.col("best.n") >= ratio * F.col("n")
    near = stored(
        near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.best")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n")),
        "near-words",
    )
    # Each form is `ratio` times as frequent as the last, so chains are short; every round halves them.
    roots = near.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        onward = stored(onward.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = onward.drop("moved")
        if onward.filter("moved").isEmpty():
            break
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
