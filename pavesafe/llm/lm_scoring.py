"""Language-model scores from a log-frequency Bloom filter.

Every word and word pair of the training corpus goes into a Bloom filter with its
count on a logarithmic scale: a count of level q is stored as the q items (gram,
1) to (gram, q), so repeated membership probes read it back.  The filter is split
by gram hash into shards, whose number grows with the corpus and whose size
doesn't.  Texts are scored in chunks: each chunk asks every shard for its grams
at once, so no worker ever holds more than one shard.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.llm.frames import fold_of, table
from pavesafe.llm.words import LOWER, Words, mix, per_row, slices, utf8, words
from pavesafe.sources.workspace import stored

#: Text that is scored together, and training text per shard of the filter.
PART_BYTES = 4 << 20
#: Small corpora are split too, so that all cores have work.
LEAST_PARTS = 64
BITS_PER_ITEM = 12
PROBES = 4
#: Growth of the count from one level to the next.
STEP = 1.5
#: Stands for the end of a text, which counts as a token.
END = np.uint64(1)
#: Bytes of a pair's hash that are sent to its shard.
PAIR_BYTES = 5
#: Tokens that a task gathers before it passes their counts on.
_HELD = 1 << 21


class GramFilter(NamedTuple):
    """A Bloom filter over (gram, level) items."""

    bits: np.ndarray
    levels: int

    @staticmethod
    def build(grams: np.ndarray, levels: np.ndarray) -> GramFilter:
        size = 1 << max(10, math.ceil(math.log2(max(1, int(levels.sum())) * BITS_PER_ITEM)))
        bits, top = np.zeros(size, bool), int(levels.max(initial=0))
        for level in range(1, top + 1):
            hashes = _item(grams[levels >= level], level)
            for k in range(PROBES):
                bits[_place(hashes, k, size)] = True
        return GramFilter(np.packbits(bits, bitorder="little"), top)

    def level(self, grams: np.ndarray) -> np.ndarray:
        """How many successive levels of each gram the filter holds; 0 for grams that it doesn't know."""
        out, left = np.zeros(len(grams), np.int64), np.arange(len(grams))
        for level in range(1, self.levels + 1):
            hashes = _item(grams[left], level)
            for k in range(PROBES):
                place = _place(hashes, k, len(self.bits) * 8)
                hit = (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
                left, hashes = left[hit], hashes[hit]
            out[left] = level
        return out


def _item(grams: np.ndarray, level: int) -> np.ndarray:
    return mix(grams ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))


def _place(hashes: np.ndarray, probe: int, size: int) -> np.ndarray:
    stride = (hashes >> np.uint64(32)) | np.uint64(1)
    return ((hashes + np.uint64(probe) * stride) & np.uint64(size - 1)).astype(np.int64)


class LanguageModel(NamedTuple):
    tokens: int  #: tokens of the training texts
    distinct: int  #: distinct tokens
    shards: int  #: parts of the filter
    followers: float  #: distinct tokens that follow a distinct token, on average


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """Hashes of the tokens of all rows, each row's words and then its end; bounds of the rows."""
    found = words(*utf8(column), fold=LOWER)
    first = found.first + np.arange(len(found.first))
    return np.insert(found.hash, found.first[1:], END), first, found


def _before(tokens: np.ndarray, first: np.ndarray, end: int | np.uint64 = END) -> np.ndarray:
    """The token before each one; texts begin after an end."""
    out = np.roll(tokens, 1)
    out[first[:-1]] = end
    return out


def pair(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + token)


def _packed(pairs: np.ndarray) -> bytes:
    """The last 40 bits of each pair's hash, enough to tell apart the pairs of one shard."""
    return pairs.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PAIR_BYTES].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // PAIR_BYTES, 8), np.uint8)
    out[:, :PAIR_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, PAIR_BYTES)
    return out.view("<u8").ravel()


def _parts(docs: DataFrame, text: str) -> int:
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(LEAST_PARTS, math.ceil(size / PART_BYTES))


def _split(grams: np.ndarray, shards: int) -> list[np.ndarray]:
    """For each shard the places of its grams."""
    shard = ((grams >> np.uint64(24)) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    return np.split(order, np.searchsorted(shard[order], np.arange(1, shards)))


def _filled(rows):
    """Only the rows of shards that get a word or a pair, so that rows grow in proportion to the texts."""
    return rows.filter(pc.greater(pc.add(pc.binary_length(rows["word"]), pc.binary_length(rows["pair"])), 0))


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _added(gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in order, and the sums of their counts."""
    order = np.argsort(gram)
    gram, n = gram[order], n[order]
    starts = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])[: len(gram)])
    return gram[starts], np.add.reduceat(n, starts) if len(gram) else n


def _levels(n: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(n) / math.log(STEP)).astype(np.int64)


def _expected(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for."""
    return np.where(level > 0, STEP ** (level - 0.5), 0)


def fit(docs: DataFrame, text: str = "text") -> tuple[LanguageModel, DataFrame]:
    """The model of all texts, and the table of its shards: exact word counts, and the filter of all words and pairs."""
    shards = _parts(docs, text)

    def counted(tokens: list[np.ndarray], pairs: list[np.ndarray]) -> pa.RecordBatch:
        out = {"shard": pa.array(range(shards), pa.int32())}
        for name, grams, pack in (("word", tokens, np.ndarray.tobytes), ("pair", pairs, _packed)):
            gram, n = np.unique(np.concatenate(grams), return_counts=True)
            places = _split(gram, shards)
            out[name] = pa.array([pack(gram[at]) for at in places], pa.binary())
            out[f"{name}_n"] = pa.array([n[at].astype(np.int32).tobytes() for at in places], pa.binary())
        return _filled(pa.RecordBatch.from_pydict(out))

    def count(batches):
        tokens, pairs = [], []
        for batch in batches:
            for part in slices(batch, "text"):
                token, first, _ = _tokens(part["text"])
                tokens.append(token)
                pairs.append(pair(_before(token, first), token))
                if sum(map(len, tokens)) >= _HELD:
                    yield counted(tokens, pairs)
                    tokens, pairs = [], []
        if tokens:
            yield counted(tokens, pairs)

    def build(rows: pa.Table) -> pa.Table:
        word, n = _added(_joined(rows["word"], np.uint64), _joined(rows["word_n"], np.int32).astype(np.int64))
        couple, together = _added(_unpacked(b"".join(rows["pair"].to_pylist())), _joined(rows["pair_n"], np.int32).astype(np.int64))
        grams = GramFilter.build(np.concatenate([word, couple]), _levels(np.concatenate([n, together])))
        values = [rows["shard"][0].as_py(), word.tobytes(), n.tobytes(), grams.bits.tobytes(), grams.levels, int(n.sum()), len(word), len(couple)]
        return pa.table([pa.array([v], t) for v, t in zip(values, [pa.int32(), *[pa.binary()] * 3, pa.int32(), *[pa.int64()] * 3])], names)

    names = ["shard", "word", "n", "bits", "levels", "tokens", "distinct", "pairs"]
    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "shard int, word binary, word_n binary, pair binary, pair_n binary")
    built = counts.groupBy("shard").applyInArrow(build, "shard int, word binary, n binary, bits binary, levels int, tokens long, distinct long, pairs long")
    built = stored(built, "language-model")
    tokens, distinct, pairs = (x or 0 for x in built.agg(F.sum("tokens"), F.sum("distinct"), F.sum("pairs")).first())
    return LanguageModel(tokens, distinct, shards, max(1, pairs) / max(1, distinct)), built.select("shard", "word", "n", "bits", "levels")


def log_probability(model: LanguageModel, token: np.ndarray, before: np.ndarray, couple: np.ndarray) -> np.ndarray:
    """The log10 probability of tokens from the levels of each, of the one before and of both as a pair.

    What follows a rare token is taken from the frequencies of single tokens
    rather than from the few pairs that the token begins.
    """
    alone = (_expected(token) + 0.5) / (model.tokens + 0.5 * (model.distinct + 1))
    before = _expected(before)
    both = np.minimum(_expected(couple), before)
    return np.log10(np.minimum((both + model.followers * alone) / (before + model.followers), 1))


def score(docs: DataFrame, model: LanguageModel, shards: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``base_score`` is the log10 probability of the text's tokens by their exact
    smoothed counts, ``score`` that of the model.  Null and empty texts consist
    of their end alone.
    """
    chunks = _parts(docs, text)
    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")
    # Chunks follow from the rows' values, so that both passes over the texts see the same ones.
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64(*rows.columns), F.lit(chunks)).cast("int"))
    # Far more text than the model has learned from comes to each shard in several groups.
    groups = math.ceil(chunks / (4 * model.shards))
    scale = math.log10(model.tokens + 0.5 * (model.distinct + 1))

    def grams(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        token, first, _ = _tokens(pa.concat_arrays([c.cast(pa.large_string()) for c in part["_text"].chunks]))
        return token, pair(_before(token, first), token), first

    def ask(part: pa.Table) -> pa.Table:
        token, couple, _ = grams(part)
        chunk = part["_chunk"][0].as_py()
        sent = ((np.unique(token), np.ndarray.tobytes), (np.unique(couple), _packed))
        blobs = [pa.array([pack(g[at]) for at in _split(g, model.shards)], pa.binary()) for g, pack in sent]
        numbers = [pa.array([x] * model.shards, pa.int32()) for x in (chunk, chunk % groups)]
        return _filled(pa.table([*numbers, pa.array(range(model.shards), pa.int32()), *blobs], ["_chunk", "part", "shard", "word", "pair"]))

    def answer(asked: pa.Table, shard: pa.Table) -> pa.Table:
        held = [shard[c][0].as_py() if len(shard) else b"" for c in ("word", "n", "bits")]
        known, n = np.frombuffer(held[0], np.uint64), np.append(np.frombuffer(held[1], np.int64), 0)
        filled = GramFilter(np.frombuffer(held[2], np.uint8), shard["levels"][0].as_py() if len(shard) else 0)
        counts, levels = [], []
        for word, couple in zip(asked["word"].to_pylist(), asked["pair"].to_pylist()):
            word, couple = np.frombuffer(word, np.uint64), _unpacked(couple)
            at = np.searchsorted(known, word)
            found = np.append(known, np.uint64(0))[at] == word
            counts.append(np.where(found, n[at], 0).tobytes())
            levels.append(filled.level(np.concatenate([word, couple])).astype(np.uint8).tobytes())
        return pa.table([asked["_chunk"], asked["shard"], pa.array(counts, pa.binary()), pa.array(levels, pa.binary())], ["_chunk", "shard", "n", "levels"])

    def finish(part: pa.Table, answers: pa.Table) -> pa.Table:
        token, couple, first = grams(part)
        word, pairs = np.unique(token), np.unique(couple)
        n, level, together = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64), np.zeros(len(pairs), np.int64)
        word_places, pair_places = _split(word, model.shards), _split(pairs, model.shards)
        for shard, counts, levels in zip(*(answers[c].to_pylist() for c in ("shard", "n", "levels"))):
            at, levels = word_places[shard], np.frombuffer(levels, np.uint8)
            n[at], level[at], together[pair_places[shard]] = np.frombuffer(counts, np.int64), levels[: len(at)], levels[len(at) :]
        at = np.searchsorted(word, token)
        before = _before(at, first, np.searchsorted(word, END))
        own = log_probability(model, level[at], level[before], together[np.searchsorted(pairs, couple)])
        known, base = per_row(n[at] > 0, first).astype(np.int64), per_row(np.log10(n + 0.5)[at] - scale, first)
        return pa.table([*(part[c] for c in keep), *map(pa.array, (np.diff(first), known, base, per_row(own, first)))], [*keep, "n_tokens", "n_known", "base_score", "score"])

    asked = rows.groupBy("_chunk").applyInArrow(ask, "_chunk int, part int, shard int, word binary, pair binary")
    shards = shards.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    answers = asked.groupBy("shard", "part").cogroup(shards.groupBy("shard", "part")).applyInArrow(answer, "_chunk int, shard int, n binary, levels binary")
    scored = rows.groupBy("_chunk").cogroup(answers.groupBy("_chunk"))
    return scored.applyInArrow(finish, f"{schema}, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model of all documents outside fold 1 of 5."""
    docs = table(spark, folder, "documents")
    model, shards = fit(docs.filter(fold_of("doc_id", 5) != 1))
    scored = score(docs.withColumn("held_out", fold_of("doc_id", 5) == 1), model, shards, ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
