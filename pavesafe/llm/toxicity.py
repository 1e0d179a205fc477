"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of words and word stems that mark toxic texts is learned from one part
of the labelled rows.  Trees over lexicon densities, nearness to second-person
words, capitals, punctuation and obfuscated spellings are fitted on a second
part, and an isotonic regression on the third turns their output into a
calibrated probability.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.llm.frames import bounded_sample, fold_of, map_texts, table
from pavesafe.llm.words import LOWER, NOT_ALNUM, hash_bytes, members, per_row, utf8, words

STEM_BYTES = 5
NEAR = 5
MAX_ENTRIES = 5_000
FEATURES = ["strong", "weak", "strong_count", "near_you", "capitals", "punctuation", "obfuscated", "repeats"]
#: Second-person words of English, French, German and Spanish.
SECOND_PERSON = """you your yours yourself u ur tu toi te vous ton ta tes votre vos du dich dir dein deine deiner
ihr euch euer eure ti vosotros vosotras usted ustedes""".split()

_FOLD = bytes(32 if NOT_ALNUM[b] else int(LOWER[b]) for b in range(256))
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_BLANK_OR_LETTER = np.array([b <= 32 or b >= 128 or chr(b).isalnum() for b in range(256)])
#: Signs and digits that stand for letters in disguised words.
_DISGUISE = np.isin(np.arange(256), np.frombuffer(b"013457@$*!", np.uint8))


class Lexicon(NamedTuple):
    strong: list[str]  #: entries that nearly only toxic texts hold; a trailing * marks a stem
    weak: list[str]  #: entries much more common in toxic texts


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Words and five-byte stems by how much more often toxic texts hold them (columns text, label)."""

    def count(batch: pa.RecordBatch):
        seen, bad = Counter(), Counter()
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            own = set((text or "").encode().translate(_FOLD).split())
            own |= {w[:STEM_BYTES] + b"*" for w in own if len(w) > STEM_BYTES}
            seen.update(own)
            if label:
                bad.update(own)
        keys = list(seen)
        yield pa.RecordBatch.from_pydict({"entry": pa.array(keys, pa.binary()), "n": [seen[k] for k in keys], "bad": [bad[k] for k in keys]})

    totals = labelled.agg(F.count("*").alias("n"), F.sum("label").alias("bad")).first()
    if not totals["bad"] or totals["bad"] == totals["n"]:
        return Lexicon([], [])
    counts = map_texts(labelled, "text", count, "entry binary, n long, bad long").groupBy("entry").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    clean = totals["n"] - totals["bad"]
    lift = ((F.col("bad") + 0.1) / totals["bad"]) / ((F.col("n") - F.col("bad") + 0.1) / clean)
    top = (
        counts.filter(F.col("bad") >= max(3, 0.004 * totals["bad"]))
        .withColumn("lift", lift)
        .filter("lift > 4")
        .orderBy(F.desc(F.col("bad") * F.log("lift")), "entry")
        .limit(MAX_ENTRIES)
        .collect()
    )
    entries = [(bytes(r["entry"]).decode(errors="surrogateescape"), r["lift"]) for r in top]
    return Lexicon([e for e, lift in entries if lift > 40], [e for e, lift in entries if lift <= 40])


def _hashes(entries: list[str], stems: bool) -> np.ndarray:
    own = [e.removesuffix("*") for e in entries if e.endswith("*") == stems]
    return np.sort(np.array([hash_bytes(e.encode(errors="surrogateescape")) for e in own], np.uint64))


def _features(column: pa.Array, strong: tuple, weak: tuple, second: np.ndarray) -> np.ndarray:
    data, bounds = utf8(column)
    found = words(data, bounds, NOT_ALNUM, LOWER, STEM_BYTES)
    long = found.end - found.start > STEM_BYTES
    is_strong = members(found.hash, strong[0]) | (long & members(found.stem, strong[1]))
    is_weak = members(found.hash, weak[0]) | (long & members(found.stem, weak[1]))
    you = np.concatenate([[0], np.cumsum(members(found.hash, second))])
    row = np.repeat(np.arange(len(column)), np.diff(found.first))
    at = np.arange(len(found.hash))
    near = you[np.minimum(at + NEAR + 1, found.first[row + 1])] > you[np.maximum(at - NEAR, found.first[row])]
    repeated = np.zeros(len(at), bool)
    repeated[1:] = (found.hash[1:] == found.hash[:-1]) & (row[1:] == row[:-1])
    n = np.maximum(np.diff(found.first), 1)
    n_bytes = np.maximum(np.diff(bounds), 1)
    disguised = np.zeros(len(data), bool)
    disguised[1:-1] = _DISGUISE[data[1:-1]] & _LETTER[data[:-2]] & _LETTER[data[2:]]
    # The first and last sign of a text have no neighbour on one side.
    filled = np.diff(bounds) > 0
    disguised[bounds[:-1][filled]] = disguised[bounds[1:][filled] - 1] = False
    strong_hits = per_row(is_strong, found.first)
    return np.stack(
        [
            strong_hits / n,
            per_row(is_weak, found.first) / n,
            strong_hits,
            per_row((is_strong | is_weak) & near, found.first) / n,
            per_row(_UPPER[data], bounds) / n_bytes,
            per_row(~_BLANK_OR_LETTER[data], bounds) / n_bytes,
            per_row(disguised, bounds) / n,
            per_row(repeated, found.first) / n,
        ],
        1,
    )


def with_features(rows: DataFrame, lexicon: Lexicon, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and a ``features`` vector for every row; null texts count as empty."""
    picked = rows.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in picked.schema if f.name != "_text")
    strong, weak = ((_hashes(e, False), _hashes(e, True)) for e in lexicon)
    second = _hashes(SECOND_PERSON, False)

    def run(batch: pa.RecordBatch):
        values = _features(batch["_text"], strong, weak, second)
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *(pa.array(v) for v in values.T)], [*keep, *(f"_{f}" for f in FEATURES)])

    wide = map_texts(picked, "_text", run, schema + "".join(f", _{f} double" for f in FEATURES))
    assembler = VectorAssembler(inputCols=[f"_{f}" for f in FEATURES], outputCol="features")
    return assembler.transform(wide).select(*keep, "features")


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", text: str = "text", max_rows: int = 20_000) -> ToxicityModel:
    """Learn from about ``max_rows`` labelled rows.  That bound also makes the label side of the join small enough to broadcast."""
    chosen = bounded_sample(labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull()), key, max_rows)
    chosen = chosen.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"), F.pmod(F.xxhash64(key, F.lit("part")), F.lit(10)).alias("part"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").persist()
    lexicon = learn_lexicon(rows.filter("part < 5"))
    data = with_features(rows.withColumn("label", F.col("label").cast("double")), lexicon, ["label", "part"]).coalesce(4).persist()
    counts = {(r["label"], r["part"] >= 8): 1 for r in data.filter("part >= 5").select("label", "part").distinct().collect()}
    prior = data.agg(F.avg("label")).first()[0] or 0.0
    trees = calibration = None
    if len(counts) == 4:
        trees = GBTClassifier(maxDepth=3, maxIter=12, stepSize=0.3, seed=1).fit(data.filter("part >= 5 and part < 8"))
        raw = trees.transform(data.filter("part >= 8")).select("label", vector_to_array("probability")[1].alias("raw"))
        calibration = IsotonicRegression(featuresCol="raw").fit(raw)
    data.unpersist()
    rows.unpersist()
    return ToxicityModel(lexicon, trees, calibration, prior)


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], threshold: float = 0.3, text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Without both labels in the training rows every text gets their mean label.
    """
    if model.trees is None:
        scored = docs.select(*keep, F.lit(float(model.prior)).alias("score"))
    else:
        raw = model.trees.transform(with_features(docs, model.lexicon, keep, text)).select(*keep, vector_to_array("probability")[1].alias("raw"))
        scored = model.calibration.transform(raw).select(*keep, F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; labels of fold 2 of 4 are held out from learning."""
    docs = table(spark, folder, "documents")
    model = fit(docs, table(spark, folder, "labels").filter(fold_of("doc_id", 4) != 2))
    return score(docs.withColumn("held_out", fold_of("doc_id", 4) == 2), model, ["doc_id", "held_out"])
