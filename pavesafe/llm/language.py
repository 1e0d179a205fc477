"""Language identification by multilingual mixture inference.

Every language has letter trigram probabilities.  The words of a text are taken
as drawn from a mixture of languages whose shares expectation-maximisation
estimates for each text; the set of languages is the one with the best
penalised likelihood, so a stray foreign word does not add a language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.llm.frames import bounded_sample, fold_of, map_texts, table
from pavesafe.llm.words import LOWER, utf8, words

UNKNOWN = "und"
#: ASCII bytes that are no letters part words.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_BUCKETS = 1 << 16


class LanguageModel(NamedTuple):
    languages: list[str]
    log_p: np.ndarray  #: per language the log probability of each trigram bucket


def _trigrams(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Bucket of the three letters that end at each byte; words begin after two blanks."""
    now = LOWER[data].astype(np.uint32)
    one, two = np.full(len(now) + 2, 32, np.uint32), np.full(len(now) + 2, 32, np.uint32)
    one[1 : len(now) + 1] = now
    two[2:] = now
    one[start] = two[start] = two[start + 1] = 32
    mixed = now * np.uint32(0x9E3779B1) + one[: len(now)] * np.uint32(0x85EBCA77) + two[: len(now)] * np.uint32(0xC2B2AE3D)
    return mixed >> np.uint32(16)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", max_rows: int = 20_000) -> LanguageModel:
    """Learn trigram probabilities per language from about ``max_rows`` labelled rows."""
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sample = bounded_sample(rows, key, max_rows).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batch: pa.RecordBatch):
        names = np.array(batch["lang"].to_pylist(), object)
        data, bounds = utf8(batch["text"])
        for name in sorted(set(names)):
            picked = [data[bounds[i] : bounds[i + 1]] for i in np.flatnonzero(names == name)]
            sub = np.concatenate(picked)
            found = words(sub, np.concatenate([[0], np.cumsum([len(x) for x in picked])]), NOT_LETTER)
            inside = ~NOT_LETTER[sub]
            n = np.bincount(_trigrams(sub, found.start)[inside], minlength=_BUCKETS)
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(seen), "bucket": seen.astype(np.int32), "n": n[seen]})

    counts = map_texts(sample, "text", count, "lang string, bucket int, n long")
    counts = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    log_p = np.empty((len(languages), _BUCKETS), np.float32)
    for i, name in enumerate(languages):
        own = counts[counts["lang"] == name]
        n = np.full(_BUCKETS, 0.05)
        n[own["bucket"]] += own["n"]
        log_p[i] = np.log(n / n.sum())
    return LanguageModel(languages, log_p)


def _em(likelihood: np.ndarray, row: np.ndarray, first: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each row, and the log likelihood they give."""
    n = np.maximum(np.diff(first), 1)[:, None]
    filled = np.flatnonzero(np.diff(first))
    share = allowed / np.maximum(allowed.sum(1, keepdims=True), 1)
    for _ in range(rounds):
        joint = likelihood * share[row]
        joint /= joint.sum(1, keepdims=True)
        share = np.zeros_like(share)
        share[filled] = np.add.reduceat(joint, first[filled], axis=0)
        share = share / n
    total = np.zeros(len(first) - 1)
    total[filled] = np.add.reduceat(np.log((likelihood * share[row]).sum(1)), first[filled])
    return share, total


def has_letter(column: pa.Array) -> np.ndarray:
    """Which texts hold a letter of any script."""
    return np.array([any(map(str.isalpha, t or "")) for t in column.to_pylist()], bool)


def mixtures(model: LanguageModel, column: pa.Array, rounds: int = 8) -> np.ndarray:
    """The share of each language in each text; all zero for texts without a letter."""
    data, bounds = utf8(column)
    found = words(data, bounds, NOT_LETTER)
    shares = np.zeros((len(column), len(model.languages)))
    if not len(found.start) or not model.languages:
        return shares
    bucket = _trigrams(data, found.start)
    cuts = np.stack([found.start, found.end], 1).ravel()
    logs = np.stack([np.add.reduceat(np.append(p[bucket], np.float32(0)), cuts)[::2] for p in model.log_p], 1)
    likelihood = np.exp(np.maximum(logs - logs.max(1, keepdims=True), -30)).astype(np.float64)
    row = np.repeat(np.arange(len(column)), np.diff(found.first))
    share, fit_all = _em(likelihood, row, found.first, np.ones_like(shares), rounds)
    # Nested sets: the largest language alone, then with the second largest, and so on.
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    penalty = np.log(np.maximum(np.diff(found.first), 1))
    best, best_score = share, fit_all - penalty * (share.shape[1] - 1)
    for size in range(share.shape[1] - 1, 0, -1):
        part, fitted = _em(likelihood, row, found.first, np.where(rank < size, share + 1e-9, 0), 2 if size > 1 else 1)
        score = fitted - penalty * (size - 1)
        better = score >= best_score
        best, best_score = np.where(better[:, None], part, best), np.where(better, score, best_score)
    return np.where(has_letter(column)[:, None], best, 0)


def identify(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """The main language of each text and its share."""
    share = mixtures(model, column)
    if not model.languages:
        return [UNKNOWN] * len(column), np.zeros(len(column))
    top, score = share.argmax(1), share.max(1)
    return [model.languages[k] if s > 0 else UNKNOWN for k, s in zip(top, score)], np.clip(score, 0, 1)


def predict(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred``, ``score`` and ``languages``.

    ``score`` is the share of the main language and ``languages`` names every
    language of the chosen set, largest share first.  Null texts and texts
    without a letter get ``und``, 0 and no languages.
    """
    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")

    def run(batch: pa.RecordBatch):
        share = mixtures(model, batch["_text"])
        order = np.argsort(-share, axis=1, kind="stable")
        sets = [[model.languages[k] for k in o if s[k] > 0] for o, s in zip(order, share)]
        score = share.max(1) if model.languages else np.zeros(len(share))
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in keep), pa.array([s[0] if s else UNKNOWN for s in sets], pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(sets, pa.list_(pa.string()))],
            [*keep, "lang_pred", "score", "languages"],
        )

    return map_texts(rows, "_text", run, f"{schema}, lang_pred string, score double, languages array<string>")


def accepted(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows whose text is in a language of the model, unchanged.

    A background component that gives every trigram the same probability joins the
    mixture.  Texts go if it takes more than half of their words, as in a language
    never learned, or if they are null or have no letter.  A model without languages
    keeps every text with a letter.
    """
    wider = LanguageModel([*model.languages, UNKNOWN], np.vstack([model.log_p, np.full((1, _BUCKETS), -np.log(_BUCKETS), np.float32)]))

    def run(batch: pa.RecordBatch):
        known = has_letter(batch[text])
        if model.languages:
            known &= mixtures(wider, batch[text])[:, -1] <= 0.5
        yield batch.filter(pa.array(known))

    return map_texts(docs, text, run, docs.schema)


def training_rows(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows that language labels may be learned from; fold 2 of 4 is held out."""
    return docs.filter(fold_of(key, 4) != 2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, with the languages it mixes."""
    docs = table(spark, folder, "documents")
    model = fit(training_rows(docs))
    return predict(docs.withColumn("held_out", fold_of("doc_id", 4) == 2), model, ["doc_id", "held_out"])
