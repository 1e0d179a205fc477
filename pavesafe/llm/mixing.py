"""Mixing a corpus to target domain weights with soft domain membership.

A classifier learned from a labelled table gives every document a probability
for each domain.  Projected gradient descent then fits nonnegative sampling
rates whose expected token totals per domain match the targets.  Documents with
equal probabilities have equal rates, so the descent runs on token totals per
distinct probability vector instead of on documents.  All work is done by Spark
expressions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.llm.frames import bounded_sample, free_name, table
from pavesafe.sources.workspace import stored

#: Share of the tokens that each domain should have.
TARGETS = {"prose": 0.9, "low_quality": 0.08, "abusive": 0.02}
#: Probabilities are kept to this many decimals, which bounds the number of distinct vectors.
DECIMALS = 2
REPEATS = "<repeats>"


class DomainModel(NamedTuple):
    domains: list[str]
    base: list[float]  #: log weight of each domain for a text without any word of the vocabulary
    words: dict[str, list[float]]  #: what each word adds to the log weights


def document_words(text: Column) -> Column:
    """The distinct lower-case words of a text, and a mark if most of its words repeat others."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"), "")
    marked = lambda w, own: F.when(2 * F.size(own) < F.size(w), F.concat(own, F.array(F.lit(REPEATS)))).otherwise(own)
    return F.transform(F.array(words), lambda w: F.struct(F.size(w).cast("long").alias("tokens"), marked(w, F.array_distinct(w)).alias("words")))[0]


def fit(docs: DataFrame, domains: DataFrame, key: str = "doc_id", text: str = "text", max_rows: int = 20_000, max_words: int = 300) -> DomainModel:
    """Naive Bayes over the most telling words, from about ``max_rows`` rows of ``domains`` (``key`` and ``domain``).

    The bound also makes the labelled side of the join small enough to broadcast.
    """
    chosen = bounded_sample(domains.filter(F.col(key).isNotNull() & F.col("domain").isNotNull()), key, max_rows)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen.select(F.col(key).alias("key"), "domain")), "key")
    present = stored(rows.select("domain", document_words(F.col("text"))["words"].alias("words")), "labelled-words")
    totals = {r["domain"]: r["n"] for r in present.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    names, every = sorted(totals), sum(totals.values())
    if not names:
        return DomainModel([], [], {})
    in_domain = [F.count(F.when(F.col("domain") == d, 1)).alias(f"n{k}") for k, d in enumerate(names)]
    counts = present.select("domain", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), *in_domain)
    # How far the word's documents are from being spread over the domains as all documents are.
    surprise = sum((F.col(f"n{k}") * F.log((F.col(f"n{k}") + 1e-9) / (F.col("n") * totals[d] / every)) for k, d in enumerate(names)), F.lit(0.0))
    # Only words several times as common in one domain as overall: they are rare elsewhere, so that common words, which come together, don't outvote them.
    telling = F.greatest(F.lit(0.0), *(F.col(f"n{k}") / totals[d] for k, d in enumerate(names))) > 2.5 * F.col("n") / every
    top = counts.filter((F.col("n") >= 3) & telling).orderBy(F.desc(surprise), "word").limit(max_words).collect()
    share = {r["word"]: [(r[f"n{k}"] + 0.1) / (totals[d] + 0.2) for k, d in enumerate(names)] for r in top}
    base = [math.log(totals[d] / every) + sum(math.log(1 - p[k]) for p in share.values()) for k, d in enumerate(names)]
    return DomainModel(names, base, {w: [math.log(x / (1 - x)) for x in p] for w, p in share.items()})


def membership(model: DomainModel, words: Column) -> Column:
    """The probability of each domain given a text's distinct words, rounded."""
    base = F.array(*map(F.lit, model.base))
    if model.words:
        weights = F.create_map(*(x for w, v in model.words.items() for x in (F.lit(w), F.array(*map(F.lit, v)))))
        known = F.array_intersect(words, F.array(*map(F.lit, model.words)))
        base = F.aggregate(known, base, lambda s, w: F.zip_with(s, weights[w], lambda a, b: a + b))
    shifted = F.transform(F.array(base), lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))[0]
    total = lambda e: F.aggregate(e, F.lit(0.0), lambda a, x: a + x)
    return F.transform(F.array(shifted), lambda e: F.transform(e, lambda x: F.round(x / total(e), DECIMALS)))[0]


def with_membership(docs: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens`` and ``domains``, the probability of each domain of the model in order."""
    words = free_name("_words", docs.columns)
    found = docs.withColumn(words, document_words(F.col(text)))
    return found.withColumns({"tokens": F.col(f"{words}.tokens"), "domains": membership(model, F.col(f"{words}.words"))}).drop(words)


def _rate(steps: list[list[float]]) -> Column:
    """The rate after the given steps: start from 1, go against each gradient, never below 0."""
    rate = F.lit(1.0)
    if steps:
        slope = lambda g: F.aggregate(F.zip_with("domains", g, lambda p, x: p * x), F.lit(0.0), lambda a, x: a + x)
        rate = F.aggregate(F.array(*(F.array(*map(F.lit, g)) for g in steps)), rate, lambda r, g: F.greatest(F.lit(0.0), r - slope(g)))
    return rate


def fit_rates(members: DataFrame, model: DomainModel, targets: dict[str, float], rounds: int = 40, tolerance: float = 1e-3) -> list[list[float]]:
    """Gradient steps that bring expected domain tokens to their targets, or as near as nonnegative rates allow.

    The total stays that of the corpus.  Domains without a target count as 0.
    Without any domain there are no steps, so every rate stays 1.
    """
    cells = stored(members.groupBy("domains").agg(F.sum("tokens").alias("tokens")), "domain-cells").coalesce(1)
    places = range(len(model.domains))
    totals = lambda rate: [float(x or 0) for x in cells.agg(*(F.sum(F.col("tokens") * rate * F.col("domains")[k]) for k in places), F.sum("tokens")).first()]
    steps: list[list[float]] = []
    *mass, every = totals(F.lit(1.0))
    weight = sum(targets.get(d, 0) for d in model.domains) or 1.0
    wanted = [targets.get(d, 0) / weight * every for d in model.domains]
    now = mass
    while len(steps) < rounds and every and now and max(abs(a - b) for a, b in zip(now, wanted)) > tolerance * every:
        steps.append([(a - b) / m if m else 0.0 for a, b, m in zip(now, wanted, mass)])
        now = totals(_rate(steps))[:-1]
    return steps


def with_sampling(members: DataFrame, steps: list[list[float]], key: str = "doc_id") -> DataFrame:
    """Add ``rate``, how often a document should occur on average, and ``copies``, a whole number with that mean picked by a hash of ``key``."""
    chance = F.pmod(F.xxhash64(F.col(key), F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return members.withColumn("rate", _rate(steps)).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: abusive, low_quality or prose."""
    domain = F.when(F.col("toxic") == 1, "abusive").when(F.col("quality") == 0, "low_quality").when(F.col("quality") == 1, "prose")
    return labels.select("doc_id", domain.alias("domain"))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``docs`` with ``tokens``, ``domains`` (probability by name), ``rate`` and ``copies``.

    Null and empty texts have no tokens and the probabilities of a text without telling words.
    Columns of ``docs`` keep their names and values; where one has the name of a new column, the new one gets an underscore.
    """
    model = fit(docs, labelled_domains(labels))
    # Columns whose names clash step aside while the new ones are worked out.
    new = ["tokens", "domains", "rate", "copies"]
    aside = {c: free_name(f"_own_{c}", docs.columns) for c in docs.columns if c.lower() in new}
    members = with_membership(docs.withColumnsRenamed(aside), model)
    steps = fit_rates(members, model, targets)
    named = F.map_from_arrays(F.array(*map(F.lit, model.domains)).cast("array<string>"), F.col("domains"))
    mixed = with_sampling(members, steps).withColumn("domains", named)
    return mixed.select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns), *(F.col(c).alias(free_name(c, docs.columns)) for c in new))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The sampling rate of every document for the target domain weights."""
    mixed = mix(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return mixed.select("doc_id", "tokens", "domains", "rate", "copies")
