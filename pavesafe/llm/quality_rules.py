"""Quality filtering by learned decision lists.

Text statistics come from Spark expressions alone.  Sequential covering learns
an ordered list of threshold rules from labelled rows: it grows a conjunction
that singles out low-quality texts, prunes it on rows held back, removes what it
covers and goes on.  The list becomes one conditional Spark expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.llm.frames import table
from pavesafe.sources.workspace import stored

BLANKS = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"
#: Statistics that rules may test, each a rate that does not depend on text length, but for the first.
RATES = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
    "capitals_per_letter": "n_capitals / word_chars",
    "exclamations_per_word": "n_exclamations / n_words",
}


class Condition(NamedTuple):
    rate: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.rate) > self.threshold if self.above else F.col(self.rate) <= self.threshold

    def __str__(self) -> str:
        return f"{self.rate} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = list[Condition]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows that occur at least twice in the array."""
    starts = F.sequence(F.lit(0), F.size(words) - 5)
    grams = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(5))))

    def covered(sorted_grams: Column) -> Column:
        same = lambda x, j: x["gram"].eqNullSafe(F.get(sorted_grams, j)["gram"])
        twice = F.filter(sorted_grams, lambda x, j: same(x, j - 1) | same(x, j + 1))
        places = F.sort_array(F.transform(twice, lambda x: x["place"]))
        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("free"))
        add = lambda s, p: F.struct((s["n"] + p + 5 - F.greatest(p, s["free"])).alias("n"), (p + 5).alias("free"))
        return F.aggregate(places, zero, add)["n"]

    placed = lambda g: F.sort_array(F.transform(g, lambda h, i: F.struct(h.alias("gram"), i.alias("place"))))
    count = _let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(_let(placed(g), covered)))
    return F.when(F.size(words) >= 6, count).otherwise(0)


def with_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with counts over each whole text; null texts count as empty."""
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(value, BLANKS), "")
    lines = F.filter(F.split(value, "\n"), lambda line: F.length(F.regexp_replace(line, BLANKS, "")) > 0)
    long = lambda c, name: c.cast("long").alias(name)
    counted = _let(
        words,
        lambda w: F.struct(
            long(F.size(w), "n_words"),
            long(F.length(F.array_join(w, "")), "word_chars"),
            long(repeated_words(w), "n_repeat_words"),
        ),
    )
    by_line = _let(lines, lambda x: F.struct(long(F.size(x), "n_lines"), long(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines")))
    signs = [long(F.regexp_count(value, F.lit(p)), n) for p, n in ((SYMBOLS, "n_symbols"), ("[A-Z]", "n_capitals"), ("!", "n_exclamations"))]
    return docs.select(*keep, counted.alias("_w"), by_line.alias("_l"), *signs).select(*keep, "_w.*", "_l.*", "n_symbols", "n_capitals", "n_exclamations")


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the rates that rules test; a rate over nothing is 0."""
    rate = lambda e: F.expr(f"coalesce(try_divide({e.replace(' / ', ', ')}), 0D)") if "/" in e else F.expr(e).cast("double")
    return counts.withColumns({name: rate(e) for name, e in RATES.items()})


def _thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """Candidate thresholds: midway between neighbouring quantiles of each rate among good and among bad rows."""
    points = [0.01, 0.02, 0.05, *(k / 10 for k in range(1, 10)), 0.95, 0.98, 0.99, 0.995]
    found = rows.groupBy("bad").agg(*(F.percentile_approx(r, points, 10_000).alias(r) for r in RATES)).collect()
    values = {r: sorted({x for row in found for x in row[r]}) for r in RATES}
    return {r: [(a + b) / 2 for a, b in zip(v, v[1:])] or v for r, v in values.items()}


def _grow(rows: DataFrame, thresholds: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add conditions while they raise the share of bad rows among those covered (weighted by how many they keep)."""
    rule: Rule = []
    names = list(thresholds)
    while len(rule) < max_conditions:
        at = rows
        for c in rule:
            at = at.filter(c.column())
        bins = F.array(*(F.struct(F.lit(k).alias("rate"), F.size(F.filter(F.array(*map(F.lit, thresholds[n])), lambda t: F.col(n) > t)).alias("bin")) for k, n in enumerate(names)))
        counts = at.select("bad", F.explode(bins).alias("b")).groupBy("b.rate", "b.bin").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
        bad, n = (sum(r[k] for r in counts if r["rate"] == 0) for k in ("bad", "n"))
        if not bad or bad == n:
            break
        best, best_gain = None, 0.0
        for k, name in enumerate(names):
            own = [(r["bin"], r["bad"], r["n"]) for r in counts if r["rate"] == k]
            for j, threshold in enumerate(thresholds[name]):
                for above in (True, False):
                    p = sum(b for i, b, _ in own if (i > j) == above)
                    covered = sum(m for i, _, m in own if (i > j) == above)
                    gain = p * (math.log2(p / covered) - math.log2(bad / n)) if p else 0.0
                    if gain > best_gain + 1e-9:
                        best, best_gain = Condition(name, above, threshold), gain
        if best is None or best in rule:
            break
        rule.append(best)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The shortest beginning of the rule that is best on held-back rows, with the bad and all rows it covers there."""
    sums, condition = [], F.lit(True)
    for k, c in enumerate(rule):
        condition = condition & c.column()
        sums += [F.coalesce(F.sum(F.when(condition, F.col("bad"))), F.lit(0)).alias(f"bad{k}"), F.count(F.when(condition, 1)).alias(f"n{k}")]
    r = rows.agg(*sums).first()
    worth = [(2 * r[f"bad{k}"] - r[f"n{k}"]) / max(1, r[f"n{k}"]) for k in range(len(rule))]
    best = worth.index(max(worth))
    return rule[: best + 1], r[f"bad{best}"], r[f"n{best}"]


def learn(rows: DataFrame, max_rules: int = 8, max_conditions: int = 3, precision: float = 0.9) -> list[Rule]:
    """Learn rules from rows with the rates, ``bad`` (0 or 1) and ``held_back``; each rule must reach ``precision`` on the held-back rows.

    All labelled rows take part.  Without bad or without good rows there are no rules.
    """
    thresholds = _thresholds(rows)
    rules: list[Rule] = []
    left = rows
    while len(rules) < max_rules and thresholds["words"]:
        rule = _grow(left.filter("not held_back"), thresholds, max_conditions)
        if not rule:
            break
        rule, bad, n = _prune(left.filter("held_back"), rule)
        if n == 0 or bad < precision * n:
            break
        rules.append(rule)
        covered = F.lit(True)
        for c in rule:
            covered = covered & c.column()
        left = left.filter(~covered)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The first rule that a row meets, as text; null if it meets none."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        condition = F.lit(True)
        for c in rule:
            condition = condition & c.column()
        out = F.when(condition, F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, whether it fails the fixed limits, and whether it is kept."""
    rates = with_rates(stored(with_statistics(table(spark, folder, "documents"), ["doc_id"]), "text-statistics"))
    labels = table(spark, folder, "labels").filter("quality is not null").select("doc_id", (1 - F.col("quality")).alias("bad"))
    held_back = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    labelled = stored(rates.join(labels, "doc_id").select("bad", held_back.alias("held_back"), *RATES), "labelled-statistics")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rule = verdict(learn(labelled))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rates.select(*counts, failed.alias("base_failed"), (~failed & rule.isNull()).alias("kept"), rule.alias("rule"))
