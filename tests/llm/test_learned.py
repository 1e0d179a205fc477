"""Operators that learn: language, toxicity, quality rules, mixing and model scores."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pavesafe.llm import language, lm_scoring, mixing, quality_rules, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string"
#: Made-up rows that every operator must take: null, empty and blank texts, signs only, repeated rows and null keys.
ODD = [(901, None, None, None, "x"), (902, "", "en", "s", "x"), (903, " \n\t ", "en", "s", "x"), (904, "123 !!", None, "s", "x"), (905, "one two", "en", "s", None), (905, "one two", "en", "s", None), (None, "one two three", None, None, None)]
#: Invented words for two invented languages.
WORDS = {"aa": "tharen oshel nithar therosh elthen shanor".split(), "bb": "kuziko bakuzo zikuba ozukok bazoki kikuzu".split()}


def prose(lang, n, rng):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "a"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, prose("aa" if i % 2 else "bb", 40, rng), "aa" if i % 2 else "bb", "s", "x") for i in range(300)]
    return spark.createDataFrame(rows + ODD, SCHEMA)


def test_language_of_held_out_and_mixed_texts(spark, docs):
    model = language.fit(docs.filter("doc_id < 200"))
    rng = random.Random(6)
    mixed = spark.createDataFrame([(1000, prose("aa", 60, rng) + " " + prose("bb", 30, rng), "aa", "s", "x")], SCHEMA)
    got = language.predict(docs.union(mixed), model, ["doc_id", "lang"]).collect()
    assert len(got) == docs.count() + 1
    assert all(r.lang_pred == r.lang for r in got if r.doc_id is not None and 200 <= r.doc_id < 300)
    both = next(r for r in got if r.doc_id == 1000)
    assert both.languages == ["aa", "bb"] and 0.6 < both.score < 0.73
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {901, 902, 903, 904}
    kept = language.accepted(docs, model)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4


def test_language_without_labels_is_unknown(spark, docs):
    model = language.fit(docs.limit(0))
    assert language.predict(docs, model, ["doc_id"]).filter("lang_pred <> 'und' or score <> 0").isEmpty()


def test_toxicity_finds_held_out_insults(spark):
    rng = random.Random(1)
    insult = ["grobnik", "smelfung"]  # invented insults
    rows, labels = [], []
    for i in range(600):
        words = prose("aa", 50, rng).split()
        if i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "you " + rng.choice(insult))
        rows.append((i, " ".join(words), "aa", "s", "x"))
        labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame(rows + ODD, SCHEMA)
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int").filter("doc_id < 450"))
    got = toxicity.score(docs, model, ["doc_id"]).collect()
    assert len(got) == 600 + len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == (r.doc_id % 5 == 0) for r in got if r.doc_id is not None and 450 <= r.doc_id < 600)
    assert all(r.predicted == 0 for r in got if r.doc_id is None or r.doc_id > 900)


def test_toxicity_without_labels(spark, docs):
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, model, ["doc_id"]).filter("predicted = 0").count() == docs.count()


def brute_statistics(text):
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(grams)
    inside = {i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_text_statistics_equal_brute_force(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab  \n#é") for _ in range(rng.randrange(120))) for _ in range(200)] + ["a b c d e " * 4, "x " * 9, "a b c d e a b c d e", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.with_statistics(rows, ["doc_id"]).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_statistics(texts[r.doc_id])


def test_decision_list_recovers_planted_rules(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        rates = {n: rng.random() for n in quality_rules.RATES}
        rows.append((int(rates["symbols_per_word"] > 0.7 or rates["duplicate_lines"] > 0.8), i % 3 == 0, *rates.values()))
    table = spark.createDataFrame(rows, "bad int, held_back boolean, " + ", ".join(f"{n} double" for n in quality_rules.RATES))
    rules = quality_rules.learn(table)
    wrong = table.filter(quality_rules.verdict(rules).isNotNull() != (F.col("bad") == 1)).count()
    assert wrong < 40 and {r[0].rate for r in rules} >= {"symbols_per_word", "duplicate_lines"}
    assert quality_rules.learn(table.filter("bad = 0")) == []


def test_mixing_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, prose("aa" if i % 4 else "bb", 30, rng), None, "s", "x") for i in range(400)]
    docs = spark.createDataFrame(rows + ODD, SCHEMA)
    labels = spark.createDataFrame([(i, 1 if i % 4 else 0, 0) for i in range(200)], "doc_id long, quality int, toxic int")
    mixed = mixing.mix(docs, labels, {"prose": 0.5, "low_quality": 0.5}).cache()
    assert mixed.count() == docs.count() and mixed.filter("rate < 0 or rate is null").isEmpty()
    total = mixed.agg(F.sum("tokens")).first()[0]
    for domain in ("prose", "low_quality"):
        now = mixed.agg(F.sum(F.col("tokens") * F.col("rate") * F.col("domains")[domain])).first()[0]
        assert now / total == pytest.approx(0.5, abs=0.01)


def test_model_scores_equal_exact_counts(spark, docs, monkeypatch):
    # Small parts, so that texts and counts are split.
    monkeypatch.setattr(lm_scoring, "PART_BYTES", 1 << 10)
    train = [r.text or "" for r in docs.filter("doc_id < 200").collect()]
    tokens = lambda t: [w for w in re.split("[\x20\x09-\x0d]+", t.lower()) if w] + [None]
    counts = Counter(w for t in train for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    model, table = lm_scoring.fit(docs.filter("doc_id < 200"))
    got = lm_scoring.score(docs, model, table, ["doc_id", "text"]).collect()
    assert len(got) == docs.count() and model.tokens == n
    for r in got:
        own = tokens(r.text or "")
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))
        assert -math.inf < r.score <= 0


def test_model_learns_rare_words_and_pairs(spark):
    # Invented words: one very common word, and rare ones that a large corpus holds a few times.
    rows = [(0, "common " * 2_500_000)] + [(i, "rarely seen") for i in range(1, 3)]
    model, shards = lm_scoring.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = spark.createDataFrame([(1, "rarely seen"), (2, "seen rarely"), (3, "never heard")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm_scoring.score(texts, model, shards, ["doc_id"]).collect()}
    assert got[1] > got[2] + 1 and got[2] > got[3] + 0.3


def test_gram_filter_reads_back_levels():
    rng = np.random.default_rng(1)
    grams, levels = rng.integers(1, 2**63, 5000).astype(np.uint64), rng.integers(1, 12, 5000)
    found = lm_scoring.GramFilter.build(grams, levels)
    assert (found.level(grams) >= levels).all() and (found.level(grams) == levels).mean() > 0.97
    assert (found.level(rng.integers(1, 2**63, 5000).astype(np.uint64)) == 0).mean() > 0.97


def test_text_without_a_letter_has_no_language(spark):
    rows = [(i, t, lang) for i in range(30) for t, lang in (("the house and the street", "en"), ("das Haus und die Straße", "de"))]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(1, "10 ½ ² ③ _"), (2, None), (3, "das ½ Haus")], "doc_id long, text string")
    assert [r.doc_id for r in language.accepted(odd, model).collect()] == [3]


def test_mixing_without_labels_keeps_every_rate_at_one(spark):
    docs = spark.createDataFrame([(1, "some words here"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [(r.rate, r.copies) for r in mixing.mix(docs, labels).collect()] == [(1.0, 1)] * 2


def test_languages_never_learned_are_not_accepted(spark):
    rows = [(i, t, lang) for i in range(30) for t, lang in (("the house and the street were quiet", "en"), ("das Haus und die Straße waren still", "de"))]
    rows = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts = ["the street and das Haus", "die Straße", "Дом стоял на тихой улице", "房子在安静的街道上", "the house and the street, Дом", None, "12"]
    odd = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in language.accepted(odd, language.fit(rows)).collect()} == {0, 1, 4}
    assert {r.doc_id for r in language.accepted(odd, language.fit(rows.limit(0))).collect()} == {0, 1, 2, 3, 4}


def test_toxicity_features_do_not_depend_on_neighbours(spark):
    lexicon = toxicity.Lexicon(["grobnik"], [])
    texts = ["Great stuff!", "3 more", "", "a$", "b", "sm3ll"]
    together = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.features for r in toxicity.with_features(together, lexicon, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        alone = toxicity.with_features(spark.createDataFrame([(i, text)], "doc_id long, text string"), lexicon, ["doc_id"]).first()
        assert got[i] == alone.features


def test_mixing_keeps_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(i, prose("aa", 9, random.Random(i)), "mine", "r", "w") for i in range(20)], "doc_id long, text string, tokens string, Rate string, _words string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    got = mixing.mix(docs, labels)
    assert got.columns == [*docs.columns, "tokens_", "domains", "rate_", "copies"]
    assert {(r.tokens, r.Rate, r["_words"], r["tokens_"]) for r in got.collect()} == {("mine", "r", "w", 9)}
