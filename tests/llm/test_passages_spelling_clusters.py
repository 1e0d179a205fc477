"""Repeated passages, spelling variants and vector clusters against brute force, odd rows included."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pavesafe.llm import clusters, passages, spelling


def left_after(texts, width):
    """Per text its words and those outside of every window that occurs twice, worked out window by window."""
    split = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(w[i : i + width]) for w in split for i in range(len(w) - width + 1))
    out = []
    for own in split:
        gone = set()
        for i in range(len(own) - width + 1):
            if windows[tuple(own[i : i + width])] > 1:
                gone.update(range(i, i + width))
        out.append((len(own), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("width", [3, 35, 60])
def test_repeated_passages_equal_brute_force(spark, width):
    rng = random.Random(width)

    def prose(n):
        return [f"word{rng.randrange(5000)}" for _ in range(n)]

    shared, texts = [prose(width + k) for k in (0, 1, 30)], []
    for _ in range(150):
        text = prose(rng.randrange(90))
        for _ in range(rng.randrange(3)):
            part = list(rng.choice(shared))
            if rng.random() < 0.3:
                part[rng.randrange(len(part))] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = part
        texts.append(rng.choice([" ", "\n", " \t"]).join(text))
    texts += [None, "", " \n", "same " * 200, "a b " * 100, texts[0], texts[0], "é ü " * 70, " ".join(prose(300_000))]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, anchor string")
    got = {r.key: r for r in passages.without_repeats(docs, width=width).collect()}
    for i, (n, kept) in enumerate(left_after(texts, width)):
        assert (got[i].n_words, got[i].kept) == (n, kept)
        assert got[i].n_removed == n - len(kept.split(" ") if kept else [])


def test_passages_of_repeated_and_null_keys(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "own words")], "doc_id long, text string")
    got = sorted((r.key or 0, r.n_removed) for r in passages.without_repeats(docs).collect())
    assert got == [(0, 0), (1, 40), (1, 40)]
    assert passages.without_repeats(docs.limit(0)).count() == 0


def test_sketch_never_counts_too_little(spark):
    anchors = spark.range(2000).select((F.col("id") % 1500).alias("anchor")).repartition(7)
    full = {(r.line, r.counter) for r in passages.sketch(anchors).collect()}
    for line in range(passages.DEPTH):
        of = {r.anchor: r.c for r in anchors.distinct().select("anchor", passages.counter(line).alias("c")).collect()}
        assert all((line, of[a]) in full for a in range(500))


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "RUN_BITS", 6)  # many short runs, so that words meet across their borders
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(2, 9))): rng.choice([2, 3, 40, 900]) for _ in range(500)}
    words |= {"x" * 3000: 5, "x" * 3001: 50, "x" * 2999 + "y": 500, "ab" * 20: 2}
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, form string")
    got = {r.word: r for r in spelling.spelling_variants(table).collect()}
    near = {w: [x for x in words if abs(len(x) - len(w)) < 2 and one_apart(w, x)] for w in words}
    form = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: f for w, f in form.items() if words[f] >= 10 * words[w]}
    assert got.keys() == words.keys() and any(form.get(f) for f in form.values())
    for w in words:
        root = w
        while root in form:
            root = form[root]
        assert (got[w].form, got[w].root, got[w].n_near, got[w].form_n) == (form.get(w), root, len(near[w]), words.get(form.get(w)))


def test_words_are_counted_whole(spark):
    docs = spark.createDataFrame([("Straßen-STRASSEN straßen",), (None,), ("",), ("Ünicode ünicode ünicodes kurz kurz strassen3",)], "text string")
    got = {r.word: r.n for r in spelling.count_words(docs, "text").collect()}
    assert got == {"straßen": 2, "strassen": 2}
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0), "text")).count() == 0


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.RandomState(2)
    vectors = rng.normal(size=(600, 4)).round(2) + rng.randint(0, 4, (600, 1))
    vectors[50:90] = vectors[3]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(700, None, "x"), (701, [1.0] * 3, "x"), (702, [1.0, None, 1.0, 1.0], "x"), (703, [float("nan")] * 4, "x"), (704, [float("inf")] * 4, "x"), (705, [1e300] * 4, "x")]
    table = spark.createDataFrame(rows + odd, "id long, v array<double>, cluster string").repartition(5)
    found, ends = clusters.cluster(table, "id", "v", F.col("id"), count=5, rounds=6, dims=4, scale=100)
    whole = np.floor(vectors * 100).astype(int)
    centres = whole[:5].copy()
    for step in range(7):
        apart = ((whole[:, None] - centres) ** 2).sum(2)
        number = apart.argmin(1)
        for k in range(5):
            if step < 6 and (number == k).any():
                centres[k] = whole[number == k].sum(0) // (number == k).sum()
    assert sorted((r.key, r.cluster, r.distance) for r in found.collect()) == [(i, k, apart[i, k]) for i, k in enumerate(number)]
    for r in ends.collect():
        assert (r.centroid, r.size) == (centres[r.cluster].tolist(), (number == r.cluster).sum())
        assert r.inertia == apart[number == r.cluster, r.cluster].sum()


def test_clusters_of_few_equal_or_no_vectors(spark):
    table = spark.createDataFrame([(i, [1.5, 2.0]) for i in range(3)], "id long, v array<double>")
    found, ends = clusters.cluster(table, "id", "v", F.col("id"), dims=2, scale=2)
    assert {(r.cluster, r.distance) for r in found.collect()} == {(0, 0)}
    assert sorted(r.size for r in ends.collect()) == [0, 0, 3]
    assert all(df.count() == 0 for df in clusters.cluster(table.limit(0), "id", "v", F.col("id"), dims=2))


def test_apexes_bound_distances():
    rng = np.random.RandomState(4)
    points = rng.randint(-900, 900, (200, 12)).astype(float)
    simplex = clusters.Simplex(np.vstack([points[:5], points[0]]))
    assert len(simplex.pivots) == 5
    apexes = simplex.apexes(points)
    true = np.sqrt(((points[:, None] - points) ** 2).sum(2))
    mirrored = apexes * ([1] * 4 + [-1])
    assert (np.sqrt(((apexes[:, None] - apexes) ** 2).sum(2)) <= true + 1e-6).all()
    assert (np.sqrt(((apexes[:, None] - mirrored) ** 2).sum(2)) >= true - 1e-6).all()
