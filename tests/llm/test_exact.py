"""Operators with exact results: archives, line dedup, personal data, near-duplicates and benchmark passages."""

import base64
import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pavesafe.llm import boilerplate, contamination, near_duplicates, private_data, warc
from pavesafe.llm.groups import connected


def test_archive_round_trip(spark, tmp_dir):
    # Made-up pages: one over several segments, one that holds a record's first line, copies, empty and null html.
    html = ["<p>é</p>" * 30_000, "a WARC/1.1\r\nContent-Length: 5\r\n\r\nb", "same", "same", "same", "", None, "\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"http://h/{i}", h, "x") for i, h in enumerate(html)] + [(50, None, "no url", None)], "page_id long, url string, html string, payload string")
    warc.write_archive(pages, f"{tmp_dir}/archive")
    got = {int(r.page): r for r in warc.read_payloads(spark, f"{tmp_dir}/archive").collect()}
    assert len(got) == len(html) + 1
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert got[i].intact and got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i].record_type == ("revisit" if i in (2, 3, 5) else "response")
        assert got[i].refers_to == {2: "4", 3: "4", 5: "6"}.get(i)
        assert got[i].record_type == "revisit" or bytes(got[i].payload) == data


def test_archive_reports_missing_segment(spark, tmp_dir):
    warc.write_archive(spark.createDataFrame([(1, "u", "x" * 200_000)], "page_id long, url string, html string"), f"{tmp_dir}/archive")
    records = warc.read_records(spark, f"{tmp_dir}/archive")
    assert records.count() == 4
    assert [r.intact for r in warc.reassemble(records).collect()] == [True]
    assert [r.intact for r in warc.reassemble(records.filter("segment <> 2")).collect()] == [False]


def test_archive_of_repeated_rows_and_no_rows(spark, tmp_dir):
    pages = spark.createDataFrame([(1, "u", "y" * 100_000)] * 2, "page_id long, url string, html string")
    for name, rows in (("two", pages), ("none", pages.limit(0))):
        warc.write_archive(rows, f"{tmp_dir}/{name}")
        assert warc.read_payloads(spark, f"{tmp_dir}/{name}").filter("intact").count() == rows.count()


def test_boilerplate_equals_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        host = rng.choice(["a", "b", None])
        lines = [f"own line {i} {k} with some more words" for k in range(6)] + [f"frame {host}"] * rng.randrange(3) + [f"rare {rng.randrange(200)}"]
        rows.append((i, "\n".join(lines), host, "x"))
    rows += [(900, None, "a", "x"), (901, "", "a", "x"), (902, "frame a", "a", "x")]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string, lines string")
    hosts = Counter(r[2] for r in rows)
    counts = Counter((r[2], line) for r in rows for line in {x.strip() for x in (r[1] or "").split("\n")})
    got = {r.doc_id: r for r in boilerplate.drop_boilerplate(pages, ratio=0.2).collect()}
    assert len(got) == len(rows) and got[900].text is None
    assert got[902].text == "frame a"  # nothing but frame: a copy, so it stays whole
    for i, text, host, _ in rows[:300]:
        left = [x for x in text.split("\n") if not counts[host, x] > 0.2 * hosts[host]]
        assert got[i].text == "\n".join(left) and got[i].lines == "x"


def test_boilerplate_of_short_pages_and_of_copies(spark):
    # Made-up pages: short ones in a large frame, and near copies that differ in one line.
    frame = "\n".join(f"menu entry {k} of the site" for k in range(4))
    word = lambda i, k: hashlib.sha1(f"{i} {k}".encode()).hexdigest()[:6]
    own = {i: " ".join(word(i, k) for k in range(12)) for i in range(30)}
    story = "\n".join(" ".join(word(f"story {n}", k) for k in range(12)) for n in range(12))
    copies = {100 + i: f"{story}\nedition {i}" for i in range(10)}
    rows = [(i, f"{frame}\n{text}", "a") for i, text in own.items()] + [(i, text, "a") for i, text in copies.items()]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in got.collect()} == own | copies


def test_personal_data(spark):
    # Invented items: documentation addresses, a fictional phone number and a card number that only passes the check digit.
    texts = {
        1: "mail bob.5@mail.example.com now, or +1 (619) 555-0053.",
        2: "é 10.0.0.1 and 10.0.0.256 pay 4111 1111 1111 1111 or 4111 1111 1111 1112",
        3: "call +1 (619) 555-0053 4111111111111111 today",
        4: None,
        5: "a@b.c.d@e.f x@y +12 1.2.3.4.5",
    }
    plain = {1: [("email", 5, 27), ("phone", 36, 53)], 2: [("ip", 2, 10), ("card", 30, 49)], 5: [("email", 0, 7), ("ip", 20, 27)]}
    for i, spans in plain.items():
        assert private_data.pattern_spans(texts[i]) == spans
    examples = [f"+1 (6{i:02}) 555-0{i:03}" for i in range(60)] + [f"10.{i}.3.{i}" for i in range(60)] + ["4111111111111111", "5500005555555559", "4012888888881881"] * 12 + [str(10**7 + i) for i in range(40)]
    weights = private_data.train(examples)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.found for r in private_data.find(docs, weights, ["doc_id"]).collect()}
    for i, spans in plain.items():
        assert [(s.kind, s.start, s.end) for s in found[i] if s.by_pattern] == spans
    assert found[4] == []
    # The phone pattern runs on into the card number and fails; the random field parts the two.
    assert ("phone", 5, 22) in {(s.kind, s.start, s.end) for s in found[3]}


def _made_up_items(rng, host_words, count):
    """Addresses and numbers made up for the test, with their kinds."""
    for _ in range(count):
        digits = "4" + "".join(str(rng.randrange(10)) for _ in range(14))
        yield "email", f"{rng.choice(host_words)}.{rng.choice(host_words)}@{rng.choice(host_words)}.{rng.choice(['com', 'org', 'net'])}"
        yield "ip", ".".join(str(rng.randrange(1, 255)) for _ in range(4))
        yield "card", next(digits + c for c in "0123456789" if private_data.luhn(digits + c))
        yield "phone", f"+{rng.randrange(1, 99)} {rng.randrange(100, 999)} {rng.randrange(100, 999)} {rng.randrange(1000, 9999)}"


def test_random_field_finds_items_hidden_from_the_patterns(spark):
    rng = random.Random(4)
    prose = "we met them again later and asked whether it would still be open on the other side of town".split()
    names = ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randrange(3, 9))) for _ in range(300)]
    def around(item):
        return f"{' '.join(rng.sample(prose, 3))} {item} {' '.join(rng.sample(prose, 3))}"
    learned = [around(item) for _, item in _made_up_items(rng, names[:150], 150)]
    weights = private_data.train(learned)
    rows, expected = [], {}
    for i, (kind, item) in enumerate(_made_up_items(rng, names[150:], 100)):
        text = around(written := private_data.hidden(kind, item, rng.randrange(60)))
        if not private_data.pattern_spans(text):
            start = text.index(written)
            rows.append((i, text))
            expected[i] = (kind, start, start + len(written))
    clean = ["look at the dot on the map", "he was at home dot and waited", "version 2.0. of 1999, page 12", "at 10.30 (at) noon", " dot ", "[at]" * 2000]
    rows += [(10_000 + i, t) for i, t in enumerate(clean)]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in private_data.find(spark.createDataFrame(rows, "doc_id long, text string"), weights, ["doc_id"]).collect()}
    for kind in private_data.KINDS:
        own = [i for i, e in expected.items() if e[0] == kind]
        assert len(own) > 50 and sum(expected[i] in found[i] for i in own) >= 0.8 * len(own), kind
    assert [found[10_000 + i] for i in range(len(clean))] == [[]] * len(clean)


def jaccard_links(texts):
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    return {(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}


@pytest.mark.parametrize("block", [512, 4])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    rng = random.Random(8)
    texts = [None, "", "one two", "one two", "three"]
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for _ in range(12):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(120)] = f"x{rng.randrange(5000)}"
            texts.append(" ".join(own))
    links = jaccard_links(texts)
    parent = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            parent[i] = parent[j] = min(parent[i], parent[j])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_links string")
    got, _, _ = near_duplicates.classify(docs)
    got = {r.key: r for r in got.collect()}
    wrong = sum(got[i].n_links != sum(i in pair for pair in links) for i in range(len(texts)))
    assert wrong <= 4 and [got[i].class_id for i in range(len(texts))] == parent
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(parent)


def test_near_duplicates_with_null_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "other words than those before"), (1, "a b c d e f"), (1, "a b c d e f"), (1, "yet another text")], "doc_id long, text string")
    assert sorted(r.text for r in near_duplicates.without_near_duplicates(docs).collect()) == ["a b c d e f", "other words than those before", "yet another text"]
    assert near_duplicates.without_near_duplicates(docs.limit(0)).count() == 0


def test_connected_groups(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (103, 101), (7, 7), (200, 200)]
    got = {r.item: r.group for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in (100, 101, 103)}


def test_benchmark_passages_with_edits(spark):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    items = [text(n) for n in (12, 25, 60)]
    rows, leaked = [], set()
    for i in range(150):
        body = text(200)
        if i % 5 == 0:
            number = i // 5 % 3
            passage = list(items[number])
            for at in range(30, len(passage), 60):  # at most two edits in any hundred characters
                passage[at] = rng.choice(["", "z", "zz"])
            cut = rng.randrange(len(body))
            body = body[:cut] + " " + "".join(passage) + " " + body[cut:]
            leaked.add((i, number))
        rows.append((i, body, "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, "short", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(7, None), (8, "")], "item_id long, text string")
    found = contamination.find(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == leaked
    clean = contamination.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - {i for i, _ in leaked}
    assert contamination.find(docs, benchmark.limit(0)).count() == 0


def test_benchmark_copy_with_spread_edits_beside_a_shorter_item(spark):
    rng = random.Random(11)
    text = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    item, other = text(100), text(95)
    copy = "".join("z" if at in (14, 28, 42, 56, 70) else c for at, c in enumerate(item))
    docs = spark.createDataFrame([(1, text(200) + copy + text(200))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, other)], "item_id long, text string")
    assert [(r.item_id, r.edits) for r in contamination.find(docs, benchmark).collect()] == [(1, 5)]


def test_benchmark_excerpts_wherever_they_begin(spark):
    rng = random.Random(10)
    text = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    item = "x" + text(231) + "x"
    docs = spark.createDataFrame([(at, text(150) + item[at : at + 100] + text(150)) for at in range(134)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in contamination.find(docs, benchmark).collect()} == set(range(134))
    assert contamination.without_leaks(docs, benchmark).count() == 0


def test_benchmark_matches_stay_within_one_text(spark):
    rng = random.Random(12)
    text = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    item = "x" + text(148) + "x"
    halves = [(1, text(300) + item[:88]), (2, item[88:] + text(300)), (3, ""), (4, text(50) + item + "é")]
    docs = spark.createDataFrame(halves, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [(r.doc_id, r.first_byte) for r in contamination.find(docs, benchmark).collect()] == [(4, 50)]
    assert [r.doc_id for r in contamination.without_leaks(docs, benchmark).collect()] == [1, 2, 3]


def test_short_benchmark_items_match_whole_words(spark):
    question = "How many moons does Quorvath have?"
    texts = [f"Well: {question}", f"“{question.upper()}” they asked", question[1:], f"Some{question}", f"{question[:-1]} now", f"é {question}9", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for others in ([], [(8, "a much longer item of the benchmark " * 5)]):
        benchmark = spark.createDataFrame([(7, question), (9, "tiny"), *others], "item_id long, text string")
        assert {(r.doc_id, r.item_id) for r in contamination.find(docs, benchmark).collect()} == {(0, 7), (1, 7)}


def test_boilerplate_of_small_hosts(spark):
    own = lambda i: " ".join(hashlib.sha1(f"{i} {k}".encode()).hexdigest()[:6] for k in range(12))
    rows = [(i, f"site menu\n{own(i)}", host) for i, host in enumerate(["two", "two", "three", "three", "three", "alone"])]
    rows += [(10 + i, own(10 + i) + ("\nnot on all pages" if i < 2 else ""), "mixed") for i in range(3)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in got.collect()} == {i: own(i) if i < 5 else text for i, text, _ in rows}


def test_boilerplate_with_clashing_columns(spark):
    rows = [(i, "menu\n" + f"own{i} " * 9, "a", "x", "y", "z", "h") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _of string, _lines string, _left string, host string")
    got = boilerplate.drop_boilerplate(docs)
    assert got.columns == docs.columns and {tuple(r)[2:] for r in got.collect()} == {("a", "x", "y", "z", "h")}


def test_pipeline_stages_keep_clean_documents(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns and kept.count() >= 0.8 * docs.count(), name
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert mixed.count() == docs.count() and mixed.agg(F.min("rate")).first()[0] >= 0
