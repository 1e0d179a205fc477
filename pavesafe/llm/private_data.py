"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their plain written form.  The random field then looks at every
stretch of text that holds a digit, an at sign or a sign written out, as in
``name at host dot com``.  It scores whole candidate segments by their shape and
picks boundaries and kinds jointly by dynamic programming over segments of
bounded length.  It learns from what the patterns find, left as it is and written
in the ways by which people hide such items from patterns, and from prose with the
same words in it.  Its segments are added where they do not overlap a pattern match.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.llm.frames import map_texts, table
from pavesafe.llm.words import utf8

KINDS = ["email", "ip", "card", "phone"]
MAX_SEGMENT = 14

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = np.isin(np.arange(256), np.frombuffer(b"0123456789@", np.uint8))
_MARK = re.compile(r"[0-9@]")
_BLANK = " \t\n\v\f\r"

# Signs written out: in brackets, or as words or signs between blanks.
_BRACKETED = r" ?[\[({<](?i:at|dot|[@.])[\])}>] ?"
_WORDED = r" (?i:at|dot|[@.]) "
_JOINT = re.compile(f"{_BRACKETED}|{_WORDED}")
_PIECE = re.compile(rf"{_BRACKETED}|{_WORDED}|[^\W\d_]+|[0-9]+|.", re.DOTALL)
# Where to look for them: "at" between blanks is too common, and so is a full stop unless digits surround it.
_HINT = r"[\[({<](?i:at|dot|[@.])[\])}>]| (?i:dot|@) |[0-9] \. [0-9]"
_HINTED = re.compile(_HINT)
_TELLING = re.compile(r"[0-9@]| (?i:at) |[\[({<](?i:at)[\])}>]")
_NEAR = re.compile(r"\s?\S*(?:\s\S+){0,4}")
REACH = 80  # characters looked at on each side of a sign written out

# Ways to write the at sign and the dots of an address, the dots of an IP address, and the gaps of a card number.
HIDDEN_SIGNS = [(" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", " . "), ("(at)", "."), (" [at] ", ".")]
HIDDEN_DOTS = ["[.]", " . ", "(.)", " dot ", "[dot]"]
CARD_GAPS = [".", "/", "  ", "_"]
PLUS_SIGNS = ["", "00"]
WAYS = {"email": len(HIDDEN_SIGNS), "ip": len(HIDDEN_DOTS), "card": len(CARD_GAPS), "phone": len(PLUS_SIGNS)}

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns, by kind and then by place; failing matches are not tried again."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            out.append(("email", start, match.end()))
            free = match.end()
        at = text.find("@", match.end() if match else at + 1)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m.groups()):
            out.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 40 and 13 <= len(d := _digits(m.group())) <= 19 and luhn(d):
            out.append(("card", m.start(), m.end()))
    if "+" in text:
        out += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return out


def stretches(text: str) -> list[tuple[int, int]]:
    """Runs of neighbouring blank-separated tokens that each hold a digit or an at sign,
    and up to five tokens on each side of a sign written out."""
    out = _marked(text)
    near = []
    for m in _HINTED.finditer(text):
        left = _NEAR.match(text[max(0, m.start() - REACH) : m.start()][::-1]).end()
        near.append((m.start() - left, m.end() + _NEAR.match(text[m.end() : m.end() + REACH]).end()))
    if not near:
        return out
    joined: list[tuple[int, int]] = []
    for s, e in sorted(out + near):
        if joined and s <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(e, joined[-1][1]))
        else:
            joined.append((s, e))
    return joined


def _marked(text: str) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    match = _MARK.search(text)
    while match:
        start = end = match.start()
        floor = out[-1][1] if out else 0
        while start > floor and text[start - 1] not in _BLANK:
            start -= 1
        while end < len(text) and text[end] not in _BLANK:
            end += 1
        if out and start - out[-1][1] <= 2:
            out[-1][1] = end
        else:
            out.append([start, end])
        match = _MARK.search(text, end)
    return [(s, e) for s, e in out]


@lru_cache(200_000)
def _shape_features(segment: str) -> tuple[str, ...]:
    """What the random field sees of one whole segment."""
    joints = _JOINT.findall(segment)
    written = "sign" if not joints else "bracket" if any(c in "[({<" for j in joints for c in j) else "word"
    segment = _JOINT.sub(lambda m: "@" if m.group().strip(" [](){}<>").lower() in ("at", "@") else ".", segment)
    digits = _digits(segment)
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", segment))
    signs = "".join(sorted(set(re.sub(r"[a9 ]", "", shape))))
    parts = segment.split(".")
    octets = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
    return (
        "bias",
        f"shape {shape.lstrip('+') if len(shape) < 24 else 'long'}",
        f"signs {signs}",
        f"digits {min(len(digits), 20)} {'a' in shape}",
        f"card {13 <= len(digits) <= 19 and luhn(digits)} {'a' in shape}",
        f"octets {octets}",
        f"at {segment.count('@')} {'.' in segment.rpartition('@')[2]} {written}",
        f"address {_ADDRESS.fullmatch(segment) is not None} {written}",
        f"number {'a' in shape or '@' in segment} {(len(digits) > 8) + (len(digits) > 12) + (len(digits) > 15)} {len(set(signs) - {' '}) > 1}",
        f"end {segment.rpartition('.')[2].lower() if '@' in segment else ''}",
    )


def _pieces(text: str) -> array:
    """Where each run of letters, run of digits or single sign begins, and the length of the text."""
    return array("q", [*(m.start() for m in _PIECE.finditer(text)), len(text)])


def _candidates(text: str, pieces: array) -> Iterator[tuple[int, int, int, int, tuple[str, ...]]]:
    """Each candidate segment by its start: piece bounds, text bounds, features."""
    n, closing = len(pieces) - 1, len(text.rstrip(".,;:!?)\"'"))
    for i in range(n):
        start = pieces[i]
        if not (text[start].isalnum() or text[start] in "+("):
            continue
        before = text[start - 1] if start else " "
        left = "blank" if before in _BLANK else "word" if before.isalnum() else "sign"
        for j in range(i + 1, min(i + MAX_SEGMENT, n) + 1):
            end = pieces[j]
            if not text[end - 1].isalnum() or end - start > 200 or not _TELLING.search(text, start, end):
                continue
            after = text[end] if end < len(text) else " "
            right = "blank" if after in _BLANK else "word" if after.isalnum() else "stop" if end >= closing else "sign"
            yield i, j, start, end, (*_shape_features(text[start:end]), f"left {left}", f"right {right}")


def _scores(features: tuple[str, ...], weights: dict[str, np.ndarray]) -> np.ndarray:
    found = [w for f in features if (w := weights.get(f)) is not None]
    return np.sum(found, axis=0) if found else np.full(len(KINDS), -5.0)


def hidden(kind: str, item: str, way: int) -> str:
    """``item`` written so that its pattern no longer finds it, in one of several ways."""
    if kind == "email":
        name, _, host = item.partition("@")
        at, dot = HIDDEN_SIGNS[way % len(HIDDEN_SIGNS)]
        return name + at + host.replace(".", dot)
    if kind == "ip":
        return item.replace(".", HIDDEN_DOTS[way % len(HIDDEN_DOTS)])
    if kind == "phone":
        return PLUS_SIGNS[way % len(PLUS_SIGNS)] + item[1:]
    digits = _digits(item)
    return CARD_GAPS[way % len(CARD_GAPS)].join(digits[i : i + 4] for i in range(0, len(digits), 4))


def _examples(seen: list[str]) -> Iterator[tuple[str, dict[tuple[int, int], int]]]:
    """Texts with the places and kinds of their items: as they are, with the items hidden in
    every way, with short numbers in their place, and prose with the same words."""
    for text in seen:
        found = sorted(pattern_spans(text), key=lambda s: s[1:])
        gold = [s for i, s in enumerate(found) if not i or s[1] >= found[i - 1][2]]
        yield text, {(s, e): KINDS.index(kind) for kind, s, e in gold}
        for way in range(max((WAYS[kind] for kind, *_ in gold), default=0)):
            parts, places, at = "", {}, 0
            for kind, s, e in gold:
                parts += text[at:s]
                item = hidden(kind, text[s:e], way)
                places[len(parts), len(parts) + len(item)] = KINDS.index(kind)
                parts, at = parts + item, e
            yield parts + text[at:], places
        for size in (1, 2, 4) if gold else ():
            parts, at = "", 0
            for _, s, e in gold:
                parts, at = parts + text[at:s] + _digits(text[s:e])[:size], e
            yield parts + text[at:], {}
        words = [w for w in text.split() if w.isalpha()]
        for first, second, third in zip(words, words[1:], words[2:]):
            yield f"{first} at {second} dot {third}", {}


def _logsum(ways: list[float]) -> float:
    top = max(ways)
    return top + math.log(sum(math.exp(w - top) for w in ways))


def train(seen: list[str], rounds: int = 6, rate: float = 0.3) -> dict[str, np.ndarray]:
    """Weights per feature and kind that maximise the likelihood of the known items as segmentation."""
    number: dict[str, int] = {}
    examples = []
    for text, gold in _examples(seen):
        pieces = _pieces(text)
        found = list(_candidates(text, pieces)) if len(pieces) <= 61 else []
        if found:
            true = np.zeros((len(found), len(KINDS)))
            for c, (_, _, start, end, _) in enumerate(found):
                if (start, end) in gold:
                    true[c, gold[start, end]] = 1
            ids = np.array([[number.setdefault(f, len(number)) for f in c[4]] for c in found])
            examples.append((len(pieces) - 1, [c[:2] for c in found], ids, true))
    weights = np.zeros((len(number), len(KINDS)))
    squares = np.full_like(weights, 1e-2)
    for _ in range(rounds):
        for n, bounds, ids, true in examples:
            scores = weights[ids].sum(1)
            flat = np.log(np.exp(np.minimum(scores, 50)).sum(1)).tolist()
            ending: list[list[int]] = [[] for _ in range(n + 1)]
            starting: list[list[int]] = [[] for _ in range(n + 1)]
            for c, (i, j) in enumerate(bounds):
                ending[j].append(c)
                starting[i].append(c)
            ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
            for j in range(1, n + 1):
                ahead[j] = _logsum([ahead[j - 1], *(ahead[bounds[c][0]] + flat[c] for c in ending[j])])
            for i in range(n - 1, -1, -1):
                behind[i] = _logsum([behind[i + 1], *(behind[bounds[c][1]] + flat[c] for c in starting[i])])
            around = np.array([ahead[i] + behind[j] - ahead[n] for i, j in bounds])
            slope = true - np.exp(np.minimum(around[:, None] + scores, 0))
            some = np.abs(slope).max(1) >= 1e-3
            ids, slope = ids[some], slope[some][:, None, :]
            np.add.at(squares, ids, slope**2)
            np.add.at(weights, ids, rate * slope / np.sqrt(squares[ids]))
    return {f: weights[k] for f, k in number.items() if weights[k].any()}


def decode(text: str, weights: dict[str, np.ndarray]) -> list[Span]:
    """The best segmentation of one stretch: its segments of a kind, by place.

    Time and memory grow in proportion to the stretch, since segments are bounded.
    """
    pieces = _pieces(text)
    n, reached = len(pieces) - 1, 0
    # Per place the best score up to it, where its last segment begins, and that segment's kind (-1: none).
    best, back, kinds = array("d", [0.0]) * (n + 1), array("q", range(-1, n)), array("b", [-1]) * (n + 1)
    seen: dict[tuple[str, ...], tuple[float, int]] = {}  # segments of one shape score alike
    for i, j, _, _, features in _candidates(text, pieces):
        reached = _pass_on(best, back, kinds, reached, i)
        if features not in seen:
            scores = _scores(features, weights)
            seen[features] = float(scores.max()), int(scores.argmax())
        score, top = seen[features]
        if score > 0 and best[i] + score > best[j]:
            best[j], back[j], kinds[j] = best[i] + score, i, top
    _pass_on(best, back, kinds, reached, n)
    out, j = [], n
    while j:
        if kinds[j] >= 0:
            out.append((KINDS[kinds[j]], pieces[back[j]], pieces[j]))
        j = back[j]
    return out[::-1]


def _pass_on(best: array, back: array, kinds: array, reached: int, to: int) -> int:
    """Settle the places up to ``to``: one without a better segment takes over the score of the place before."""
    for j in range(reached + 1, to + 1):
        if best[j - 1] >= best[j]:
            best[j], back[j], kinds[j] = best[j - 1], j - 1, -1
    return max(reached, to)


def fit(docs: DataFrame, text: str = "text", max_examples: int = 1_500) -> dict[str, np.ndarray]:
    """Train the random field on at most ``max_examples`` stretches of the texts, picked by hash, with a few words around them."""

    def around(t: str, s: int, e: int) -> str:
        return t[s - _NEAR.match(t[max(0, s - REACH) : s][::-1]).end() : e + _NEAR.match(t[e : e + REACH]).end()]

    def cut(batch: pa.RecordBatch):
        found = {around(t, s, e) for t in batch["text"].to_pylist() if t and _MARK.search(t) for s, e in _marked(t) if e - s < 200}
        yield pa.RecordBatch.from_pydict({"stretch": pa.array(sorted(found), pa.string())})

    rows = map_texts(docs.select(F.col(text).alias("text")), "text", cut, "stretch string")
    chosen = rows.groupBy("stretch").count().orderBy(F.xxhash64("stretch"), "stretch").limit(max_examples)
    return train([r["stretch"] for r in chosen.collect()])


def find(docs: DataFrame, weights: dict[str, np.ndarray], keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``found``: kind, start, end (code points, end exclusive) and whether a pattern matched.

    Spans come by kind, then by start.  Null and empty texts have none.
    """
    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])

    def spans(value: str) -> list[dict]:
        base = pattern_spans(value)
        taken = sorted((s, e) for _, s, e in base)
        added = []
        for s, e in stretches(value):
            for kind, a, b in decode(value[s:e], weights) if weights else []:
                if not any(x < s + b and s + a < y for x, y in taken):
                    added.append((kind, s + a, s + b))
        every = [(*x, True) for x in base] + [(*x, False) for x in added]
        every.sort(key=lambda x: (KINDS.index(x[0]), x[1]))
        return [dict(zip(("kind", "start", "end", "by_pattern"), x)) for x in every]

    def run(batch: pa.RecordBatch):
        data, bounds = utf8(batch["_text"])
        marks = np.searchsorted(np.flatnonzero(_SIGN[data]), bounds)
        hinted = pc.match_substring_regex(batch["_text"], _HINT).fill_null(False).to_numpy(zero_copy_only=False)
        some = np.flatnonzero((np.diff(marks) > 0) | hinted)
        found: list[list[dict]] = [[] for _ in range(len(batch))]
        for i, value in zip(some, batch["_text"].take(pa.array(some)).to_pylist()):
            found[i] = spans(value)
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(found, pa.list_(item))], [*keep, "found"])

    return map_texts(rows, "_text", run, f"{schema}, found array<struct<kind string, start long, end long, by_pattern boolean>>")


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of pattern matches of each kind, their digest, and all spans as text."""
    docs = table(spark, folder, "documents")
    found = find(docs, fit(docs), ["doc_id"])
    base = F.filter("found", lambda s: s["by_pattern"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
