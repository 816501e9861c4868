"""Personal data in texts: fixed forms, and more found by the contexts they stand in.

E-mail addresses, IP addresses, card and phone numbers are found by their form.  These
seeds teach lexical patterns: the one or two words before an identifier, alone or with
the word after it.  Spark scores the graph of patterns and identifiers in turns: a
pattern is as good as the share of its different identifiers that are known to be of one
kind (the lower end of a confidence interval), and an unknown identifier is as good as
its best pattern.  Patterns above ``CONFIDENCE`` mark further identifiers, so a number in
an unusual form is found where such numbers usually stand.

Spans are (kind, start, end, base) in code points, the end exclusive, sorted by kind and
start.  Spans by form never change; added ones do not overlap them.  Null and empty texts
have none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm import worker_memory
from keyloom.session import scratch_path

KINDS = ("email", "ip", "card", "phone")
CONFIDENCE = 0.8
ROUNDS = 3
ROWS_AT_ONCE = 500
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"
Span = tuple[str, int, int]

_digit = re.compile(r"[0-9]").search
_before_at = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_ip = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)").finditer
_card = re.compile(r"[0-9](?:[\x20-]?[0-9])+").finditer
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]").finditer
_rest = re.compile(r"\S*").match
# Loose forms, which count only where a context speaks for them: jane@localhost, jane (at)
# example dot com, and digit groups with spaces between them.
_at_sign = re.compile(r"@|[ ]?[(\[{<][ ]?at[ ]?[)\]}>][ ]?|[ ]at[ ](?=[\w-]++(?:\.|[ ]dot[ ])\w)", re.I).finditer
_site = re.compile(r"[\w-]++(?:(?:\.|[ ]?[(\[{<][ ]?dot[ ]?[)\]}>][ ]?|[ ]dot[ ])[\w-]++)*+", re.I).match
_group = re.compile(r"[+(]*[0-9][0-9().+/-]*").fullmatch
_next_group = re.compile(r"[ \t]+(?:[/.-][ \t]+)?([+(]*[0-9][0-9().+/-]*)(?=[\s.,;:!?\"')\]}>]|$)").match
MOST_DIGITS = 19
_EDGES = ".,;:!?#$%&*|\"'()[]{}<>="


def _emails(text: str) -> Iterator[Span]:
    """Read from each @ outwards, so that long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _before_at:
            start -= 1
        m = _domain(text, at) if start < at else None
        if m:
            yield "email", start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans found by their form, by kind and start."""
    found = list(_emails(text))
    if _digit(text) is None:
        return found
    for m in _ip(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m.groups()):
            found.append(("ip", m.start(), m.end()))
    for m in _card(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _phone(text):
            if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


def _loose_emails(text: str) -> Iterator[tuple[int, int]]:
    """Names and sites around an at-sign or a written "at"."""
    done = 0
    for m in _at_sign(text):
        start = m.start()
        while start > done and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        site = _site(text, m.end()) if done <= start < m.start() else None
        if site:
            yield start, site.end()
            done = site.end()


def _end_of_number(text: str, word: str, end: int) -> int:
    """Where the digit groups that start with ``word`` end, as far as one number can reach."""
    digits = sum(map(str.isdigit, word))
    while (m := _next_group(text, end)) and (digits := digits + sum(map(str.isdigit, m[1]))) <= MOST_DIGITS:
        end = m.end()
    return end


def other_mentions(text: str, base: list[Span]) -> Iterator[tuple[int, int, str]]:
    """Possible identifiers that touch no base span, without punctuation around them.

    The third value is their shape: "email", "number" for several digit groups, or "word"
    for a word with a digit, which may be of any kind.
    """
    taken = sorted((a, b) for _, a, b in base)
    loose, k = [], 0
    for a, b in _loose_emails(text):
        while k < len(taken) and taken[k][1] <= a:
            k += 1
        if k == len(taken) or taken[k][0] >= b:
            loose.append((a, b))
            yield a, b, "email"
    taken = sorted(taken + loose)
    at, k = 0, 0
    while m := _digit(text, at):
        i = m.start()
        start = max(text.rfind(" ", at, i), text.rfind("\n", at, i), text.rfind("\t", at, i), at - 1) + 1
        end = _rest(text, i).end()
        word = text[start:end]
        last = _end_of_number(text, word, end) if _group(word) else end
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if last > end and k < len(taken) and taken[k][0] < last:
            last = end
        shape = "number" if last > end else "word"
        at, word = last, text[start:last]
        a = start + len(word) - len(word.lstrip(_EDGES))
        b = last - len(word) + len(word.rstrip(_EDGES))
        if a > start and text[a - 1] == "(" and ")" in text[a:b]:
            a -= 1
        while k < len(taken) and taken[k][1] <= a:
            k += 1
        if b - a >= 5 and (k == len(taken) or taken[k][0] >= b):
            yield a, b, shape


def fits(shape: str, kind: str) -> F.Column:
    """Whether a mention of the shape can be of the kind."""
    return (F.col(shape) == "word") | ((F.col(shape) == "email") == (F.col(kind) == "email"))


def contexts(text: str, start: int, end: int) -> list[str]:
    """The patterns that a mention matches; _ stands for the mention."""
    left = [w.strip(_EDGES) or w for w in text[max(0, start - 60) : start].lower().split()[-2:]]
    right = [w.strip(_EDGES) or w for w in text[end : end + 30].lower().split()[:1]]
    if not left:
        return []
    found = [f"{left[-1]} _"]
    if len(left) > 1:
        found.append(f"{left[0]} {left[1]} _")
    if right:
        found.append(f"{left[-1]} _ {right[0]}")
    return found


def all_spans(text: str | None, added: list[dict] | None) -> list[dict]:
    """Spans by form and ``added`` ones, by kind and start."""
    found = [(kind, a, b, True) for kind, a, b in base_spans(text or "")]
    found += [(s["kind"], s["start"], s["end"], False) for s in added or ()]
    found.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return [dict(zip(("kind", "start", "end", "base"), s)) for s in found]


def _mentions(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("pattern", pa.string()), ("mention", pa.string()), ("kind", pa.string()), ("shape", pa.string())]))

    def mentions(some: list[str | None]) -> pa.Array:
        out = []
        for text in some:
            base = base_spans(text or "")
            every = [(*x, None) for x in base] + [(None, *x) for x in other_mentions(text or "", base)]
            out.append(
                [
                    {"pattern": c, "mention": text[a:b], "kind": k, "shape": shape}
                    for k, a, b, shape in every
                    for c in contexts(text, a, b)
                ]
            )
        return pa.array(out, kind)

    return worker_memory.in_parts(texts, ROWS_AT_ONCE, mentions)


_mentions.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}


def _places(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("pattern", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("shape", pa.string())]))

    def places(some: list[str | None]) -> pa.Array:
        out = []
        for text in some:
            others = other_mentions(text or "", base_spans(text or ""))
            out.append([{"pattern": c, "start": a, "end": b, "shape": x} for a, b, x in others for c in contexts(text, a, b)])
        return pa.array(out, kind)

    return worker_memory.in_parts(texts, ROWS_AT_ONCE, places)


_places.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}


def learn_patterns(docs: DataFrame, text: str = "text") -> DataFrame:
    """Stored table of good patterns, learned from all texts: pattern, kind, low (confidence)."""
    spark = docs.sparkSession
    path = scratch_path(spark, "mention-graph")
    mentions = F.arrow_udf(_mentions, "array<struct<pattern:string,mention:string,kind:string,shape:string>>")
    graph = docs.select(F.inline(mentions(F.col(text)))).groupBy("pattern", "mention")
    graph = graph.agg(F.max("kind").alias("kind"), F.max("shape").alias("shape"))
    graph.write.parquet(path)
    graph = spark.read.parquet(path)
    sizes = graph.groupBy("pattern").agg(F.count("*").alias("n"))
    known = graph.where("kind is not null").select("mention", "kind", F.lit(1.0).alias("worth")).distinct()
    worth, good = known, None
    for _ in range(ROUNDS):
        hits = graph.select("pattern", "mention").join(worth, "mention").groupBy("pattern", "kind").agg(F.sum("worth").alias("hits"))
        # Lower end of Wilson's interval for the share of known mentions, at 95 % on one side.
        p, n, z = F.least(F.col("hits") / F.col("n"), F.lit(1.0)), F.col("n"), 1.645
        low = (p + z * z / (2 * n) - z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        good = hits.join(sizes, "pattern").withColumn("low", low).where(F.col("low") >= CONFIDENCE)
        new = graph.where("kind is null").join(good.select("pattern", F.col("kind").alias("k"), "low"), "pattern").where(fits("shape", "k"))
        worth = known.union(new.groupBy("mention", F.col("k").alias("kind")).agg(F.max("low").alias("worth")))
    good.select("pattern", "kind", "low").write.parquet(f"{path}-patterns")
    return spark.read.parquet(f"{path}-patterns")


def with_spans(docs: DataFrame, patterns: DataFrame, column: str, text: str = "text") -> DataFrame:
    """``docs`` with a column of all spans in a text."""

    def find(texts: pa.Array, added: pa.Array) -> pa.Array:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        out = []
        for i in range(0, len(texts), ROWS_AT_ONCE):
            parts = (x.slice(i, ROWS_AT_ONCE).to_pylist() for x in (texts, added))
            out += [all_spans(t, some) for t, some in zip(*parts)]
        worker_memory.give_back()
        return pa.array(out, pa.list_(span))

    find.__annotations__ = {"texts": pa.Array, "added": pa.Array, "return": pa.Array}
    spans = F.arrow_udf(find, SPANS)
    if patterns.isEmpty():
        return docs.withColumn(column, spans(text, F.lit(None).cast("array<struct<kind:string,start:int,end:int>>")))
    places = F.arrow_udf(_places, "array<struct<pattern:string,start:int,end:int,shape:string>>")
    # Equal texts have equal spans, so a digest of the text stands for it.
    marked = docs.select(F.md5(text).alias("_digest"), F.inline(places(text))).join(patterns, "pattern").where(fits("shape", "kind"))
    best = marked.groupBy("_digest", "start", "end").agg(F.max(F.struct("low", "kind")).alias("best"))
    added = best.groupBy("_digest").agg(F.collect_list(F.struct("best.kind", "start", "end")).alias("_added"))
    joined = docs.withColumn("_digest", F.md5(text)).join(added, "_digest", "left")
    return joined.withColumn(column, spans(text, "_added")).drop("_digest", "_added")


def redact(text: F.Column, found: F.Column) -> F.Column:
    """The text with each span replaced by its kind in brackets; overlapping spans count as one."""

    def cover(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, some in zip(texts.to_pylist(), found.to_pylist()):
            parts, at = [], 0
            for s in sorted(some or (), key=lambda s: s["start"]):
                if s["start"] >= at:
                    parts += [t[at : s["start"]], f"[{s['kind'].upper()}]"]
                at = max(at, s["end"])
            out.append(t if t is None else "".join(parts) + t[at:])
        worker_memory.give_back()
        return pa.array(out, pa.string())

    cover.__annotations__ = {"texts": pa.Array, "found": pa.Array, "return": pa.Array}
    return F.when(F.size(found) > 0, F.arrow_udf(cover, "string")(text, found)).otherwise(text)
