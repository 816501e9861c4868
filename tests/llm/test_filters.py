"""Filters against plain Python versions, on small made-up texts with odd rows."""

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm import passage_matching, payload_archive, personal_data, risk_thresholds, severity, text_statistics
from keyloom.session import scratch_path

ODD = [(1, None), (2, ""), (2, " \n"), (None, "a b c a b c"), (3, "x " * 20_000), (4, "the cat\nsat\nthe cat\n\n# $"), (4, "the cat\nsat\nthe cat\n\n# $")]


def distance_in(item: str, text: str) -> int:
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, x in enumerate(item, 1):
            new.append(min(row[i - 1] + (x != c), row[i] + 1, new[i - 1] + 1))
        row, best = new, min(best, new[-1])
    return best


@settings(max_examples=200, deadline=None)
@given(st.text("ab ", min_size=1, max_size=12), st.text("ab ", max_size=30))
def test_bit_parallel_distance(item, text):
    assert passage_matching.least_distance(item, text, len(item)) == distance_in(item, text)


def test_passages_with_edits_are_found(spark):
    item = "Every passage of this made-up benchmark item stands in a text, perhaps with one or two edits."
    edited = item.replace("perhaps", "prehaps").upper()
    rows = [*ODD, (7, f"before {item} after"), (8, f"{edited}!!"), (9, "nothing of the kind")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as item_id")
    items = spark.createDataFrame([(5, item), (6, None), (7, ""), (8, "The kind"), (9, "thing of the"), (10, "Cat, sat")], "item_id long, text string")
    got = {(r.doc_id, *m) for r in passage_matching.with_matches(docs, items, "found").collect() for m in r.found}
    assert got == {(7, 5, 0, True), (8, 5, 2, True), (9, 8, 0, False), (4, 10, 0, False)}
    whole = spark.createDataFrame([("the KIND!",)], "text string")
    assert [tuple(m) for m in passage_matching.with_matches(whole, items, "found").first().found] == [(8, 0, True)]


def test_statistics_equal_plain_counts(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    got = text_statistics.with_statistics(docs, "text", ["doc_id"]).collect()
    for r, (_, text) in zip(got, ODD, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))


def test_windows_that_share_a_hash_are_told_apart(spark, monkeypatch):
    """With one bit of hash left, nearly all windows have the hash of another."""
    monkeypatch.setattr(text_statistics, "POSITION_BITS", 63)
    text = "a b c d e f g h i a b c j k l m n o p q r"
    docs = spark.createDataFrame([(1, text), (2, text.replace("a b c j", "j"))], "doc_id long, text string")
    assert [r.n_repeat_words for r in text_statistics.with_statistics(docs, "text", ["doc_id"]).collect()] == [6, 0]


def plain_cutoff(rows, strata):
    """The cutoff of one stratum from (good, steps) of its second half, without Spark."""
    from math import comb

    good = sorted((s for g, s in rows if g), reverse=True)
    n, tail, k = len(good), 0.0, -1
    while (tail := tail + comb(n, k + 1) * 0.05 ** (k + 1) * 0.95 ** (n - k - 1)) <= 0.05 / strata:
        k += 1
    if k < 0:
        return None
    least = next(c for c in sorted({s for _, s in rows}) if sum(x > c for x in good) <= k)
    bad = [s for g, s in rows if not g]
    caught = sorted(s for s in bad if s > least)
    if len(caught) <= 0.15 * len(bad):
        return None
    return (least + max(s for s in caught if sum(x >= s for x in caught) >= 0.95 * len(caught))) // 2


def test_cutoffs_equal_plain_ones_and_need_few_labels(spark):
    """Statistics here are made up: bad texts hold many symbols, good ones few."""
    from pyspark.sql import functions as F

    rng = np.random.default_rng(5)
    columns = ["n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words"]
    rows = []
    for stratum, n in (("large", 3000), ("small", 260), ("tiny", 60), (None, 40)):
        for i in range(n):
            good = bool(i % 5)
            symbols = int(rng.integers(0, 60) if good else rng.integers(40, 900))
            rows.append((stratum or "", good, symbols, int(rng.integers(0, 90)), 0, 0, 1000, 5000 + i, 10))
    schema = "stratum string, good boolean, " + ", ".join(f"{c} long" for c in [*columns, "n_words", "word_chars", "n_lines"])
    labelled = spark.createDataFrame(rows * 2, schema)
    cutoffs = risk_thresholds.fit_cutoffs(labelled)
    got = {r.stratum: r for r in cutoffs.collect()}
    rules = risk_thresholds.rule_values()
    values = spark.createDataFrame(rows, schema).select("stratum", "good", *[v.alias(k) for k, v in rules.items()])
    second = values.where(F.xxhash64(*rules) % 2 != 0).collect()

    def steps(r, usual):
        excess = [(r[k] - usual[k][1]) / max(usual[k][1] - usual[k][0], 0.02) * 100 for k in rules]
        return int(min(max(0, *excess), 10_000))

    assert set(got) == {"large", "small"}
    for stratum, r in got.items():
        assert r.cutoff == plain_cutoff([(x.good, steps(x, r.usual)) for x in second if x.stratum == stratum], 4)
    judged = risk_thresholds.apply_cutoffs(labelled, cutoffs).withColumn("rejected", F.size("broken_rules") > 0)
    share = {(r.stratum, r.good): r.s for r in judged.groupBy("stratum", "good").agg(F.avg(F.col("rejected").cast("int")).alias("s")).collect()}
    assert all(share[s, True] <= 0.05 and share[s, False] > 0.5 for s in got)
    assert share["tiny", False] == 0 and risk_thresholds.fit_cutoffs(labelled.limit(0)).count() == 0


def test_allowed_rejections_are_exact(spark):
    from math import comb

    def slow(n: int, p: float, error: float) -> int:
        tail, k = 0.0, -1
        while (tail := tail + comb(n, k + 1) * p ** (k + 1) * (1 - p) ** (n - k - 1)) <= error:
            k += 1
        return k

    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(n,) for n in (0, 10, 100, 500, 1000)], "n long")
    got = rows.select("n", risk_thresholds.allowed_rejections(F.col("n"), 0.05, F.lit(0.01)).alias("k")).collect()
    assert {r.n: r.k for r in got} == {n: slow(n, 0.05, 0.01) if n else -1 for n in (0, 10, 100, 500, 1000)}


def test_ordinal_regression_orders_grades():
    rng = np.random.default_rng(3)
    grades = rng.integers(0, 3, 600)
    present = [(i, f) for i, g in enumerate(grades) for f in range(4) if rng.random() < (0.1 + 0.4 * g if f < 2 else 0.5)]
    rows, features = np.array(present).T
    weights, thresholds = severity.fit_ordinal(rows, features, grades, 4)
    assert min(weights[:2]) > 0.5 > max(abs(weights[2:])) and thresholds[0] < thresholds[1]


def test_contexts_reveal_unusual_numbers(spark):
    """Phone numbers here are made up."""
    known = [(i, f"please call me at +1 555 010 {1000 + i} today") for i in range(40)]
    docs = spark.createDataFrame([*known, (99, "please call me at 555-0199x7 today"), *ODD], "doc_id long, text string")
    found = personal_data.with_spans(docs, personal_data.learn_patterns(docs), "s")
    row = found.where("doc_id = 99").first()
    assert [(s.kind, row.text[s.start : s.end], s.base) for s in row.s] == [("phone", "555-0199x7", False)]
    covered = found.select("doc_id", personal_data.redact(found.text, found.s).alias("t")).where("doc_id = 99").first()
    assert covered.t == "please call me at [PHONE] today"


def test_contexts_reveal_loose_forms(spark):
    """Phone numbers and addresses here are made up."""
    known = [(i, f"please call me at +1 555 010 {1000 + i} today or write to jane{i}@example.com soon") for i in range(40)]
    numbers = ["974 555 3436", "(974) 555 - 3437"]
    addresses = ["jane(at)example.com", "jane@localhost", "jane [at] example [dot] com", "jane at example dot com"]
    rows = [(100, f"please call me at {x} today", x) for x in numbers]
    rows += [(100, f"or write to {x} soon", x) for x in addresses]
    docs = spark.createDataFrame([(*k, None) for k in known] + rows, "doc_id long, text string, hidden string")
    found = personal_data.with_spans(docs, personal_data.learn_patterns(docs), "s").where("doc_id = 100").collect()
    got = {(s.kind, r.text[s.start : s.end], r.hidden) for r in found for s in r.s}
    assert got == {("phone", x, x) for x in numbers} | {("email", x, x) for x in addresses}


def test_contexts_count_in_a_large_corpus(spark):
    """Phone numbers here are made up; 2.4 million other contexts surround theirs."""
    words = "transform(sequence(id * 1000, id * 1000 + 999), x -> concat('item', x + 100000))"
    other = spark.range(1000, 1800).selectExpr("id as doc_id", f"concat_ws(' ', {words}) as text")
    known = [(i, f"please call me at +1 555 010 {1000 + i} today") for i in range(20)]
    docs = spark.createDataFrame([*known, (99, "please call me at 555-0199x7 today")], "doc_id long, text string").union(other)
    patterns = {(r.pattern, r.kind) for r in personal_data.learn_patterns(docs).collect()}
    assert patterns == {("at _", "phone"), ("me at _", "phone"), ("at _ today", "phone")}


def test_archive_stores_payloads_once(spark):
    long = "<p>made up</p>" * 20
    rows = [(3, "u", long), (1, "v", long), (1, "v", long), (5, None, "short"), (6, "w", "short"), (7, "x", None), (None, "y", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = scratch_path(spark, "archive")
    digested = payload_archive.digested(pages)
    payload_archive.store(payload_archive.page_records(digested, "2024-01-01T00:00:00Z"), digested, path)
    got = payload_archive.restore(spark, path).withColumn("kind", payload_archive.header_value("WARC-Type"))
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    found = sorted((r.page_id or 0, r.kind, bytes(r.payload).decode(), r.intact) for r in got.collect())
    kinds = ["revisit", "response", "revisit", "revisit", "response", "response", "response"]
    texts = [long, long, long, long, "short", "short", ""]
    assert found == [(k, *x, True) for k, x in zip([0, 1, 1, 3, 5, 6, 7], zip(kinds, texts))]
