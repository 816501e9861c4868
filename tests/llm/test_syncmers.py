import random

import xxhash
from pyspark.sql import functions as F

from keyloom.llm import queries, syncmers


def chained(*values, seed=42):
    for v in values:
        seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else (v % 2**64).to_bytes(8, "little"), seed=seed)
    return seed - 2**64 if seed >= 2**63 else seed


def plain_anchors(text):
    """Closed syncmers of five words, with the two-word run of the smallest hash at an edge."""
    words = [w.decode() for w in (text or "").encode().split()]
    if len(words) < 5:
        return [chained(*words) % 2**64 >> 32] if words else []
    pairs = [chained(*words[i : i + 2]) for i in range(len(words))]
    out = []
    for i in range(len(words) - 4):
        inner = pairs[i : i + 4]
        if min(inner) in (inner[0], inner[3]) or i in (0, len(words) - 5):
            out.append(chained(inner[0], inner[2], inner[3]) % 2**64 >> 32)
    return out


def anchors_of(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("*", "1 as words", "2 as inner")
    return [r.a for r in syncmers.with_anchors(docs, "text", "a").select("a").collect()]


def test_anchors_equal_a_plain_version(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["a", "b", "漢", "dé"]) for _ in range(n)) for n in (1, 4, 5, 6, 30, 30, 300)]
    texts += [None, "", " \n", "x " * 200_000, texts[4]]
    found = anchors_of(spark, texts)
    assert found == [plain_anchors(t) for t in texts] and found[4] == found[-1]


def test_a_passage_keeps_its_anchors_and_every_word_counts(spark):
    words = [f"w{i}" for i in range(400)]
    passage, other = " ".join(words[:200]), " ".join(words[200:])
    changed = [" ".join([*words[:k], "new", *words[k + 1 : 200]]) for k in range(0, 200, 7)]
    alone, inside, *edits = anchors_of(spark, [passage, f"{other} {passage} {other}", *changed])
    assert len(set(alone) - set(inside)) <= 2
    assert all(e != alone for e in edits)


def test_likeness_of_odd_texts(spark):
    rows = [(1, "a b c d e f", "a b c d e f", ""), (1, None, "", None), (None, "", "a", " "), (2, "a b", "c", "a  b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, next_text string")
    found = queries.edit_likeness(docs).collect()
    assert [(r.near_edited, r.near_next) for r in found] == [(1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 1.0)]
    assert queries.edit_likeness(docs.where(F.lit(False))).count() == 0


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "a", "b", "c")], "doc_id long, text string, edited string, next_text string")
    assert "Python" not in queries.edit_likeness(docs)._jdf.queryExecution().executedPlan().toString()
