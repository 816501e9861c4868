"""The learned models and the whole pipeline on the small stored tables with odd rows."""

from collections import Counter
from math import isclose, log10

import numpy as np

import corpus_pipeline
from keyloom.llm import class_ngrams, queries


def test_class_model_beats_single_words(spark):
    rows = [(i, "Red cat sat. Red dog ran." if i % 2 else "un chat noir un chien noir") for i in range(60)]
    rows += [(100, None), (101, ""), (None, "red unknown"), (5, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as score")
    model = class_ngrams.fit(docs.select("text"), classes=4)
    counts = Counter(w for _, t in rows for w in class_ngrams.tokens(t))
    room = sum(counts.values()) + 0.5 * (len(counts) + 1)
    got = class_ngrams.score(docs, model).collect()
    assert len(got) == len(rows) and sum(r.score for r in got) > sum(r.base_score for r in got)
    expected = Counter(round(sum(log10((counts[w] + 0.5) / room) for w in class_ngrams.tokens(t)), 6) for _, t in rows)
    assert Counter(round(r.base_score, 6) for r in got) == expected
    assert isclose(float((10**model.step).sum()), 4, abs_tol=1e-6)


def test_class_score_equals_its_formula(spark, monkeypatch):
    """Words that stand in different places never share a class; one word and the ends are beyond the known ones."""
    monkeypatch.setattr(class_ngrams, "KNOWN_WORDS", 9)
    kinds = [("red", "blue", "green"), ("cat", "dog", "cow"), ("sat", "ran", "slept")]
    rows = [" ".join(k[(i // 3**j + n) % 3] for n in range(4) for j, k in enumerate(kinds)) for i in range(27)]
    rows += ["odd once", "", None]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    m = class_ngrams.fit(docs.select("text"), classes=5)
    words = [class_ngrams.tokens(t) for t in rows]
    counts = Counter(w for t in words for w in t)
    group = {w: int(m.class_of[m.units.of([w])[0]]) for w in counts}
    pairs = Counter((group[a], group[b]) for t in words for a, b in zip([class_ngrams.END, *t], t))
    left = Counter(group[a] for t in words for a in [class_ngrams.END, *t[:-1]])
    size = {c: sum(n + 0.5 for w, n in counts.items() if group[w] == c) + 0.5 for c in range(5)}

    def plain(t):
        steps = ((pairs[group[a], group[b]] + 0.5) / (left[group[a]] + 2.5) for a, b in zip([class_ngrams.END, *t], t))
        return sum(log10(p * (counts[w] + 0.5) / size[group[w]]) for p, w in zip(steps, t))

    got = {r.key: r.score for r in class_ngrams.score(docs, m).collect()}
    assert all(isclose(got[i], plain(t), abs_tol=1e-6) for i, t in enumerate(words))
    assert sum(len({group[w.encode()] for w in k}) for k in kinds) == len({group[w.encode()] for k in kinds for w in k})


def test_neighbours_of_a_word_are_one_row(spark):
    texts = ["red cat sat red cat", "cat sat", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    words = [class_ngrams.END, b"red", b"cat", b"sat"]
    units = class_ngrams.Units([(w, 1) for w in words])
    rows = class_ngrams.count_neighbours(docs, spark.sparkContext.broadcast(units), 0, units.size).collect()
    assert len(rows) == len({(r.side, r.unit) for r in rows}) == 8
    number = lambda x: np.frombuffer(x, dtype=np.int32).tolist()
    found = {(r.side, r.unit, o): n for r in rows for o, n in zip(number(r.others), number(r.times))}
    follow = Counter((words.index(a), words.index(b)) for t in map(class_ngrams.tokens, texts) for a, b in zip([class_ngrams.END, *t], t))
    assert found == {(0, a, b): n for (a, b), n in follow.items()} | {(1, b, a): n for (a, b), n in follow.items()}


def test_class_model_of_no_text(spark):
    docs = spark.createDataFrame([(1, "red cat"), (2, None)], "doc_id long, text string")
    model = class_ngrams.fit(docs.select("text").limit(0), classes=4)
    got = {r.key: r for r in class_ngrams.score(docs, model).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[2].n_tokens, model.total) == (3, 0, 1, 0)
    assert isclose(got[1].base_score, 0.0) and got[1].score < 0
    assert class_ngrams.score(docs.limit(0), model).count() == 0


def test_quality_rules_hold_out(spark, sf01):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    judged = [r for r in queries.quality_rules(spark, sf01).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in judged) >= 0.9 * len(judged) > 50


def test_pipeline_keeps_columns_and_takes_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).columns == docs.columns, name
        assert stage(spark, docs.limit(0), odd).count() == 0, name
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_stages_keep_columns_named_like_their_own(spark, odd):
    names = ["doc", "severity", "_matches", "matches", "spans", "_row", "row", "chosen", "digest"]
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(40).selectExpr("*", *[f"'mine' as {n}" for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select(names).distinct().collect()} == {("mine",) * len(names)}
