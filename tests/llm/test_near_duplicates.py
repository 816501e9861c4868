import random

import numpy as np

from keyloom.llm import near_duplicates as nd
from keyloom.session import scratch_path


def runs(text: str) -> bytes:
    return nd.all_runs([text])[0]["runs"]


def slow_similarity(a: bytes, b: bytes) -> float:
    x, y = (dict(zip(*np.unique(np.frombuffer(t, "<u4"), return_counts=True))) for t in (a, b))
    every = x.keys() | y.keys()
    return sum(1 / sum(max(x.get(e, 0) / x[d], y.get(e, 0) / y[d]) for e in every) for d in x.keys() & y.keys())


def corpus() -> list[tuple]:
    """Made-up texts: an original with many variants, copies, repeated rows and odd ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    base = [word() for _ in range(200)]
    texts = []
    for _ in range(60):
        variant = base.copy()
        for _ in range(rng.randint(0, 4)):
            variant[rng.randrange(200)] = word()
        texts.append(" ".join(variant))
    texts += [" ".join(word() for _ in range(100)) for _ in range(40)]
    texts += [texts[-1].upper(), "one two", "One  two", "", None, " \n", "again " * 3000]
    rows = list(enumerate(texts, 10))
    return [*rows, rows[0], rows[45], (None, "no key at all in this row"), (500, None)]


def test_similarity_equals_its_definition():
    rng = random.Random(1)
    for _ in range(50):
        a, b = (" ".join(rng.choices("ab", k=30)) for _ in range(2))
        assert abs(nd.probability_jaccard(runs(a), runs(b)) - slow_similarity(runs(a), runs(b))) < 1e-9


def test_signatures_estimate_the_similarity():
    a, b = "x y z u v w " * 3 + " ".join(map(str, range(60))), "x y z u v w " * 2 + " ".join(map(str, range(70)))
    sets = [np.unique(nd.runs_of(nd.words_of(t)), return_counts=True) for t in (a, b)]
    owner = np.repeat([0, 1], [len(s[0]) for s in sets])
    got = nd.signatures(owner, np.concatenate([s[0] for s in sets]), np.concatenate([s[1] for s in sets]).astype(float), 2, 4000)
    assert abs((got[0] == got[1]).mean() - nd.probability_jaccard(runs(a), runs(b))) < 0.04


def test_classes_equal_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as key", "3 as digest")
    known = [(k, runs(t)) for k, t in rows if nd.words_of(t)]
    parent = {i: i for i in range(len(known))}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, x) in enumerate(known):
        for j in range(i):
            if nd.probability_jaccard(x, known[j][1]) >= 0.8:
                parent[root(i)] = root(j)
    groups: dict = {}
    for i, (k, _) in enumerate(known):
        groups.setdefault(root(i), []).append(k)
    expected = [(k, min((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for k in g]
    expected += [(k, k, 1) for k, t in rows if not nd.words_of(t)]
    got = [(r.key, r.class_id, r.class_size) for r in nd.classes(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    kept = nd.keep_one(docs)
    assert kept.columns == docs.columns
    alone = [k for k, t in rows if not nd.words_of(t)]
    firsts = [min((x for x in g if x is not None), default=None) for g in groups.values()]
    assert sorted(map(repr, [r.doc_id for r in kept.collect()])) == sorted(map(repr, firsts + alone))


def test_classes_with_null_or_repeated_keys_stay_apart(spark):
    """Three unrelated texts, each with copies, under no key at all or under one key."""
    texts = [" ".join(f"{w}{i}" for i in range(30)) for w in ("red", "green", "blue")]
    for key in (None, 7):
        docs = spark.createDataFrame([(key, t) for t in texts for _ in range(3)] + [(key, t.upper()) for t in texts], "doc_id long, text string")
        found = nd.classes(docs).groupBy("class_key").count().collect()
        assert [r["count"] for r in found] == [4, 4, 4]
        assert sorted(r.text.lower() for r in nd.keep_one(docs).collect()) == sorted(texts)


def linked_families(trials: int, size: int) -> list[tuple]:
    """Made-up texts: in each trial two families of variants and one similar pair across them."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    rows = []
    for trial in range(trials):
        common, one, two = ([word() for _ in range(n)] for n in (180, 21, 21))
        for own in (one, two):
            for _ in range(size):
                variant = common.copy()
                variant[rng.randrange(5, 175)] = word()
                rows.append((trial, " ".join(own + variant)))
        rows += [(trial, " ".join(a[:19] + b[19:] + common)) for a, b in ((one, two), (two, one))]
    return rows


def test_one_pair_links_two_large_families(spark):
    rows = linked_families(12, 60)
    one, other = (runs(t) for _, t in rows[120:122])
    assert nd.probability_jaccard(one, other) >= 0.8
    assert max(nd.probability_jaccard(one, runs(t)) for _, t in rows[60:120]) < 0.8
    found = nd.classes(spark.createDataFrame(rows, "doc_id long, text string"))
    groups = found.select("class_key", "class_id", "class_size").distinct().collect()
    assert sorted((r.class_id, r.class_size) for r in groups) == [(trial, 122) for trial in range(12)]


def test_variants_below_the_threshold_do_not_all_meet(spark):
    """Made-up variants of one text: 40 close to it and 40 just too far from it, one of which has a near copy."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    base = [word() for _ in range(150)]

    def variant(places):
        return " ".join(word() if i in places else w for i, w in enumerate(base))

    texts = [variant({rng.randrange(5, 145)}) for _ in range(40)]
    texts += [variant({k + rng.randrange(5) for k in (10, 40, 70, 100)}) for _ in range(40)]
    texts.append(texts[-1] + " " + word())
    sides = [0] * 40 + list(range(1, 42))
    rows = [(nd.digest_of(nd.words_of(t)), side, runs(t)) for t, side in zip(texts, sides)]
    similar = {
        frozenset((a[0], b[0])) for a in rows for b in rows if a[1] < b[1] and nd.probability_jaccard(a[2], b[2]) >= 0.8
    }
    nodes = spark.createDataFrame(rows, "digest binary, component long, runs binary")
    found = nd.rare_run_pairs(nodes, scratch_path(spark, "rare-runs"), 0.8).collect()
    assert len(similar) == 1 and similar <= {frozenset((bytes(r.a), bytes(r.b))) for r in found}
    assert len(found) < 40


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.classes(docs).count() == 0 and nd.keep_one(docs).count() == 0
