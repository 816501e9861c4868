import random

import numpy as np
import pytest

from keyloom.llm import periodic_runs, queries


def plain_runs(words, least):
    """(start, length, period) of all runs by comparing every word with those after it."""
    smallest = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start >= max(period, least - period):
                smallest.setdefault((start, i + period), period)
            i += 1
    return sorted((s, e - s, p) for (s, e), p in smallest.items())


def repetitive(rng, letters):
    words = []
    while len(words) < rng.choice([0, 1, 11, 12, 40, 150]):
        unit = [rng.randrange(letters) for _ in range(rng.randrange(1, 9))]
        words += unit * rng.choice([1, 1, 2, 3, 7])
    return words


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_those_of_plain_comparison(seed, monkeypatch):
    rng = random.Random(seed)
    monkeypatch.setattr(periodic_runs, "POINTS_AT_ONCE", rng.choice([5, 500, 2_000_000]))
    texts = [repetitive(rng, rng.choice([1, 2, 3, 6])) for _ in range(8)]
    for least in (2, 3, 12):
        found = periodic_runs.find_runs([np.array(t, dtype=np.int64) for t in texts], least)
        runs = [(k, *run) for k, t in enumerate(texts) for run in plain_runs(t, least)]
        assert [(k, s, length, p) for k, s, length, p in found.tolist()] == sorted(runs, key=lambda r: (*r[:2], r[3]))


def test_columns_of_odd_texts(spark):
    once = "one two three four five six seven eight nine ten eleven twelve"
    rows = [
        (1, None), (2, ""), (3, " \n\t "), (4, once), (4, once), (None, "ha " * 12), (5, "a b " * 11),
        (6, "start " + "x y z\n" * 5 + "end"), (7, "w " * 300_000), (8, "漢 é " * 6),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as runs", "2 as f")
    found = docs.select("doc_id", periodic_runs.periodic_runs(docs.text).alias("found")).collect()
    assert [[tuple(r) for r in row.found.runs] for row in found] == [
        [], [], [], [], [], [(0, 12, 1)], [], [(1, 15, 3)], [(0, 300_000, 1)], [(0, 12, 2)]
    ]
    assert [row.found.collapsed for row in found] == ["", "", "", once, once, "ha", " ".join(["a b"] * 11), "start x y z end", "w", "漢 é"]
    report = {r.doc_id: r for r in queries.periodic_run_report(docs).collect()}
    assert report[6][1:6] == (1, 1, 15, 3, 5000) and report[2][1:6] == (0, None, None, None, None)


def test_empty_table(spark):
    assert queries.periodic_run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
