"""Severity of abusive language by cumulative-link ordinal regression.

A text's grade is 0 (none), 1 (mild) or 2 (severe).  One weight per word is shared by all
thresholds: P(grade > k) = sigmoid(w . x - threshold_k), where x marks the words and word
stems that the text holds.  The expected severity is the sum of these probabilities.

The model is fitted on at most ``MOST_LABELLED`` labelled texts.  Spark counts their words
and picks as features those that stand out in toxic texts or in others; only the chosen
words' numbers reach the driver, which fits the weights with a lasso penalty, so that
rare words of long texts do not add up.  Labels only say toxic or not: among toxic texts,
those with more different telling words than the median count as severe.

A null or empty text has the severity of a text without telling words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import worker_memory
from keyloom.session import scratch_path

MOST_LABELLED = 20_000
MOST_FEATURES = 1_000
LEAST_TEXTS = 5
LEAST_Z = 5.0
PENALTY = 3e-5
STEPS = 1_500
STEM_LENGTHS = (5, 7)
ROWS_AT_ONCE = 200
_words = re.compile(r"[^\W\d_]+").findall


def marks(text: str | None) -> set[str]:
    """A text's different lower-case words, and the beginnings of long ones with a hyphen.

    Beginnings gather the endings and compounds of one stem.
    """
    words = set(_words((text or "").lower()))
    stems = {w[:size] + "-" for size in STEM_LENGTHS for w in words if len(w) > size}
    return words | stems


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, marks) from (label, text), in small batches since a text has many marks."""
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(i, ROWS_AT_ONCE)
            words = pa.array([list(marks(t)) for t in part.column(1).to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), words], names=["_toxic", "_words"])


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: list[float]

    def score(self, text: str | None) -> list[float]:
        """P(grade > k) for each threshold."""
        x = sum(self.weights[w] for w in marks(text) & self.weights.keys())
        return [1 / (1 + np.exp(t - x)) for t in self.thresholds]

    def severity(self, text: str = "text") -> Column:
        """struct(expected, toxic): expected grade, and the chance of any grade above 0."""
        model = self

        def scores(texts: list[str | None]) -> pa.Array:
            above = [model.score(t) for t in texts]
            out = [{"expected": float(sum(a)), "toxic": float(a[0])} for a in above]
            return pa.array(out, pa.struct([("expected", pa.float64()), ("toxic", pa.float64())]))

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return worker_memory.in_parts(batches, ROWS_AT_ONCE, scores)

        score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(score, "struct<expected:double,toxic:double>")(F.col(text))


def fit_ordinal(
    rows: np.ndarray, features: np.ndarray, grades: np.ndarray, n_features: int, penalty: float = PENALTY
) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) by accelerated proximal gradient descent.

    ``rows`` and ``features`` name the words present; ``grades`` has each text's grade.
    """
    n, top = len(grades), int(grades.max(initial=1))
    above = grades[:, None] > np.arange(top)
    share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4)
    weights, thresholds = np.zeros(n_features), np.log((1 - share) / share)
    look_w, look_t, momentum = weights.copy(), thresholds.copy(), 1.0
    # The largest eigenvalue of the features' products bounds the curvature.
    direction, curvature = np.ones(n_features), 1.0
    for _ in range(30):
        x = np.bincount(rows, weights=direction[features], minlength=n)
        direction = np.bincount(features, weights=x[rows], minlength=n_features) / n
        curvature = float(np.linalg.norm(direction)) or 1.0
        direction /= curvature
    step = 3.0 / (top * (1 + curvature))
    for _ in range(STEPS):
        x = np.bincount(rows, weights=look_w[features], minlength=n)
        error = 1 / (1 + np.exp(look_t - x[:, None])) - above
        gradient = np.bincount(features, weights=error.sum(axis=1)[rows], minlength=n_features) / n
        new_w = look_w - step * gradient
        new_w = np.sign(new_w) * np.maximum(np.abs(new_w) - step * penalty, 0)
        new_t = np.sort(look_t + step * error.mean(axis=0))
        next_momentum = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = (momentum - 1) / next_momentum
        look_w, look_t = new_w + ahead * (new_w - weights), new_t + ahead * (new_t - thresholds)
        weights, thresholds, momentum = new_w, new_t, next_momentum
    return weights, thresholds


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> SeverityModel:
    """Learn from labelled texts; without any toxic or any other label, nothing is toxic."""
    known = labels.where(F.col(key).isNotNull() & F.col(toxic).isNotNull()).select(key, F.col(toxic).alias("_toxic"))
    sample = known.groupBy(key).agg(F.max("_toxic").alias("_toxic")).orderBy(F.xxhash64(key), key).limit(MOST_LABELLED)
    path = scratch_path(docs.sparkSession, "labelled-words")
    docs.select(key, text).join(F.broadcast(sample), key).select("_toxic", text).mapInArrow(
        _marked, "_toxic long, _words array<string>"
    ).write.parquet(path)
    texts = docs.sparkSession.read.parquet(path)
    totals = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("_toxic"), F.lit(0)).alias("toxic")).first()
    if not 0 < totals.toxic < totals.n:
        return SeverityModel({}, [np.inf, np.inf])
    share = totals.toxic / totals.n
    counts = texts.select("_toxic", F.explode("_words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("_toxic").alias("toxic")
    )
    z = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    chosen = (
        counts.where(F.col("n") >= LEAST_TEXTS).withColumn("z", z).where(F.abs("z") >= LEAST_Z)
        .orderBy(F.abs("z").desc(), "word").limit(MOST_FEATURES).collect()
    )
    index = {r.word: i for i, r in enumerate(chosen)}
    telling = {i for i, r in enumerate(chosen) if r.z > 0}
    if not index:
        return SeverityModel({}, [float(np.log((1 - share) / share)), np.inf])

    present = F.array_intersect("_words", F.array(*[F.lit(w) for w in index]))
    found = [(r._toxic, [index[w] for w in r.w]) for r in texts.select("_toxic", present.alias("w")).toLocalIterator()]
    hits = np.array([len(telling.intersection(f)) for _, f in found])
    is_toxic = np.array([t > 0 for t, _ in found])
    severe = hits > np.median(hits[is_toxic & (hits > 0)]) if (is_toxic & (hits > 0)).any() else hits < 0
    grades = is_toxic.astype(int) + (is_toxic & severe)
    rows = np.repeat(np.arange(len(found)), [len(f) for _, f in found])
    features = np.array([i for _, f in found for i in f], dtype=int)
    weights, thresholds = fit_ordinal(rows, features, grades, len(index))
    return SeverityModel({w: float(weights[i]) for w, i in index.items() if weights[i]}, [float(t) for t in thresholds])
