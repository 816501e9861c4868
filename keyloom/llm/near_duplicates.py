"""Near-duplicate texts by ProbMinHash signatures, banding and exact verification.

A text is a weighted set: its runs of five words with their counts.  Each run sends out a
Poisson process whose rate is its weight; every arrival picks a register at random, and a
register keeps the run that reached it first.  Two texts agree in a register with the
probability Jaccard similarity of their sets.  Arrivals later than all registers' times
cannot matter, so a run stops early.

Bands of registers put similar texts into shared buckets.  Texts with the same words are
one node throughout, so copies never multiply.  In each bucket one text leads and all
others are compared with it, which costs comparisons in proportion to the bucket's size and
joins most near copies.  Where a bucket then still holds several classes, their texts are
compared if they share one of their rarest runs, early enough in both for the similarity that
is asked for.  A variant's own runs are its rarest, so variants that differ too much from all
others meet nobody.  The similarity of each candidate pair is computed exactly from all runs.

Words ignore the case of A to Z.  A text of fewer than five words is one run.  A null,
empty or blank text is like no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm import worker_memory
from keyloom.operators.components import connected_components
from keyloom.session import scratch_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_REGISTERS = 5
ROWS_AT_ONCE = 250
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-scattered 64-bit function of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs_of(words: list[bytes]) -> np.ndarray:
    """A 64-bit number for each run of five words, in order."""
    codes = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE_WORDS, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * _GOLDEN + codes[k : k + len(total)] + np.uint64(1)
    return mix(total)


def signatures(owner: np.ndarray, runs: np.ndarray, weights: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Signatures of many texts at once; ``owner`` names each run's text."""
    first = np.full(texts * registers, np.inf)
    holder = np.zeros(texts * registers, dtype=np.uint64)
    time, state = np.zeros(len(runs)), runs.copy()
    while len(runs):
        state = state + _GOLDEN
        chance = mix(state)
        time = time - np.log(((chance >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weights
        place = owner * registers + (mix(chance ^ _GOLDEN) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = time == first[place]
        holder[place[won]] = runs[won]
        alive = time < first.reshape(texts, registers).max(axis=1)[owner]
        owner, runs, weights, time, state = owner[alive], runs[alive], weights[alive], time[alive], state[alive]
    return holder.reshape(texts, registers)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def digest_of(words: list[bytes]) -> bytes:
    return blake2b(b" ".join(words), digest_size=16).digest()


def sketches(texts: list[str | None]) -> list[dict | None]:
    """Digest of the words and band keys of each text, None for a text without words."""
    out: list[dict | None] = [None] * len(texts)
    at, owner, runs, weights = [], [], [], []
    for i, text in enumerate(texts):
        words = words_of(text)
        if not words:
            continue
        different, counts = np.unique(runs_of(words), return_counts=True)
        owner.append(np.full(len(different), len(at), dtype=np.int64))
        runs.append(different)
        weights.append(counts.astype(np.float64))
        at.append(i)
        out[i] = {"digest": digest_of(words)}
    if at:
        registers = signatures(np.concatenate(owner), np.concatenate(runs), np.concatenate(weights), len(at), BANDS * BAND_REGISTERS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(at), 1))
        for k in range(BAND_REGISTERS):
            bands = mix(bands * _GOLDEN + registers[:, k::BAND_REGISTERS])
        for i, row in zip(at, bands.view(np.int64).tolist()):
            out[i]["bands"] = row
    return out


def all_runs(texts: list[str | None]) -> list[dict | None]:
    """Digest of the words and all runs of each text, as sorted 32-bit numbers."""
    return [
        {"digest": digest_of(w), "runs": np.sort((runs_of(w) >> np.uint64(32)).astype("<u4")).tobytes()} if w else None
        for w in map(words_of, texts)
    ]


def _column(of_texts, field: tuple, sql: str):
    """Column function that applies ``of_texts`` to a few hundred texts at a time."""
    kind = pa.struct([("digest", pa.binary()), field])

    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return worker_memory.in_parts(batches, ROWS_AT_ONCE, lambda texts: pa.array(of_texts(texts), kind))

    convert.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(convert, sql)


def probability_jaccard(a: bytes, b: bytes) -> float:
    """Exact similarity of two texts from their runs: the sum over shared runs d of
    1 / sum over all runs e of max(a_e / a_d, b_e / b_d)."""
    x, x_counts = np.unique(np.frombuffer(a, dtype="<u4"), return_counts=True)
    y, y_counts = np.unique(np.frombuffer(b, dtype="<u4"), return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    left, right = x_counts[i].astype(float), y_counts[j].astype(float)
    only_left, only_right = x_counts.sum() - left.sum(), y_counts.sum() - right.sum()
    order = np.argsort(right / left, kind="stable")
    left, right = left[order], right[order]
    # With runs sorted by b/a, those up to d take a_e / a_d and those after it b_e / b_d.
    upto, after = np.cumsum(left), right.sum() - np.cumsum(right)
    return float(np.sum(1 / ((upto + only_left) / left + (after + only_right) / right)))


def _similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for i in range(0, len(a), ROWS_AT_ONCE):
        out += map(probability_jaccard, *(x.slice(i, ROWS_AT_ONCE).to_pylist() for x in (a, b)))
    return pa.array(out, pa.float64())


_similarity.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}


def counted_runs(texts: list[bytes]) -> list[list[dict]]:
    """Each text's different runs with their share of all its runs."""
    out = []
    for text in texts:
        runs, counts = np.unique(np.frombuffer(text, dtype="<u4"), return_counts=True)
        out.append([{"run": r, "share": c} for r, c in zip(runs.tolist(), (counts / counts.sum()).tolist())])
    return out


def _counted_runs(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("run", pa.int64()), ("share", pa.float64())]))
    return pa.array(counted_runs(texts.to_pylist()), kind)


_counted_runs.__annotations__ = {"texts": pa.Array, "return": pa.Array}


def rare_run_pairs(texts: DataFrame, path: str, similarity: float) -> DataFrame:
    """(a, b) of digests from different components that can reach ``similarity``.

    ``texts`` has digest, component and runs.  All runs are put in one order, the rarest first,
    because they bring the fewest texts together.  Let p and q be the shares of two texts'
    runs that the other has, too: their similarity is at most 1 / (1/p + 1/q - 1).  At the first
    shared run, all runs before it are known not to be shared, and the two share no more runs
    than either has left.  Two variants of one text thus meet only if few runs of both are
    changed, however many variants there are.  Pairs that no shared run allows are not compared.
    """
    counted = F.arrow_udf(_counted_runs, "array<struct<run:bigint,share:double>>")
    texts.select("digest", F.xxhash64("component").alias("side"), F.inline(counted("runs"))).write.parquet(f"{path}/counted")
    runs = texts.sparkSession.read.parquet(f"{path}/counted")
    spread = runs.groupBy("run").agg(F.count("*").alias("texts"), (F.min("side") != F.max("side")).alias("crosses"))
    text = Window.partitionBy("digest")
    earlier = text.orderBy("texts", "run").rowsBetween(Window.unboundedPreceding, -1)
    ranked = runs.join(spread, "run").select(
        "digest",
        "side",
        "run",
        "crosses",
        F.coalesce(F.sum("share").over(earlier), F.lit(0.0)).alias("before"),
        F.count("*").over(earlier).alias("passed"),
        F.count("*").over(text).alias("size"),
        F.min("share").over(text).alias("least"),
    )
    most = 1 / similarity - 1 + 1e-9
    # Nobody's partner adds less than nothing.
    ranked.where((_added(F.col("before")) <= most) & F.col("crosses")).drop("crosses").write.parquet(f"{path}/rare")
    rare = texts.sparkSession.read.parquet(f"{path}/rare")
    a, b = rare.alias("a"), rare.alias("b")

    def unshared(one: str, other: str) -> Column:
        """Least share of a text's runs that the other lacks: those passed, and all that outnumber the other's rest."""
        surplus = F.col(f"{one}.size") - F.col(f"{other}.size") + F.col(f"{other}.passed")
        return F.greatest(f"{one}.before", surplus * F.col(f"{one}.least"))

    similar = _added(unshared("a", "b")) + _added(unshared("b", "a")) <= most
    met = (F.col("a.run") == F.col("b.run")) & (F.col("a.side") < F.col("b.side")) & similar
    return a.join(b, met).select(F.col("a.digest").alias("a"), F.col("b.digest").alias("b")).distinct()


def _added(unshared: Column) -> Column:
    """What a text adds to 1/p + 1/q - 1 with this share of runs that the other lacks."""
    return 1 / (1 - unshared) - 1


def similar_pairs(nodes: DataFrame, texts: DataFrame, path: str, similarity: float = SIMILARITY) -> DataFrame:
    """(a, b) of digests with a similarity of at least ``similarity`` that link all classes.

    ``nodes`` has one row per digest with its bands; ``texts`` is one column of all texts,
    whose runs are kept only where a digest shares a bucket.
    """
    spark = nodes.sparkSession
    measure = F.arrow_udf(_similarity, "double")
    bucket = nodes.select("digest", F.explode("bands").alias("bucket"))
    shared = bucket.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    bucket.join(shared, "bucket").write.parquet(f"{path}/buckets")
    members = spark.read.parquet(f"{path}/buckets")
    # An original meets more texts than its variants meet among themselves, so it leads first.
    met = members.groupBy("digest").agg(F.struct(-F.sum("size"), F.col("digest")).alias("rank"))
    runs = _column(all_runs, ("runs", pa.binary()), "struct<digest:binary,runs:binary>")(texts[0])
    known = texts.select(runs.alias("s")).select("s.*").where("digest is not null")
    known.groupBy("digest").agg(F.first("runs").alias("runs")).join(met, "digest").write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")
    members.join(runs.select("digest", "rank"), "digest").write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")

    def measured(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar enough."""
        left = pairs.join(runs.select(F.col("digest").alias("a"), F.col("runs").alias("x")), "a")
        both = left.join(runs.select(F.col("digest").alias("b"), F.col("runs").alias("y")), "b")
        return both.select("a", "b", measure("x", "y").alias("similarity")).where(F.col("similarity") >= similarity)

    first = members.groupBy("bucket").agg(F.min("rank").alias("first")).select("bucket", F.col("first.digest").alias("leader"))
    meetings = members.join(first, "bucket").where("digest != leader")
    pairs = meetings.select(F.least("digest", "leader").alias("a"), F.greatest("digest", "leader").alias("b")).distinct()
    measured(pairs).write.parquet(f"{path}/links/turn=0")
    components = connected_components(spark.read.parquet(f"{path}/links"), "a", "b").withColumnRenamed("node", "digest")
    met = members.drop("rank").join(components, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    # Where a bucket holds several classes, texts that did not lead have not met yet.
    unled = met.where("size > 2").join(first.withColumnRenamed("leader", "digest"), ["bucket", "digest"], "left_anti")
    side = F.xxhash64("component")
    mixed = unled.groupBy("bucket").agg(F.min(side).alias("x"), F.max(side).alias("y")).where("x != y")
    unled.join(mixed, "bucket").select("digest", "component").distinct().write.parquet(f"{path}/unmet")
    unmet = spark.read.parquet(f"{path}/unmet")
    if not unmet.isEmpty():
        pairs = rare_run_pairs(unmet.join(runs.select("digest", "runs"), "digest"), path, similarity)
        measured(pairs).write.parquet(f"{path}/links/turn=1")
    return spark.read.parquet(f"{path}/links").select("a", "b").distinct()


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: key, row, class_key, class_id, class_size.

    ``class_key`` names the class: a digest of one of its texts, null for a text without
    words.  ``class_id`` is the smallest key of the class, which other classes may share
    where keys repeat or are null.  ``row`` is a hash of key and text.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "near-duplicates")
    sketch = _column(sketches, ("bands", pa.list_(pa.int64())), "struct<digest:binary,bands:array<bigint>>")(F.col(text))
    docs.select(F.col(key).alias("key"), row_hash(key, text).alias("row"), sketch.alias("s")).select(
        "key", "row", "s.*"
    ).write.parquet(f"{path}/sketches")
    rows = spark.read.parquet(f"{path}/sketches")
    by_digest = rows.where("digest is not null").groupBy("digest")
    by_digest.agg(F.min("key").alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands")).write.parquet(
        f"{path}/nodes"
    )
    first = spark.read.parquet(f"{path}/nodes")
    pairs = similar_pairs(first.select("digest", "bands"), docs.select(text), path, similarity)
    components = connected_components(pairs, "a", "b").withColumnRenamed("node", "digest")
    linked = first.drop("bands").join(components, "digest", "left").withColumn(
        "component", F.coalesce("component", "digest")
    )
    groups = linked.groupBy("component").agg(F.min("first").alias("class_id"), F.sum("copies").alias("class_size"))
    named = linked.join(groups, "component").select("digest", F.col("component").alias("class_key"), "class_id", "class_size")
    return rows.select("key", "row", "digest").join(named, "digest", "left").select(
        "key",
        "row",
        "class_key",
        F.when(F.col("digest").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1).cast("long")).alias("class_size"),
    )


def row_hash(key: str, text: str) -> F.Column:
    return F.xxhash64(F.col(key), F.col(text))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class, that with the smallest key; columns stay.

    Of equal rows one stays.  Texts without words all stay.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "classes")
    classes(docs, key, text).where("class_size > 1").select("key", "row", "class_key").write.parquet(path)
    grouped = spark.read.parquet(path)
    first = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "row"))
    chosen = grouped.groupBy("class_key").agg(first.alias("first")).select("first.row")
    decided = grouped.groupBy("row").agg(F.count("*").alias("copies")).join(
        chosen.select("row", F.lit(True).alias("chosen")).distinct(), "row", "left"
    )
    # Documents stay whole in one column, so none of theirs can clash with these.
    marked = docs.select(F.struct("*").alias("doc"), row_hash(key, text).alias("row")).join(decided, "row", "left")
    stay = marked.where(F.col("copies").isNull() | (F.col("chosen") & (F.col("copies") == 1)))
    repeated = marked.where(F.col("chosen") & (F.col("copies") > 1)).dropDuplicates(["row"])
    return stay.union(repeated).select("doc.*")
