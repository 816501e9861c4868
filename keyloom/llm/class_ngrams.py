"""Brown class-based bigram model of a corpus, and log probabilities of texts.

Every word belongs to one class: P(word | word before) = P(class | class before) times
P(word | class).  Exchange clustering assigns the classes: words move to the class that
raises the likelihood of the training bigrams most.

It goes in two steps.  Words with at least ``UNIT_SHARE`` of all tokens, and groups of the
others by their ending, choose one after another; this gives the classes their shape.  Then
each of the ``KNOWN_WORDS`` most frequent words that occur ``LEAST_COUNT`` times or more chooses
by itself, all at once in joined rounds, from sums that Spark makes of the word pairs.  Both steps end
when the likelihood stops rising.  Words beyond these, and words never seen, keep the class of
their ending.  Exact counts of all words are kept in a table; only the known words are sent
to the executors, and counts of the others are joined.

Tokens are words between ASCII white space with A to Z in lower case, then one end per
text.  Probabilities are smoothed by ``ADDED``; each class keeps room for one unknown word.
Null and empty texts hold the end only.  Repeated rows count and are scored as often.
Without any training text all words are unknown.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.session import scratch_path

CLASSES = 64
UNIT_SHARE = 1e-4
# Rarer words have too few neighbours to choose by: their class would not hold for new texts.
LEAST_COUNT = 10
KNOWN_WORDS = 300_000
ENDINGS = 1024
# Clustering ends when a round raises the log likelihood by less than this per token.
LEAST_RISE = 0.002
ADDED = 0.5
END = b" "
WORDS_AT_ONCE = 400_000
PAIRS_AT_ONCE = 2_000_000
NEIGHBOURS_AT_ONCE = 500_000
ROWS_AT_ONCE = 500


def tokens(text: str | None) -> list[bytes]:
    words = (text or "").encode("utf-8", "replace").lower().split()
    words.append(END)
    return words


def _texts(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[str | None]:
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from batch.column(column).slice(i, ROWS_AT_ONCE).to_pylist()


def ending(word: bytes) -> int:
    return crc32(word[-3:]) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over the only column of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words = list(found)
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(map(ending, words), pa.int32()), pa.array(found.values(), pa.int64())],
                names=["word", "ending", "n"],
            )

        for text in _texts(batches):
            found.update(tokens(text))
            if len(found) >= WORDS_AT_ONCE:
                yield flush()
                found.clear()
        yield flush()

    return texts.mapInArrow(count, "word binary, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


class Units:
    """Numbers words: known ones by themselves, then all others by their ending."""

    def __init__(self, known: list[tuple[bytes, int]]):
        self.index = {w: i for i, (w, _) in enumerate(known)}
        self.counts = np.array([n for _, n in known], dtype=np.int64)
        self.size = len(known) + ENDINGS

    def of(self, words: list[bytes]) -> np.ndarray:
        unit = np.fromiter(map(self.index.get, words, [-1] * len(words)), dtype=np.int64, count=len(words))
        rare = np.flatnonzero(unit < 0)
        unit[rare] = [len(self.index) + ending(words[i]) for i in rare.tolist()]
        return unit


def count_neighbours(texts: DataFrame, units, end_unit: int, size: int) -> DataFrame:
    """(side, unit, others, times): how often others follow a unit (side 0) or come before it (side 1).

    A text follows an end.  ``others`` and ``times`` are 32-bit numbers in one binary value each, so that
    Spark moves a unit's neighbours as one row.  A unit has a row for each part of the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        waiting = 0

        def flush() -> Iterator[pa.RecordBatch]:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            u, v = np.divmod(pairs, size)
            yield _packed(0, u, v, n)
            order = np.argsort(v, kind="stable")
            yield _packed(1, v[order], u[order], n[order])

        for text in _texts(batches):
            unit = units.value.of(tokens(text))
            held.append(np.concatenate(([end_unit], unit[:-1])) * size + unit)
            waiting += len(unit)
            if waiting >= PAIRS_AT_ONCE:
                yield from flush()
                held, waiting = [], 0
        if held:
            yield from flush()

    return texts.mapInArrow(count, "side int, unit long, others binary, times binary")


def _packed(side: int, unit: np.ndarray, other: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """One row for each run of equal units."""
    starts = np.flatnonzero(np.diff(unit, prepend=-1))
    offsets = pa.py_buffer((np.append(starts, len(unit)) * 4).astype(np.int32))
    values = (pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(x.astype(np.int32))]) for x in (other, n))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(starts), side, dtype=np.int32)), pa.array(unit[starts]), *values], names=["side", "unit", "others", "times"]
    )


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(unit, other, n) of about ``NEIGHBOURS_AT_ONCE`` entries at a time, from batches of (unit, others, times)."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(1)).to_numpy() // 4
        block = np.cumsum(lengths, dtype=np.int64) // NEIGHBOURS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                other, n = (np.frombuffer(b"".join(batch.column(i)[a:b].to_pylist()), dtype=np.int32) for i in (1, 2))
                yield np.repeat(batch.column(0)[a:b].to_numpy(), lengths[a:b]), other, n


def regrouped(neighbours: DataFrame, group: np.ndarray) -> DataFrame:
    """(u, v, n): how often group v follows group u."""
    shipped = neighbours.sparkSession.sparkContext.broadcast(group)
    groups = int(group.max()) + 1

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit, other, n in _unpacked(batches):
            pairs, at = np.unique(shipped.value[unit] * groups + shipped.value[other], return_inverse=True)
            sums = np.bincount(at, n).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs // groups), pa.array(pairs % groups), pa.array(sums)], names=["u", "v", "n"])

    following = neighbours.where("side = 0").select("unit", "others", "times")
    return following.mapInArrow(replace, "u long, v long, n long").groupBy("u", "v").agg(F.sum("n").alias("n"))


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_class(after: np.ndarray, before: np.ndarray, now: int, between: np.ndarray) -> int:
    """The class in which a unit makes the training text likeliest.

    ``after`` and ``before`` count the classes around the unit; ``between`` counts all
    class pairs without those of the unit.
    """
    gain = (_x_log_x(between + after) - _x_log_x(between)).sum(axis=1)
    gain += (_x_log_x(between + before[:, None]) - _x_log_x(between)).sum(axis=0)
    for totals, own in ((between.sum(axis=1), after.sum()), (between.sum(axis=0), before.sum())):
        gain -= _x_log_x(totals + own) - _x_log_x(totals)
    return int(gain.argmax()) if gain.max() > gain[now] + 1e-9 else now


def likelihood(between: np.ndarray) -> float:
    """Log likelihood of the training text, but for a part that no class changes."""
    return float(_x_log_x(between).sum() - _x_log_x(between.sum(axis=0)).sum() - _x_log_x(between.sum(axis=1)).sum())


def exchange(pairs: DataFrame, size: int, classes: int) -> np.ndarray:
    """The class of each unit, from a stored table of unit pairs.

    In each round Spark sums the pair table by the classes around every unit; half of the units
    then choose one after another, the frequent ones first, with class totals kept up to date.
    Only these sums, two rows of ``classes`` numbers a unit, leave the cluster.
    """
    of = np.arange(size) % classes

    def around() -> np.ndarray:
        """[0, u, c]: how often class c follows unit u; [1, u, c]: how often it comes before."""
        number = F.lit(of.tolist())
        table = np.zeros((2, size, classes))
        for side, (unit, other) in enumerate((("u", "v"), ("v", "u"))):
            there = F.get(number, F.col(other).cast("int"))
            sums = pairs.groupBy(F.col(unit).alias("unit"), there.alias("c")).agg(F.sum("n").alias("n")).toArrow()
            table[side, sums["unit"].to_numpy(), sums["c"].to_numpy()] = sums["n"].to_numpy()
        return table

    turn, still = 0, 0
    while still < 2:
        after, before = around()
        total = np.zeros((classes, classes))
        np.add.at(total, of, after)
        reached = likelihood(total)
        for u in np.argsort(-after.sum(axis=1), kind="stable"):
            if (u + turn) % 2:
                continue
            total[of[u]] -= after[u]
            total[:, of[u]] -= before[u]
            np.maximum(total, 0, out=total)
            of[u] = best_class(after[u], before[u], int(of[u]), total)
            total[of[u]] += after[u]
            total[:, of[u]] += before[u]
        still = 0 if likelihood(total) - reached > LEAST_RISE * total.sum() else still + 1
        turn += 1
    return of


def class_pairs(neighbours: DataFrame, of: np.ndarray, classes: int) -> np.ndarray:
    """How often each class follows each class."""
    shipped = neighbours.sparkSession.sparkContext.broadcast(of)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes, dtype=np.int64)
        for unit, other, n in _unpacked(batches):
            total += np.bincount(shipped.value[unit] * classes + shipped.value[other], n, len(total)).astype(np.int64)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], names=["at", "n"])

    following = neighbours.where("side = 0").select("unit", "others", "times")
    sums = following.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(classes * classes)
    total[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return total.reshape(classes, classes)


def choices(neighbours: DataFrame, of: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class that suits each unit best while all others stay, from the classes around it."""
    classes = len(between)
    shipped = neighbours.sparkSession.sparkContext.broadcast(of)
    follows, size = np.log(between + ADDED), np.log(between.sum(axis=0) + ADDED * classes)

    def around(side: int):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for unit, other, n in _unpacked(batches):
                # Rows are stored in the order of their units, so few units are here at once.
                there = unit[np.flatnonzero(np.diff(unit, prepend=-1))]
                row = np.cumsum(np.diff(unit, prepend=unit[0]) != 0)
                sums = np.bincount(row * classes + shipped.value[other], n, len(there) * classes).astype(np.int64)
                rows = pa.array(map(bytes, sums.reshape(-1, classes)), pa.binary(), size=len(there))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(there), side, np.int32)), pa.array(there), rows], names=["side", "unit", "sums"])

        own = neighbours.where(F.col("side") == side).select("unit", "others", "times")
        return own.mapInArrow(count, "side int, unit long, sums binary")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.concatenate((follows.T, follows)) - size
        for batch in batches:
            lists = batch.column(1)
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            side, parts = lists.flatten().flatten()
            table = np.zeros((batch.num_rows, 2, classes))
            np.add.at(table, (row, side.to_numpy()), np.frombuffer(b"".join(parts.to_pylist()), dtype=np.int64).reshape(-1, classes))
            best = (table.reshape(batch.num_rows, -1) @ weight).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best)], names=["unit", "c"])

    sums = around(0).union(around(1)).groupBy("unit").agg(F.collect_list(F.struct("side", "sums")).alias("sums"))
    chosen = sums.mapInArrow(choose, "unit long, c long").toArrow()
    new = of.copy()
    new[chosen["unit"].to_numpy()] = chosen["c"].to_numpy()
    return new


def settle(neighbours: DataFrame, of: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """(class of each unit, counts of class pairs) after joined rounds that raise the likelihood."""
    between = class_pairs(neighbours, of, classes)
    while True:
        new = choices(neighbours, of, between)
        found = class_pairs(neighbours, new, classes)
        rise = likelihood(found) - likelihood(between)
        if rise > 0:
            of, between = new, found
        if rise <= LEAST_RISE * between.sum():
            return of, between


@dataclass
class ClassModel:
    counts_path: str
    total: int
    different: int
    units: Units
    class_of: np.ndarray
    step: np.ndarray  # log10 P(class | class before)
    room: np.ndarray  # log10 of the smoothed size of each class


def fit(texts: DataFrame, classes: int = CLASSES) -> ClassModel:
    """Learn from the only column of ``texts``."""
    spark = texts.sparkSession
    path = scratch_path(spark, "word-model")
    count_words(texts).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    row = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("different")).first()
    known = counts.where(F.col("n") >= LEAST_COUNT).select("word", "n").orderBy(F.desc("n"), "word").limit(KNOWN_WORDS)
    words = [(bytes(r.word), r.n) for r in known.toLocalIterator()]
    units = Units(words)
    endings = np.array([ending(w) for w, _ in words], dtype=np.int64)

    found = count_neighbours(texts, spark.sparkContext.broadcast(units), int(units.of([END])[0]), units.size)
    # A unit's rows lie together, so that each round of choices adds them up where they are read.
    together = found.repartition("side", "unit").sortWithinPartitions("side", "unit")
    together.write.partitionBy("side").parquet(f"{path}/neighbours")
    neighbours = spark.read.schema(found.schema).parquet(f"{path}/neighbours")
    # Known words are in the order of their counts, so those that choose first come first.
    first = int((units.counts >= UNIT_SHARE * row.total).sum())
    coarse = np.concatenate((np.arange(first), first + endings[first:], first + np.arange(ENDINGS)))
    regrouped(neighbours, coarse).write.parquet(f"{path}/first-pairs")
    of = exchange(spark.read.parquet(f"{path}/first-pairs"), first + ENDINGS, classes)[coarse]
    of, between = settle(neighbours, of, classes)

    step = np.log10((between + ADDED) / (between.sum(axis=1, keepdims=True) + ADDED * classes))
    # Tokens and different words of each class: all words by ending, less the known ones, which have their own.
    tokens_in, words_in = np.zeros(classes), np.zeros(classes)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens_in[of[len(words) + r.ending]] += r.n
        words_in[of[len(words) + r.ending]] += r.words
    for sign, where in ((-1, of[len(words) + endings]), (1, of[: len(words)])):
        np.add.at(tokens_in, where, sign * units.counts)
        np.add.at(words_in, where, sign)
    room = np.log10(tokens_in + ADDED * (words_in + 1))
    return ClassModel(f"{path}/counts", row.total, row.different, units, of, step, room)


def score(docs: DataFrame, model: ClassModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_tokens, n_known, base_score and score, both log10.

    ``base_score`` is that of single words without classes.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "scored-texts")
    shipped = spark.sparkContext.broadcast(model)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shipped.value
        known = np.log10(m.units.counts + ADDED)
        base_room = np.log10(m.total + ADDED * (m.different + 1))
        end_class = m.class_of[m.units.of([END])[0]]
        names = ["key", "n_tokens", "n_known", "base", "score", "words", "times"]
        kinds = [pa.int64()] * 3 + [pa.float64()] * 2 + [pa.list_(pa.binary()), pa.list_(pa.int64())]
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                some, rows = batch.slice(i, ROWS_AT_ONCE), []
                for k, t in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    words = tokens(t)
                    unit = m.units.of(words)
                    group = m.class_of[unit]
                    there = unit[unit < len(known)]
                    sure = float(known[there].sum()) if len(there) else 0.0
                    steps = float(m.step[np.concatenate(([end_class], group[:-1])), group].sum())
                    rare = Counter([words[j] for j in np.flatnonzero(unit >= len(known)).tolist()])
                    rows.append((
                        k, len(words), len(there), sure - len(words) * base_room,
                        sure + steps - float(m.room[group].sum()), list(rare), list(rare.values()),
                    ))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    schema = "key long, n_tokens long, n_known long, base double, score double, words array<binary>, times array<long>"
    docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(part, schema).withColumn(
        "row", F.monotonically_increasing_id()
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    rare = rows.select("row", F.inline(F.arrays_zip("words", "times"))).toDF("row", "word", "times")
    counts = spark.read.parquet(model.counts_path).select("word", "n")
    found = rare.join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * (F.log10(F.col("n") + ADDED) - float(np.log10(ADDED)))).alias("gain")
    )
    # Words without a count have log10(ADDED) each, so only the others need the join.
    unseen = (F.col("n_tokens") - F.col("n_known")) * float(np.log10(ADDED)) + F.coalesce("gain", F.lit(0.0))
    return rows.drop("words", "times").join(found, "row", "left").select(
        "key",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base") + unseen).alias("base_score"),
        (F.col("score") + unseen).alias("score"),
    )
