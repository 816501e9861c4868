"""Periodic runs of words, found with a recompression grammar.

A run is a stretch of words that repeats with a period: words one period apart are equal,
and no neighbouring word extends the stretch.  Menus, log lines and stuck generators leave
such runs in a corpus.

Every run of period p and at least g + p words has a word on the grid 0, g, 2g, ... whose
partner p words later is equal.  So the grid points of all periods, about n log n in a text
of n words, are all places to look at.  From an equal pair the run reaches as far as the
text before and after the two words agrees, which a grammar answers in logarithmic time:

* Recompression writes the words as shorter and shorter sequences.  In turn, blocks of one
  repeated symbol become one symbol, and pairs of a left and a right symbol become one.
* Both steps look at neighbours only, so equal stretches get equal symbols but at their ends.
* Two places are compared by going up while their symbols agree and down where they differ.

Many texts share one sequence, parted by symbols that occur once.  All comparisons of a
step are NumPy operations over all open queries.

Words are runs of anything but ASCII white space.  A null, empty or blank text has no
words, no run, and an empty collapsed text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WORDS = 12
# Words of several texts that are searched together; a longer text is searched by itself.
WORDS_AT_ONCE = 200_000
# Grid points looked at together.
POINTS_AT_ONCE = 2_000_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.string())])


class Level(NamedTuple):
    """One sequence of the grammar and how the next shorter one is made from it."""

    symbols: np.ndarray
    first: np.ndarray  # of each symbol in the next sequence, its first symbol here; then the length
    parent: np.ndarray  # of each symbol here, the symbol in the next sequence that holds it
    blocks: bool


class Grammar:
    """A run-length grammar of a sequence whose first and last symbols occur only once."""

    def __init__(self, sequence: np.ndarray):
        self.levels: list[Level] = []
        self.top = sequence.astype(np.int64)
        self.names = int(sequence.max()) + 1

    def level(self, number: int) -> Level:
        while len(self.levels) <= number:
            self._compress()
        return self.levels[number]

    def _compress(self) -> None:
        symbols = self.top
        blocks = len(self.levels) % 2 == 0
        if blocks:
            begins = np.r_[True, symbols[1:] != symbols[:-1]]
        else:
            # A symbol's side depends on its name alone, so equal pairs are always joined alike.
            side = (symbols ^ (symbols >> 15) + 1) * np.int64(0x2545F4914F6CDD1D + 0x9E3779B97F4A * len(self.levels)) >> 45 & 1
            begins = np.r_[True, side[1:] <= side[:-1]]
        first = np.append(np.flatnonzero(begins), len(symbols))
        length = np.diff(first)
        shorter = symbols[first[:-1]]
        joined = np.flatnonzero(length > 1)
        second = length[joined] if blocks else symbols[first[joined] + 1]
        pairs = shorter[joined] * max(self.names, len(symbols) + 1) + second
        different, name = np.unique(pairs, return_inverse=True)
        shorter[joined] = self.names + name
        self.names += len(different)
        self.levels.append(Level(symbols, first, np.cumsum(begins) - 1, blocks))
        self.top = shorter

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from places ``a`` and ``b`` on; no two places are the same."""
        query, i, j = np.arange(len(a)), a, b
        stopped = []
        while len(query):
            level = self.level(len(stopped))
            up_i, up_j = level.parent[i], level.parent[j]
            inside = (level.first[up_i] != i) | (level.first[up_j] != j)
            stop = level.symbols[i] != level.symbols[j]
            if level.blocks:
                # Within blocks of one symbol the shorter rest decides, unless both end together.
                rest_i, rest_j = level.first[up_i + 1] - i, level.first[up_j + 1] - j
                uneven = ~stop & inside & (rest_i != rest_j)
                step = uneven * np.minimum(rest_i, rest_j)
                i, j, stop = i + step, j + step, stop | uneven
                next_i, next_j = up_i + inside, up_j + inside
            else:
                # The agreeing symbol ends a pair or stands alone, so the next one begins a symbol.
                next_i, next_j = (level.parent[np.minimum(x + inside, len(level.parent) - 1)] for x in (i, j))
            stopped.append((query[stop], i[stop], j[stop]))
            query, i, j = query[~stop], next_i[~stop], next_j[~stop]
        query = i = j = np.zeros(0, dtype=np.int64)
        for number in range(len(stopped) - 1, -1, -1):
            level = self.levels[number]
            if len(query):
                up_i, up_j = i, j
                i, j = level.first[i], level.first[j]
                equal = level.symbols[i] == level.symbols[j]
                if level.blocks:
                    length = np.minimum(level.first[up_i + 1] - i, level.first[up_j + 1] - j)
                    i, j = i + equal * length, j + equal * length
                else:
                    i, j = i + equal, j + equal
            query, i, j = (np.concatenate(x) for x in zip((query, i, j), stopped[number]))
        out = np.empty(len(a), dtype=np.int64)
        out[query] = i - a[query]
        return out


def grid_points(lengths: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, place, period) of all grid points of texts with these lengths, some at a time."""
    text = np.repeat(np.arange(len(lengths)), lengths // 2)
    period = np.arange(len(text)) - np.repeat(np.cumsum(lengths // 2) - lengths // 2, lengths // 2) + 1
    step = np.maximum(period, least - period)
    points = -((period - lengths[text]) // step)
    total = np.cumsum(points)
    cuts = np.searchsorted(total, np.arange(POINTS_AT_ONCE, (total[-1] if len(total) else 0) + POINTS_AT_ONCE, POINTS_AT_ONCE))
    begin = 0
    for end in np.unique(np.minimum(cuts + 1, len(total))).tolist():
        some = slice(begin, end)
        count = points[some]
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        yield np.repeat(text[some], count), number * np.repeat(step[some], count), np.repeat(period[some], count)
        begin = end


def find_runs(texts: list[np.ndarray], least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in that order.

    Each text is an array of word numbers from 0 on.  A run has at least ``least`` words and
    two periods; ``period`` is its smallest.
    """
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    if lengths.max(initial=0) < max(least, 2):
        return np.zeros((0, 4), dtype=np.int64)
    once = np.arange(len(texts) + 1) + max(int(t.max(initial=0)) for t in texts) + 1
    parts = [x for text, mark in zip(texts, once[1:]) for x in (text, [mark])]
    sequence = np.concatenate([once[:1], *parts]).astype(np.int64)
    begin = np.cumsum(lengths + 1) - lengths
    after, before = Grammar(sequence), Grammar(sequence[::-1])
    found = [np.zeros((0, 3), dtype=np.int64)]
    for text, place, period in grid_points(lengths, least):
        at = begin[text] + place
        equal = sequence[at] == sequence[at + period]
        at, period = at[equal], period[equal]
        start = at - before.common(len(sequence) - at, len(sequence) - at - period)
        end = at + period + after.common(at, at + period)
        long = end - start >= np.maximum(least, 2 * period)
        found.append(_smallest(np.stack([start, end, period], axis=1)[long]))
    start, end, period = _smallest(np.concatenate(found)).T
    text = np.searchsorted(begin, start, side="right") - 1
    runs = np.stack([text, start - begin[text], end - start, period], axis=1)
    return runs[np.lexsort((period, start))]


def _smallest(runs: np.ndarray) -> np.ndarray:
    """One row (start, end, period) for each stretch, that of the smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that any run repeats: each run keeps its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of some texts at a time."""
    block, size = [], 0
    for text in texts:
        words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
        if block and size + len(words) > WORDS_AT_ONCE:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def _search(texts: pa.Array, least: int) -> pa.Array:
    rows, counts, collapsed = [np.zeros((0, 3), dtype=np.int64)], [np.zeros(0, dtype=np.int64)], []
    for block in _blocks(texts):
        ends = np.cumsum([len(words) for words in block])
        coded = pa.array([w for words in block for w in words], pa.binary()).dictionary_encode().indices.to_numpy()
        runs = find_runs(np.split(coded, ends[:-1]), least)
        count = np.bincount(runs[:, 0], minlength=len(block))
        rows.append(runs[:, 1:])
        counts.append(count)
        collapsed += map(collapse, block, np.split(runs[:, 1:], np.cumsum(count)[:-1]))
    fields = [pa.array(column) for column in np.concatenate(rows).T]
    offsets = np.r_[0, np.cumsum(np.concatenate(counts))].astype(np.int32)
    listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(RUN)))
    return pa.StructArray.from_arrays([listed, pa.array(collapsed, pa.binary()).cast(pa.string())], fields=list(FOUND))


def periodic_runs(text: Column, least: int = LEAST_WORDS) -> Column:
    """struct<runs, collapsed> of a text: its runs of at least ``least`` words by start, then
    period, with word numbers from 0, and the text without the repetitions, one blank between words."""

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _search(batch, least)

    search.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    kind = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
    return F.arrow_udf(search, kind)(text)
