"""Benchmark passages inside texts, found despite small edits.

Texts and items are compared as lower-case letters and digits with single blanks between
words.  An item may differ from a passage by ``edit_rate`` of its length: k edits.  Cut
into k + 1 pieces, at least one piece then stands unchanged in the passage, so exact
piece hits find every candidate.  Myers's bit-parallel edit distance checks the text
around each hit.

Items shorter than ``LEAST_CHARACTERS`` may be ordinary phrases.  They are found where they
stand unchanged between word boundaries, and are ``certain`` only if they are the whole text;
longer items always are.  Null or empty items and texts match nothing.  Equal items and
repeated texts are each reported.  Items are matched in blocks of bounded size; a larger
benchmark takes more blocks, each of which reads the texts once more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm import worker_memory

EDIT_RATE = 0.06
LEAST_CHARACTERS = 30
BLOCK_CHARACTERS = 4_000_000
ROWS_AT_ONCE = 200
MATCHES = "array<struct<item_id:bigint,distance:int,certain:boolean>>"
_gaps = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    return _gaps.sub(" ", (text or "").lower()).strip()


def edits_allowed(item: str, edit_rate: float) -> int:
    return int(len(item) * edit_rate)


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """(start, piece) of ``edits`` + 1 pieces of nearly equal length that make up the item."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def least_distance(item: str, text: str, most: int) -> int | None:
    """Smallest edit distance between the item and any part of the text, if at most ``most``."""
    size = len(item)
    every, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, distance, best = every, 0, size, size
    for c in text:
        equal = where.get(c, 0)
        across = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        right_up = down | (~(diagonal | up) & every)
        right_down = up & diagonal
        if right_up & top:
            distance += 1
        elif right_down & top:
            distance -= 1
            best = min(best, distance)
        right_up = right_up << 1 & every
        right_down = right_down << 1 & every
        up = right_down | (~(across | right_up) & every)
        down = right_up & across
    return best if best <= most else None


class Matcher:
    """Finds which of some items a text holds."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        import ahocorasick

        self.items = [(key, plain(text)) for key, text in items]
        self.edits = [edits_allowed(text, edit_rate) for _, text in self.items]
        short: dict[str, list[int]] = {}
        found: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text) in enumerate(self.items):
            if not text:
                continue
            if len(text) < LEAST_CHARACTERS:
                short.setdefault(f" {text} ", []).append(n)
                continue
            for start, piece in pieces(text, self.edits[n]):
                found.setdefault(piece, []).append((n, start))
        self.automaton, self.short = ahocorasick.Automaton(), ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        for phrase, numbers in short.items():
            self.short.add_word(phrase, numbers)
        for automaton in (self.automaton, self.short):
            if len(automaton):
                automaton.make_automaton()

    def match(self, text: str | None) -> list[tuple[int, int, bool]]:
        """(item key, edit distance, certain) of each item in the text."""
        text = plain(text)
        best = {n: 0 for _, numbers in self.short.iter(f" {text} ") for n in numbers} if len(self.short) else {}
        windows: dict[int, list[list[int]]] = {}
        if len(self.automaton):
            for end, (size, places) in self.automaton.iter(text):
                for n, start in places:
                    slack, at = self.edits[n], end + 1 - size - start
                    a, b = max(0, at - slack), at + len(self.items[n][1]) + slack
                    held = windows.setdefault(n, [])
                    # Hits come in order of their end, so near ones widen the last window.
                    if held and a <= held[-1][1]:
                        held[-1][0], held[-1][1] = min(a, held[-1][0]), max(b, held[-1][1])
                    else:
                        held.append([a, b])
        for n, places in windows.items():
            item = self.items[n][1]
            for a, b in places:
                if best.get(n) == 0:
                    break
                part = text[a:b]
                distance = 0 if item in part else least_distance(item, part, self.edits[n])
                if distance is not None:
                    best[n] = min(distance, best.get(n, distance))
        certain = lambda item: len(item) >= LEAST_CHARACTERS or item == text
        return [(self.items[n][0], d, certain(self.items[n][1])) for n, d in sorted(best.items())]


def item_blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, str]]]:
    block: list[tuple[int, str]] = []
    size = 0
    for row in items.select(key, text).where(F.col(text).isNotNull()).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def matching_udf(items, edit_rate: float):
    """Column function from a text to its matches among broadcast items."""

    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(items.value, edit_rate)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("certain", pa.bool_())]))

        def matches(texts: list[str | None]) -> pa.Array:
            return pa.array([[dict(zip(("item_id", "distance", "certain"), m)) for m in matcher.match(t)] for t in texts], kind)

        yield from worker_memory.in_parts(batches, ROWS_AT_ONCE, matches)

    match.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(match, MATCHES)


def with_matches(
    docs: DataFrame,
    items: DataFrame,
    column: str,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    edit_rate: float = EDIT_RATE,
) -> DataFrame:
    """Add ``column``: an array of (item_id, distance, certain), empty for a text without passages."""
    found = F.array().cast(MATCHES)
    for block in item_blocks(items, item_key, item_text):
        shipped = docs.sparkSession.sparkContext.broadcast(block)
        found = F.concat(found, matching_udf(shipped, edit_rate)(F.col(text)))
    return docs.withColumn(column, found)
