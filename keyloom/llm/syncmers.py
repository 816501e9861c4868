"""Document fingerprints from closed syncmers of words, in Spark columns only.

The letters of a text are its words.  A run of ``RUN_WORDS`` words is an anchor if the
smallest hash of the ``INNER_WORDS``-word runs inside it is its first or its last: a closed
syncmer.  The choice depends on the run alone, so a passage keeps its anchors wherever it is
copied to, and of any ``RUN_WORDS - INNER_WORDS + 1`` runs in a row at least one is an
anchor.  The first and the last run of a text are anchors too, so every word lies in one.

The fingerprint lists the anchors in text order as 32-bit hexadecimal numbers.  Its length
follows the text's: about every second run is an anchor.

Words are runs of anything but ASCII white space; texts that differ in white space only have
the same fingerprint.  A text with fewer words than a run has one anchor for all of them.  A
null, empty or blank text has an empty fingerprint, which is like other empty ones only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.text_statistics import words_of

RUN_WORDS = 5
INNER_WORDS = 2


def with_anchors(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with the text's anchors in order, as array<bigint>; ``out`` must be a new name."""
    words, inner = f"{out}_words", f"{out}_inner"
    split = df.withColumn(words, words_of(F.coalesce(F.col(text), F.lit(""))))
    hashed = split.withColumn(
        inner, F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, INNER_WORDS)]))
    )
    last = F.size(words) - RUN_WORDS
    inside = RUN_WORDS - INNER_WORDS
    at = lambda i, k: F.get(inner, i + k)

    def anchor(first: Column, i: Column) -> Column:
        middle = F.least(*[at(i, k) for k in range(1, inside)])
        chosen = (F.least(first, at(i, inside)) <= middle) | (i == 0) | (i == last)
        # Every second inner run and the last one cover all words.
        covering = [at(i, k) for k in range(INNER_WORDS, inside, INNER_WORDS)]
        return F.when((i <= last) & chosen, F.shiftrightunsigned(F.xxhash64(first, *covering, at(i, inside)), 32))

    short = F.when(F.size(words) > 0, F.array(F.shiftrightunsigned(F.xxhash64(words), 32))).otherwise(F.array().cast("array<bigint>"))
    anchors = F.when(last < 0, short).otherwise(F.array_compact(F.transform(inner, anchor)))
    return hashed.withColumn(out, anchors).drop(words, inner)


def fingerprint(anchors: Column | str) -> Column:
    """The anchors as text: hexadecimal numbers parted by blanks."""
    return F.array_join(F.transform(anchors, F.hex), " ")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of two texts' different anchors that both have, from 0 to 1 (Dice)."""
    shared = F.size(F.array_intersect(a, b))
    total = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(total == 0, F.lit(1.0)).otherwise(2 * shared / total)
