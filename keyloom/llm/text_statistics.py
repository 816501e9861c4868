"""Counts over a text as Spark column expressions, computed inside one row.

Words are runs of anything but ASCII white space.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# A window's position takes the low bits of its number.  A stored array ends at 2 GB, and each
# word takes 16 bytes of it at least, so no text has more than 2^27 words.
POSITION_BITS = 27


def count_of(text: Column, characters: str) -> Column:
    """How often any character of this class occurs."""
    return F.regexp_count(text, F.lit(f"[{characters}]")).cast("long")


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, BLANKS), lambda w: w != "")


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def with_statistics(df: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` and n_words, word_chars, n_symbols, n_capitals, n_dup_lines, n_lines, n_repeat_words, n_distinct.

    n_repeat_words counts the words inside any window of three words that the text holds
    twice or more.  A window is a number, its hash above and its position below, so equal
    windows lie together once the numbers are sorted.  Windows with the hash of another are
    then sorted by their words, which parts different windows that share a hash.
    That takes n log n steps and no shuffle, and no row needs another.
    """
    kept = [F.col(c) for c in keep]
    position = (1 << POSITION_BITS) - 1
    words = df.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("_text")).select(
        *kept, "_text", words_of(F.col("_text")).alias("_words")
    )
    number = lambda w, i: F.shiftleft(F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)), POSITION_BITS).bitwiseOR(i)
    windows = F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))), number)
    in_order = words.select("*", F.sort_array(windows).alias("_all"))
    close = lambda a, b: F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS)
    word = lambda x, k: F.get("_words", (x.bitwiseAND(position) + k).cast("int"))
    spelled = lambda x: F.struct(*[word(x, k).alias(f"w{k}") for k in range(3)], x.bitwiseAND(position).alias("at"))
    equal = lambda a, b: (a.w0 == b.w0) & (a.w1 == b.w1) & (a.w2 == b.w2)

    def beside(column: str, test) -> Column:
        """Elements for which ``test`` holds with a neighbour."""
        there = lambda x, k: F.coalesce(test(x, F.get(column, k)), F.lit(False))
        return F.filter(column, lambda x, k: there(x, k - 1) | there(x, k + 1))

    shared = in_order.select("*", beside("_all", close).alias("_close"))
    found = shared.select("*", F.sort_array(F.transform("_close", spelled)).alias("_spelled")).select(
        "*", beside("_spelled", equal).alias("_equal")
    )
    covered = F.aggregate(
        F.sort_array(F.transform("_equal", lambda x: x.at)),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct((i + 3).alias("end"), (a.n + i + 3 - F.greatest(a.end, i)).alias("n")),
        lambda a: a.n,
    )
    return found.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count_of(F.col("_text"), SYMBOLS).alias("n_symbols"),
        count_of(F.col("_text"), "A-Z").alias("n_capitals"),
        repeated_lines(F.col("_text")).alias("n_dup_lines"),
        F.size(F.split("_text", "\n")).cast("long").alias("n_lines"),
        covered.alias("n_repeat_words"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct"),
    )
