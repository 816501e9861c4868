"""Quality rules whose cutoffs limit the share of good texts they reject.

Each rule looks at one statistic.  Half of the labelled texts tell what is usual for good
texts of a stratum (such as a language); a text's excess is how far its statistic lies above
that, in steps of a fixed grid.  All rules of a stratum share one cutoff for the excess, so
there is one test a stratum, and the limit need not be split among the rules.

The other half, which had no part in this, sets the cutoff.  If at most k of n good texts lie
above it, the exact binomial tail P(X <= k; n, risk) bounds the chance that the rules reject
more than ``risk`` of all good texts.  k is the largest count whose tail stays below ``error``
divided by the number of strata, so with probability 1 - error every limit holds at once.

Within that limit the cutoff moves up as far as it still catches the bad texts it caught.
Raising it can only lower the false rejections.  Rules that catch few bad texts are off, and
so are all rules of a stratum with too few good labels for any cutoff: 59 at the least with
one stratum, 86 with four.  Labelled texts with equal statistics count once, since the bound
needs independent texts and copies are not.  Repeated rows are each judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RISK = 0.05
ERROR = 0.05
# The rules must catch this many times the share of bad texts that they may lose of good ones.
GAIN = 3
# Excess is counted in hundredths of the usual spread, up to a hundred spreads.
STEPS = 100
MOST_STEPS = 10_000
LEAST_SPREAD = 0.02


def rule_values() -> dict[str, Column]:
    """The statistics that rules compare, from the columns of ``with_statistics``."""
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "capitals": share("n_capitals", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "long_words": share("word_chars", "n_words"),
        "short_words": F.when(F.col("n_words") > 0, -F.col("word_chars") / F.col("n_words")).otherwise(F.lit(-1e9)),
    }


def allowed_rejections(n: Column, risk: float, error: Column) -> Column:
    """The largest k with P(X <= k; n, risk) <= error, or -1 if there is none."""
    odds = risk / (1 - risk)
    start = F.struct(
        (n * F.log(F.lit(1 - risk))).alias("log_p"), F.lit(0.0).alias("tail"), F.lit(-1).cast("long").alias("k")
    )

    def step(a: Column, i: Column) -> Column:
        tail = a.tail + F.exp(a.log_p)
        more = F.log(F.greatest(n - i, F.lit(1)) / (i + 1) * odds)
        return F.struct(
            (a.log_p + more).alias("log_p"), tail.alias("tail"), F.when(tail <= error, i).otherwise(a.k).alias("k")
        )

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * risk)), start, step, lambda a: a.k)


def steps_above(value: Column, usual: Column) -> Column:
    """How many steps a statistic lies above what is usual, from 0 to ``MOST_STEPS``."""
    middle, high = usual[0], usual[1]
    steps = F.floor((value - high) / F.greatest(high - middle, F.lit(LEAST_SPREAD)) * STEPS)
    return F.greatest(F.least(steps, F.lit(MOST_STEPS)), F.lit(0)).cast("long")


def fit_cutoffs(labelled: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """(stratum, usual, cutoff) from rows of stratum, good (boolean) and the columns of ``with_statistics``.

    Texts are counted by their steps, so a stratum takes ``MOST_STEPS`` + 1 rows at most,
    however many labels it has.
    """
    rules = rule_values()
    values = labelled.select("stratum", "good", *[v.alias(k) for k, v in rules.items()]).distinct()
    first = F.xxhash64(*rules) % 2 == 0
    usual = values.where(first & F.col("good")).groupBy("stratum").agg(
        F.struct(*[F.percentile_approx(k, [0.5, 0.95], 1000).alias(k) for k in rules]).alias("usual")
    )
    steps = F.greatest(*[steps_above(F.col(k), F.col("usual")[k]) for k in rules])
    counts = (
        values.where(~first)
        .join(usual, "stratum")
        .groupBy("stratum", steps.alias("steps"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"), F.first("usual").alias("usual"))
    )
    stratum = Window.partitionBy("stratum")
    upwards = stratum.orderBy(F.desc("steps"))
    totals = counts.select(
        "*",
        (F.sum("good").over(upwards) - F.col("good")).alias("good_above"),
        F.sum("bad").over(upwards).alias("bad_from_here"),
        F.sum("good").over(stratum).alias("all_good"),
        F.sum("bad").over(stratum).alias("all_bad"),
    )
    strata = F.lit(values.select("stratum").distinct().count())
    limits = totals.groupBy("stratum").agg(
        F.first("usual").alias("usual"),
        F.first("all_bad").alias("all_bad"),
        allowed_rejections(F.first("all_good"), risk, F.lit(error) / strata).alias("k"),
        F.sort_array(F.collect_list(F.struct("steps", "good_above", "bad", "bad_from_here"))).alias("counts"),
    )
    # The lowest cutoff within the limit, then the bad texts above it from the lowest up.
    least = F.get(F.filter("counts", lambda x: x.good_above <= F.col("k")), F.lit(0)).steps
    caught = F.filter("counts", lambda x: (x.steps > F.col("least")) & (x.bad > 0))
    return (
        limits.withColumn("least", least)
        .withColumn("caught", caught)
        .withColumn("n", F.get("caught", F.lit(0)).bad_from_here)
        .where((F.col("k") >= 0) & (F.col("n") > F.col("all_bad") * (GAIN * risk)))
        .withColumn("lowest", F.array_max(F.filter("caught", lambda x: x.bad_from_here >= 0.95 * F.col("n"))).steps)
        .select("stratum", "usual", F.floor((F.col("least") + F.col("lowest")) / 2).alias("cutoff"))
    )


def choose_labelled(labels: DataFrame, key: str, most: int) -> DataFrame:
    """Distinct labelled keys, at most ``most``, in the order of a hash of the key."""
    distinct = labels.where(F.col(key).isNotNull()).distinct()
    return distinct.orderBy(F.xxhash64(key), key, *[c for c in labels.columns if c != key]).limit(most)


def apply_cutoffs(statistics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``broken_rules``: the names of the rules that each row breaks in its stratum.

    A stratum has a cutoff only if dozens of its texts were labelled good, so there are far
    fewer cutoffs than labels and they fit a broadcast.
    """
    limit = cutoffs.select("stratum", F.struct("usual", "cutoff").alias("_limit"))
    over = lambda k, v: steps_above(v, F.col("_limit.usual")[k]) > F.col("_limit.cutoff")
    broken = F.filter(F.array(*[F.when(over(k, v), k) for k, v in rule_values().items()]), lambda x: x.isNotNull())
    return statistics.join(F.broadcast(limit), "stratum", "left").withColumn("broken_rules", broken).drop("_limit")
