"""Key lookups: bulk probes of key lists against stored keys.

Probe lists repeat keys (a hot key often).  Every lookup first reduces probes to
(list, key, multiplicity) with map-side combining, joins the distinct keys once,
and weights hits by multiplicity, so repeats neither inflate the join nor skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.keys import ascii_fold


def probe_multiplicity(probes: DataFrame) -> DataFrame:
    """(list_name, org, probes): how often each key occurs in each list."""
    return probes.groupBy("list_name", "org").agg(F.count(F.lit(1)).alias("probes"))


def stored_keys(table: DataFrame, key: str = "org") -> DataFrame:
    return table.select(F.coalesce(F.col(key), F.lit("")).alias("org")).distinct()


def coverage(probes: DataFrame, keys: DataFrame) -> DataFrame:
    """Per list: probes, found and not_found against a set of stored keys."""
    hits = keys.select("org", F.lit(True).alias("_hit"))
    joined = probe_multiplicity(probes).join(hits, "org", "left")
    return joined.groupBy("list_name").agg(
        F.sum("probes").cast("long").alias("probes"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("probes"))), F.lit(0)).cast("long").alias("found"),
    ).withColumn("not_found", F.col("probes") - F.col("found"))


def multi_get(probes: DataFrame, bucket: DataFrame) -> DataFrame:
    """One row per distinct requested key: found flag and payload (NULL on a miss)."""
    requested = probes.select("org").distinct()
    return requested.join(
        bucket.select(F.col("key").alias("org"), "payload"), "org", "left"
    ).select("org", F.col("payload").isNotNull().alias("found"), "payload")


def miss_reasons(probes: DataFrame, keys: DataFrame) -> DataFrame:
    """Explain probe keys that match no stored key exactly.

    reason: 'empty', 'case' (a stored key equal up to ASCII case), 'space' (a stored
    key equal to the probe with surrounding spaces removed) or 'absent'; candidate
    is the smallest such stored key.  Candidates are found by equi-joins on the
    folded and trimmed forms, never by comparing all pairs.
    """
    per_key = probes.groupBy("org").agg(F.count(F.lit(1)).alias("probes"))
    exact = keys.select("org", F.lit(True).alias("_exact"))
    misses = per_key.join(exact, "org", "left").where(F.col("_exact").isNull()).drop("_exact")
    by_fold = keys.groupBy(ascii_fold(F.col("org")).alias("_fold")).agg(F.min("org").alias("_case"))
    by_trim = keys.select(F.col("org").alias("_trim"), F.col("org").alias("_space"))
    out = misses.withColumn("_fold", ascii_fold(F.col("org"))).withColumn(
        "_trim", F.btrim(F.col("org"), F.lit(" "))
    )
    out = out.join(by_fold, "_fold", "left").join(by_trim, "_trim", "left")
    reason = (
        F.when(F.col("org") == F.lit(""), F.lit("empty"))
        .when(F.col("_case").isNotNull(), F.lit("case"))
        .when(F.col("_space").isNotNull(), F.lit("space"))
        .otherwise(F.lit("absent"))
    )
    candidate = (
        F.when(F.col("org") == F.lit(""), F.lit(None))
        .when(F.col("_case").isNotNull(), F.col("_case"))
        .otherwise(F.col("_space"))
    )
    return out.select("org", "probes", reason.alias("reason"), candidate.cast("string").alias("candidate"))
