"""Shard assignment and shard statistics.

A key's shard is FNV-1a-64 of its UTF-8 bytes modulo the shard count.  Hashing
runs once per distinct key where the job allows it (statistics, resharding), and
once per row where rows must be routed without a shuffle by key (writes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.fnv import DEFAULT_SHARDS, fnv1a64_col, hash_hex, unsigned_mod
from keyloom.operators.scan import exclusive_prefix


def assign_shard(keys: DataFrame, n: int = DEFAULT_SHARDS, key: str = "org") -> DataFrame:
    """One row per distinct key: the key, its hash as 16 hex digits and its shard."""
    distinct = keys.select(F.coalesce(F.col(key), F.lit("")).alias(key)).distinct()
    hashed = distinct.withColumn("_h", fnv1a64_col(key))
    return hashed.select(key, hash_hex(F.col("_h")).alias("fnv"), unsigned_mod(F.col("_h"), n).alias("shard"))


def with_shard(df: DataFrame, n: int = DEFAULT_SHARDS, key: str = "org") -> DataFrame:
    """Add ``shard`` to every row (narrow: no shuffle)."""
    return df.withColumn("shard", unsigned_mod(fnv1a64_col(key), n))


def all_shards(spark, n: int) -> DataFrame:
    return spark.range(n).select(F.col("id").cast("int").alias("shard"))


def shard_histogram(versions: DataFrame, n: int = DEFAULT_SHARDS) -> DataFrame:
    """Rows and distinct keys per shard, empty shards included with zeros.

    Rows are first counted per key (partially aggregated, so a hot key costs one
    row per task), and only the distinct keys are hashed.
    """
    per_key = versions.groupBy("org").agg(F.count(F.lit(1)).alias("_rows"))
    per_shard = (
        with_shard(per_key, n)
        .groupBy("shard")
        .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("keys"))
    )
    spark = versions.sparkSession
    return all_shards(spark, n).join(per_shard, "shard", "left").select(
        "shard",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("keys"), F.lit(0)).cast("long").alias("keys"),
    )


def approx_distinct_keys(records: DataFrame, n: int = DEFAULT_SHARDS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct keys per non-empty shard.

    Each task keeps one sketch per shard, so memory is bounded by the shard count
    whatever the number of keys, and a repeated key never counts twice.
    """
    return (
        with_shard(records.select(F.coalesce(F.col("org"), F.lit("")).alias("org")), n)
        .groupBy("shard")
        .agg(F.approx_count_distinct("org", rsd).cast("double").alias("keys_est"))
    )


def split_plan(versions: DataFrame, most_rows: int | None = None, n: int = DEFAULT_SHARDS) -> DataFrame:
    """How to split shards of more than ``most_rows`` rows into sub-files, other shards whole.

    A sub-file holds consecutive rows of its shard in ``seq`` order, so a hot key's rows spread
    over several and the sub-files joined in order are the shard.  The default limit is twice
    the mean shard size.  A row's place in its shard comes from counts of blocks of rows, so no
    task orders a whole shard.  One row per sub-file: shard, part, rows, first_seq, last_seq,
    top_org (its most frequent key, the smallest of equals) and top_rows.
    """
    sized = with_shard(versions.select("seq", "org"), n)
    if most_rows is None:
        most_rows = max(1, -(-2 * versions.count() // n))
    placed = exclusive_prefix(sized, "seq", F.lit(1).cast("long"), "sum", "_place", ["shard"])
    parts = placed.withColumn("part", F.floor(F.col("_place") / most_rows).cast("int"))
    per_key = parts.groupBy("shard", "part", "org").agg(
        F.count("*").alias("_n"), F.min("seq").alias("_first"), F.max("seq").alias("_last")
    )
    summed = per_key.groupBy("shard", "part").agg(
        F.sum("_n").alias("rows"),
        F.min("_first").alias("first_seq"),
        F.max("_last").alias("last_seq"),
        F.min(F.struct((-F.col("_n")).alias("n"), "org")).alias("_top"),
    )
    return all_shards(versions.sparkSession, n).join(summed, "shard", "left").select(
        "shard",
        F.coalesce("part", F.lit(0)).alias("part"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        "first_seq",
        "last_seq",
        F.col("_top.org").alias("top_org"),
        F.coalesce(-F.col("_top.n"), F.lit(0)).alias("top_rows"),
    )
