"""Erasing the records of listed keys from a sharded table, in every version it keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.sharding import all_shards, with_shard
from keyloom.operators.tables import merge_added, read_shards, write_sharded
from keyloom.session import scratch_path
from keyloom.sinks import versioned


def shard_sizes(rows: DataFrame, n: int) -> DataFrame:
    """shard, records and keys of every shard from 0 to n - 1."""
    per_key = rows.groupBy("shard", "org").agg(F.count("*").alias("r"))
    sizes = per_key.groupBy("shard").agg(F.sum("r").alias("records"), F.count("*").alias("keys"))
    return all_shards(rows.sparkSession, n).join(sizes, "shard", "left").na.fill(0, ["records", "keys"])


def erase_keys(spark: SparkSession, root: str, keys: DataFrame) -> tuple[DataFrame, list[str]]:
    """Erase all records whose ``org`` is in ``keys``; returns (report, folders left to remove).

    Only shards that the keys hash to are rewritten.  The reduced table is committed as one
    version first; then those shards' folders in earlier versions are removed, as far as this
    process wrote them.  Folders of other runs are returned for whoever owns the storage.  A
    run that stopped in between is finished by the next: removal looks at every version, not
    at what the request changed.

    The report has shard, records_removed, keys_removed, records_left and keys_left.
    """
    meta = merge_added(spark, root)
    n = int(meta["shards"])
    listed = with_shard(keys.select(F.coalesce("org", F.lit("")).alias("org")).distinct(), n)
    # No more numbers than there are shards.
    touched = {r.shard for r in listed.select("shard").distinct().collect()}
    before = scratch_path(spark, "before-erasure")
    shard_sizes(read_shards(spark, root).select("shard", "org"), n).write.parquet(before)
    if touched:
        stays = read_shards(spark, root, touched).join(listed.select("org"), "org", "left_anti")
        keep = {s: meta["shard_folders"][str(s)] for s in range(n) if s not in touched}
        write_sharded(stays.select(*read_shards(spark, root, touched).columns), root, n, keep=keep)
    left = versioned.remove_superseded(spark, root, touched)
    after = shard_sizes(read_shards(spark, root).select("shard", "org"), n)
    report = spark.read.parquet(before).join(after.toDF("shard", "records_left", "keys_left"), "shard")
    return report.select(
        "shard",
        (F.col("records") - F.col("records_left")).alias("records_removed"),
        (F.col("keys") - F.col("keys_left")).alias("keys_removed"),
        "records_left",
        "keys_left",
    ), left
