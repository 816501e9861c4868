"""Record versions committed in fixed-size batches, and their compaction.

An upsert writes record versions in commits of ``batch_size`` consecutive
arrivals; each commit is its own folder.  Reading the table takes the highest
seq per key over all committed batches.  Compaction folds the batches into one
keyed version and records that the batches are superseded, so readers never see
superseded rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.operators.records import latest_by_key
from keyloom.operators.scan import exclusive_prefix
from keyloom.schema import RECORD_FIELDS, record_columns
from keyloom.sinks import versioned

BATCH_SIZE = 10_000


def arrival_rank(versions: DataFrame, order: str = "seq") -> DataFrame:
    """Add ``_rank``: 0-based position of each row in ``order`` (bucketed scan)."""
    return exclusive_prefix(versions, order, F.lit(1).cast("long"), "sum", "_rank", bucket_width=1 << 16)


def ordered_versions(changes: DataFrame) -> DataFrame:
    """``record_versions`` with ``position``: the 0-based rank of their ``seq``.

    Replays are dropped and places counted within ranges of ``seq``, so whole records are
    shuffled once, and the ranges before are counted from the ``seq`` column alone.
    """
    ranged = changes.select(F.floor(F.col("seq") / (1 << 16)).cast("long").alias("_range"), "seq", *RECORD_FIELDS)
    once = ranged.repartition("_range").dropDuplicates(["_range", "seq"])
    place = F.row_number().over(Window.partitionBy("_range").orderBy("seq")) - 1
    sizes = ranged.select("_range", "seq").distinct().groupBy("_range").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    placed = once.withColumn("_place", place).join(offsets, "_range")
    return placed.select("seq", *record_columns(), (F.col("_before") + F.col("_place")).alias("position"))


def write_batches(versions: DataFrame, root: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Write versions as commits of ``batch_size`` arrivals under ``root/batches``.

    Returns the per-batch row counts.  Re-running with the same input rewrites
    the same batch folders, so a replayed commit stores nothing twice.
    """
    ranked = arrival_rank(versions).withColumn(
        "batch", F.floor(F.col("_rank") / F.lit(batch_size)).cast("long")
    ).drop("_rank")
    ranked.repartition("batch").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch").parquet(f"{root}/batches")
    return versions.sparkSession.read.parquet(f"{root}/batches").groupBy("batch").count()


def compact(spark: SparkSession, root: str) -> dict:
    """Fold all committed batches into one keyed version and commit it."""
    batches = spark.read.parquet(f"{root}/batches")
    covered = [r["batch"] for r in batches.select("batch").distinct().collect()]
    keyed = latest_by_key(batches.drop("batch"))
    path = versioned.write_version(
        keyed, f"{root}/table", properties={"compacted_batches": sorted(covered)}
    )
    return {"path": path, "batches": covered}


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_current(spark, f"{root}/table")
