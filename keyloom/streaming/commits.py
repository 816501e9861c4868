"""A keyed table that a stream keeps current in commits of a fixed number of records.

Micro-batches have the size of the files that arrive, commits do not: records that do not
fill a commit wait for the next micro-batch, and for ``flush`` when the input ends.  Every
commit names its micro-batch and its number in it, so a micro-batch that is delivered again
after a stop changes nothing.

A micro-batch is written once, with the number of its commit beside every record, and each
commit makes its records visible.  They are merged into the shards when as many records have
come as were merged before, so the shards are rewritten a few times only, however long the
stream is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import tables as tbl
from keyloom.operators.scan import exclusive_prefix, ordinal
from keyloom.operators.sharding import with_shard
from keyloom.sinks import versioned


def start(empty: DataFrame, root: str) -> None:
    """Create the table with the columns of ``empty`` if it does not exist."""
    if not versioned.history(empty.sparkSession, f"{root}/table"):
        tbl.write_sharded(with_shard(empty), f"{root}/table", order=("org",), properties={"done": [-1, -1]})


def _waiting(spark: SparkSession, root: str, batch: int, size: int) -> tuple[DataFrame, int] | None:
    """The records of a micro-batch that filled no commit, and the number that commit would have."""
    paths = [v["path"] for v in versioned.history(spark, f"{root}/batches") if v["batch"] == batch]
    if not paths:
        return None
    stored = spark.read.parquet(paths[-1])
    last = stored.groupBy("commit").count().orderBy(F.desc("commit")).first()
    if last is None or last["count"] == size:
        return None
    return stored.where(F.col("commit") == last["commit"]).drop("commit"), last["commit"]


def upsert_batch(rows: DataFrame, root: str, batch: int, order: Sequence[str], size: int) -> None:
    """Commit a micro-batch, and what waited before it, in groups of ``size`` records by ``order``."""
    spark = rows.sparkSession
    table = versioned.current(spark, f"{root}/table")
    done = table["done"]
    waited = _waiting(spark, root, batch - 1, size)
    if waited and done != [batch - 1, waited[1]]:
        rows = rows.unionByName(waited[0])
    if len(order) == 1:
        ranked = exclusive_prefix(rows, order[0], F.lit(1).cast("long"), "sum", "_rank")
    else:
        ranked = ordinal(rows, order, out="_rank")
    cut = ranked.withColumn("commit", F.floor(F.col("_rank") / size).cast("long")).drop("_rank")
    path = versioned.write_version(cut, f"{root}/batches", properties={"batch": batch})
    stored = spark.read.parquet(path)
    numbers = [k for k in range(stored.count() // size) if [batch, k] > done]
    if not numbers:
        return
    came = table.get("came", 0)
    merged = table.get("merged", 0)
    each = [
        {"done": [batch, k], "records": size, "came": came + size * i, "merged": merged} for i, k in enumerate(numbers, 1)
    ]
    merging = each[-1]["came"] >= 2 * merged
    tbl.add_commits(spark, f"{root}/table", path, numbers[:-1] if merging else numbers, order, each)
    if merging:
        last = stored.where(F.col("commit") == numbers[-1]).drop("commit")
        tbl.upsert_shards(spark, f"{root}/table", last, order, {**each[-1], "merged": each[-1]["came"]})


def flush(spark: SparkSession, root: str, order: Sequence[str], size: int) -> None:
    """Commit the records that still wait when the input has ended."""
    batches = versioned.history(spark, f"{root}/batches")
    if not batches:
        return
    batch = max(v["batch"] for v in batches)
    waiting = _waiting(spark, root, batch, size)
    table = versioned.current(spark, f"{root}/table")
    if waiting and table["done"] != [batch, waiting[1]]:
        records = waiting[0].count()
        came = table.get("came", 0) + records
        properties = {"done": [batch, waiting[1]], "records": records, "came": came, "merged": came}
        tbl.upsert_shards(spark, f"{root}/table", waiting[0], order, properties)
