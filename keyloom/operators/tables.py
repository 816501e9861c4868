"""Sharded and keyed record tables on Parquet.

A sharded table is a versioned table (see ``keyloom.sinks.versioned``) written with
``partitionBy('shard')``.  Its commit entry records the shard count and, for every
shard, the version folder holding it, so a refresh can rewrite some shards and
keep the others' files untouched.  Readers prune to the shards they need before
any file is opened.

Writes route rows with a ``rebalance`` hint on the shard: rows of a shard stay
together, and adaptive execution splits a shard that is much larger than the rest
(a hot key) over several tasks instead of one.

A keyed table may also hold ``added`` records: many small commits of one load are written
together, and each commit only makes its own visible.  Readers merge them with the shards,
and a later commit writes them into the shards for good.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.fnv import DEFAULT_SHARDS, shard_for_key
from keyloom.operators.records import latest_by_key, merge_latest
from keyloom.operators.sharding import with_shard
from keyloom.sinks import versioned


def _shard_folder(version_path: str, shard: int) -> str:
    return f"{version_path}/shard={shard}"


def write_sharded(
    rows: DataFrame,
    root: str,
    n: int = DEFAULT_SHARDS,
    order: Sequence[str] = ("seq",),
    keep: dict | None = None,
    max_records_per_file: int | None = None,
    properties: dict | None = None,
) -> dict:
    """Write rows (with a ``shard`` column) as a new version; all n shards exist.

    ``keep`` maps shard numbers to folders of an earlier version that stay in use
    unchanged.  Shards without rows get an empty file so every shard is present.
    """
    spark = rows.sparkSession
    version = versioned.new_version_id()
    path = f"{root}/version={version}"
    routed = rows.hint("rebalance", "shard").sortWithinPartitions("shard", *order)
    writer = routed.write.mode("errorifexists").partitionBy("shard")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    props = {"shards": n, "shard_folders": _folders(rows, root, version, n, keep or {}), **(properties or {})}
    versioned.commit(spark, root, path, version, props)
    return {"version": version, "path": path, **props}


def _folders(rows: DataFrame, root: str, version: str, n: int, keep: dict) -> dict[str, str]:
    """The folder of every shard of a written version; shards without rows share an empty one."""
    spark = rows.sparkSession
    path = f"{root}/version={version}"
    written = {r["shard"] for r in spark.read.schema("shard int").parquet(path).distinct().collect()}
    empty = _shard_folder(f"{root}/empty={version}", 0)
    if any(s not in written and s not in keep for s in range(n)):
        spark.createDataFrame([], rows.drop("shard").schema).coalesce(1).write.parquet(empty)
    return {str(s): keep.get(s) or (_shard_folder(path, s) if s in written else empty) for s in range(n)}


def read_shards(spark: SparkSession, root: str, shards: Iterable[int] | None = None) -> DataFrame:
    """Rows of the chosen shards (all when None) of the current version.

    Only folders of the chosen shards are listed and read, and records added since the shards
    were written.
    """
    meta = versioned.current(spark, root)
    stored = _written_shards(spark, meta, shards)
    if not meta.get("added"):
        return stored
    n = int(meta["shards"])
    added = with_shard(_added(spark, meta), n)
    if shards is not None:
        added = added.where(F.col("shard").isin(sorted(set(shards))))
    both = stored.drop("shard").unionByName(added.drop("shard"))
    return with_shard(_newest(both, meta["order"]), n).select(stored.columns)


def _newest(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Of every key the record with the highest ``order`` columns."""
    rest = [c for c in rows.columns if c not in ("org", *order)]
    return rows.groupBy("org").agg(F.max(F.struct(*order, *rest)).alias("r")).select("org", "r.*")


def _added(spark: SparkSession, meta: dict) -> DataFrame:
    """Records that commits made visible since the shards were written."""
    parts = [
        spark.read.parquet(path).where(F.col("commit").between(first, last)).drop("commit")
        for path, first, last in meta["added"]
    ]
    return reduce(DataFrame.unionByName, parts)


def _written_shards(spark: SparkSession, meta: dict, shards: Iterable[int] | None) -> DataFrame:
    n = int(meta["shards"])
    chosen = sorted(set(range(n) if shards is None else shards))
    bad = [s for s in chosen if not 0 <= s < n]
    if bad:
        raise ValueError(f"shard numbers outside 0..{n - 1}: {bad}")
    by_base: dict[str, list[str]] = {}
    for s in chosen:
        folder = meta["shard_folders"][str(s)]
        base = folder.rsplit("/shard=", 1)[0]
        if folder not in by_base.setdefault(base, []):
            by_base[base].append(folder)
    parts = [
        spark.read.option("basePath", base).parquet(*folders) for base, folders in sorted(by_base.items())
    ]
    if not parts:
        return _written_shards(spark, meta, [0]).where(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shard_count(spark: SparkSession, root: str) -> int:
    return int(versioned.current(spark, root)["shards"])


def keyed_rows(versions: DataFrame, n: int = DEFAULT_SHARDS) -> DataFrame:
    """Latest record per key with its shard: the rows of a keyed table."""
    return with_shard(latest_by_key(versions), n)


def point_lookup(spark: SparkSession, root: str, key: str) -> DataFrame:
    """The stored row of one key, reading only that key's shard."""
    shard = shard_for_key(key, shard_count(spark, root))
    return read_shards(spark, root, [shard]).where(F.col("org") == F.lit(key))


def key_ranked_write(keyed: DataFrame, root: str, n: int = DEFAULT_SHARDS, max_records_per_file: int = 100_000) -> dict:
    """Write a keyed table with keys in ascending byte order inside each shard.

    Range partitioning on (shard, org) gives each task a contiguous key range, so
    the files of a shard, read in name order, hold ascending keys, and readers can
    skip files by their key statistics.
    """
    spark = keyed.sparkSession
    version = versioned.new_version_id()
    path = f"{root}/version={version}"
    ordered = keyed.repartitionByRange("shard", "org").sortWithinPartitions("shard", "org")
    ordered.write.mode("errorifexists").partitionBy("shard").option(
        "maxRecordsPerFile", max_records_per_file
    ).parquet(path)
    props = {"shards": n, "shard_folders": _folders(keyed, root, version, n, {}), "sorted_by": "org"}
    versioned.commit(spark, root, path, version, props)
    return {"version": version, "path": path, **props}


def key_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every row within its shard in file-name then row order.

    Offsets come from per-file row counts, so no single task ranks a whole shard.
    """
    meta = versioned.current(spark, root)
    rows = spark.read.parquet(meta["path"]).select(
        "shard",
        "org",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    per_file = rows.groupBy("shard", "_file").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window

    w = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("shard", "_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    ranked = rows.join(offsets, ["shard", "_file"])
    return ranked.select("shard", (F.col("_off") + F.col("_row")).cast("long").alias("rank"), "org")


def reshard(spark: SparkSession, root: str, n: int) -> DataFrame:
    """Replace the table by one of ``n`` shards; returns key moves.

    The old version's files stay until they are vacuumed, so readers and the returned
    rows are not disturbed.
    """
    current = read_shards(spark, root)
    moved = with_shard(current.withColumnRenamed("shard", "old_shard"), n)
    write_sharded(moved.drop("old_shard"), root, n)
    return moved.select("org", "old_shard", F.col("shard").alias("new_shard"))


def refresh_shards(spark: SparkSession, root: str, load: DataFrame) -> dict:
    """Merge a load of record versions, rewriting only the shards it touches.

    The touched shard numbers (at most the shard count) are collected to choose
    what to read and rewrite; untouched shards keep their folders.
    """
    meta = merge_added(spark, root)
    n = int(meta["shards"])
    load = with_shard(load.withColumn("org", F.coalesce(F.col("org"), F.lit(""))), n)
    touched = sorted(r["shard"] for r in load.select("shard").distinct().collect())
    if not touched:
        return meta
    existing = read_shards(spark, root, touched).drop("shard")
    merged = with_shard(merge_latest(existing, load.drop("shard")), n)
    keep = {s: meta["shard_folders"][str(s)] for s in range(n) if s not in touched}
    return write_sharded(merged, root, n, keep=keep)


def add_commits(
    spark: SparkSession, root: str, path: str, numbers: Sequence[int], order: Sequence[str], properties: Iterable[dict]
) -> None:
    """Make records stored at ``path`` visible in a keyed table, one commit for each of ``numbers``.

    The records have a ``commit`` column; ``numbers`` are consecutive, and each commit has its own
    ``properties``.  A commit writes one log entry and no data, so its cost does not depend on
    the size of the table.
    """
    meta = versioned.current(spark, root)
    before = meta.get("added", [])
    for number, own in zip(numbers, properties):
        props = {**_properties(meta), **own, "order": list(order), "added": [*before, [path, numbers[0], number]]}
        versioned.commit(spark, root, path, versioned.new_version_id(), props)


def _properties(meta: dict) -> dict:
    return {name: value for name, value in meta.items() if name not in ("version", "path")}


def merge_added(spark: SparkSession, root: str) -> dict:
    """Write records that were only added into their shards; the current version after that."""
    meta = versioned.current(spark, root)
    if not meta.get("added"):
        return meta
    kept = {k: v for k, v in _properties(meta).items() if k not in ("shards", "shard_folders", "added", "order")}
    return upsert_shards(spark, root, _added(spark, meta).limit(0), meta["order"], kept)


def upsert_shards(spark: SparkSession, root: str, load: DataFrame, order: Sequence[str], properties: dict | None = None) -> dict:
    """Merge records, and those only added before, into a keyed table, rewriting only the shards that they touch.

    Of equal keys the record with the highest ``order`` columns stays, whether it was stored or
    is new, so a load that is merged again or late changes nothing.  What the rewritten shards
    held before is removed, as far as this process wrote it.
    """
    meta = versioned.current(spark, root)
    n = int(meta["shards"])
    if meta.get("added"):
        load = _added(spark, meta).unionByName(load)
    # No more numbers than there are shards.
    touched = {r.shard for r in with_shard(load.select("org"), n).select("shard").distinct().collect()}
    stored = _written_shards(spark, meta, touched).drop("shard")
    newest = _newest(stored.unionByName(load.select(stored.columns)), order)
    keep = {s: meta["shard_folders"][str(s)] for s in range(n) if s not in touched}
    written = write_sharded(with_shard(newest, n), root, n, order=("org",), keep=keep, properties=properties)
    versioned.remove_folders(spark, {meta["shard_folders"][str(s)] for s in touched})
    return written
