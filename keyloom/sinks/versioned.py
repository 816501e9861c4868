"""Tables replaced as whole versions.

Each write goes to a new version folder under the table root.  Only after the
data is fully written is a commit entry appended to ``<root>/_commits`` (one small
JSON file per commit, renamed into place when it is whole).  Readers take the newest committed
version, so they see the old table or the new one, never a mix, and a failed
write leaves the previous version in place.  Commit entries carry table
properties such as the shard count.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.LongType()),
        T.StructField("properties", T.StringType()),
    ]
)


# Folders of this process's own committed versions; only these are ever removed.
_written: set[str] = set()


def new_version_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The session's file system for a path, and the path as it takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def commit(spark: SparkSession, root: str, path: str, version: str, properties: dict) -> None:
    """Append one commit entry pointing at a fully written version folder."""
    entry = {"version": version, "path": path, "committed_at": time.time_ns(), "properties": json.dumps(properties, sort_keys=True)}
    files, own = _file_system(spark, f"{root}/_commits/_{version}")
    out = files.create(own)
    out.write(bytearray(json.dumps(entry).encode()))
    out.close()
    files.rename(own, _file_system(spark, f"{root}/_commits/{version}.json")[1])
    _written.add(path)


def write_version(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    properties: dict | None = None,
    max_records_per_file: int | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it."""
    version = new_version_id()
    path = f"{root}/version={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    commit(df.sparkSession, root, path, version, properties or {})
    return path


def current(spark: SparkSession, root: str) -> dict:
    """The newest committed version: its path and properties."""
    entries = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/_commits")
    top = entries.orderBy(F.col("version").desc()).limit(1).collect()
    if not top:
        raise FileNotFoundError(f"no committed version under {root}")
    row = top[0]
    return {"version": row["version"], "path": row["path"], **json.loads(row["properties"])}


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(current(spark, root)["path"])


def history(spark: SparkSession, root: str) -> list[dict]:
    """All committed versions, oldest first; none if the table does not exist yet."""
    files, log = _file_system(spark, f"{root}/_commits")
    if not files.exists(log):
        return []
    entries = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/_commits").orderBy("version").collect()
    return [{"version": e.version, "path": e.path, **json.loads(e.properties)} for e in entries]


def remove_folders(spark: SparkSession, folders: Iterable[str]) -> list[str]:
    """Remove folders of versions that this process wrote; others stay and are returned."""
    left = []
    for folder in sorted(folders):
        files, target = _file_system(spark, folder)
        if not files.exists(target):
            continue
        if folder.rsplit("/", 1)[0] in _written:
            files.delete(target, True)
        else:
            left.append(folder)
    return left


def remove_superseded(spark: SparkSession, root: str, shards: Iterable[int]) -> list[str]:
    """Remove what versions before the current one hold of these shards and it does not use.

    Folders that another process wrote stay and are returned.
    """
    *_, newest = versions = history(spark, root)
    old = {f"{v['path']}/shard={s}" for v in versions for s in shards}
    return remove_folders(spark, old - set(newest["shard_folders"].values()))
