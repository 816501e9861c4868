"""Plans that write and read protobuf record lists, maps and shard files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.protobuf import decode_record_col
from keyloom.operators import batches as batch_ops
from keyloom.operators import lookup as lk
from keyloom.operators import payloads as pl
from keyloom.operators import records as rec
from keyloom.operators import tables as tbl
from keyloom.operators.scan import numbered_groups, ordinal
from keyloom.operators.sharding import with_shard
from keyloom.plans.sql_common import VERSIONS_SQL, fnv_sql
from keyloom.plans.tables import build_keyed_table
from keyloom.schema import RECORD_FIELDS
from keyloom.session import scratch_path
from keyloom.sources import protobuf_files as pf
from keyloom.sources.tables import read_table


def _ordered_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_ops.ordered_versions(read_table(spark, tables_dir, "org_changes"))


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """Elements of a list written in ordered parts, with their list position."""
    return numbered_groups(pf.read_elements(spark, path), "file_name", "element")


def decoded(df: DataFrame) -> DataFrame:
    d = df.withColumn("_d", decode_record_col("payload"))
    return d.select("*", *[F.col(f"_d.{f}").alias(f) for f in RECORD_FIELDS]).drop("_d")


def proto_list_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records, in arrival order with repeats, as a protobuf list; element bytes read back."""
    path = scratch_path(spark, "proto_list")
    pf.write_list(_ordered_versions(spark, tables_dir), path)
    return read_list(spark, path).select("position", "payload")


def proto_list_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A protobuf list of the records read back into positions and typed fields."""
    path = scratch_path(spark, "proto_list_scan")
    pf.write_list(_ordered_versions(spark, tables_dir), path)
    return decoded(read_list(spark, path)).select("position", *RECORD_FIELDS)


PROTO_LIST_SCAN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY seq) - 1 AS BIGINT) AS position,
       "index", org, name, website, country, description, founded, industry, "noEmp"
FROM ({VERSIONS_SQL}) AS v
"""


def read_map(spark: SparkSession, path: str) -> DataFrame:
    """(key, payload) of a map written in parts; a key repeated in a later part wins."""
    entries = pf.read_elements(spark, path, as_map=True)
    latest = entries.groupBy("key").agg(F.max(F.struct("file_name", "element", "payload")).alias("_e"))
    return latest.select("key", F.col("_e.payload").alias("payload"))


def proto_map_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest record per key as a protobuf map; entries read back as (key, payload)."""
    path = scratch_path(spark, "proto_map")
    pf.write_map(rec.latest_by_key(read_table(spark, tables_dir, "org_changes")), path)
    return read_map(spark, path)


def proto_map_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A protobuf map of the latest records read back into keyed typed rows."""
    path = scratch_path(spark, "proto_map_scan")
    pf.write_map(rec.latest_by_key(read_table(spark, tables_dir, "org_changes")), path)
    return decoded(read_map(spark, path)).select("key", *RECORD_FIELDS)


PROTO_MAP_SCAN_SQL = f"""
SELECT org AS key, "index", org, name, website, country, description, founded, industry, "noEmp"
FROM (SELECT *, row_number() OVER (PARTITION BY org ORDER BY seq DESC) AS _rn
      FROM ({VERSIONS_SQL}) AS _v) AS _r WHERE _rn = 1
"""


def shard_file_export(spark: SparkSession, tables_dir: str, n: int = 32) -> DataFrame:
    """The sharded records exported as Org0.pro to Org31.pro; per-file records and bytes."""
    path = scratch_path(spark, "shard_files")
    versions = with_shard(rec.record_versions(read_table(spark, tables_dir, "org_changes")), n)
    written = [(r["part"], r["file_name"], r["rows"], r["bytes"]) for r in pf.write_shard_files(versions, path, n)]
    return spark.createDataFrame(written, "shard int, file_name string, records long, bytes long")


def shard_file_fetch(spark: SparkSession, tables_dir: str, n: int = 32) -> DataFrame:
    """The current records of all requested keys, read from the exported shard files they hash to."""
    path = scratch_path(spark, "shard_fetch")
    pf.write_shard_files(with_shard(rec.record_versions(read_table(spark, tables_dir, "org_changes")), n), path, n)
    return pf.fetch_from_shard_files(spark, path, read_table(spark, tables_dir, "probe_keys"), n)


SHARD_FILE_FETCH_SQL = f"""
WITH v AS (SELECT *, CAST({fnv_sql('org')} % 32 AS INT) AS shard FROM ({VERSIONS_SQL}) AS d),
placed AS (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY seq) - 1 AS position,
                  row_number() OVER (PARTITION BY org ORDER BY seq DESC) AS newest FROM v),
k AS (SELECT org, CAST({fnv_sql('org')} % 32 AS INT) AS shard FROM (SELECT DISTINCT org FROM probe_keys) AS p)
SELECT k.org, k.shard, r.org IS NOT NULL AS found, r.position, r."index", r.name, r.website, r.country, r.description,
       r.founded, r.industry, r."noEmp"
FROM k LEFT JOIN placed AS r ON r.org = k.org AND r.newest = 1
"""


def csv_to_proto_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV exports typed and written, in input order, as a protobuf list; read back."""
    from keyloom.plans.csv import typed

    records, rejects = typed(spark, tables_dir)
    ordered = ordinal(records, ["file_name", "record_no"], out="position")
    path = scratch_path(spark, "csv_proto_list")
    rejects.write.parquet(f"{path}-rejects")
    pf.write_list(ordered, path)
    return decoded(read_list(spark, path)).select("position", *RECORD_FIELDS)


def layout_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key list against the bucket, list, map and shard layouts of the same records."""
    changes = read_table(spark, tables_dir, "org_changes")
    latest = rec.latest_by_key(changes)
    probes = read_table(spark, tables_dir, "probe_keys")
    list_path = scratch_path(spark, "layout_list")
    map_path = scratch_path(spark, "layout_map")
    shard_root = scratch_path(spark, "layout_shards")
    pf.write_list(batch_ops.arrival_rank(latest).withColumnRenamed("_rank", "position"), list_path)
    pf.write_map(latest, map_path)
    build_keyed_table(spark, tables_dir, shard_root)
    layouts = {
        "bucket": pl.encode_payloads(latest).select(F.col("key").alias("org")),
        "proto_list": decoded(read_list(spark, list_path)).select("org"),
        "proto_map": read_map(spark, map_path).select(F.col("key").alias("org")),
        "shards": tbl.read_shards(spark, shard_root).select("org"),
    }
    out = None
    for name, keys in layouts.items():
        part = lk.coverage(probes, keys.distinct()).select(
            "list_name", F.lit(name).alias("layout"), "probes", "found", "not_found"
        )
        out = part if out is None else out.unionByName(part)
    return out


LAYOUT_CONSISTENCY_CHECK_SQL = """
SELECT list_name, layout, count(*) AS probes,
       count(*) FILTER (WHERE org IN (SELECT coalesce(org, '') FROM org_changes)) AS found,
       count(*) FILTER (WHERE org NOT IN (SELECT coalesce(org, '') FROM org_changes)) AS not_found
FROM probe_keys, (VALUES ('bucket'), ('proto_list'), ('proto_map'), ('shards')) AS l(layout)
GROUP BY list_name, layout
"""
