"""Plans that look up key lists against stored records and inspect the record bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import bloom
from keyloom.operators import lookup as lk
from keyloom.operators import payloads as pl
from keyloom.operators import records as rec
from keyloom.operators import tables as tbl
from keyloom.operators import validation as val
from keyloom.operators.joins import attach_scalar
from keyloom.operators.sharding import with_shard
from keyloom.plans.sql_common import LATEST_SQL, fnv_sql
from keyloom.plans.tables import build_keyed_table
from keyloom.schema import RECORD_FIELDS
from keyloom.session import scratch_path
from keyloom.sources.tables import read_table


def _probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "probe_keys")


def _bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "org_payloads")


def key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key list: probes that hit and miss the keys of the full record snapshot."""
    keys = lk.stored_keys(read_table(spark, tables_dir, "org_changes"))
    return lk.coverage(_probes(spark, tables_dir), keys).select("list_name", "probes", "found", "not_found")


KEY_COVERAGE_SQL = """
SELECT list_name, count(*) AS probes,
       count(*) FILTER (WHERE org IN (SELECT coalesce(org, '') FROM org_changes)) AS found,
       count(*) FILTER (WHERE org NOT IN (SELECT coalesce(org, '') FROM org_changes)) AS not_found
FROM probe_keys GROUP BY list_name
"""


def key_membership_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each probe screened by a Bloom filter over the stored keys (no false misses)."""
    keys = lk.stored_keys(read_table(spark, tables_dir, "org_changes"))
    blocks = bloom.size_for(keys.count())
    filt = bloom.build(keys, blocks)
    probes = _probes(spark, tables_dir).select("probe_id", "org")
    return bloom.might_contain(probes, filt, blocks).select("probe_id", "org", "maybe")


def lookup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key list: probes found and not found in the stored record bucket."""
    keys = lk.stored_keys(_bucket(spark, tables_dir), key="key")
    return lk.coverage(_probes(spark, tables_dir), keys).select("list_name", "probes", "found", "not_found")


LOOKUP_REPORT_SQL = """
SELECT list_name, count(*) AS probes,
       count(*) FILTER (WHERE org IN (SELECT key FROM org_payloads)) AS found,
       count(*) FILTER (WHERE org NOT IN (SELECT key FROM org_payloads)) AS not_found
FROM probe_keys GROUP BY list_name
"""


def multi_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored payload of every distinct requested key, misses reported."""
    return lk.multi_get(_probes(spark, tables_dir), _bucket(spark, tables_dir))


MULTI_GET_SQL = """
SELECT r.org, p.key IS NOT NULL AS found, p.payload
FROM (SELECT DISTINCT org FROM probe_keys) AS r LEFT JOIN org_payloads AS p ON p.key = r.org
"""


def probe_miss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why requested keys were not found: case variant, padding, empty or absent."""
    keys = lk.stored_keys(_bucket(spark, tables_dir), key="key")
    return lk.miss_reasons(_probes(spark, tables_dir), keys)


PROBE_MISS_REPORT_SQL = """
WITH m AS (
  SELECT org, count(*) AS probes FROM probe_keys
  WHERE org NOT IN (SELECT key FROM org_payloads) GROUP BY org),
c AS (
  SELECT m.org, min(p.key) AS cand FROM m JOIN org_payloads p
    ON translate(p.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(m.org, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  GROUP BY m.org),
s AS (SELECT m.org, p.key AS cand FROM m JOIN org_payloads p ON p.key = trim(m.org, ' '))
SELECT m.org, m.probes,
  CASE WHEN m.org = '' THEN 'empty' WHEN c.cand IS NOT NULL THEN 'case'
       WHEN s.cand IS NOT NULL THEN 'space' ELSE 'absent' END AS reason,
  CASE WHEN m.org = '' THEN NULL WHEN c.cand IS NOT NULL THEN c.cand ELSE s.cand END AS candidate
FROM m LEFT JOIN c ON c.org = m.org LEFT JOIN s ON s.org = m.org
"""


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored protobuf payloads turned back into typed record columns."""
    return pl.decode_payloads(_bucket(spark, tables_dir))


def payload_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored payload classified: ok, empty, corrupt, unknown fields or key mismatch."""
    return pl.integrity(_bucket(spark, tables_dir))


def table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct keys, payload bytes and empty payloads of the record bucket."""
    return pl.bucket_stats(_bucket(spark, tables_dir))


TABLE_STATS_SQL = """
SELECT count(*) AS rows, count(DISTINCT key) AS keys,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (WHERE octet_length(payload) = 0) AS empty_payloads
FROM org_payloads
"""


def fetch_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct key of each list fetched from the bucket and decoded, misses included."""
    per_key = lk.probe_multiplicity(_probes(spark, tables_dir))
    decoded = pl.decode_payloads(_bucket(spark, tables_dir)).withColumnRenamed("org", "_org")
    joined = per_key.join(decoded.withColumnRenamed("key", "org"), "org", "left")
    return joined.select(
        "list_name",
        "org",
        "probes",
        F.col("ok").isNotNull().alias("found"),
        "ok",
        *[F.col(f) for f in RECORD_FIELDS if f != "org"],
    )


def validate_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket's decodable records checked against the stored lists; undecodable skipped."""
    decoded = pl.decode_payloads(_bucket(spark, tables_dir))
    good = decoded.where(F.col("ok"))
    skipped = decoded.agg(F.count_if(~F.col("ok")).alias("skipped"))
    counts = val.validation_summary(good, read_table(spark, tables_dir, "domain_lists"))
    return attach_scalar(counts, skipped).select("domain", "found", "not_found", "skipped")


def encode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key, protobuf payload) pairs for the latest record of every key."""
    return pl.encode_payloads(rec.latest_by_key(read_table(spark, tables_dir, "org_changes")))


def sharded_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key list probed against the sharded keyed table, reading only touched shards."""
    root = scratch_path(spark, "sharded_lookup")
    meta = build_keyed_table(spark, tables_dir, root)
    per_key = lk.probe_multiplicity(_probes(spark, tables_dir))
    shards = with_shard(per_key.select("org").distinct(), int(meta["shards"]))
    touched = [r["shard"] for r in shards.select("shard").distinct().collect()]
    stored = tbl.read_shards(spark, root, touched).select("org", "shard", F.lit(True).alias("_hit"))
    probed = per_key.join(shards, "org").join(stored, ["org", "shard"], "left")
    return probed.groupBy("list_name").agg(
        F.sum("probes").cast("long").alias("probes"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("probes"))), F.lit(0)).cast("long").alias("found"),
        F.count_distinct("shard").cast("int").alias("shards"),
    ).select("list_name", "probes", "found", (F.col("probes") - F.col("found")).alias("not_found"), "shards")


SHARDED_LOOKUP_SQL = f"""
SELECT list_name, count(*) AS probes,
       count(*) FILTER (WHERE org IN (SELECT coalesce(org, '') FROM org_changes)) AS found,
       count(*) FILTER (WHERE org NOT IN (SELECT coalesce(org, '') FROM org_changes)) AS not_found,
       CAST(count(DISTINCT {fnv_sql('org')} % 32) AS INT) AS shards
FROM probe_keys GROUP BY list_name
"""
