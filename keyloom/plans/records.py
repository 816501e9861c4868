"""Plans over record versions: latest per key, history, repeated and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import keys as key_ops
from keyloom.operators import records as rec
from keyloom.plans.sql_common import LATEST_SQL, VERSIONS_SQL
from keyloom.sources.tables import read_table


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "org_changes")


def middle_seq(changes: DataFrame) -> int:
    """Default cut position: half the largest seq (one small aggregate)."""
    top = changes.agg(F.max("seq")).first()[0]
    return int(top or 0) // 2


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per key, the last version in arrival order winning whole."""
    return rec.latest_by_key(_changes(spark, tables_dir))


LATEST_BY_KEY_SQL = LATEST_SQL


def records_as_of(spark: SparkSession, tables_dir: str, position: int | None = None) -> DataFrame:
    """The keyed table as it stood after arrival position ``position`` (default: mid-feed)."""
    changes = _changes(spark, tables_dir)
    if position is None:
        position = middle_seq(changes)
    return rec.records_as_of(changes, position)


RECORDS_AS_OF_SQL = f"""
SELECT "index", org, name, website, country, description, founded, industry, "noEmp", seq
FROM (SELECT *, row_number() OVER (PARTITION BY org ORDER BY seq DESC) AS _rn
      FROM ({VERSIONS_SQL}) AS _v
      WHERE seq <= (SELECT max(seq) // 2 FROM org_changes)) AS _r
WHERE _rn = 1
"""


def record_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per new version of a key, the names of the fields that changed."""
    return rec.version_changes(rec.record_versions(_changes(spark, tables_dir)))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered in more than one version, with first and last seq and replays."""
    return key_ops.duplicate_key_report(_changes(spark, tables_dir))


DUPLICATE_KEY_REPORT_SQL = """
SELECT org, count(*) AS versions, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(copies - 1) AS replays
FROM (SELECT coalesce(org, '') AS org, seq, count(*) AS copies
      FROM org_changes GROUP BY 1, 2) AS s
GROUP BY org HAVING count(*) >= 2
"""


def top_keys_by_versions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The keys with the most versions, to find hot keys before sharding or joining."""
    return key_ops.top_keys_by_versions(rec.record_versions(_changes(spark, tables_dir)), k)


TOP_KEYS_BY_VERSIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY versions DESC, org) AS INT) AS rank,
       org, versions, versions / (SELECT count(DISTINCT seq) FROM org_changes) AS share
FROM (SELECT org, count(*) AS versions FROM ({VERSIONS_SQL}) AS v GROUP BY org) AS c
ORDER BY versions DESC, org LIMIT 10
"""


def case_variant_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys equal apart from ASCII case: separate records sharing a shard."""
    return key_ops.case_variant_keys(_changes(spark, tables_dir))


CASE_VARIANT_KEYS_SQL = """
WITH k AS (
  SELECT org, count(DISTINCT seq) AS rows,
         translate(org, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
  FROM (SELECT coalesce(org, '') AS org, seq FROM org_changes) AS c GROUP BY org)
SELECT org, folded, count(*) OVER (PARTITION BY folded) AS variants, rows
FROM k
QUALIFY count(*) OVER (PARTITION BY folded) >= 2
"""


def late_export_report(
    spark: SparkSession, tables_dir: str, lateness_seconds: int = 3600
) -> DataFrame:
    """Versions exported more than the allowed lateness before an earlier arrival."""
    versions = rec.record_versions(_changes(spark, tables_dir), extra=("exported_at",))
    return key_ops.late_exports(versions, lateness_seconds)


LATE_EXPORT_REPORT_SQL = f"""
WITH v AS (SELECT seq, org, exported_at FROM ({VERSIONS_SQL}) AS x WHERE exported_at IS NOT NULL),
m AS (SELECT *, max(exported_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM v)
SELECT seq, org, exported_at,
       CAST(floor(date_diff('microsecond', exported_at, pm) / 1000000) AS BIGINT) AS lag_seconds
FROM m WHERE date_diff('microsecond', exported_at, pm) > 3600000000::BIGINT
"""


def record_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """A uniform sample of keys with their current records.

    Each key is kept when a seeded 64-bit hash of the key falls below ``fraction``
    of the hash range: independent of versions per key, of partitioning and of
    row order, so reruns with the same seed return the same keys.
    """
    latest = rec.latest_by_key(_changes(spark, tables_dir))
    u = F.xxhash64(F.lit(seed), F.col("org")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(
        float(1 << 53)
    )
    return latest.where(u < F.lit(fraction))


def org_entity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that likely denote one organization: shared host, name or case-folded key."""
    from keyloom.operators.entities import entity_clusters

    return entity_clusters(rec.latest_by_key(_changes(spark, tables_dir)))


def out_of_order_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope files that arrived after files that follow them in name order."""
    from keyloom.operators.arrivals import overtaken_files

    return overtaken_files(read_table(spark, tables_dir, "feed_docs").select("file_name", "arrived_at"))


OUT_OF_ORDER_FILES_SQL = """
SELECT a.file_name, a.arrived_at, count(*) AS overtaken_by
FROM feed_docs a JOIN feed_docs b ON b.file_name > a.file_name AND b.arrived_at < a.arrived_at
GROUP BY a.file_name, a.arrived_at
"""
