"""Plans that assign shards and measure how evenly keys spread over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.fnv import DEFAULT_SHARDS
from keyloom.operators import records as rec
from keyloom.operators import sharding as shard_ops
from keyloom.plans.sql_common import VERSIONS_SQL, fnv_sql
from keyloom.sources.tables import read_table


def assign_shard(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SHARDS) -> DataFrame:
    """Every distinct key with its FNV-1a-64 hash (hex) and shard number."""
    return shard_ops.assign_shard(read_table(spark, tables_dir, "org_changes"), n)


ASSIGN_SHARD_SQL = f"""
SELECT org, lower(printf('%016x', h::UBIGINT)) AS fnv, CAST(h % 32 AS INT) AS shard
FROM (SELECT org, {fnv_sql('org')} AS h
      FROM (SELECT DISTINCT coalesce(org, '') AS org FROM org_changes) AS k) AS x
"""


def shard_histogram(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SHARDS) -> DataFrame:
    """Rows and distinct keys per shard, to judge shard skew."""
    versions = rec.record_versions(read_table(spark, tables_dir, "org_changes"))
    return shard_ops.shard_histogram(versions.select("org"), n)


SHARD_HISTOGRAM_SQL = f"""
WITH k AS (SELECT org, count(*) AS rows FROM ({VERSIONS_SQL}) AS v GROUP BY org),
s AS (SELECT CAST({fnv_sql('org')} % 32 AS INT) AS shard, rows FROM k)
SELECT CAST(r.range AS INT) AS shard, coalesce(sum(s.rows), 0)::BIGINT AS rows,
       count(s.shard)::BIGINT AS keys
FROM range(32) AS r LEFT JOIN s ON s.shard = r.range GROUP BY r.range
"""


def approx_distinct_keys(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SHARDS) -> DataFrame:
    """Estimated distinct keys per shard from bounded-memory sketches."""
    return shard_ops.approx_distinct_keys(read_table(spark, tables_dir, "org_changes"), n)


def shard_skew_split(spark: SparkSession, tables_dir: str, most_rows: int | None = None) -> DataFrame:
    """Sub-files for shards that a hot key has made too large; shard numbers stay."""
    return shard_ops.split_plan(rec.record_versions(read_table(spark, tables_dir, "org_changes")), most_rows)


SHARD_SKEW_SPLIT_SQL = f"""
WITH v AS (SELECT seq, org, CAST({fnv_sql('org')} % 32 AS INT) AS shard FROM ({VERSIONS_SQL}) AS d),
placed AS (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY seq) - 1 AS place,
                  CAST(ceil((SELECT count(*) FROM v) / 16) AS BIGINT) AS most FROM v),
parts AS (SELECT *, CAST(place // most AS INT) AS part FROM placed),
tops AS (SELECT shard, part, org, count(*) AS n,
                row_number() OVER (PARTITION BY shard, part ORDER BY count(*) DESC, org::BLOB) AS rank
         FROM parts GROUP BY shard, part, org)
SELECT CAST(i AS INT) AS shard, coalesce(p.part, 0) AS part, count(p.seq) AS rows, min(p.seq) AS first_seq,
       max(p.seq) AS last_seq, any_value(t.org) AS top_org, coalesce(any_value(t.n), 0) AS top_rows
FROM range(32) AS s(i) LEFT JOIN parts AS p ON p.shard = i
     LEFT JOIN tops AS t ON t.shard = p.shard AND t.part = p.part AND t.rank = 1
GROUP BY i, p.part
"""
