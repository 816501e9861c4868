"""Plans that run the streaming jobs over the stored tables as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.plans.sql_common import LATEST_SQL
from keyloom.plans.tables import SHARDED_WRITE_SQL, build_keyed_table
from keyloom.plans.validation import DOMAIN_COUNTS_SQL, VALIDATION_SUMMARY_SQL
from keyloom.session import scratch_path
from keyloom.sources.tables import read_table, table_path
from keyloom.streaming import jobs


def _lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "domain_lists").select("domain", "value", "n").distinct()


def stream_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope records emitted by a checkpointed stream; equals the batch scan."""
    records, _ = jobs.stream_records(spark, table_path(tables_dir, "feed_docs"), scratch_path(spark, "stream_records"))
    return records


def stream_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed records checked against both lists; found and not-found totals."""
    return jobs.stream_validate(
        spark, table_path(tables_dir, "org_changes"), _lists(spark, tables_dir), scratch_path(spark, "stream_validate")
    )


def stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed versions upserted in commits of 10,000; the keyed table at the end."""
    return jobs.stream_upsert(spark, table_path(tables_dir, "org_changes"), scratch_path(spark, "stream_upsert"))


def stream_sharded_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed versions routed to shards; the table written once input ends."""
    return jobs.stream_sharded_write(spark, table_path(tables_dir, "org_changes"), scratch_path(spark, "stream_shards"))


def stream_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country and industry frequency lists kept up to date as records stream in."""
    return jobs.stream_domain_counts(spark, table_path(tables_dir, "org_changes"), scratch_path(spark, "stream_counts"))


def stream_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stream of requested keys answered against the keyed table."""
    table_root = scratch_path(spark, "stream_lookup_table")
    build_keyed_table(spark, tables_dir, table_root)
    return jobs.stream_lookup(
        spark, table_path(tables_dir, "probe_keys"), table_root, scratch_path(spark, "stream_lookup")
    )


def stream_to_keyed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes streamed through validation into the keyed table; its rows."""
    table, _, _ = jobs.stream_to_keyed_table(
        spark, table_path(tables_dir, "feed_docs"), _lists(spark, tables_dir), scratch_path(spark, "stream_keyed")
    )
    return table


def stream_to_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes streamed, validated and written to 32 shards when input ends."""
    table, _ = jobs.stream_to_shards(
        spark, table_path(tables_dir, "feed_docs"), _lists(spark, tables_dir), scratch_path(spark, "stream_to_shards")
    )
    return table


def stream_restart_audit(spark: SparkSession, tables_dir: str, first: int | None = None) -> DataFrame:
    """Whether a stopped and resumed run of both document streams stores what an uninterrupted one does."""
    docs = read_table(spark, tables_dir, "feed_docs")
    return jobs.restart_audit(spark, docs, _lists(spark, tables_dir), scratch_path(spark, "restart_audit"), first)


# A stream must end where the batch job ends, so the reference statements are the batch ones.
STREAM_VALIDATE_SQL = VALIDATION_SUMMARY_SQL
STREAM_UPSERT_SQL = LATEST_SQL
STREAM_SHARDED_WRITE_SQL = SHARDED_WRITE_SQL
STREAM_DOMAIN_COUNTS_SQL = DOMAIN_COUNTS_SQL
STREAM_LOOKUP_SQL = f"""
SELECT p.probe_id, p.list_name, p.org, k.seq IS NOT NULL AS found, k.seq
FROM probe_keys AS p LEFT JOIN ({LATEST_SQL}) AS k ON k.org = p.org
"""
