"""Plans over JSON envelope documents, validation-list files and interchange exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.operators import batches as batch_ops
from keyloom.operators import records as rec
from keyloom.operators import tables as tbl
from keyloom.operators import validation as val
from keyloom.operators.loads import load_ledger
from keyloom.operators.scan import numbered_groups, ordinal
from keyloom.operators.sharding import with_shard
from keyloom.plans.sql_common import VERSIONS_SQL
from keyloom.schema import RECORD_FIELDS
from keyloom.session import scratch_path
from keyloom.sinks import exports, versioned
from keyloom.sources import json_envelopes as env
from keyloom.sources.key_lists import read_lines, scan_key_lists
from keyloom.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.parse_envelopes(read_table(spark, tables_dir, "feed_docs"))


def json_envelope_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the envelope documents, defaults filled; bad documents give no rows."""
    return env.envelope_records(_parsed(spark, tables_dir))


def json_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope documents not loaded, with the kind of fault."""
    return env.envelope_rejects(_parsed(spark, tables_dir))


def envelope_latest(records: DataFrame) -> DataFrame:
    """Last record per key in input order (file_name, then position)."""
    packed = F.struct("file_name", "position", *[c for c in RECORD_FIELDS if c != "org"])
    latest = records.groupBy("org").agg(F.max(packed).alias("_r"))
    return latest.select(*[F.col("org") if c == "org" else F.col(f"_r.{c}").alias(c) for c in RECORD_FIELDS])


def json_to_keyed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load envelopes into the keyed table, store the lists beside it, report validation.

    Documents that were not loaded are listed in ``rejects`` beside the table.  Counting covers every loaded record before de-duplication.
    """
    root = scratch_path(spark, "json_keyed")
    lists = read_table(spark, tables_dir, "domain_lists").select("domain", "value", "n").distinct()
    versioned.write_version(lists, f"{root}/domains", partition_by=("domain",))
    env.envelope_rejects(_parsed(spark, tables_dir)).write.parquet(f"{root}/rejects")
    records = env.envelope_records(_parsed(spark, tables_dir))
    records = records.persist()
    tbl.write_sharded(with_shard(envelope_latest(records)), f"{root}/records", order=("org",))
    stored = versioned.read_current(spark, f"{root}/domains")
    counts = val.validation_summary(records, stored)
    result = counts.collect()
    records.unpersist()
    return spark.createDataFrame(result, counts.schema)


def json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records written as envelope files that omit 0 and '' members; read back in order."""
    path = scratch_path(spark, "json_export")
    exports.write_envelopes(batch_ops.ordered_versions(read_table(spark, tables_dir, "org_changes")), path)
    docs = env.read_envelope_files(spark, path)
    back = env.envelope_records(env.parse_envelopes(docs))
    return numbered_groups(back, "file_name", "position", out="_pos").select(
        F.col("_pos").alias("position"), *RECORD_FIELDS
    )


JSON_EXPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY seq) - 1 AS BIGINT) AS position,
       "index", org, name, website, country, description, founded, industry, "noEmp"
FROM ({VERSIONS_SQL}) AS v
"""


def key_list_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's key, in arrival order, as a headerless CSV; read back with positions."""
    path = scratch_path(spark, "key_list")
    versions = rec.record_versions(read_table(spark, tables_dir, "org_changes"))
    ranked = batch_ops.arrival_rank(versions.select("seq", "org")).withColumnRenamed("_rank", "position")
    exports.write_key_list(ranked, path)
    scanned = scan_key_lists(read_lines(spark, path, returns=True))
    return ordinal(scanned, ["file_name", "position"], out="_pos").select(
        F.col("_pos").alias("position"), "org"
    )


KEY_LIST_EXPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY seq) - 1 AS BIGINT) AS position, org
FROM ({VERSIONS_SQL}) AS v
"""


def domain_list_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved validation-list files as (list_id, domain, value, n); bad files give no rows."""
    parsed = env.parse_lists(read_table(spark, tables_dir, "list_docs"))
    return parsed.where(F.col("fault").isNull() & F.col("domain").isNotNull()).select(
        "list_id", "domain", "value", "n"
    )


def domain_list_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = env.parse_lists(read_table(spark, tables_dir, "list_docs"))
    return parsed.where(F.col("fault").isNotNull()).select("list_id", F.col("fault").alias("reason"))


def domain_list_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency lists written as one nested JSON file and read back."""
    path = scratch_path(spark, "domain_lists_json")
    counts = val.domain_counts(rec.record_versions(read_table(spark, tables_dir, "org_changes")))
    exports.write_domain_lists(counts, path)
    files = spark.read.text(path, wholetext=True).select(F.lit(0).alias("list_id"), F.col("value").alias("body"))
    parsed = env.parse_lists(files)
    return parsed.where(F.col("fault").isNull() & F.col("domain").isNotNull()).select("domain", "value", "n")


def list_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each saved validation-list file differs from the previous good one."""
    docs = read_table(spark, tables_dir, "list_docs")
    parsed = env.parse_lists(docs)
    # A document without entries is good, too, though it has no parsed rows.
    faulty = parsed.where(F.col("fault").isNotNull()).select("list_id")
    order = docs.select("list_id", "saved_at").distinct().join(faulty, "list_id", "left_anti")
    w = Window.orderBy("saved_at", "list_id")
    chain = order.select("list_id", F.lag("list_id").over(w).alias("prev_list_id")).where(
        F.col("prev_list_id").isNotNull()
    )
    entries = parsed.where(F.col("fault").isNull() & F.col("domain").isNotNull()).select(
        "list_id", "domain", "value", "n"
    )
    new = entries.join(chain, "list_id").withColumnRenamed("n", "n_new")
    old = entries.withColumnRenamed("list_id", "prev_list_id").withColumnRenamed("n", "n_old").join(
        chain, "prev_list_id"
    )
    both = new.join(old, ["list_id", "prev_list_id", "domain", "value"], "full_outer")
    change = (
        F.when(F.col("n_old").isNull(), F.lit("added"))
        .when(F.col("n_new").isNull(), F.lit("removed"))
        .when(F.col("n_old") != F.col("n_new"), F.lit("changed"))
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "list_id", "prev_list_id", "domain", "value", "change", "n_old", "n_new"
    )


def daily_load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope files loaded into the keyed table as they arrived; what each day's load changed.

    The table holds the last record per key of all files; documents that were not loaded are
    listed in ``rejects`` beside it.
    """
    root = scratch_path(spark, "daily_loads")
    docs = read_table(spark, tables_dir, "feed_docs")
    env.parse_envelopes(docs).write.parquet(f"{root}/parsed")
    parsed = spark.read.parquet(f"{root}/parsed")
    versioned.write_version(env.envelope_rejects(parsed), f"{root}/rejects")
    tbl.write_sharded(with_shard(envelope_latest(env.envelope_records(parsed))), f"{root}/table", order=("org",))
    return load_ledger(docs, parsed)
