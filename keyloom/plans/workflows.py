"""End-to-end jobs: CSV exports to every stored form, and CSV-against-feed reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import records as rec
from keyloom.operators import tables as tbl
from keyloom.operators import validation as val
from keyloom.operators.scan import ordinal
from keyloom.operators.sharding import with_shard
from keyloom.plans.csv import csv_latest, typed
from keyloom.schema import RECORD_FIELDS
from keyloom.session import scratch_path
from keyloom.sinks import exports, versioned
from keyloom.sources import protobuf_files as pf
from keyloom.sources.tables import read_table


def _accepted_in_order(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed records of accepted files with ``seq`` = input position, and the rejects."""
    records, rejects = typed(spark, tables_dir)
    ordered = ordinal(records, ["file_name", "record_no"], out="seq")
    return ordered.select(*RECORD_FIELDS, "seq"), rejects


def csv_to_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV exports parsed and written as the 32-shard record table, replacing it; read back.

    Rejected files are listed in ``rejects`` beside the table.
    """
    root = scratch_path(spark, "csv_shards")
    records, rejects = _accepted_in_order(spark, tables_dir)
    rejects.write.parquet(f"{root}/rejects")
    tbl.write_sharded(with_shard(records), root)
    return tbl.read_shards(spark, root).select(*RECORD_FIELDS, "shard", "seq")


def prepare_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV exports to the sharded table, lists, JSON envelope, protobuf list and map, key list.

    Every artifact goes into one new version folder, committed only after all six
    are written, so a failed run leaves the previous outputs as they were.  The
    result counts the rows each artifact holds, read from what was written.
    """
    root = scratch_path(spark, "prepared")
    records, rejects = _accepted_in_order(spark, tables_dir)
    records = records.persist()
    version = versioned.new_version_id()
    base = f"{root}/version={version}"

    shard_meta = tbl.write_sharded(with_shard(records), f"{base}/shards")
    positioned = records.withColumnRenamed("seq", "position")
    exports.write_envelopes(positioned, f"{base}/json_envelope")
    list_parts = pf.write_list(positioned, f"{base}/proto_list")
    latest = rec.latest_by_key(records)
    map_parts = pf.write_map(latest, f"{base}/proto_map")
    exports.write_key_list(positioned.select("position", "org"), f"{base}/key_list")
    counts = val.domain_counts(records)
    exports.write_domain_lists(counts, f"{base}/domain_lists")
    rejects.write.mode("errorifexists").json(f"{base}/rejected_files")

    from keyloom.sources import json_envelopes as env
    from keyloom.sources.key_lists import read_lines, scan_key_lists

    sizes = {
        "shards": tbl.read_shards(spark, shard_meta["path"].rsplit("/version=", 1)[0]).count(),
        "json_envelope": env.envelope_records(
            env.parse_envelopes(env.read_envelope_files(spark, f"{base}/json_envelope"))
        ).count(),
        "proto_list": sum(r["rows"] for r in list_parts),
        "proto_map": sum(r["rows"] for r in map_parts),
        "key_list": scan_key_lists(read_lines(spark, f"{base}/key_list", returns=True)).count(),
        "domain_lists": env.parse_lists(
            spark.read.text(f"{base}/domain_lists", wholetext=True).select(
                F.lit(0).alias("list_id"), F.col("value").alias("body")
            )
        ).where(F.col("domain").isNotNull()).count(),
    }
    versioned.commit(spark, root, base, version, {"artifacts": sizes})
    records.unpersist()
    return spark.createDataFrame(sorted(sizes.items()), "artifact string, rows bigint")


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest CSV records against latest feed records, key by key."""
    compared = [f for f in RECORD_FIELDS if f not in ("index", "org")]
    csv_side = csv_latest(spark, tables_dir).select("org", *[F.col(c).alias(f"c_{c}") for c in compared])
    feed = rec.latest_by_key(read_table(spark, tables_dir, "org_changes"))
    feed_side = feed.select("org", *[F.col(c).alias(f"f_{c}") for c in compared])
    joined = csv_side.withColumn("_c", F.lit(True)).join(
        feed_side.withColumn("_f", F.lit(True)), "org", "full_outer"
    )
    diffs = F.filter(
        F.array(*[F.when(F.col(f"c_{c}") != F.col(f"f_{c}"), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("_f").isNull(), F.lit("csv_only"))
        .when(F.col("_c").isNull(), F.lit("feed_only"))
        .when(F.size(diffs) > 0, F.lit("different"))
        .otherwise(F.lit("same"))
    )
    return joined.select(
        "org",
        status.alias("status"),
        F.when(status == "different", diffs).otherwise(F.array().cast("array<string>")).alias("changed"),
    )
