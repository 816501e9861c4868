"""Key-level reports: repeated deliveries, hot keys, case variants, late exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.joins import attach_scalar
from keyloom.operators.scan import exclusive_prefix


def key_versions(changes: DataFrame) -> DataFrame:
    """Per key: distinct versions, first and last seq, and replayed extra rows.

    Rows are first reduced per (key, seq) with map-side combining, then per key.
    """
    per_seq = changes.select(F.coalesce(F.col("org"), F.lit("")).alias("org"), "seq").groupBy(
        "org", "seq"
    ).agg(F.count(F.lit(1)).alias("_copies"))
    return per_seq.groupBy("org").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum(F.col("_copies") - 1).alias("replays"),
    )


def duplicate_key_report(changes: DataFrame) -> DataFrame:
    """Keys delivered in two or more versions."""
    return key_versions(changes).where(F.col("versions") >= 2).select(
        "org", "versions", "first_seq", "last_seq", F.col("replays").cast("long")
    )


def top_keys_by_versions(versions: DataFrame, k: int = 10) -> DataFrame:
    """The k keys with the most versions, ties by key in byte order, with their share."""
    per_key = versions.groupBy("org").agg(F.count(F.lit(1)).alias("versions"))
    total = versions.agg(F.count(F.lit(1)).alias("_total"))
    top = per_key.orderBy(F.col("versions").desc(), F.col("org").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("versions").desc(), F.col("org").asc()))
    )
    return attach_scalar(ranked, total).select(
        F.col("rank").cast("int"),
        "org",
        "versions",
        (F.col("versions") / F.col("_total")).cast("double").alias("share"),
    )


def ascii_fold(col):
    """Map ASCII A-Z to a-z and leave every other character as it is."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def case_variant_keys(changes: DataFrame) -> DataFrame:
    """Distinct keys equal to another distinct key apart from ASCII letter case."""
    per_key = (
        changes.select(F.coalesce(F.col("org"), F.lit("")).alias("org"), "seq")
        .distinct()
        .groupBy("org")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("folded", ascii_fold(F.col("org")))
    )
    w = Window.partitionBy("folded")
    return (
        per_key.withColumn("variants", F.count(F.lit(1)).over(w))
        .where(F.col("variants") >= 2)
        .select("org", "folded", F.col("variants").cast("long"), "rows")
    )


def late_exports(versions: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Versions exported more than ``lateness_seconds`` before an earlier arrival's export.

    The running maximum of export time along arrival order is computed by a
    bucketed scan, so no single task sees the whole feed.
    """
    rows = versions.where(F.col("exported_at").isNotNull()).select(
        "seq",
        "org",
        "exported_at",
        F.expr(
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', exported_at)"
        ).alias("_t"),
    )
    scanned = exclusive_prefix(rows, "seq", F.col("_t"), "max", "_prev_max", bucket_width=1 << 16)
    lag_us = F.col("_prev_max") - F.col("_t")
    return scanned.where(lag_us > F.lit(lateness_seconds * 1_000_000)).select(
        "seq",
        "org",
        "exported_at",
        F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
    )
