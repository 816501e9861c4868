"""The stored record bucket: (key, protobuf payload) pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.protobuf import decode_record_col, encode_record
from keyloom.schema import RECORD_FIELDS


def encode_payloads(keyed: DataFrame) -> DataFrame:
    """(key, payload) for a keyed record table; all-default records give empty bytes."""
    return keyed.select(F.col("org").alias("key"), encode_record().alias("payload"))


def decode_payloads(bucket: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Typed record columns of each payload with ``ok``; fields NULL when not decodable."""
    decoded = bucket.withColumn("_d", decode_record_col("payload"))
    cols = [F.col("key"), F.col("_d.ok").alias("ok")] + [
        F.col(f"_d.{f}").alias(f) for f in RECORD_FIELDS
    ]
    if keep_unknown:
        cols += [F.col("_d.unknown_fields").alias("unknown_fields"), F.col("payload")]
    return decoded.select(*cols)


def integrity(bucket: DataFrame) -> DataFrame:
    """Status per payload: corrupt, empty, key_mismatch, unknown_fields or ok."""
    d = decode_payloads(bucket, keep_unknown=True)
    size = F.octet_length("payload")
    status = (
        F.when(~F.col("ok"), F.lit("corrupt"))
        .when(size == 0, F.lit("empty"))
        .when(F.col("org") != F.col("key"), F.lit("key_mismatch"))
        .when(F.col("unknown_fields"), F.lit("unknown_fields"))
        .otherwise(F.lit("ok"))
    )
    return d.select("key", status.alias("status"), size.cast("long").alias("bytes"))


def bucket_stats(bucket: DataFrame) -> DataFrame:
    """Rows, distinct keys, total payload bytes and empty payloads of a bucket."""
    size = F.octet_length("payload")
    return bucket.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("key").alias("keys"),
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("payload_bytes"),
        F.count_if(size == 0).alias("empty_payloads"),
    )
