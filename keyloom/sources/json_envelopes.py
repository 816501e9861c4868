"""Record envelopes and validation lists read from JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.functions import json_docs
from keyloom.schema import INT_FIELDS, RECORD_FIELDS

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("fault", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
    + [T.StructField(f, T.IntegerType() if f in INT_FIELDS else T.StringType()) for f in RECORD_FIELDS]
)
LIST_SCHEMA = T.StructType(
    [
        T.StructField("list_id", T.IntegerType()),
        T.StructField("fault", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def parse_envelopes(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, file_name, body) to element rows plus one row per bad document."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("file_name"), F.col("body")
    ).mapInArrow(json_docs.envelope_batches, ENVELOPE_SCHEMA)


def envelope_records(parsed: DataFrame) -> DataFrame:
    """Records of good documents: file_name, position and the nine fields."""
    return parsed.where(F.col("fault").isNull()).select("file_name", "position", *RECORD_FIELDS)


def envelope_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("fault").isNotNull()).select(
        "file_name", "doc_id", F.col("fault").alias("reason")
    )


def read_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    """Envelope files under ``path`` as documents (doc_id, file_name, body)."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")
    )
    return files.withColumn("doc_id", F.xxhash64("file_name"))


def parse_lists(docs: DataFrame) -> DataFrame:
    """List documents (list_id, body) to (list_id, fault, domain, value, n) rows."""
    return docs.select(F.col("list_id").cast("int"), "body").mapInArrow(
        json_docs.list_batches, LIST_SCHEMA
    )
