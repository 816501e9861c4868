"""Import of CSV export files record by record: good records stored, bad ones set aside.

A fault costs its record, not the file.  The first reason that applies is given:
``quote`` (a stray or unclosed quote, or text after a closing one), ``fields`` (not as
many fields as the header, or fewer than the record has), ``integer`` (not a strictly
written 64-bit integer) and ``range`` (beyond 32 bits, which are never wrapped).
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.integers import outside_int32, parse_long
from keyloom.schema import INT_FIELDS, RECORD_FIELDS
from keyloom.session import scratch_path
from keyloom.sinks import versioned
from keyloom.sources.csv_lines import csv_records, fields_of, numbered_lines
from keyloom.sources.key_lists import read_lines


def folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files in and below a folder; file_name is the path from there."""
    root = urlparse(path).path.rstrip("/") + "/"
    plain = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    name = F.substr(plain, F.locate(root, plain) + F.lit(len(root)))
    return read_lines(spark, path, below=True, returns=True).withColumn("file_name", name)


def judged_records(records: DataFrame) -> DataFrame:
    """Data records as file_name, record_no, line_no, reason and the typed fields, null where bad."""
    width = F.when(F.col("well_formed"), F.col("n_fields")).otherwise(len(RECORD_FIELDS))
    header = records.where("rec_index = 1").select("file_name", width.alias("_width"))
    texts = records.where("rec_index > 1").join(header, "file_name").withColumn("_f", fields_of(F.col("text")))
    value = lambda i, name: parse_long(F.get("_f", i)) if name in INT_FIELDS else F.get("_f", i)
    read = texts.select("*", *[value(i, name).alias(name) for i, name in enumerate(RECORD_FIELDS)])
    some = lambda test: F.greatest(*[F.coalesce(test(F.col(n)), F.lit(False)) for n in INT_FIELDS])
    reason = (
        F.when(~F.col("well_formed"), "quote")
        .when((F.col("n_fields") != F.col("_width")) | (F.col("n_fields") < len(RECORD_FIELDS)), "fields")
        .when(some(lambda c: c.isNull()), "integer")
        .when(some(outside_int32), "range")
    )
    kept = lambda name: F.when(F.col("reason").isNull(), F.col(name).cast("int") if name in INT_FIELDS else F.col(name))
    return read.withColumn("reason", reason).select(
        "file_name",
        (F.col("rec_index") - 1).cast("int").alias("record_no"),
        F.col("start_line").alias("line_no"),
        "reason",
        *[kept(name).alias(name) for name in RECORD_FIELDS],
    )


def import_folder(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Import all CSV files in and below ``path`` into the tables ``records`` and ``quarantine``
    under ``root``; returns one row per record, as ``judged_records`` gives them, from both.

    ``quarantine`` has a row for each line of a bad record, so that a quote that never closes
    gives many lines and not one huge text.
    """
    work = scratch_path(spark, "csv-import")
    numbered_lines(folder_lines(spark, path), returns=True).write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    judged_records(csv_records(lines)).write.parquet(f"{work}/judged")
    judged = spark.read.parquet(f"{work}/judged")
    versioned.write_version(judged.where("reason is null").drop("reason"), f"{root}/records")
    bad = judged.where("reason is not null").select("file_name", "record_no", "reason")
    texts = lines.select("file_name", (F.col("rec_index") - 1).cast("int").alias("record_no"), "line_no", F.col("line").alias("text"))
    versioned.write_version(texts.join(bad, ["file_name", "record_no"]), f"{root}/quarantine")

    good = versioned.read_current(spark, f"{root}/records").withColumn("reason", F.lit(None).cast("string"))
    aside = versioned.read_current(spark, f"{root}/quarantine").groupBy("file_name", "record_no", "reason").agg(
        F.min("line_no").cast("int").alias("line_no")
    )
    return good.unionByName(aside, allowMissingColumns=True).select("file_name", "record_no", "line_no", "reason", *RECORD_FIELDS)
