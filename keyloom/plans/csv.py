"""Plans over the CSV export files (the ``org_lines`` line table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.typing import typed_records as type_rows
from keyloom.operators.typing import wrapped_values
from keyloom.schema import RECORD_FIELDS
from keyloom.sources import csv_lines
from keyloom.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "org_lines")


def scan_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return csv_lines.scan(_lines(spark, tables_dir))


def typed(spark: SparkSession, tables_dir: str, wide: bool = False) -> tuple[DataFrame, DataFrame]:
    rows, rejects = scan_lines(spark, tables_dir)
    return type_rows(rows, rejects, wide=wide)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records of valid CSV files as lists of text fields."""
    rows, _ = scan_lines(spark, tables_dir)
    return rows.select("file_name", "record_no", "fields")


def csv_scan_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that are not valid CSV, with the line and kind of the first problem."""
    return scan_lines(spark, tables_dir)[1]


def typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of accepted files; integers wrap to 32 bits."""
    records, _ = typed(spark, tables_dir)
    return records.select("file_name", "record_no", *RECORD_FIELDS)


def typed_records_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of accepted files; integers keep their 64-bit values."""
    records, _ = typed(spark, tables_dir, wide=True)
    return records.select("file_name", "record_no", *RECORD_FIELDS)


def csv_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected CSV files with where and why the first problem occurs."""
    _, rejects = typed(spark, tables_dir)
    return rejects.select("file_name", "line_no", "reason")


def typed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected files with the first bad record and field, for typed loads."""
    return typed(spark, tables_dir)[1]


def integer_wrap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer values outside 32-bit range that the typed load wraps."""
    records, _ = typed(spark, tables_dir, wide=True)
    return wrapped_values(records)


def csv_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per key from the CSV exports, the last in input order."""
    records, _ = typed(spark, tables_dir)
    packed = F.struct("file_name", "record_no", *[c for c in RECORD_FIELDS if c != "org"])
    latest = records.groupBy("org").agg(F.max(packed).alias("_r"))
    return latest.select(*[F.col("org") if c == "org" else F.col(f"_r.{c}").alias(c) for c in RECORD_FIELDS])
