"""Access to the stored input tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables keyloom reads, by name.
TABLES = (
    "org_changes",
    "org_lines",
    "feed_docs",
    "org_payloads",
    "probe_keys",
    "domain_lists",
    "list_docs",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
