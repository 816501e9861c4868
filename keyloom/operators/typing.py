"""Typed records from positional text fields, with strict integer parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.integers import outside_int32, parse_long, wrap_int32
from keyloom.schema import INT_FIELDS, RECORD_FIELDS


def typed_records(rows: DataFrame, rejects: DataFrame, wide: bool = False) -> tuple[DataFrame, DataFrame]:
    """Bind fields by position and parse the three integers strictly.

    Input rows: file_name, record_no, fields, start_line (from the CSV scan).  A
    record with a bad integer rejects its whole file (reason 'integer'), but only
    when the file has no CSV problem, which takes precedence.  Returns (records,
    all rejects): records keep the 64-bit values when ``wide``, else the low 32
    bits as two's complement.
    """
    f = F.col("fields")
    parsed = rows.select(
        "file_name",
        "record_no",
        "start_line",
        *[
            (parse_long(F.get(f, i)) if name in INT_FIELDS else F.get(f, i)).alias(name)
            for i, name in enumerate(RECORD_FIELDS)
        ],
        F.size(f).alias("_n"),
        *[F.get(f, i).alias(f"_t_{name}") for i, name in enumerate(RECORD_FIELDS) if name in INT_FIELDS],
    )
    bad_field = F.coalesce(
        F.when(F.col("_n") < len(RECORD_FIELDS), F.lit("fields")),
        *[F.when(F.col(n).isNull(), F.lit(n)) for n in INT_FIELDS],
    )
    bad = parsed.withColumn("_bad", bad_field).where(F.col("_bad").isNotNull())
    int_rejects = bad.groupBy("file_name").agg(
        F.min(F.struct("start_line", "record_no", "_bad")).alias("_p")
    ).select(
        "file_name",
        F.col("_p.start_line").cast("int").alias("line_no"),
        F.when(F.col("_p._bad") == "fields", F.lit("fields")).otherwise(F.lit("integer")).alias("reason"),
        F.col("_p.record_no").alias("record_no"),
        F.when(F.col("_p._bad") != "fields", F.col("_p._bad")).alias("field"),
    )
    all_rejects = rejects.select(
        "file_name", "line_no", "reason", F.lit(None).cast("int").alias("record_no"),
        F.lit(None).cast("string").alias("field"),
    ).unionByName(int_rejects.join(rejects.select("file_name"), "file_name", "left_anti"))
    good = parsed.join(int_rejects.select("file_name"), "file_name", "left_anti")
    out_ints = {
        n: (F.col(n) if wide else wrap_int32(F.col(n))).alias(n) for n in INT_FIELDS
    }
    records = good.select(
        "file_name",
        F.col("record_no").cast("int"),
        *[out_ints.get(n, F.col(n)) for n in RECORD_FIELDS],
        *[F.col(f"_t_{n}") for n in INT_FIELDS],
    )
    return records, all_rejects


def wrapped_values(records: DataFrame) -> DataFrame:
    """Integer fields outside 32-bit range: text as written, 64-bit value, stored value."""
    parts = []
    for name in INT_FIELDS:
        parts.append(
            records.where(outside_int32(F.col(name))).select(
                "file_name",
                "record_no",
                F.lit(name).alias("field"),
                F.col(f"_t_{name}").alias("text"),
                F.col(name).alias("wide"),
                wrap_int32(F.col(name)).alias("stored"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
