"""What each load of envelope files changed in a keyed table, found without replaying the loads.

A load is all files with one date of arrival.  The table holds, per key, the last record in
input order (file_name, doc_id, position) of all loads so far, so a file that arrives late
never overwrites a record of a later-named one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INPUT_ORDER = ("file_name", "doc_id", "position")


def load_ledger(docs: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per load: day, files, bad_files, records, keys_new, keys_replaced, keys_stale, table_keys.

    ``docs`` has doc_id, file_name and arrived_at; ``parsed`` the rows of their records, with
    ``fault`` set for documents that were not loaded.  Records are reduced to the last per key
    and day first, so the order of days within a key covers one row per day.
    """
    dated = docs.select("doc_id", "file_name", F.to_date("arrived_at").alias("day"))
    loaded = parsed.join(dated, ["doc_id", "file_name"])
    good = F.col("fault").isNull()
    daily = loaded.where(good).groupBy("org", "day").agg(
        F.max(F.struct(*INPUT_ORDER)).alias("last"), F.count("*").alias("records")
    )
    before = Window.partitionBy("org").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    placed = daily.withColumn("held", F.max("last").over(before))
    changes = placed.groupBy("day").agg(
        F.sum("records").alias("records"),
        F.count_if(F.col("held").isNull()).alias("keys_new"),
        F.count_if(F.col("last") > F.col("held")).alias("keys_replaced"),
        F.count_if(F.col("last") < F.col("held")).alias("keys_stale"),
    )
    bad = loaded.where(~good).groupBy("day").agg(F.count("*").alias("bad_files"))
    days = dated.groupBy("day").agg(F.count("*").alias("files")).join(bad, "day", "left").join(changes, "day", "left")
    counts = ["files", "bad_files", "records", "keys_new", "keys_replaced", "keys_stale"]
    filled = days.select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    # One row per day.
    return filled.withColumn("table_keys", F.sum("keys_new").over(Window.orderBy("day")))
