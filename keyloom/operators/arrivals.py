"""Files that arrive out of input order.

For a file f, ``overtaken_by`` counts files with a greater name that arrived
strictly earlier.  This is a two-dimensional dominance count.  Name ranks are
split into dyadic blocks: the ranks above r are covered by at most log2(N)
blocks, one per level where bit l of r is 0.  Each file contributes one data row
per level, each question one query row per covering block, and a bucketed
running count over arrival time inside every (level, block) answers all
questions at once: O(N log N) rows, no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.scan import exclusive_prefix, value_ranks

DAY_MICROS = 86_400_000_000


def overtaken_files(files: DataFrame) -> DataFrame:
    """Input (file_name, arrived_at); output files overtaken by later-named files."""
    t = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', arrived_at)")
    names = value_ranks(files, "file_name", "_r")
    ranked = files.select("file_name", "arrived_at", t.alias("_t")).join(names, "file_name")
    n = ranked.count()
    levels = max(1, n.bit_length())
    lv = F.sequence(F.lit(0), F.lit(levels))
    data = ranked.select(
        F.explode(lv).alias("_l"), F.col("_r"), F.col("_t"), F.lit(None).cast("string").alias("file_name")
    ).select(
        "_l", F.expr("_r >> _l").alias("_blk"),
        (F.col("_t") * 2 + 1).alias("_key"), F.lit(1).cast("long").alias("_v"), "file_name",
    )
    queries = ranked.select(
        F.explode(lv).alias("_l"), "_r", "_t", "file_name"
    ).where(F.expr("((_r >> _l) & 1) = 0")).select(
        "_l", F.expr("(_r >> _l) + 1").alias("_blk"), (F.col("_t") * 2).alias("_key"),
        F.lit(0).cast("long").alias("_v"), "file_name",
    )
    both = data.unionByName(queries)
    counted = exclusive_prefix(
        both, "_key", F.col("_v"), "sum", "_before", ["_l", "_blk"], bucket_width=2 * DAY_MICROS
    )
    per_file = counted.where(F.col("_v") == 0).groupBy("file_name").agg(
        F.sum("_before").cast("long").alias("overtaken_by")
    )
    return (
        per_file.where(F.col("overtaken_by") > 0)
        .join(files.select("file_name", "arrived_at"), "file_name")
        .select("file_name", "arrived_at", "overtaken_by")
    )
