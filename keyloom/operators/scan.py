"""Ordered running aggregates that do not funnel a whole group through one task.

A running total along an order is a window with an unbounded frame, and Spark
evaluates each window partition in a single task.  When one file, one key or the
whole table is the partition, that task would hold a third of the data.  These
helpers split the order into fixed-width buckets: a small per-bucket summary is
scanned first, and each bucket then adds its own in-bucket running value.  Work is
spread over (group, bucket) pairs, so hot groups are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.session import checkpoint_root

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(op: str, before: Column, within: Column) -> Column:
    if op == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    if op == "max":
        return F.greatest(before, within)
    return F.least(before, within)


def exclusive_prefix(
    df: DataFrame,
    order_col: str,
    value: Column,
    op: str,
    out: str,
    partition_cols: Sequence[str] = (),
    bucket_width: int = 1 << 16,
) -> DataFrame:
    """Add ``out`` = op(value) over rows of the same partition strictly before this row.

    ``order_col`` must be an integer column, unique within a partition.  Rows are
    grouped in buckets of ``bucket_width`` consecutive order values.
    """
    agg = _AGG[op]
    parts = [F.col(c) for c in partition_cols]
    o = F.col(order_col)
    bucket = F.floor(o / F.lit(bucket_width)).cast("long")
    staged = df.withColumn("_pv", value).withColumn("_pb", bucket)

    summary = staged.groupBy(*partition_cols, "_pb").agg(agg("_pv").alias("_pt"))
    wb = Window.partitionBy(*parts).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*partition_cols, "_pb", agg("_pt").over(wb).alias("_pbefore"))

    wr = (
        Window.partitionBy(*parts, F.col("_pb"))
        .orderBy(o)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    staged = staged.withColumn("_pwithin", agg("_pv").over(wr))
    joined = staged.join(summary, on=[*partition_cols, "_pb"], how="left")
    return joined.withColumn(out, _combine(op, F.col("_pbefore"), F.col("_pwithin"))).drop(
        "_pv", "_pb", "_pbefore", "_pwithin"
    )


def previous_in_group(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    payload: Sequence[str],
    prefix: str = "prev_",
    bucket_width: int = 1 << 16,
) -> DataFrame:
    """Attach the row that precedes each row within its key (by ``order_col``).

    Adds ``prev_<order_col>`` and ``prev_<c>`` for each payload column; NULL for the
    first row of a key.  A hot key is split over order buckets: in-bucket
    predecessors come from a window over (key, bucket), and the first row of a
    bucket takes the last row of the nearest earlier bucket of that key.
    """
    keys = [F.col(c) for c in key_cols]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in payload])
    staged = df.withColumn("_pb", F.floor(F.col(order_col) / F.lit(bucket_width)).cast("long"))
    wr = Window.partitionBy(*keys, F.col("_pb")).orderBy(F.col(order_col))
    staged = staged.withColumn("_prev", F.lag(packed).over(wr))

    last = staged.groupBy(*key_cols, "_pb").agg(F.max(packed).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_pb")
    last = last.select(*key_cols, "_pb", F.lag("_last").over(wb).alias("_prev_bucket"))

    joined = staged.join(last, on=[*key_cols, "_pb"], how="left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket"))
    cols = [prev[order_col].alias(prefix + order_col)] + [
        prev[c].alias(prefix + c) for c in payload
    ]
    return joined.select(*df.columns, *cols)


def value_ranks(df: DataFrame, column: str, out: str) -> DataFrame:
    """The distinct values of ``column`` with their 0-based rank in ascending order.

    Values are range-partitioned and sorted, and a value's rank is its place in the
    partition plus the number of values in earlier partitions.  The partitions are
    checkpointed first, so a repeated task cannot deal the values out differently.
    """
    checkpoint_root(df.sparkSession)
    dealt = df.select(column).distinct().repartitionByRange(column).sortWithinPartitions(column).checkpoint()
    # The id holds the partition in its upper 31 bits and the place in its lower 33.
    placed = dealt.withColumn("_id", F.monotonically_increasing_id()).select(
        column, F.shiftright("_id", 33).alias("_part"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_place")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per partition.
    return placed.join(F.broadcast(offsets), "_part").select(column, (F.col("_offset") + F.col("_place")).alias(out))


def ordinal(df: DataFrame, order: Sequence[str], out: str = "position") -> DataFrame:
    """Add ``out``: the 0-based position of each row in the global ``order``.

    ``order`` is one unique integer column, or a group column followed by an
    integer column in [0, 2^32) that is unique within the group (a file and a
    position in it).  Groups are ranked over their distinct values (one row per
    group), each row gets the integer (group rank, position), and a bucketed
    running count turns that into a position.  Everything is derived from
    values, so every evaluation gives the same answer.
    """
    order = list(order)
    if len(order) == 1:
        return exclusive_prefix(df, order[0], F.lit(1).cast("long"), "sum", out)
    if len(order) != 2:
        raise ValueError("order is one integer column or (group, integer)")
    group, pos = order
    keyed = df.join(value_ranks(df, group, "_og"), group).withColumn(
        "_ok", F.shiftleft(F.col("_og"), 32) + F.col(pos).cast("long")
    )
    return exclusive_prefix(keyed, "_ok", F.lit(1).cast("long"), "sum", out).drop("_og", "_ok")


def numbered_groups(df: DataFrame, group: str, place: str, out: str = "position") -> DataFrame:
    """Add ``out``: the 0-based position of each row by ``group``, then ``place``.

    For files read back: ``place`` runs from 0 without gaps within a group, so a row's position is
    its place plus the sizes of the groups before, and the rows themselves are not shuffled.
    """
    sizes = df.groupBy(group).agg((F.max(place).cast("long") + 1).alias("_n"))
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per file.
    return df.join(F.broadcast(offsets), group).withColumn(out, F.col("_before") + F.col(place)).drop("_before")
