"""Record versions, latest version per key, point-in-time rebuilds, merges and diffs.

Keys are exact, case-sensitive strings; a NULL key is the key ''.  Input order is
the ``seq`` column (arrival position); replayed rows repeat a ``seq`` with the same
content.  Aggregations by key use map-side partial aggregation, so a key holding a
large share of all versions is reduced inside every input task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.scan import previous_in_group
from keyloom.schema import RECORD_FIELDS, record_columns

ORDER = "seq"
NON_KEY_FIELDS = tuple(f for f in RECORD_FIELDS if f != "org")


def record_versions(changes: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``seq``: replays dropped, defaults filled, NULL key as ''.

    The de-duplication shuffles on ``seq``, which is unique per version and so
    spreads evenly whatever the key distribution.
    """
    cols = [ORDER, *RECORD_FIELDS, *extra]
    return (
        changes.select(*cols)
        .dropDuplicates([ORDER])
        .select(F.col(ORDER), *record_columns(), *[F.col(c) for c in extra])
    )


def latest_by_key(records: DataFrame, order: str = ORDER) -> DataFrame:
    """Keep one record per key: the whole record of the highest ``order`` value.

    Replays share ``order`` and content, so they need no de-duplication here.  The
    struct max is partially aggregated per input task, which keeps hot keys cheap.
    """
    packed = F.struct(F.col(order), *[F.col(f) for f in NON_KEY_FIELDS])
    prepared = records.select(*record_columns(), F.col(order))
    latest = prepared.groupBy("org").agg(F.max(packed).alias("_r"))
    return latest.select(
        *[F.col("org") if f == "org" else F.col(f"_r.{f}").alias(f) for f in RECORD_FIELDS],
        F.col(f"_r.{order}").alias(order),
    )


def records_as_of(changes: DataFrame, position: int) -> DataFrame:
    """The keyed table as it stood after arrival position ``position`` (inclusive)."""
    return latest_by_key(changes.where(F.col(ORDER) <= F.lit(position)))


def merge_latest(existing: DataFrame, load: DataFrame, order: str = ORDER) -> DataFrame:
    """Upsert ``load`` (record versions) into ``existing`` (one row per key).

    Keys present in the load take the load's highest-``order`` record; other keys
    keep their existing row.  Both sides are tagged and reduced in one aggregation,
    so the merge costs a single shuffle on the key with map-side combining.
    """
    cols = [*RECORD_FIELDS, order]
    old = existing.select(*cols, F.lit(0).alias("_src"))
    new = load.select(*record_columns(), F.col(order), F.lit(1).alias("_src"))
    packed = F.struct(F.col("_src"), F.col(order), *[F.col(f) for f in NON_KEY_FIELDS])
    merged = old.unionByName(new).groupBy("org").agg(F.max(packed).alias("_r"))
    return merged.select(
        *[F.col("org") if f == "org" else F.col(f"_r.{f}").alias(f) for f in RECORD_FIELDS],
        F.col(f"_r.{order}").alias(order),
    )


def version_changes(
    versions: DataFrame, compared: Sequence[str] = NON_KEY_FIELDS
) -> DataFrame:
    """For every version of a key after its first, name the fields that changed.

    Returns org, seq, prev_seq and ``changed`` (field names in ``compared`` order).
    The predecessor lookup splits hot keys over seq buckets.
    """
    with_prev = previous_in_group(versions, ["org"], ORDER, list(compared))
    changed = F.filter(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c))
                for c in compared
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return with_prev.where(F.col(f"prev_{ORDER}").isNotNull()).select(
        "org", ORDER, F.col(f"prev_{ORDER}").alias("prev_seq"), changed.alias("changed")
    )
