"""Validation lists: frequency lists per domain and membership checks against them.

Two domains are checked: ``Ctry`` against the record's country and ``Ind`` against
its industry.  Membership is exact (case, spaces and Unicode form matter) and the
stored frequency is ignored, so a value listed with n = 0 is still listed.
Validation counts and never rejects: every record passes on with its flags.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.schema import DOMAINS

# (domain, value) rows of records, one per record and domain.
_STACK = "stack(2, 'Ctry', country, 'Ind', industry) AS (domain, value)"


def domain_values(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot records to one (domain, value) row per record and domain."""
    return records.selectExpr(*keep, _STACK)


def domain_counts(records: DataFrame) -> DataFrame:
    """Record count per (domain, value); every record counts, repeated keys again."""
    return domain_values(records).groupBy("domain", "value").agg(F.count(F.lit(1)).alias("n"))


def listed(domain_lists: DataFrame, domain: str) -> DataFrame:
    """Distinct listed values of one domain."""
    return domain_lists.where(F.col("domain") == F.lit(domain)).select("value").distinct()


def validation_flags(records: DataFrame, domain_lists: DataFrame) -> DataFrame:
    """Add ``ctry_ok`` and ``ind_ok``: whether country and industry are listed."""
    out = records
    for domain, column in DOMAINS:
        flag = "ctry_ok" if domain == "Ctry" else "ind_ok"
        side = listed(domain_lists, domain).select(
            F.col("value").alias(f"_{flag}_v"), F.lit(True).alias(f"_{flag}")
        )
        out = out.join(side, out[column] == side[f"_{flag}_v"], "left")
        out = out.withColumn(flag, F.col(f"_{flag}").isNotNull()).drop(
            f"_{flag}", f"_{flag}_v"
        )
    return out


def validation_counts(flagged: DataFrame, domains: tuple[str, ...] = ("Ctry", "Ind")) -> DataFrame:
    """Found and not-found counts per domain from flagged records (two rows)."""
    totals = flagged.agg(
        F.count_if(F.col("ctry_ok")).alias("cf"),
        F.count_if(~F.col("ctry_ok")).alias("cn"),
        F.count_if(F.col("ind_ok")).alias("if_"),
        F.count_if(~F.col("ind_ok")).alias("in_"),
    )
    rows = totals.selectExpr(
        "stack(2, 'Ctry', cf, cn, 'Ind', if_, in_) AS (domain, found, not_found)"
    )
    return rows.where(F.col("domain").isin(*domains))


def validation_summary(records: DataFrame, domain_lists: DataFrame) -> DataFrame:
    return validation_counts(validation_flags(records, domain_lists))


def unknown_domain_values(records: DataFrame, domain_lists: DataFrame) -> DataFrame:
    """Values used by records but not listed for their domain, with record counts."""
    lists = domain_lists.select("domain", "value").distinct()
    return domain_counts(records).join(lists, ["domain", "value"], "left_anti")


def domain_list_drift(records: DataFrame, domain_lists: DataFrame) -> DataFrame:
    """Data frequencies against stored lists: 'new', 'unused' or 'both' per value."""
    data = domain_counts(records).withColumnRenamed("n", "n_data")
    lists = domain_lists.select("domain", "value", "n").dropDuplicates(["domain", "value"])
    lists = lists.withColumnRenamed("n", "n_list")
    joined = data.join(lists, ["domain", "value"], "full_outer")
    status = (
        F.when(F.col("n_list").isNull(), F.lit("new"))
        .when(F.col("n_data").isNull(), F.lit("unused"))
        .otherwise(F.lit("both"))
    )
    return joined.select(
        "domain",
        "value",
        F.coalesce(F.col("n_data"), F.lit(0).cast("long")).alias("n_data"),
        F.col("n_list"),
        status.alias("status"),
    )


def fold_text(value: str | None) -> str | None:
    """NFC form, surrounding white space removed, Unicode case-folded."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().casefold()


@F.pandas_udf(T.StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return values.map(fold_text)


def domain_value_repair(records: DataFrame, domain_lists: DataFrame) -> DataFrame:
    """Suggest the listed value an unlisted value most likely means.

    Folding (NFC, trim, case-fold) runs only on distinct unknown values and on the
    list, never per record.  Among listed values with the same fold, the one with
    the largest stored n wins, then the smallest in byte order.
    """
    unknown = unknown_domain_values(records, domain_lists)
    unknown = unknown.withColumn("_fold", _fold_udf("value"))
    lists = domain_lists.select("domain", "value", "n").distinct()
    best = (
        lists.withColumn("_fold", _fold_udf("value"))
        .groupBy("domain", "_fold")
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("_b"))
        .select("domain", "_fold", F.col("_b.value").alias("suggestion"))
    )
    return unknown.join(best, ["domain", "_fold"], "left").select(
        "domain", "value", "n", "suggestion"
    )
