"""Plans that build frequency lists and check records against the stored lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import records as rec
from keyloom.operators import validation as val
from keyloom.plans.sql_common import VERSIONS_SQL
from keyloom.sources.tables import read_table


def _versions(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return rec.record_versions(read_table(spark, tables_dir, "org_changes"), extra=extra)


def _lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "domain_lists")


def domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per country and per industry value: the frequency lists."""
    return val.domain_counts(_versions(spark, tables_dir))


DOMAIN_COUNTS_SQL = f"""
SELECT domain, value, count(*) AS n FROM (
  SELECT 'Ctry' AS domain, country AS value FROM ({VERSIONS_SQL}) AS a
  UNION ALL
  SELECT 'Ind', industry FROM ({VERSIONS_SQL}) AS b) AS u
GROUP BY domain, value
"""


def validate_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose country is, and is not, in the stored country list."""
    flagged = val.validation_flags(_versions(spark, tables_dir), _lists(spark, tables_dir))
    return val.validation_counts(flagged, ("Ctry",))


def validate_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose industry is, and is not, in the stored industry list."""
    flagged = val.validation_flags(_versions(spark, tables_dir), _lists(spark, tables_dir))
    return val.validation_counts(flagged, ("Ind",))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Found and not-found counts for both lists in one result."""
    return val.validation_summary(_versions(spark, tables_dir), _lists(spark, tables_dir))


def _validation_sql(domain: str, column: str) -> str:
    return f"""
SELECT '{domain}' AS domain,
       count(*) FILTER (WHERE {column} IN (SELECT value FROM domain_lists WHERE domain = '{domain}')) AS found,
       count(*) FILTER (WHERE {column} NOT IN (SELECT value FROM domain_lists WHERE domain = '{domain}')) AS not_found
FROM ({VERSIONS_SQL}) AS v
"""


VALIDATE_COUNTRY_SQL = _validation_sql("Ctry", "country")
VALIDATE_INDUSTRY_SQL = _validation_sql("Ind", "industry")
VALIDATION_SUMMARY_SQL = f"{VALIDATE_COUNTRY_SQL} UNION ALL {VALIDATE_INDUSTRY_SQL}"


def unknown_domain_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values used by records but missing from the stored lists, with counts."""
    return val.unknown_domain_values(_versions(spark, tables_dir), _lists(spark, tables_dir))


UNKNOWN_DOMAIN_VALUES_SQL = f"""
SELECT d.domain, d.value, d.n FROM ({DOMAIN_COUNTS_SQL}) AS d
WHERE NOT EXISTS (SELECT 1 FROM domain_lists l WHERE l.domain = d.domain AND l.value = d.value)
"""


def domain_list_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values new to the data, listed but unused, or both."""
    return val.domain_list_drift(_versions(spark, tables_dir), _lists(spark, tables_dir))


DOMAIN_LIST_DRIFT_SQL = f"""
SELECT coalesce(d.domain, l.domain) AS domain, coalesce(d.value, l.value) AS value,
       coalesce(d.n, 0) AS n_data, l.n AS n_list,
       CASE WHEN l.value IS NULL THEN 'new' WHEN d.value IS NULL THEN 'unused' ELSE 'both' END AS status
FROM ({DOMAIN_COUNTS_SQL}) AS d
FULL OUTER JOIN (SELECT DISTINCT domain, value, n FROM domain_lists) AS l
  ON d.domain = l.domain AND d.value = l.value
"""


def domain_value_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed value an unlisted value most likely means, up to case, spacing and form."""
    return val.domain_value_repair(_versions(spark, tables_dir), _lists(spark, tables_dir))


def feed_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation counts per feed file, to find deliveries with unlisted values."""
    flagged = val.validation_flags(
        _versions(spark, tables_dir, extra=("feed_file",)), _lists(spark, tables_dir)
    )
    return flagged.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("ctry_ok")).alias("ctry_found"),
        F.count_if(~F.col("ctry_ok")).alias("ctry_not_found"),
        F.count_if(F.col("ind_ok")).alias("ind_found"),
        F.count_if(~F.col("ind_ok")).alias("ind_not_found"),
    )


FEED_FILE_VALIDATION_SQL = f"""
SELECT feed_file, count(*) AS records,
  count(*) FILTER (WHERE country IN (SELECT value FROM domain_lists WHERE domain = 'Ctry')) AS ctry_found,
  count(*) FILTER (WHERE country NOT IN (SELECT value FROM domain_lists WHERE domain = 'Ctry')) AS ctry_not_found,
  count(*) FILTER (WHERE industry IN (SELECT value FROM domain_lists WHERE domain = 'Ind')) AS ind_found,
  count(*) FILTER (WHERE industry NOT IN (SELECT value FROM domain_lists WHERE domain = 'Ind')) AS ind_not_found
FROM ({VERSIONS_SQL}) AS v GROUP BY feed_file
"""


def approx_top_values(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Frequent country and industry values with approximate counts, in bounded memory.

    A frequent-items sketch per domain (``approx_top_k``) tracks a fixed number of
    candidates per task and merges sketches across tasks.  The number tracked is
    sized so the count error stays far below 5% of any reported value, and values
    under three quarters of the support threshold are dropped, midway between the
    required and the excluded frequencies.
    """
    versions = _versions(spark, tables_dir)
    pairs = val.domain_values(versions)
    k = int(2 / support) + 1
    tracked = max(20000, 40 * k)
    sketch = pairs.groupBy("domain").agg(
        F.expr(f"approx_top_k(value, {k}, {tracked})").alias("_top"),
        F.count(F.lit(1)).alias("_records"),
    )
    items = sketch.select("domain", "_records", F.explode("_top").alias("_it"))
    return items.select(
        "domain",
        F.col("_it.item").alias("value"),
        F.col("_it.count").cast("double").alias("n_est"),
        "_records",
    ).where(F.col("n_est") >= F.lit(0.75 * support) * F.col("_records")).drop("_records")
