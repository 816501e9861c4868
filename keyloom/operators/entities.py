"""Groups of keys that likely denote one organization.

Keys link through shared attributes: a web host, a normalized name, or the key
folded to lower case.  Each key is joined to its attribute nodes only (a star
per attribute), never to the other keys sharing it, so a popular host costs one
edge per key rather than all pairs.  The clusters are the connected components of
keys and attributes.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.operators.components import connected_components
from keyloom.operators.keys import ascii_fold

_SPACES = re.compile(r"\s+")


def normalize_name(name: str | None) -> str | None:
    """NFKC, Unicode case-folded, white-space runs as one space, trimmed."""
    if name is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFKC", name).casefold()).strip()


@F.pandas_udf(T.StringType())
def _normalize_name_udf(names: pd.Series) -> pd.Series:
    return names.map(normalize_name)


def web_host(website):
    """Lower-cased website without scheme and leading 'www.', up to the first '/'."""
    s = F.regexp_replace(F.lower(website), r"^[a-z][a-z0-9+.-]*://", "")
    s = F.regexp_replace(s, r"^www\.", "")
    return F.substring_index(s, "/", 1)


def attribute_edges(keyed: DataFrame) -> DataFrame:
    """(org, attr) edges: host, normalized name and case-folded key."""
    names = keyed.select("name").distinct().withColumn("_norm", _normalize_name_udf("name"))
    base = keyed.where(F.col("org") != "").join(names, "name", "left")
    edges = base.select(
        "org",
        F.explode(
            F.array(
                F.when(web_host(F.col("website")) != "", F.concat(F.lit("h:"), web_host(F.col("website")))),
                F.when(F.col("_norm") != "", F.concat(F.lit("n:"), F.col("_norm"))),
                F.concat(F.lit("k:"), ascii_fold(F.col("org"))),
            )
        ).alias("attr"),
    )
    return edges.where(F.col("attr").isNotNull()).distinct()


def shared_attributes(edges: DataFrame) -> DataFrame:
    """The edges of attributes that two or more keys have; others link nothing."""
    shared = edges.groupBy("attr").agg(F.count("*").alias("n")).where("n > 1")
    return edges.join(shared, "attr", "left_semi").select(edges.columns)


def connected_keys(edges: DataFrame) -> DataFrame:
    """(org, cluster): the smallest key of each key's connected component."""
    links = edges.select(F.concat(F.lit("o:"), "org").alias("org"), "attr")
    found = connected_components(links, "org", "attr")
    keys = found.where(F.startswith("node", F.lit("o:"))).select(F.substr("node", F.lit(3)).alias("org"), "component")
    smallest = keys.groupBy("component").agg(F.min("org").alias("cluster"))
    return keys.join(smallest, "component").select("org", "cluster")


def entity_clusters(keyed: DataFrame) -> DataFrame:
    """Keys in components of two or more: org, cluster (smallest key), size."""
    clusters = connected_keys(shared_attributes(attribute_edges(keyed)))
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return clusters.join(sizes, "cluster").where(F.col("size") >= 2).select("org", "cluster", "size")
