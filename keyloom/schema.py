"""The organization record and the helpers that give omitted fields their defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine record fields in their fixed positional order (CSV column order and
# protobuf field numbers 1 to 9).
RECORD_FIELDS = (
    "index",
    "org",
    "name",
    "website",
    "country",
    "description",
    "founded",
    "industry",
    "noEmp",
)
INT_FIELDS = ("index", "founded", "noEmp")
STRING_FIELDS = tuple(f for f in RECORD_FIELDS if f not in INT_FIELDS)
KEY = "org"

RECORD_SCHEMA = T.StructType(
    [
        T.StructField(f, T.IntegerType() if f in INT_FIELDS else T.StringType())
        for f in RECORD_FIELDS
    ]
)
WIDE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(f, T.LongType() if f in INT_FIELDS else T.StringType())
        for f in RECORD_FIELDS
    ]
)

# Validation domains: list name and the record column checked against it.
DOMAINS = (("Ctry", "country"), ("Ind", "industry"))


def default_of(field: str) -> Column:
    return F.lit(0) if field in INT_FIELDS else F.lit("")


def filled(field: str, source: Column | None = None) -> Column:
    """A record field with NULL replaced by its default (0 or '')."""
    c = F.col(field) if source is None else source
    return F.coalesce(c, default_of(field)).alias(field)


def record_columns(prefix: str | None = None) -> list[Column]:
    """The nine record fields, defaults filled, optionally read from a struct column."""
    return [
        filled(f, F.col(f"{prefix}.{f}") if prefix else None) for f in RECORD_FIELDS
    ]


def with_defaults(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the nine record fields with defaults filled, plus the columns in ``keep``."""
    return df.select(*record_columns(), *[F.col(c) for c in keep])
