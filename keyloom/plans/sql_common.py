"""SQL fragments shared by the reference statements of the plans (DuckDB dialect)."""

# org_changes once per seq, NULL fields as defaults and a NULL key as ''.
VERSIONS_SQL = """
SELECT DISTINCT seq,
       coalesce("index", 0) AS "index", coalesce(org, '') AS org,
       coalesce(name, '') AS name, coalesce(website, '') AS website,
       coalesce(country, '') AS country, coalesce(description, '') AS description,
       coalesce(founded, 0) AS founded, coalesce(industry, '') AS industry,
       coalesce("noEmp", 0) AS "noEmp", feed_file, exported_at
FROM org_changes
"""

# Latest version per key by seq.
LATEST_SQL = f"""
SELECT "index", org, name, website, country, description, founded, industry, "noEmp", seq
FROM (SELECT *, row_number() OVER (PARTITION BY org ORDER BY seq DESC) AS _rn
      FROM ({VERSIONS_SQL}) AS _v) AS _r
WHERE _rn = 1
"""


def fnv_sql(column: str) -> str:
    """FNV-1a-64 of a text column's UTF-8 bytes as an unsigned HUGEINT (DuckDB)."""
    return (
        "list_reduce(list_prepend(14695981039346656037::HUGEINT, "
        f"list_transform(regexp_extract_all(hex({column}), '..'), "
        "lambda x: ('0x' || x)::INT::HUGEINT)), "
        "lambda h, b: (xor(h, b) * 1099511628211) % 18446744073709551616)"
    )
