"""Compare a Spark result with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

from keyloom.sources.tables import TABLES, table_path


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _norm(v.tolist())
    if hasattr(v, "isoformat"):
        return str(v).replace("T", " ")
    return v


def _rows(rows: Iterable) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(sql: str, tables_dir: str, tables: Iterable[str] = TABLES):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables_dir, t)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def compare(df: DataFrame, sql: str, tables_dir: str) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (columns by position)."""
    names, expected = duckdb_rows(sql, tables_dir)
    actual = [tuple(r) for r in df.collect()]
    a, e = _rows(actual), _rows(expected)
    if [c.lower() for c in df.columns] != [c.lower() for c in names]:
        return False, f"columns differ: {df.columns} vs {names}"
    if a == e:
        return True, f"{len(a)} rows equal"
    extra = [r for r in a if r not in set(e)][:5]
    missing = [r for r in e if r not in set(a)][:5]
    return False, f"spark {len(a)} rows, sql {len(e)} rows; extra {extra}; missing {missing}"
