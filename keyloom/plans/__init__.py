"""Query plans: each function takes (spark, tables_dir) and returns a DataFrame.

Every plan reads the stored tables under ``tables_dir`` (or data Spark derives from
them) and composes keyloom's operators.  Plans that have an exact relational
statement carry it as a ``*_SQL`` constant beside them, written for DuckDB over
the same tables registered as views; the tests compare both.
"""
