"""Every plan with a reference statement returns the same rows as DuckDB over the same tables."""

import importlib
import inspect

import pytest

from keyloom.testing import compare

MODULES = ["records", "validation", "sharding", "tables", "lookup", "json", "protobuf", "streams"]


def _pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"keyloom.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None and fn.__module__ == mod.__name__:
                out.append((mod_name, name))
    return sorted(out)


PAIRS = _pairs()


def test_reference_statements_exist():
    assert len(PAIRS) >= 30


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("mod_name,name", PAIRS)
def test_plan_matches_reference_sql(spark, request, which, mod_name, name):
    tables = request.getfixturevalue(which)
    mod = importlib.import_module(f"keyloom.plans.{mod_name}")
    df = getattr(mod, name)(spark, tables)
    ok, msg = compare(df, getattr(mod, f"{name.upper()}_SQL"), tables)
    assert ok, msg
