"""Every query that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import inspect

import pytest

from leadflow import queries
from tests.oracle import assert_matches, has_oracle, oracle_text

NAMES = sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
               if not n.startswith("_") and f.__module__ == queries.__name__ and has_oracle(n))


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, small_root, odd_root, name, which):
    root = small_root if which == "small" else odd_root
    df = getattr(queries, name)(spark, root)
    assert_matches(df, root, oracle_text(name))
