"""Each set-based query against the SQL file that states its result."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from starmart import streaming
from starmart.plans import analytics, checks, history, loads, models
from starmart.reference_sql import reference_sql
from starmart.sources import scan

MODULES = [models, analytics, checks, loads, history, streaming, scan]
SQL = reference_sql()


def query_function(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_its_sql(spark, small, name):
    df = query_function(name)(spark, small)
    columns, expected = duckdb_rows(small, SQL[name])
    assert df.columns == columns
    assert diff([tuple(r) for r in df.collect()], expected) == ""
