"""Every product with a SQL statement gives the same rows in Spark and DuckDB."""

from __future__ import annotations

import pytest

from epipanel.plans import duckdb_sql, jobs

from .conftest import tables
from .rowcompare import diff, duckdb_rows, normalise


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(duckdb_sql.QUERY_SQL))
def test_same_rows_as_sql(spark, name, scale):
    folder = tables(scale)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, duckdb_sql.QUERY_SQL[name])
    assert df.columns == cols
    got = normalise(df.collect())
    want = normalise(expected)
    assert got == want, diff(got, want)
