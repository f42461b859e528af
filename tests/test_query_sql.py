"""Every query with a DuckDB statement of its result must agree with it, on
the smallest scale factor and on the copy with nulls, repeats and repeated
keys."""

from __future__ import annotations

import pytest

from compare import compare, duckdb_result
from conftest import data_dir
from curvewise import jobs
from curvewise.plans import query_sql

SQL = query_sql()
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, folder):
    path = str(data_dir() / folder)
    ours = getattr(jobs, name)(spark, path).toPandas()
    expected = duckdb_result(path, SQL[name])
    assert compare(ours, expected) == []
