"""Each query that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from chunkrank.plans import dedup_jobs, graph_jobs
from chunkrank.plans.oracle import oracle_queries
from oracle_compare import differences

SQL = oracle_queries()


def _query(name):
    for module in (graph_jobs, dedup_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, mid_dir, name):
    assert differences(_query(name)(spark, mid_dir), mid_dir, SQL[name]) == []
