"""Every query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import duckdb
import pytest

from assetlens.plans import building_blocks, queries
from assetlens.plans.oracles import reference_sql
from assetlens.sources.schemas import FEED_TABLES, RAW_TABLES
from rowsets import diff, rowset

SQL = reference_sql()


def _duck(root: str):
    con = duckdb.connect()
    for t in (*RAW_TABLES, *FEED_TABLES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _check(spark, root: str, name: str) -> None:
    cur = _duck(root).execute(SQL[name])
    cols = [d[0] for d in cur.description]
    expected = rowset(cur.fetchall())
    job = getattr(queries, name, None) or getattr(building_blocks, name)
    df = job(spark, root)
    assert df.columns == cols
    actual = rowset(df.collect(), cols)
    assert actual == expected, diff(expected, actual)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
