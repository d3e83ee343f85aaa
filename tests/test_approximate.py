"""Approximate queries stay within their error bounds of exact counts computed by DuckDB."""

from __future__ import annotations

import math

import duckdb

from assetlens.plans import queries

def _duck(root):
    con = duckdb.connect()
    for t in ("components", "dns_records", "mountpoints"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _within(approx, exact):
    if exact < 100:
        return approx == exact
    return abs(approx - exact) <= 0.05 * exact


def test_software_reach_within_bounds(spark, sf001):
    exact = dict(_duck(sf001).execute(
        "SELECT name, count(DISTINCT device_fk) FROM (SELECT DISTINCT * FROM components WHERE kind = 'software') "
        "WHERE name IS NOT NULL GROUP BY name").fetchall())
    got = {r["name"]: r["devices"] for r in queries.approx_software_reach(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_hosts_by_zone_within_bounds(spark, sf001):
    exact = dict(_duck(sf001).execute(
        "SELECT dnszone_fk, count(DISTINCT lower(name)) FROM dns_records GROUP BY dnszone_fk").fetchall())
    got = {r["dnszone_fk"]: r["hosts"] for r in queries.approx_distinct_hosts_by_zone(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_capacity_percentiles_within_rank_error(spark, sf001):
    con = _duck(sf001)
    caps = {}
    rows = con.execute("""
        WITH m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY mountpoint_pk
                   ORDER BY last_edited DESC NULLS LAST, free_capacity DESC NULLS LAST) AS rn FROM mountpoints)
                   WHERE rn = 1)
        SELECT lower(fstype_name), capacity FROM m WHERE capacity IS NOT NULL""").fetchall()
    for t, c in rows:
        caps.setdefault(t, []).append(c)
    for r in queries.mount_capacity_percentiles(spark, sf001).collect():
        values = sorted(caps[r["fstype"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks) or (
                min(ranks) <= target + slack and max(ranks) >= target - slack
            )
