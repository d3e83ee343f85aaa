"""Building blocks without reference SQL, and connected components against a plain search."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq

from assetlens.operators.quality import connected_components
from assetlens.plans import building_blocks
from assetlens.sources.schemas import RAW_TABLES
from rowsets import rowset


def test_scan_inventory_counts_every_relation(spark, odd_dir):
    rows = {r.relation: r.rows for r in building_blocks.scan_inventory(spark, odd_dir).collect()}
    raw = {t: pq.read_table(os.path.join(odd_dir, f"{t}.parquet")) for t in RAW_TABLES}
    assert {t: rows[t] for t in RAW_TABLES} == {t: table.num_rows for t, table in raw.items()}
    assert rows["mounts"] == len(set(raw["mountpoints"]["mountpoint_pk"].to_pylist()))


def test_project_alias_keeps_values_under_new_names(spark, odd_dir):
    got = building_blocks.project_alias(spark, odd_dir).select("device_pk", "Device_Name", "In Service", "CPU Sockets")
    devices = pq.read_table(os.path.join(odd_dir, "devices.parquet"), columns=["device_pk", "name", "in_service", "total_cpus"])
    assert rowset(got.collect()) == rowset(row.values() for row in devices.to_pylist())


def test_connected_components_match_a_plain_search(spark):
    draw = random.Random(5)
    edges = [(draw.randrange(400), draw.randrange(400)) for _ in range(260)]
    edges += [(1000 + i, 1001 + i) for i in range(120)] + [(2000 - i, 1999 - i) for i in range(0, 90, 2)] + [(7, 7), (7, 7)]
    smallest = {v: v for edge in edges for v in edge}
    for _ in smallest:
        for v, u in edges:
            smallest[v] = smallest[u] = min(smallest[v], smallest[u])
    found = connected_components(spark.createDataFrame(edges, "v bigint, u bigint")).collect()
    assert len(found) == len(smallest) and {r.v: r.label for r in found} == smallest
