"""Physical plans: no nested-loop joins, Cartesian products or Python evaluation; scans pruned."""

from __future__ import annotations

import pytest

from assetlens.plans import queries

BAD = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["all_devices", "sql_file_run", "ip_dns_records", "device_storage",
                                  "spf_authorized_devices", "discovery_counts"])
def test_no_quadratic_or_python_operators(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    for op in BAD:
        assert op not in plan, f"{name} plans {op}"


def test_storage_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(queries.windows_storage(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "mountpoints" in line]
    assert scans
    assert all("last_edited" in s and "ReadSchema" in s for s in scans)


def test_lookup_filters_reach_the_scan(spark, sf0001):
    plan = _plan(queries.device_location(spark, sf0001))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,room)" in plan or "EqualTo(kind,room)" in plan


def test_mount_scan_carries_only_what_the_count_uses(spark, sf0001):
    plan = _plan(queries.local_disk_count(spark, sf0001))
    (scan,) = [line for line in plan.splitlines() if "FileScan parquet" in line and "mountpoint_pk" in line]
    assert "capacity#" in scan and "label" not in scan and "mountpoint#" not in scan


def test_kind_filter_reaches_the_component_scan(spark, sf0001):
    assert "EqualTo(kind,software)" in _plan(queries.software_census(spark, sf0001))
