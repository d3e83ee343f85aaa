"""Hand-built inventories with the awkward cases: NULLs, backslashes, case, ties and partial matches."""

from __future__ import annotations

import datetime as dt

import pytest

from assetlens.operators import discovery, enrich, network, storage
from assetlens.sources.inventory import Inventory
from assetlens.sources.schemas import DEVICE_RESOURCES, DEVICES, DNS_RECORDS, IP_ADDRESSES, MOUNTPOINTS

T0 = dt.datetime(2026, 1, 1)
BS = "\\"


def _devices(spark, rows):
    cols = DEVICES.fieldNames()
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, DEVICES)


@pytest.fixture(scope="module")
def inv(spark):
    devices = _devices(spark, [
        dict(device_pk=1, name="win", total_cpus=2, core_per_cpu=8, threads_per_core=2, ram=16.0, ram_size_type="GB", os_name="Win", os_version="2019"),
        dict(device_pk=2, name="lin", total_cpus=4, threads_per_core=1, ram=512.0, ram_size_type="MB", os_name="Linux", os_version=""),
        dict(device_pk=3, name="nas", total_cpus=2, core_per_cpu=0, ram=2.0, ram_size_type="TB", os_name="Linux"),
        dict(device_pk=4, name="mix", core_per_cpu=4, threads_per_core=4, ram=8.0, ram_size_type="gb", os_version="7"),
        dict(device_pk=5, total_cpus=1, core_per_cpu=1, threads_per_core=1, ram_size_type="GB", os_name="BSD", os_version="13"),
        dict(device_pk=6, name="bare"),
    ])
    unc = BS * 2
    mounts = [
        (1, 1, "C:" + BS, "C:" + BS, None, "NTFS", 1536, 512),
        (2, 1, "D:" + BS, "D:" + BS, None, "NTFS", 1536, 1024),
        (3, 1, unc + "nas" + BS + "a", unc + "nas" + BS + "a", unc + "nas" + BS + "a", "cifs", 10240, 5120),
        (4, 2, "/", None, "/dev/sda1", "ext4", 4096, 1024),
        (5, 2, "/bind", None, "/dev/sda1", "ext4", 4096, 1024),
        (6, 2, "/up", "up", "/dev/sdb1", "EXT4", 4096, 1024),
        (7, 2, "/run", None, "tmpfs", "tmpfs", 2048, 2048),
        (8, 2, "/mnt", None, "nas:/x", "nfs4", 20480, 10240),
        (9, 3, "/mnt", None, "nas:/x", "nfs", 20480, 10240),
        (10, 4, "C:" + BS, "C:" + BS, None, "NTFS", 2560, 512),
        (11, 4, "/boot", None, unc + "h" + BS + "s", None, None, None),
        (12, 5, None, "x", "/dev/sdc1", "xfs", 8192, 0),
        (13, 5, "/u", None, unc + "h" + BS + "s", "ntfs", 1024, 0),
        (14, 5, "/v", None, BS + "h", "ntfs", 2048, 1024),
    ]
    # An older observation of mount 1 (newer one wins) and a tie on time broken by free space.
    rows = [m + (T0,) for m in mounts] + [
        (1, 1, "C:" + BS, "C:" + BS, None, "NTFS", 999999, 1, T0 - dt.timedelta(days=3)),
        (2, 1, "D:" + BS, "D:" + BS, None, "NTFS", 1536, 10, T0),
    ]
    mountpoints = spark.createDataFrame(rows, MOUNTPOINTS)
    bridge = spark.createDataFrame(
        [(m[1], m[0], "MountPoint" if m[0] % 2 else "mountpoint") for m in mounts] + [(1, 1, "Disk")],
        DEVICE_RESOURCES,
    )
    ips = spark.createDataFrame([
        (1, 1, "10.0.0.1", "eth0", T0), (2, 1, "10.0.0.2", "eth1", T0),
        (3, 2, "10.0.0.15", None, T0), (4, 3, "10.9.9.9", "eth0", T0),
    ], IP_ADDRESSES)
    records = spark.createDataFrame([
        (1, 1, "example.org", "a", "A", "10.0.0.1", 60, T0),
        (2, 1, "example.org", "b", "A", "10.0.0.15", 60, T0),
        (3, 1, "example.org", None, "A", "110.0.0.1", 60, T0),
        (4, 99, None, "d", "A", "10.9.9.9", 60, T0),
    ], DNS_RECORDS)
    return Inventory.from_frames(spark, {
        "devices": devices, "mountpoints": mountpoints, "device_resources": bridge,
        "ip_addresses": ips, "dns_records": records,
    })


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_compute_profile(inv):
    got = _by(enrich.compute_profile(inv), "device_pk")
    assert [got[i]["total_cores"] for i in range(1, 7)] == [16, 4, 0, None, 1, None]
    assert [got[i]["hyperthreaded"] for i in range(1, 7)] == ["YES", "NO", "NO", "YES", "NO", "NO"]
    assert [got[i]["ram_mb"] for i in range(1, 7)] == [16384.0, 512.0, 2.0, 8.0, None, None]


def test_os_display_name(inv):
    got = _by(enrich.os_profile(inv), "device_pk")
    assert [got[i]["os_display_name"] for i in range(1, 7)] == ["Win - 2019", "Linux", "Linux", None, "BSD - 13", None]


def test_storage_per_family(inv):
    got = {(r["device_fk"], r["mp_type"]): (r["local_gb"], r["local_free_gb"], r["remote_gb"], r["remote_free_gb"])
           for r in storage.device_storage(inv).collect()}
    assert got == {
        (1, "WIN"): (2, 1, 10, 5),
        (2, "NIX"): (8, 2, 20, 10),
        (4, "NIX"): (0, 0, 0, 0),
        (4, "WIN"): (2, 0, 0, 0),
        (5, "NIX"): (3, 1, 0, 0),
    }


def test_counts_and_mount_sources(inv):
    counts = _by(discovery.discovery_counts(inv), "device_pk")
    assert [counts[i]["mounts"] for i in range(1, 7)] == [3, 5, 1, 2, 3, 0]
    assert [counts[i]["local_disks"] for i in range(1, 7)] == [0, 4, 0, 0, 2, 0]
    assert [counts[i]["ip_addresses"] for i in range(1, 7)] == [2, 1, 1, 0, 0, 0]
    sources = _by(discovery.mount_points(inv), "device_fk")
    assert sources[2]["mount_points"] == "/dev/sda1 | /dev/sdb1 | nas:/x | tmpfs"
    assert sources[5]["mount_points"] == f"/dev/sdc1 | {BS * 2}h{BS}s | {BS}h"


def test_newest_mount_observation_wins(inv):
    current = _by(inv.mounts, "mountpoint_pk")
    assert current[1]["capacity"] == 1536
    assert current[2]["free_capacity"] == 1024


def test_address_lists_match_by_substring(inv):
    got = _by(network.ip_dns_records(inv), "device_fk")
    assert set(got) == {1, 2}
    assert got[1]["ips"] == "10.0.0.1/32 | 10.0.0.1/32 | 10.0.0.1/32"
    assert got[1]["labels"] == "eth0 | eth0 | eth0"
    assert got[1]["dns_records"] == "a.example.org | b.example.org"
    assert got[2]["labels"] is None
    assert got[2]["dns_records"] == "b.example.org"
