"""Fuzzy duplicates, mount anomalies and title normalization on small hand-built inventories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from assetlens.operators import anomalies, duplicates, software
from assetlens.sources.inventory import Inventory
from assetlens.sources.schemas import COMPONENTS, DEVICE_RESOURCES, DEVICES, IP_ADDRESSES, MOUNTPOINTS, STAGED_DEVICES

T0 = dt.datetime(2026, 1, 1)


def _devices(spark, rows):
    cols = DEVICES.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], DEVICES)


def test_fuzzy_duplicates_agree_on_two_facts(spark):
    # Made-up device records for the test: 1, 2 and 10 are one machine under varied names, serials and
    # addresses; 3 and 4 share only the service address with it; 5 and 6 share a name and nothing else.
    devices = _devices(spark, [
        dict(device_pk=1, name="web01.corp.example", serial_no=" ab12 "),
        dict(device_pk=2, name="WEBO1", serial_no="00AB12"),
        dict(device_pk=3, name="db07", serial_no="zz9"),
        dict(device_pk=4, name="", serial_no="000"),
        dict(device_pk=5, name="app", serial_no="s4"),
        dict(device_pk=6, name="App", serial_no=None),
    ])
    ips = spark.createDataFrame([(pk, pk, "192.0.2.10", "eth0", T0) for pk in range(1, 7)] + [(7, 1, "10.1.1.6/24", "eth1", T0)], IP_ADDRESSES)
    staged = spark.createDataFrame([
        (10, "eb01", None, ["10.1.1.6", "127.0.0.1", None], T0), (11, None, None, None, T0), (12, "", "0", ["192.0.2.10"], T0),
    ], STAGED_DEVICES)
    inv = Inventory.from_frames(spark, {"devices": devices, "ip_addresses": ips})
    found = duplicates.device_fuzzy_duplicates(inv, staged)
    assert {tuple(r) for r in found.collect()} == {(1, 2, True, True, 0), (1, 10, True, False, 1)}


def test_mount_anomalies_flag_the_odd_mounts(spark):
    # Made-up mounts for the test: device 1 has eight similar disks, one huge one and one overfull one.
    rows = [(i, 1, f"/d{i}", None, f"/dev/sd{i}", "ext4", 100_000, 50_000, T0) for i in range(1, 9)]
    rows += [
        (9, 1, "/huge", None, "/dev/sdz", "ext4", 90_000_000, 1_000_000, T0),
        (10, 1, "/over", None, "/dev/sdy", "ext4", 100_000, 200_000, T0),
        (11, 1, "/tight", None, "/dev/sdx", "ext4", 100_000, 10, T0),
    ]
    mounts = spark.createDataFrame(rows, MOUNTPOINTS)
    bridge = spark.createDataFrame([(1, r[0], "mountpoint") for r in rows], DEVICE_RESOURCES)
    inv = Inventory.from_frames(spark, {"mountpoints": mounts, "device_resources": bridge})
    got = {r.mountpoint_pk: set(r.reasons) for r in anomalies.mount_anomalies(inv).collect()}
    assert "capacity_outlier" in got[9]
    assert "free_exceeds_capacity" in got[10]
    assert "nearly_full" in got[11]
    assert not any(pk in got for pk in range(1, 9))


def test_title_variants_map_to_one_product(spark):
    titles = [
        (1, 1, "Quillmark Office", "16.0.1"), (2, 2, "Quillmark Office 2", None), (3, 3, "quillmark office (x64)", "16.2"),
        (4, 4, "Quillmark Office v14.2", "14"), (5, 1, "Quillmark Office", "16.0.1"), (6, 5, "Orbitel Agent", "1.9.48"),
        (7, None, "Orbitel Agent 64-bit", None), (8, 6, "2048", None),
    ]
    comps = spark.createDataFrame([(pk, dev, "software", n, v, None, T0) for pk, dev, n, v in titles], COMPONENTS)
    inv = Inventory.from_frames(spark, {"components": comps})
    known = spark.createDataFrame([("Quillmark Office 3", "Quillmark Office"), ("ORBITEL AGENT", "Orbitel Agent")], "title string, product string")
    rows = software.software_title_normalization(inv, known).collect()
    by_name = {(r.name, r.version): r for r in rows}
    products = {r.product for r in rows if r.name.lower().startswith("quillmark")}
    assert products == {"Quillmark Office"}
    assert by_name[("Quillmark Office", "16.0.1")].product == "Quillmark Office"
    assert by_name[("Quillmark Office", "16.0.1")].installs == 2
    assert by_name[("Quillmark Office", "16.0.1")].product_devices == 4
    assert by_name[("Quillmark Office v14.2", "14")].major_version == 14
    assert by_name[("Orbitel Agent 64-bit", None)].product == "Orbitel Agent"
    assert by_name[("2048", None)].product is None
    assert sum(r.installs for r in rows) == comps.count()
