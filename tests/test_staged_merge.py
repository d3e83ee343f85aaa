"""Merging staged device records against a plain merge over the same duplicate pairs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from assetlens.functions.work import work_dir
from assetlens.operators.duplicates import device_fuzzy_duplicates, merge_staged_devices
from assetlens.sources.inventory import Inventory, read_table
from assetlens.sources.schemas import DEVICES, IP_ADDRESSES, STAGED_DEVICES
from rowsets import rowset


def plain_merge(inv, staged):
    """(machines, keys of the records set aside)"""
    devices = {r.device_pk: r for r in inv.devices.select("device_pk", "name", "serial_no").collect()}
    records = {r.device_pk: r for r in staged.collect()}
    group = {pk: pk for pk in [*devices, *records]}

    def root(pk):
        while group[pk] != pk:
            pk = group[pk]
        return pk

    for a, b, *_ in device_fuzzy_duplicates(inv, staged).collect():
        a, b = sorted((root(a), root(b)))
        group[b] = a
    members = defaultdict(list)
    for pk in group:
        members[root(pk)].append(pk)
    hosts = defaultdict(set)
    for device, address in inv.ip_addresses.select("device_fk", "ip_address").collect():
        hosts[device].add(address.split("/")[0])
    machines, aside = [], set()
    for pks in members.values():
        own, new = [pk for pk in pks if pk in devices], [records[pk] for pk in pks if pk in records]
        if len(own) > 1:
            aside.update(r.device_pk for r in new)
            machines += [(pk, devices[pk].name, devices[pk].serial_no, sorted(hosts[pk]), 0) for pk in own]
            continue
        key = own[0] if own else min(pks)
        newest = sorted(new, key=lambda r: (r.discovered_at is not None, r.discovered_at, r.device_pk) if r.discovered_at else (False, None, r.device_pk), reverse=True)
        values = [next((r[c] for r in ([devices[key]] if own else []) + newest if r[c] is not None), None) for c in ("name", "serial_no")]
        found = hosts[key] | {a.split("/")[0] for r in new for a in r.addresses or () if a is not None}
        machines.append((key, *values, sorted(found), len(new)))
    return machines, aside


def few_records(spark):
    """Made-up records: two devices that could be one, a device without a serial number, and a machine found twice."""
    def frame(schema, rows):
        return spark.createDataFrame([tuple(dict(zip(("device_pk", "name", "serial_no", "addresses", "discovered_at"), row, strict=False)).get(f.name) for f in schema) for row in rows], schema)

    devices = frame(DEVICES, [(1, "web1", "S1"), (2, "web1", "s1"), (3, "db.example", None), (4, None, None)])
    day = dt.datetime(2026, 5, 1)
    staged = frame(STAGED_DEVICES, [
        (10, "WEB1.example", "00S1", ["10.0.0.1"], day), (11, "dbx", " z9 ", ["10.0.0.3/24", None], None), (12, "db", "Z9", None, day),
        (13, "new", "N1", ["10.0.0.9"], day), (14, "newer", "N1", ["10.0.0.9", "10.0.0.8"], day), (15, None, None, [], None),
    ])
    bound = [(1, 3, "10.0.0.3/32", None, None), (2, 3, "10.0.0.3", None, None), (3, 4, "10.0.0.4", None, None), (4, None, "10.0.0.5", None, None)]
    return Inventory.from_frames(spark, {"devices": devices, "ip_addresses": spark.createDataFrame(bound, IP_ADDRESSES)}), staged


@pytest.mark.parametrize("folder", ["sf001", "odd_dir", None])
def test_merge_equals_a_plain_one_and_repeats(spark, request, folder):
    root = folder and request.getfixturevalue(folder)
    inv, staged = (Inventory.load(spark, root), read_table(spark, root, "staged_devices")) if root else few_records(spark)
    machines, aside = plain_merge(inv, staged)
    target = work_dir(spark, "merge-test")
    for _ in range(2):  # merging the same records again changes nothing
        merged = merge_staged_devices(inv, staged, target)
        assert rowset(merged.devices.collect()) == rowset(machines)
        assert {r.device_pk for r in merged.set_aside.collect()} == aside
    assert aside == {10} if root is None else True
    assert sum(row[4] for row in machines) + len(aside) == staged.count()


def test_merge_without_records(spark):
    inv = Inventory.from_frames(spark, {"devices": spark.createDataFrame([], DEVICES)})
    merged = merge_staged_devices(inv, spark.createDataFrame([], STAGED_DEVICES), work_dir(spark, "merge-test"))
    assert merged.devices.count() == merged.set_aside.count() == 0
