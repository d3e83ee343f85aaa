"""What a refresh reads and stores grows with the rows, not with the pairs of addresses and DNS records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from assetlens.operators import network
from assetlens.plans import refresh
from assetlens.sources.inventory import Inventory
from assetlens.sources.schemas import DNS_RECORDS, IP_ADDRESSES

T0 = dt.datetime(2026, 1, 1)


def _shared_host(spark, devices: int, records: int) -> Inventory:
    """Made-up rows: every device is bound to one address, which every record names."""
    ips = spark.range(devices).select(*[
        {"ipaddress_pk": F.col("id"), "device_fk": F.col("id"), "ip_address": F.lit("192.0.2.7")}.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in IP_ADDRESSES.fields
    ])
    dns = [(i, 1, "z.example", f"a{i:03d}", "A", "192.0.2.7", 60, T0) for i in range(records)]
    return Inventory.from_frames(spark, {"ip_addresses": ips, "dns_records": spark.createDataFrame(dns, DNS_RECORDS)})


def test_fingerprints_do_not_list_pairs(spark):
    assert refresh._contributions(_shared_host(spark, 60, 50)).count() <= 2 * 60


def test_long_lists_of_names_are_complete(spark):
    rows = network.ip_dns_records(_shared_host(spark, 5, 50)).collect()
    assert len(rows) == 5
    assert {r.dns_records for r in rows} == {" | ".join(f"a{i:03d}.z.example" for i in range(50))}
    assert {r.ips for r in rows} == {" | ".join(["192.0.2.7/32"] * 50)}


def test_shared_relations_are_written_once(spark):
    once = _shared_host(spark, 2, 2).shared()
    assert once.shared().mounts is once.mounts
