"""Joins and graph walks checked against plain Python over the collected input."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from assetlens.operators import network, quality
from assetlens.sources.inventory import Inventory
from assetlens.sources.schemas import DNS_RECORDS, IP_ADDRESSES


def test_containment_join_equals_nested_loop(spark, sf001):
    inv = Inventory.load(spark, sf001)
    ips = [(r.ipaddress_pk, r.ip_address.split("/")[0]) for r in inv.ip_addresses.collect()]
    recs = [(r.dnsrecord_pk, r.content) for r in inv.dns_records.collect()]
    expected = {(i, d) for i, host in ips for d, content in recs if host in content}
    got = {(r.ipaddress_pk, r.dnsrecord_pk) for r in network.ip_dns_pairs(inv).collect()}
    assert got == expected


def test_containment_join_odd_texts(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    ips = spark.createDataFrame([
        (1, 1, "10.0.0.1", None, t0), (2, 1, "fe80::1/64", None, t0), (3, 2, "", None, t0),
        (4, 2, "10.0.0.1", None, t0), (5, None, "1.1.1.1/32", None, t0),
    ], IP_ADDRESSES)
    recs = spark.createDataFrame([
        (1, 1, "z", "a", "TXT", "v=spf1 ip4:10.0.0.10/31 ip4:1.1.1.1 -all", 60, t0),
        (2, 1, "z", "b", "AAAA", "fe80::10", 60, t0),
        (3, 1, "z", "c", "A", "110.0.0.15", 60, t0),
        (4, 1, "z", "d", "CNAME", "host.example.", 60, t0),
    ], DNS_RECORDS)
    inv = Inventory.from_frames(spark, {"ip_addresses": ips, "dns_records": recs})
    got = {(r.ipaddress_pk, r.dnsrecord_pk) for r in network.ip_dns_pairs(inv).collect()}
    hosts = {r.ipaddress_pk: r.ip_address.split("/")[0] for r in ips.collect()}
    contents = {r.dnsrecord_pk: r.content for r in recs.collect()}
    expected = {(i, d) for i, h in hosts.items() for d, c in contents.items() if h in c}
    assert got == expected


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return groups


def test_identity_clusters_equal_union_find(spark, sf001):
    inv = Inventory.load(spark, sf001)
    by_key = collections.defaultdict(set)
    for r in inv.devices.select("device_pk", "serial_no").collect():
        s = (r.serial_no or "").strip().upper()
        if s:
            by_key["s:" + s].add(r.device_pk)
    for r in inv.ip_addresses.filter(F.col("device_fk").isNotNull()).collect():
        h = r.ip_address.split("/")[0]
        if not (h.startswith("127.") or h == "::1"):
            by_key["h:" + h].add(r.device_fk)
    pairs = []
    for members in by_key.values():
        m = sorted(members)
        pairs += [(m[0], x) for x in m[1:]]
    expected = {}
    for root, members in _components(pairs).items():
        if len(members) > 1:
            for x in members:
                expected[x] = (min(members), len(members))
    got = {r.device_pk: (r.cluster_id, r.cluster_size) for r in quality.device_identity_clusters(inv).collect()}
    assert got == expected


def test_alias_resolution_equals_breadth_first_walk(spark, sf001):
    inv = Inventory.load(spark, sf001)
    recs = inv.dns_records.collect()

    def fqdn(r):
        if r.name is None or r.zone_name is None:
            return None
        return r.zone_name.lower() if r.name == "@" else f"{r.name}.{r.zone_name}".lower()

    by_name = collections.defaultdict(list)
    for r in recs:
        if fqdn(r) is not None:
            by_name[fqdn(r)].append(r)
    expected = {}
    for r in recs:
        if r.type != "CNAME":
            continue
        start = r.content.lower()
        start = start[:-1] if start.endswith(".") else start
        seen, frontier, depth, addrs, hops = {start}, [start], 0, set(), None
        loop = False
        while frontier:
            nxt = []
            for name in frontier:
                for t in by_name.get(name, []):
                    if t.type in ("A", "AAAA"):
                        addrs.add(t.content)
                        hops = depth + 1 if hops is None else hops
                    elif t.type == "CNAME":
                        target = t.content.lower()
                        target = target[:-1] if target.endswith(".") else target
                        if target in seen:
                            loop = True
                        else:
                            seen.add(target)
                            nxt.append(target)
            frontier, depth = nxt, depth + 1
        status = "resolved" if addrs else ("loop" if loop else "dangling")
        expected[r.dnsrecord_pk] = (status, hops, " | ".join(sorted(addrs)) or None)
    got = {r.dnsrecord_pk: (r.status, r.hops, r.addresses) for r in network.cname_resolution(inv).collect()}
    assert got == expected
