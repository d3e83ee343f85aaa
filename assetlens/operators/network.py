"""Addresses and DNS: the containment join, exact matches, audits, aliases and SPF.

The report matches an address to every DNS record whose content *contains*
it as a substring. Written as a join condition that is a nested-loop join over
all pairs. Here it is an equi-join instead: every record lists the substrings
of its content that could be an address (runs of characters that occur in
addresses, cut at every address length that occurs), and those candidates are
joined on equality with the addresses. The work is linear in the text and the
result is the same set of pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetlens.functions import LIST_SEP, host_part, ip_as_text, ipv4_to_long, is_loopback
from assetlens.functions import sorted_distinct_list
from assetlens.functions.work import materialize
from assetlens.sources.inventory import Inventory

ADDRESS_TYPES = ("A", "AAAA")
LONG_LIST = 20  # names of a host from which on they are kept apart from the devices that have it


def _fqdn(name: Column, zone: Column) -> Column:
    # ``concat`` is NULL when any part is NULL.
    return F.concat(name, F.lit("."), zone)


def _hosts(ips: DataFrame) -> DataFrame:
    return ips.withColumn("host", host_part(F.col("ip_address")))


def _host_shape(hosts: DataFrame) -> tuple[list[int], str]:
    """Distinct host lengths and a regex class of the characters hosts use.

    Both are small by construction (at most one entry per length and per
    character), so collecting them is bounded whatever the data volume; one
    aggregation job computes both.
    """
    row = (
        hosts.select(F.length("host").alias("n"), F.explode_outer(F.split("host", "")).alias("c"))
        .agg(F.collect_set("n").alias("lengths"), F.collect_set(F.when(F.col("c") != "", F.col("c"))).alias("chars"))
        .first()
    )
    lengths = sorted(row["lengths"] or [])
    chars = sorted(row["chars"] or [])
    char_class = "".join(f"\\x{{{ord(c):x}}}" for c in chars)
    return lengths, char_class


def containment_candidates(records: DataFrame, lengths: list[int], char_class: str) -> DataFrame:
    """(dnsrecord_pk, candidate): distinct substrings of content that could equal a host."""
    positive = [n for n in lengths if n > 0]
    parts = []
    if positive and char_class:
        runs = F.regexp_extract_all(F.col("content"), F.lit(f"([{char_class}]+)"), F.lit(1))
        lens = F.array(*[F.lit(n) for n in positive])
        no_strings = F.array().cast("array<string>")

        def cuts(run: Column) -> Column:
            return F.flatten(
                F.transform(
                    lens,
                    lambda n: F.when(
                        F.length(run) >= n,
                        F.transform(F.sequence(F.lit(1), F.length(run) - n + 1), lambda i: run.substr(i, n)),
                    ).otherwise(no_strings),
                )
            )

        subs = F.array_distinct(F.flatten(F.transform(runs, cuts)))
        parts.append(records.select("dnsrecord_pk", F.explode(subs).alias("candidate")))
    if 0 in lengths:
        # The empty host is a substring of every content.
        parts.append(records.select("dnsrecord_pk", F.lit("").alias("candidate")))
    if not parts:
        return records.sparkSession.createDataFrame([], "dnsrecord_pk bigint, candidate string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ip_dns_pairs_frame(ips: DataFrame, records: DataFrame) -> DataFrame:
    """Every (address row, record) pair whose content contains the address's host part."""
    hosts = _hosts(ips).select("ipaddress_pk", "device_fk", "ip_address", "label", "host")
    lengths, char_class = _host_shape(hosts)
    cands = containment_candidates(records.select("dnsrecord_pk", "content"), lengths, char_class)
    matched = cands.join(hosts, F.col("candidate") == F.col("host"), "inner").drop("candidate")
    return matched.join(
        records.select("dnsrecord_pk", "dnszone_fk", "zone_name", "name", "content"),
        "dnsrecord_pk",
    )


def ip_dns_pairs(inv: Inventory) -> DataFrame:
    """All address–record containment pairs, with whether the content is the host exactly."""
    pairs = ip_dns_pairs_frame(inv.ip_addresses, inv.dns_records)
    return pairs.select(
        "ipaddress_pk", "dnsrecord_pk", "device_fk", "host",
        (F.col("content") == F.col("host")).alias("whole_match"),
    )


def host_records(hosts: DataFrame, records: DataFrame) -> DataFrame:
    """(host, matches, names) for each of the different ``hosts`` that some record's content contains.

    ``matches`` is the number of such records, ``names`` lists their different
    names with the number of records for each.
    """
    lengths, char_class = _host_shape(hosts)
    named = records.select("dnsrecord_pk", _fqdn(F.col("name"), F.col("zone_name")).alias("fqdn"))
    candidates = containment_candidates(records.select("dnsrecord_pk", "content"), lengths, char_class)
    found = candidates.join(hosts, F.col("candidate") == F.col("host")).select("host", "dnsrecord_pk").join(named, "dnsrecord_pk")
    by_name = found.groupBy("host", "fqdn").agg(F.count(F.lit(1)).alias("n"))
    name = F.when(F.col("fqdn").isNotNull(), F.struct("fqdn", F.col("n").cast("int").alias("n")))
    return by_name.groupBy("host").agg(F.sum("n").cast("int").alias("matches"), F.collect_list(name).alias("names"))


def bound_host_hashes(inv: Inventory) -> DataFrame:
    """(device_fk, host, records_hash) for each address row of a device whose host occurs in DNS records of a zone.

    The hash covers what the report shows of all records that contain the
    host, so there is one row per address row, however many records match.
    """
    bound = _hosts(inv.ip_addresses).filter(F.col("device_fk").isNotNull()).select("device_fk", "host")
    found = host_records(bound.select("host").distinct(), inv.dns_records.filter(F.col("zone_name").isNotNull()))
    hashed = found.select("host", F.xxhash64("matches", F.array_sort("names")).alias("records_hash"))
    return bound.join(hashed, "host")


def ip_dns_records(inv: Inventory) -> DataFrame:
    """Per device: its matched addresses, labels and DNS names, one list entry per pair.

    Records are matched to different hosts and a device's bindings of a host
    are taken together, both with their numbers. The pairs exist only as
    repeated entries of the finished lists. The long lists of names of widely
    shared hosts are added where a device's rows already are, so that they are
    not shuffled once for each device.
    """
    bound = _hosts(inv.ip_addresses).filter(F.col("device_fk").isNotNull())
    bound = bound.groupBy("device_fk", "host").agg(
        F.count(F.lit(1)).cast("int").alias("bindings"), F.collect_list(ip_as_text(F.col("ip_address"))).alias("ips"), F.collect_list("label").alias("labels")
    )
    records = inv.dns_records.filter(F.col("zone_name").isNotNull())
    found = materialize(host_records(bound.select("host").distinct(), records), "host-records", "zstd")
    is_long = F.size("names") > LONG_LIST
    long_lists = materialize(found.filter(is_long).select("host", F.col("names").alias("long_names")), "long-host-records", "zstd")
    matched = bound.join(found.withColumn("names", F.when(~is_long, F.col("names"))), "host").repartition("device_fk")
    matched = matched.join(long_lists, "host", "left").withColumn("names", F.coalesce("names", "long_names"))
    by_device = matched.groupBy("device_fk").agg(F.collect_list(F.struct("bindings", "ips", "labels", "matches", "names")).alias("hosts"))

    def text_list(entries: Callable[[Column], Column]) -> Column:
        values = F.flatten(F.flatten(F.transform("hosts", entries)))
        return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), LIST_SEP))

    return by_device.select(
        "device_fk",
        text_list(lambda host: F.transform(host["ips"], lambda ip: F.array_repeat(ip, host["matches"]))).alias("ips"),
        text_list(lambda host: F.transform(host["labels"], lambda label: F.array_repeat(label, host["matches"]))).alias("labels"),
        text_list(lambda host: F.transform(host["names"], lambda name: F.array_repeat(name["fqdn"], name["n"] * host["bindings"]))).alias("dns_records"),
    )


def ip_conflicts(inv: Inventory) -> DataFrame:
    """Non-loopback hosts bound to two or more devices."""
    rows = _hosts(inv.ip_addresses).filter(F.col("device_fk").isNotNull() & ~is_loopback(F.col("host")))
    return (
        rows.groupBy("host")
        .agg(
            F.countDistinct("device_fk").alias("devices"),
            F.array_sort(F.collect_set("device_fk")).alias("device_pks"),
            F.count(F.lit(1)).alias("bindings"),
        )
        .filter(F.col("devices") >= 2)
    )


def ip_subnet_usage(inv: Inventory) -> DataFrame:
    """Per IPv4 /24: distinct addresses, bindings and devices."""
    rows = _hosts(inv.ip_addresses).filter(ipv4_to_long(F.col("host")).isNotNull())
    subnet = F.concat(F.substring_index(F.col("host"), ".", 3), F.lit(".0/24"))
    return rows.groupBy(subnet.alias("subnet")).agg(
        F.countDistinct("host").alias("addresses"),
        F.count(F.lit(1)).alias("bindings"),
        F.countDistinct("device_fk").alias("devices"),
    )


def _address_records(inv: Inventory) -> DataFrame:
    return inv.dns_records.filter(F.col("type").isin(*ADDRESS_TYPES))


def dns_exact_matches(inv: Inventory) -> DataFrame:
    """Per device: address records whose content is exactly one of its hosts."""
    hosts = _hosts(inv.ip_addresses).filter(F.col("device_fk").isNotNull()).select("device_fk", "host")
    recs = _address_records(inv).filter(F.col("zone_name").isNotNull()).select(
        "dnsrecord_pk", "content", _fqdn(F.col("name"), F.col("zone_name")).alias("fqdn")
    )
    pairs = hosts.join(recs, F.col("host") == F.col("content"))
    return pairs.groupBy("device_fk").agg(
        F.countDistinct("host").alias("matched_hosts"),
        F.countDistinct("dnsrecord_pk").alias("records"),
        sorted_distinct_list(F.col("fqdn")).alias("dns_names"),
    )


def dns_stale_address_records(inv: Inventory) -> DataFrame:
    """Address records whose content is no discovered host."""
    hosts = _hosts(inv.ip_addresses).select("host").distinct()
    return (
        _address_records(inv)
        .join(hosts, F.col("content") == F.col("host"), "left_anti")
        .select(
            "dnsrecord_pk", _fqdn(F.col("name"), F.col("zone_name")).alias("fqdn"),
            "type", "content", "changed",
        )
    )


def devices_without_dns(inv: Inventory) -> DataFrame:
    """Devices with non-loopback hosts none of which an address record names."""
    hosts = (
        _hosts(inv.ip_addresses)
        .filter(F.col("device_fk").isNotNull() & ~is_loopback(F.col("host")))
        .select("device_fk", "host")
        .distinct()
    )
    named = (
        _address_records(inv).filter(F.col("zone_name").isNotNull())
        .select(F.col("content").alias("host")).distinct()
        .withColumn("named", F.lit(True))
    )
    return (
        hosts.join(named, "host", "left")
        .groupBy("device_fk")
        .agg(F.count(F.lit(1)).alias("hosts"), F.max(F.coalesce("named", F.lit(False))).alias("_any"))
        .filter(~F.col("_any"))
        .select("device_fk", "hosts")
    )


def _zone_names(records: DataFrame) -> DataFrame:
    return records.groupBy("dnszone_fk").agg(F.max("zone_name").alias("zone_name"))


def dns_zone_summary(inv: Inventory) -> DataFrame:
    """Per (zone, type): records, distinct names and the latest change."""
    recs = inv.dns_records
    per_type = recs.groupBy("dnszone_fk", "type").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("name").alias("names"),
        F.max("changed").alias("latest_change"),
    )
    return per_type.join(_zone_names(recs), "dnszone_fk").select(
        "dnszone_fk", "type", "zone_name", "records", "names", "latest_change"
    )


def distinct_per_key(df: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """How many different non-NULL values each key has, counted exactly.

    Values are made distinct per key first, so a frequent key spreads over as
    many tasks as it has values.
    """
    pairs = df.select(*keys, value.alias("_v")).distinct()
    return pairs.groupBy(*keys).agg(F.count("_v").alias("distinct_count"))


def approx_distinct_hosts_by_zone(inv: Inventory) -> DataFrame:
    """Per zone: record count and distinct lower-cased host names."""
    recs = inv.dns_records
    counts = recs.groupBy("dnszone_fk").agg(
        F.max("zone_name").alias("zone_name"), F.count(F.lit(1)).alias("records")
    )
    hosts = distinct_per_key(recs, ["dnszone_fk"], F.lower("name"))
    return counts.join(hosts, "dnszone_fk").select(
        "dnszone_fk", "zone_name", "records", F.col("distinct_count").alias("hosts")
    )


def spf_authorized_devices(inv: Inventory) -> DataFrame:
    """Per SPF policy record and device: how many of the device's IPv4 hosts its ip4 entries cover.

    An entry ip4:A/L covers the hosts whose first L bits equal A's. Hosts are
    expanded once per prefix length that occurs in any entry (at most 33),
    and joined to entries on (length, prefix): an equi-join, not a range join.
    """
    tokens = (
        inv.dns_records.filter((F.col("type") == "TXT") & F.col("content").startswith("v=spf1"))
        .select("dnsrecord_pk", F.explode(F.split("content", " ")).alias("tok"))
        .filter(F.col("tok").startswith("ip4:"))
    )
    m = F.regexp_extract(F.col("tok"), r"^ip4:([^/]+)(/([0-9]{1,2}))?$", 1)
    bits = F.regexp_extract(F.col("tok"), r"^ip4:([^/]+)(/([0-9]{1,2}))?$", 3)
    entries = (
        tokens.select(
            "dnsrecord_pk",
            ipv4_to_long(m).alias("net"),
            F.when(bits == "", F.lit(32)).otherwise(bits.cast("int")).alias("plen"),
            F.col("tok").rlike(r"^ip4:[^/]+(/[0-9]{1,2})?$").alias("well_formed"),
        )
        .filter(F.col("well_formed") & F.col("net").isNotNull() & (F.col("plen") <= 32))
        .select("dnsrecord_pk", "plen", F.expr("shiftright(net, 32 - plen)").alias("prefix"))
        .distinct()
    )
    # At most 33 distinct prefix lengths exist, so collecting them is bounded.
    plens = sorted(r[0] for r in entries.select("plen").distinct().collect())
    hosts = (
        _hosts(inv.ip_addresses)
        .filter(F.col("device_fk").isNotNull())
        .select("device_fk", "host", ipv4_to_long(F.col("host")).alias("addr"))
        .filter(F.col("addr").isNotNull())
        .distinct()
    )
    expanded = hosts.select(
        "device_fk", "host", "addr",
        F.explode(F.array(*[F.lit(p) for p in plens]) if plens else F.array().cast("array<int>")).alias("plen"),
    ).select("device_fk", "host", "plen", F.expr("shiftright(addr, 32 - plen)").alias("prefix"))
    return (
        entries.join(expanded, ["plen", "prefix"])
        .select("dnsrecord_pk", "device_fk", "host")
        .distinct()
        .groupBy("dnsrecord_pk", "device_fk")
        .agg(F.count(F.lit(1)).alias("hosts"))
    )


def spf_policy_coverage(inv: Inventory) -> DataFrame:
    """Per SPF policy record: its ip4 entries, those covering no host, and the hosts and addresses it authorizes.

    Two address blocks are either apart or one holds the other, so a policy's
    outermost blocks add up to what it covers without counting anything twice.
    Hosts are counted once per block that any policy names; a policy only adds
    up counts, so the work grows with hosts and entries, not with their pairs.
    """
    policies = inv.dns_records.filter((F.col("type") == "TXT") & F.col("content").startswith("v=spf1"))
    tokens = policies.select("dnsrecord_pk", F.explode(F.array_distinct(F.split("content", " "))).alias("token"))
    form = "^ip4:([0-9.]+)(?:/([0-9]{1,2}))?$"
    length = F.regexp_extract("token", form, 2)
    entries = tokens.filter(F.col("token").rlike(form)).select(
        "dnsrecord_pk",
        ipv4_to_long(F.regexp_extract("token", form, 1)).alias("net"),
        F.when(length == "", 32).otherwise(F.expr("try_cast(regexp_extract(token, '" + form + "', 2) as int)")).alias("bits"),
    ).filter(F.col("net").isNotNull() & (F.col("bits") <= 32))
    entries = entries.select("dnsrecord_pk", "bits", F.expr("shiftright(net, 32 - bits)").alias("prefix"))

    # at most 33 rows
    lengths = [F.lit(r[0]) for r in entries.select("bits").distinct().collect()]
    hosts = inv.ip_addresses.filter(F.col("device_fk").isNotNull()).select(host_part(F.col("ip_address")).alias("host")).distinct()
    hosts = hosts.select(ipv4_to_long(F.col("host")).alias("address")).filter(F.col("address").isNotNull())
    blocks = hosts.select("address", F.explode(F.array(*lengths).cast("array<int>")).alias("bits"))
    counts = blocks.groupBy("bits", F.expr("shiftright(address, 32 - bits)").alias("prefix")).agg(F.count(F.lit(1)).alias("hosts"))

    start, size = F.expr("shiftleft(prefix, 32 - bits)"), F.expr("shiftleft(1L, 32 - bits)")
    by_start = Window.partitionBy("dnsrecord_pk").orderBy("start", "bits").rowsBetween(Window.unboundedPreceding, -1)
    counted = entries.join(counts, ["bits", "prefix"], "left").withColumn("start", start).withColumn("size", size)
    outermost = F.col("start") >= F.coalesce(F.max(F.col("start") + F.col("size")).over(by_start), F.lit(0))
    summed = counted.withColumn("outermost", outermost).groupBy("dnsrecord_pk").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("hosts").isNull()).alias("unused_entries"),
        F.sum(F.when(F.col("outermost"), F.col("hosts"))).alias("hosts"),
        F.sum(F.when(F.col("outermost"), F.col("size"))).alias("addresses"),
    )
    numbers = ("entries", "unused_entries", "hosts", "addresses")
    return policies.select("dnsrecord_pk").join(summed, "dnsrecord_pk", "left").select(
        "dnsrecord_pk", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers)
    )


def _record_fqdn(name: Column, zone: Column) -> Column:
    return F.when(name == "@", F.lower(zone)).otherwise(F.lower(_fqdn(name, zone)))


def named_records(inv: Inventory) -> DataFrame:
    """(dnsrecord_pk, type, content, fqdn) of every record; ``fqdn`` is lower-cased, NULL when incomplete."""
    return inv.dns_records.select("dnsrecord_pk", "type", "content", _record_fqdn(F.col("name"), F.col("zone_name")).alias("fqdn"))


def aliases(recs: DataFrame) -> DataFrame:
    """The alias records among ``recs`` with the name each points at as ``target``."""
    return recs.filter(F.col("type") == "CNAME").withColumn("target", F.regexp_replace(F.lower("content"), r"\.$", ""))


def alias_links(cnames: DataFrame) -> DataFrame:
    """(src, dst): an alias's own name and its target."""
    return cnames.filter(F.col("fqdn").isNotNull()).select(F.col("fqdn").alias("src"), F.col("target").alias("dst")).distinct()


def alias_reach(cnames: DataFrame, edges: DataFrame) -> DataFrame:
    """(start, node, d): the names that each alias target leads to, itself included, and the fewest links to them.

    Known ways are joined end to end, which doubles the distance covered each
    round, until no longer way is found. Each round is written as a table, so
    the plan stays one join deep.
    """
    starts = cnames.select(F.col("target").alias("start")).distinct()
    steps = starts.join(edges, F.col("start") == F.col("src")).select("start", F.col("dst").alias("node"), F.lit(1).alias("d"))
    known = starts.select("start", F.col("start").alias("node"), F.lit(0).alias("d")).unionByName(steps)
    reach = materialize(known.groupBy("start", "node").agg(F.min("d").alias("d")), "alias-reach")
    length = 1
    while not reach.filter(F.col("d") == length).isEmpty():
        # every name further away has one at exactly `length` on its way, which is an alias target itself
        onward = reach.filter("d > 0").select(F.col("start").alias("via"), F.col("node").alias("end"), F.col("d").alias("more"))
        longer = reach.filter(F.col("d") == length).join(onward, F.col("node") == F.col("via"))
        longer = longer.select("start", F.col("end").alias("node"), (F.col("d") + F.col("more")).alias("d"))
        reach = materialize(reach.unionByName(longer).groupBy("start", "node").agg(F.min("d").alias("d")), "alias-reach")
        length *= 2
    return reach


def cname_resolution(inv: Inventory) -> DataFrame:
    """Follow every alias record to the addresses it reaches; flag loops and dangling aliases.

    Names form a graph with an edge from an alias's own name to its target. A
    name lies on a cycle when an edge leads back into it from a name it reaches.
    """
    recs = named_records(inv)
    cnames = aliases(recs)
    edges = alias_links(cnames)
    reach = alias_reach(cnames, edges)
    # A name is on a cycle when some name it reaches has an edge back to it.
    # Every name on a cycle is some alias's target (its predecessor on the
    # cycle points at it), hence a walk start, so this finds all of them.
    on_cycle = (
        reach.join(edges, (F.col("node") == F.col("src")) & (F.col("dst") == F.col("start")))
        .select(F.col("start").alias("node"))
        .distinct()
    )
    loops = reach.join(on_cycle, "node").select("start").distinct()
    addresses = recs.filter(F.col("type").isin(*ADDRESS_TYPES) & F.col("fqdn").isNotNull()).select(
        F.col("fqdn").alias("node"), F.col("content").alias("address")
    )
    resolved = (
        reach.join(addresses, "node")
        .groupBy("start")
        .agg(sorted_distinct_list(F.col("address")).alias("addresses"), (F.min("d") + 1).alias("hops"))
    )
    return (
        cnames.select("dnsrecord_pk", "fqdn", F.col("target").alias("start"))
        .join(resolved, "start", "left")
        .join(loops.withColumn("_loop", F.lit(True)), "start", "left")
        .select(
            "dnsrecord_pk",
            "fqdn",
            F.when(F.col("addresses").isNotNull(), "resolved")
            .when(F.col("_loop"), "loop")
            .otherwise("dangling")
            .alias("status"),
            F.col("hops").cast("long").alias("hops"),
            "addresses",
        )
    )


def building_outage_names(inv: Inventory) -> DataFrame:
    """Per building, the DNS names that only its devices answer.

    An address on devices in several buildings settles every name that reaches
    it, so buildings are first summed up per address; single devices are looked
    at only for the names that are left.
    """
    recs = named_records(inv)
    cnames = aliases(recs)
    reached = alias_reach(cnames, alias_links(cnames))
    direct = recs.filter(F.col("type").isin(*ADDRESS_TYPES) & F.col("fqdn").isNotNull()).select("fqdn", F.col("content").alias("host")).distinct()
    through = cnames.filter(F.col("fqdn").isNotNull()).select(F.col("fqdn").alias("alias"), F.col("target").alias("start")).distinct()
    through = through.join(reached, "start").join(direct, F.col("node") == F.col("fqdn")).select(F.col("alias").alias("fqdn"), "host")
    answers = direct.unionByName(through).distinct()

    buildings = inv.locations_of("building").select(F.col("location_pk").alias("building_pk"), F.col("name").alias("building_name"))
    places = inv.devices.select("device_pk", "calculated_building_fk").join(buildings, F.col("calculated_building_fk") == F.col("building_pk"), "left")
    bound = _hosts(inv.ip_addresses).filter(~is_loopback(F.col("host"))).select("host", F.col("device_fk").alias("device_pk")).distinct()
    bound = bound.join(places.select("device_pk", "building_pk"), "device_pk")

    by_host = bound.groupBy("host").agg(
        F.min("building_pk").alias("low"), F.max("building_pk").alias("high"), F.max(F.col("building_pk").isNull()).alias("unknown")
    )
    by_name = answers.join(by_host, "host").groupBy("fqdn").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max("unknown").alias("unknown"))
    alone = by_name.filter("low = high and not unknown").select("fqdn", F.col("low").alias("building_pk"))
    devices = answers.join(alone, "fqdn").join(bound.select("host", "device_pk"), "host").select("building_pk", "fqdn", "device_pk").distinct()
    counted = devices.groupBy("building_pk", "fqdn").agg(F.count(F.lit(1)).alias("devices"))
    return counted.join(buildings, "building_pk").select("building_pk", "building_name", "fqdn", "devices")


__all__ = [
    "LIST_SEP",
    "building_outage_names",
    "approx_distinct_hosts_by_zone",
    "cname_resolution",
    "containment_candidates",
    "devices_without_dns",
    "distinct_per_key",
    "dns_exact_matches",
    "dns_stale_address_records",
    "dns_zone_summary",
    "ip_conflicts",
    "ip_dns_pairs",
    "ip_dns_records",
    "ip_subnet_usage",
    "spf_authorized_devices",
    "spf_policy_coverage",
]
