"""Fuzzy duplicate devices: pairs of records that probably describe the same machine.

Records come from the inventory and from a second discovery source that is not
merged yet. Two of them are a pair when they agree on at least two of three
facts: the name, give or take one character; the serial number without padding;
a host address. One fact alone is not enough, since names, serials and service
addresses are reused.

No join runs on a single fact. Each record is filed under every combination of
two of its facts, so an address on a third of all devices only brings records
together that also share a name or a serial. A name is filed as it is and once
without each of its characters: names that differ by one character always share
one of these spellings.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.functions import host_part, is_loopback, stripped
from assetlens.functions import files
from assetlens.functions.work import materialize
from assetlens.operators.quality import connected_components
from assetlens.sources.inventory import Inventory
from assetlens.sources.jobs import write_table

#: An address that a service gives to many devices; it says nothing about a machine.
SERVICE_ADDRESS = "192.0.2.10"


def name_key(name: Column) -> Column:
    """Lower-case name without domain and surrounding white space; NULL when empty."""
    key = F.lower(stripped(F.substring_index(name, ".", 1)))
    return F.when(key != "", key)


def serial_key(serial: Column) -> Column:
    """Upper-case serial without surrounding white space and leading zeros; NULL when empty."""
    key = F.upper(F.regexp_replace(stripped(serial), "^0+", ""))
    return F.when(key != "", key)


def machine_records(inv: Inventory, staged: DataFrame) -> DataFrame:
    """(device_pk, name, serial, hosts) of every record of both sources, in comparable form."""
    def telling(host: Column) -> Column:
        return (host != "") & ~is_loopback(host) & (host != SERVICE_ADDRESS)

    bound = inv.ip_addresses.select("device_fk", host_part(F.col("ip_address")).alias("host")).filter(telling(F.col("host")))
    bound = bound.groupBy("device_fk").agg(F.collect_set("host").alias("hosts"))
    known = inv.devices.join(bound, F.col("device_pk") == F.col("device_fk"), "left").select("device_pk", "name", "serial_no", "hosts")
    hosts = F.array_distinct(F.filter(F.transform("addresses", host_part), telling))
    records = known.unionByName(staged.select("device_pk", "name", "serial_no", hosts.alias("hosts")))
    return records.select(
        "device_pk", name_key(F.col("name")).alias("name"), serial_key(F.col("serial_no")).alias("serial"),
        F.coalesce("hosts", F.array().cast("array<string>")).alias("hosts"),
    )


def _spellings(name: Column) -> Column:
    """The name, and the name without each of its characters; none for a missing name."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, 1, i - 1), F.substring(name, i + 1, F.length(name))))
    return F.when(name.isNotNull(), F.array_distinct(F.concat(F.array(name), shorter))).otherwise(F.array().cast("array<string>"))


def device_fuzzy_duplicates(inv: Inventory, staged: DataFrame) -> DataFrame:
    """One row per pair of records that agree on two facts, with the facts they agree on."""
    records = machine_records(inv, staged)
    serials = F.filter(F.array("serial"), lambda s: s.isNotNull())

    def filed(kind: str, left: Column, right: Column) -> Column:
        return F.flatten(F.transform(left, lambda a: F.transform(right, lambda b: F.xxhash64(F.lit(kind), a, b))))

    names = _spellings(F.col("name"))
    keys = F.concat(filed("name serial", names, serials), filed("name host", names, F.col("hosts")), filed("serial host", serials, F.col("hosts")))
    entries = records.select("device_pk", F.explode(F.array_distinct(keys)).alias("key"))
    met = entries.withColumnRenamed("device_pk", "device_a").join(entries.withColumnRenamed("device_pk", "device_b"), "key")
    pairs = met.filter("device_a < device_b").select("device_a", "device_b").distinct()

    def side(letter: str) -> DataFrame:
        return records.select(*(F.col(c).alias(f"{c}_{letter}") for c in records.columns)).withColumnRenamed(f"device_pk_{letter}", f"device_{letter}")

    compared = pairs.join(side("a"), "device_a").join(side("b"), "device_b").select(
        "device_a", "device_b",
        F.coalesce(F.levenshtein("name_a", "name_b") <= 1, F.lit(False)).alias("same_name"),
        F.coalesce(F.col("serial_a") == F.col("serial_b"), F.lit(False)).alias("same_serial"),
        F.size(F.array_intersect("hosts_a", "hosts_b")).cast("long").alias("shared_hosts"),
    )
    return compared.filter("int(same_name) + int(same_serial) + int(shared_hosts > 0) >= 2")


class MergedInventory(NamedTuple):
    """``devices``: known and new machines; ``set_aside``: staged records that several devices could be."""

    devices: DataFrame
    set_aside: DataFrame


def merge_staged_devices(inv: Inventory, staged: DataFrame, target: str) -> MergedInventory:
    """Merge the records of the second source into the inventory and write both results as tables under ``target``.

    Records that are duplicates of each other, directly or through others, form
    a group. Its staged records complete the group's device, or form a new
    machine where it has none; where it has several, they are set aside. A
    known device keeps its own name and serial number and takes missing ones
    from the staged record discovered last.

    Both tables are written as new versions from the given records, so merging
    the same records again leaves their rows as they are.
    """
    pairs = device_fuzzy_duplicates(inv, staged).select(F.col("device_a").alias("v"), F.col("device_b").alias("u"))
    groups = connected_components(pairs).select(F.col("v").alias("device_pk"), F.col("label").alias("group"))
    known = inv.devices.select("device_pk")
    of_group = known.join(groups, "device_pk").groupBy("group").agg(F.count(F.lit(1)).alias("devices"), F.min("device_pk").alias("device"))
    grouped = staged.join(groups, "device_pk", "left").withColumn("group", F.coalesce("group", "device_pk"))
    first = grouped.groupBy("group").agg(F.min("device_pk").alias("first"))
    grouped = materialize(grouped.join(of_group, "group", "left").join(first, "group"), "staged-groups")

    merged = grouped.filter("devices is null or devices = 1").withColumn("machine", F.coalesce("device", "first"))

    def latest(column: str) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.struct("discovered_at", "device_pk"))).alias(f"staged_{column}")

    added = merged.groupBy("machine").agg(latest("name"), latest("serial_no"), F.count(F.lit(1)).alias("staged_records"))
    listed = merged.select(F.col("machine").alias("host_of"), F.explode("addresses").alias("address")).filter("address is not null")
    bound = inv.ip_addresses.filter("device_fk is not null").select(F.col("device_fk").alias("host_of"), F.col("ip_address").alias("address"))
    hosts = bound.unionByName(listed).groupBy("host_of").agg(F.array_sort(F.collect_set(host_part(F.col("address")))).alias("hosts"))
    # every known device, and every machine that staged records stand for
    machines = inv.devices.select("device_pk", "name", "serial_no").join(added, F.col("device_pk") == F.col("machine"), "full")
    machines = machines.withColumn("device_pk", F.coalesce("device_pk", "machine")).join(hosts, F.col("device_pk") == F.col("host_of"), "left")
    devices = machines.select(
        "device_pk", F.coalesce("name", "staged_name").alias("name"), F.coalesce("serial_no", "staged_serial_no").alias("serial_no"),
        F.coalesce("hosts", F.array().cast("array<string>")).alias("hosts"), F.coalesce("staged_records", F.lit(0)).alias("staged_records"),
    )
    aside = grouped.filter("devices > 1").select(*staged.columns)
    return MergedInventory(write_table(devices, files.join(target, "devices")), write_table(aside, files.join(target, "set_aside")))
