"""Data-quality audits: duplicates, stale records, unresolved locations, orphans, identity clusters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.functions import days_between, host_part, is_loopback, stripped
from assetlens.functions.work import materialize
from assetlens.sources.inventory import Inventory

STALE_AS_OF = dt.datetime(2026, 12, 31, 0, 0, 0)
STALE_DAYS = 180


def _shared_by_devices(keyed: DataFrame, key: str) -> DataFrame:
    return (
        keyed.filter(F.col(key).isNotNull() & (F.col(key) != ""))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("devices"), F.array_sort(F.collect_list("device_pk")).alias("device_pks"))
        .filter(F.col("devices") >= 2)
    )


def serial_key(serial):
    """Serial number compared without surrounding white space and case."""
    return F.upper(stripped(serial))


def duplicate_serials(inv: Inventory) -> DataFrame:
    """Serial numbers held by two or more devices, ignoring case and surrounding blanks."""
    keyed = inv.devices.select("device_pk", serial_key(F.col("serial_no")).alias("serial"))
    return _shared_by_devices(keyed, "serial")


def duplicate_device_names(inv: Inventory) -> DataFrame:
    """Device names used by two or more devices, ignoring case and surrounding blanks."""
    keyed = inv.devices.select("device_pk", F.lower(stripped(F.col("name"))).alias("name_key"))
    return _shared_by_devices(keyed, "name_key")


def stale_devices(inv: Inventory, as_of: dt.datetime = STALE_AS_OF, days: int = STALE_DAYS) -> DataFrame:
    """Devices never discovered or not discovered in the ``days`` before ``as_of``."""
    ref = F.lit(as_of).cast("timestamp_ntz")
    cutoff = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    return inv.devices.filter(F.col("last_edited").isNull() | (F.col("last_edited") < cutoff)).select(
        "device_pk", "name", "last_edited", days_between(F.col("last_edited"), ref).alias("days_since")
    )


def _location_keys(inv: Inventory, kind: str, alias: str) -> DataFrame:
    return inv.locations_of(kind).select(F.col("location_pk").alias(alias), F.lit(True).alias(f"{alias}_hit"))


def devices_missing_location(inv: Inventory) -> DataFrame:
    """Devices whose building, room or rack key does not resolve to a location of that kind."""
    d = (
        inv.devices.select("device_pk", "calculated_building_fk", "calculated_room_fk", "calculated_rack_fk")
        .join(_location_keys(inv, "building", "_b"), F.col("calculated_building_fk") == F.col("_b"), "left")
        .join(_location_keys(inv, "room", "_r"), F.col("calculated_room_fk") == F.col("_r"), "left")
        .join(_location_keys(inv, "rack", "_k"), F.col("calculated_rack_fk") == F.col("_k"), "left")
        .select(
            "device_pk",
            F.coalesce(F.col("_b_hit"), F.lit(False)).alias("building_ok"),
            F.coalesce(F.col("_r_hit"), F.lit(False)).alias("room_ok"),
            F.coalesce(F.col("_k_hit"), F.lit(False)).alias("rack_ok"),
        )
    )
    return d.filter(~(F.col("building_ok") & F.col("room_ok") & F.col("rack_ok")))


def location_rollup(inv: Inventory) -> DataFrame:
    """Room and building derived through the rack's parent links, checked against the device's keys."""
    racks = inv.locations_of("rack").select(F.col("location_pk").alias("rack_pk"), F.col("parent_fk").alias("_rp"))
    rooms = inv.locations_of("room").select(F.col("location_pk").alias("_room"), F.col("parent_fk").alias("_bp"))
    buildings = inv.locations_of("building").select(F.col("location_pk").alias("_bld"))
    return (
        inv.devices.select("device_pk", "calculated_rack_fk", "calculated_room_fk", "calculated_building_fk")
        .join(racks, F.col("calculated_rack_fk") == F.col("rack_pk"))
        .join(rooms, F.col("_rp") == F.col("_room"), "left")
        .join(buildings, F.col("_bp") == F.col("_bld"), "left")
        .select(
            "device_pk", "rack_pk",
            F.col("_room").alias("derived_room_pk"),
            F.col("_bld").alias("derived_building_pk"),
            (F.col("_room") == F.col("calculated_room_fk")).alias("room_agrees"),
            (F.col("_bld") == F.col("calculated_building_fk")).alias("building_agrees"),
        )
    )


def orphan_references(inv: Inventory) -> DataFrame:
    """Per foreign key: rows checked, rows pointing at no parent row and distinct such keys."""
    d, comp = inv.devices, inv.raw_components
    device_keys = d.select("device_pk")
    rooms = inv.locations_of("room").select("location_pk")
    refs = [
        ("devices.os_fk", "operating_systems", d.select(F.col("os_fk").alias("k")), inv.operating_systems.select("os_pk")),
        ("devices.hardware_fk", "models (class hardware)", d.select(F.col("hardware_fk").alias("k")), inv.models_of("hardware").select("model_pk")),
        ("devices.storage_room_fk", "locations (kind room)", d.select(F.col("storage_room_fk").alias("k")), rooms),
        ("devices.calculated_room_fk", "locations (kind room)", d.select(F.col("calculated_room_fk").alias("k")), rooms),
        ("devices.calculated_rack_fk", "locations (kind rack)", d.select(F.col("calculated_rack_fk").alias("k")), inv.locations_of("rack").select("location_pk")),
        ("devices.calculated_building_fk", "locations (kind building)", d.select(F.col("calculated_building_fk").alias("k")), inv.locations_of("building").select("location_pk")),
        ("models.vendor_fk", "vendor_catalog", inv.models.select(F.col("vendor_fk").alias("k")), inv.vendors.select("vendor_pk")),
        ("operating_systems.vendor_fk", "vendor_catalog", inv.operating_systems.select(F.col("vendor_fk").alias("k")), inv.vendors.select("vendor_pk")),
        ("cloud_instances.vendor_fk", "vendor_catalog", inv.cloud_instances.select(F.col("vendor_fk").alias("k")), inv.vendors.select("vendor_pk")),
        ("mountpoints.device_fk", "devices", inv.mountpoints.select(F.col("device_fk").alias("k")), device_keys),
        ("ip_addresses.device_fk", "devices", inv.ip_addresses.select(F.col("device_fk").alias("k")), device_keys),
        ("components.device_fk", "devices", comp.select(F.col("device_fk").alias("k")), device_keys),
        ("cloud_instances.device_fk", "devices", inv.cloud_instances.select(F.col("device_fk").alias("k")), device_keys),
        ("device_resources.device_fk", "devices", inv.device_resources.select(F.col("device_fk").alias("k")), device_keys),
        ("purchase_orders.line_items.device_fks", "devices", inv.line_item_devices.select(F.col("device_fk").alias("k")), device_keys),
        ("components.model_fk", "models (class part)", comp.select(F.col("model_fk").alias("k")), inv.models_of("part").select("model_pk")),
        ("locations.parent_fk", "locations", inv.locations.select(F.col("parent_fk").alias("k")), inv.locations.select("location_pk")),
        ("dns_records.dnszone_fk", "zones", inv.dns_records.select(F.col("dnszone_fk").alias("k")), inv.dns_zones.select("dnszone_pk")),
    ]
    parts = []
    for child, parent, keys, parent_keys in refs:
        pk = parent_keys.select(F.col(parent_keys.columns[0]).alias("k")).distinct().withColumn("_hit", F.lit(True))
        checked = keys.filter(F.col("k").isNotNull()).join(pk, "k", "left")
        parts.append(
            checked.agg(
                F.count(F.lit(1)).alias("checked"),
                F.count_if(F.col("_hit").isNull()).alias("orphans"),
                F.countDistinct(F.when(F.col("_hit").isNull(), F.col("k"))).alias("orphan_keys"),
            ).select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "checked", "orphans", "orphan_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def identity_links(inv: Inventory) -> DataFrame:
    """Undirected device links as a star per shared identity: (device, smallest device of the group).

    A serial or host shared by n devices yields n - 1 links to its smallest
    device instead of n^2 pairs, so a host on a third of all devices costs a
    third of the devices, not its square.
    """
    serials = inv.devices.select(
        F.col("device_pk").alias("v"), F.concat(F.lit("s:"), serial_key(F.col("serial_no"))).alias("key")
    ).filter(F.col("key") != "s:")
    hosts = (
        inv.ip_addresses.filter(F.col("device_fk").isNotNull())
        .select(F.col("device_fk").alias("v"), host_part(F.col("ip_address")).alias("h"))
        .filter(~is_loopback(F.col("h")))
        .select("v", F.concat(F.lit("h:"), F.col("h")).alias("key"))
    )
    memberships = serials.filter(F.col("key").isNotNull()).unionByName(hosts).distinct()
    hub = memberships.groupBy("key").agg(F.min("v").alias("hub"), F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    return memberships.join(hub.select("key", "hub"), "key").filter(F.col("v") != F.col("hub")).select("v", F.col("hub").alias("u")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(v, label): smallest vertex of each vertex's component, for vertices with an edge.

    Min-label propagation with pointer jumping: each round every vertex takes
    the smallest label among itself and its neighbours, passes it on to the
    vertex it was labelled with, then takes the label of its label, until no
    label changes. Rounds grow with the logarithm of component
    diameter in practice. Each round is written as a table, so lineage stays
    one round deep and the next round is planned by the table's true size.
    """
    # both directions from one pass over the edges, which may be costly to compute
    back = F.struct(F.col("u").alias("v"), F.col("v").alias("u"))
    und = edges.select(F.inline(F.array(F.struct("v", "u"), back))).distinct()
    und = materialize(und, "component-edges")
    labels = materialize(und.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("label")), "component-labels")

    def label_sum(df: DataFrame):
        return df.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]

    # Labels only ever decrease, so a round changed something exactly when
    # the sum of labels fell; that check reads the table, with no join.
    before, settled = label_sum(labels), False
    while before is not None and not settled:
        neighbour_min = und.join(labels.select(F.col("v").alias("u"), F.col("label").alias("nl")), "u").groupBy("v").agg(
            F.min("nl").alias("nl")
        )
        # what a vertex learns also goes to the vertex it is labelled with, so whole groups join in one round
        learnt = F.least("label", F.coalesce("nl", "label")).alias("learnt")
        heard = F.array(F.struct("v", learnt), F.struct(F.col("label").alias("v"), learnt))
        step = labels.join(neighbour_min, "v", "left").select(F.inline(heard)).groupBy("v").agg(F.min("learnt").alias("label"))
        jumped = step.join(
            step.select(F.col("v").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("v", F.least("label", F.coalesce("ll", "label")).alias("label"))
        labels = materialize(jumped, "component-labels")
        after = label_sum(labels)
        before, settled = after, after == before
    return labels


def device_identity_clusters(inv: Inventory) -> DataFrame:
    """Devices linked by a shared serial or host, grouped into connected clusters."""
    labels = connected_components(identity_links(inv))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("device_pk"), F.col("label").alias("cluster_id"), "cluster_size"
    )
