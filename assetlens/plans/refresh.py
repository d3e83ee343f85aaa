"""Keeping a stored all-devices report current, and comparing report snapshots.

Incremental refresh: every device gets a fingerprint of all inputs its
report rows depend on (its own row, the lookups its keys name, its
components, mounts, bridge rows, addresses and the DNS records they match,
cloud instances and purchase lines). Fingerprints are sums of 64-bit row
hashes, so they aggregate map-side and do not depend on row order. A refresh
recomputes the report only for devices whose fingerprint changed (or that
appeared or disappeared), over an inventory narrowed to those devices' rows,
and keeps the stored rows of every other device.

The store holds numbered versions, each with the report and the
fingerprints; a version counts only once its commit marker is written, so a
refresh stopped half-way leaves the last committed version as it was and the
next run simply writes a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions import files
from assetlens.functions.work import materialize
from assetlens.operators.network import bound_host_hashes
from assetlens.plans.report import REPORT_HEADERS, unsorted_report
from assetlens.sources import jobs
from assetlens.sources.inventory import Inventory

_HASH_SUM = "decimal(38,0)"


def _row_hash(df: DataFrame, prefix: str) -> Column:
    """A hash of a whole row. As JSON with its NULLs, a value that moves to an empty neighbour changes it."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return F.xxhash64(F.lit(prefix), F.to_json(row, {"ignoreNullFields": "false"}))


def _contributions(inv: Inventory) -> DataFrame:
    """(device_pk, h): one hash per input row a device's report rows depend on."""
    d = inv.devices
    parts = [d.select("device_pk", _row_hash(d, "device").alias("h"))]

    def lookup(key: str, table: DataFrame, pk: str, tag: str) -> None:
        hashed = table.select(F.col(pk).alias("_pk"), _row_hash(table, tag).alias("h"))
        parts.append(d.select("device_pk", F.col(key).alias("_pk")).join(hashed, "_pk").select("device_pk", "h"))

    oses = inv.operating_systems.join(
        inv.vendors.select(F.col("vendor_pk").alias("vendor_fk"), F.col("name").alias("_vendor")), "vendor_fk", "left"
    )
    hardware = inv.models_of("hardware").join(
        inv.vendors.select(F.col("vendor_pk").alias("vendor_fk"), F.col("name").alias("_vendor")), "vendor_fk", "left"
    )
    lookup("os_fk", oses, "os_pk", "os")
    lookup("hardware_fk", hardware, "model_pk", "hardware")
    for key in ("storage_room_fk", "calculated_room_fk", "calculated_rack_fk", "calculated_building_fk"):
        lookup(key, inv.locations, "location_pk", key)

    def child(df: DataFrame, key: str, tag: str) -> None:
        parts.append(df.filter(F.col(key).isNotNull()).select(F.col(key).alias("device_pk"), _row_hash(df, tag).alias("h")))

    child(inv.components, "device_fk", "component")
    part_models = inv.models_of("part").join(
        inv.vendors.select(F.col("vendor_pk").alias("vendor_fk"), F.col("name").alias("_vendor")), "vendor_fk", "left"
    ).select(F.col("model_pk").alias("model_fk"), F.col("name").alias("_model"), "_vendor")
    child(inv.components_of("part").select("device_fk", "model_fk").join(part_models, "model_fk"), "device_fk", "part")
    child(inv.mounts, "device_fk", "mount")
    # Hashed before the join, which then moves two numbers per mount.
    shown = inv.mounts.drop("device_fk", "last_edited")
    child(inv.mount_bridge.join(shown.select("mountpoint_pk", _row_hash(shown, "").alias("_mount")), "mountpoint_pk"), "device_fk", "bridged")
    child(inv.ip_addresses, "device_fk", "ip")
    child(bound_host_hashes(inv), "device_fk", "dns")
    clouds = inv.cloud_instances.join(
        inv.vendors.select(F.col("vendor_pk").alias("vendor_fk"), F.col("name").alias("_vendor")), "vendor_fk", "left"
    )
    child(clouds, "device_fk", "cloud")
    links = inv.line_item_devices.join(inv.line_items.drop("device_fks", "purchase_pk"), "purchaselineitem_pk")
    child(links, "device_fk", "purchase")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def device_fingerprints(inv: Inventory) -> DataFrame:
    """(device_pk, fingerprint) for every device_pk of the devices table."""
    sums = _contributions(inv).groupBy("device_pk").agg(
        F.concat_ws(":", F.sum(F.col("h").cast(_HASH_SUM)).cast("string"), F.count(F.lit(1)).cast("string")).alias(
            "fingerprint"
        )
    )
    return inv.devices.select("device_pk").join(sums, "device_pk", "left")


def narrowed_inventory(inv: Inventory, keep: DataFrame) -> Inventory:
    """The inventory with device-keyed rows cut to the devices in ``keep`` (column device_pk).

    Components and bridge rows are cut after their repeats are gone. A mount
    can belong to one device and be bridged to another: the current mounts
    stay whole, and counts and bridge joins take those of the kept devices.
    Lookup tables and DNS records stay whole.
    """
    t = dict(inv.tables)
    dev = keep.select(F.col("device_pk").alias("device_fk")).distinct()
    t["devices"] = inv.devices.join(keep.select("device_pk").distinct(), "device_pk", "left_semi")
    for name in ("ip_addresses", "cloud_instances"):
        t[name] = inv.tables[name].join(dev, "device_fk", "left_semi")
    cut = {name: getattr(inv, name).join(dev, "device_fk", "left_semi") for name in ("components", "mount_bridge")}
    return Inventory(t).with_relations({"mounts": inv.mounts, **cut}, only_devices=dev)


def last_committed(spark: SparkSession, store: str) -> str | None:
    """Folder of the newest committed version of the store, or None."""
    return jobs.current_version(spark, store)


def _stored_names(df: DataFrame) -> DataFrame:
    # Parquet column names cannot hold some characters of the report headers.
    return df.toDF(*[f"c{i:02d}" for i in range(len(df.columns))])


def _report_names(df: DataFrame) -> DataFrame:
    return df.toDF(*REPORT_HEADERS)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report stored in a version folder, with its headers, sorted like the report."""
    rows = _report_names(spark.read.parquet(files.join(folder, "report")))
    return rows.orderBy(F.col("Device_Name").asc_nulls_last(), F.col("device_pk").asc())


def refresh_report(spark: SparkSession, inv: Inventory, store: str) -> tuple[DataFrame, int]:
    """Bring the stored report up to date with ``inv``; returns (report, devices recomputed)."""
    # Fingerprints and report read the same relations.
    inv = inv.shared()
    # Fingerprints feed both the change test and the stored version: compute them once.
    fps = materialize(device_fingerprints(inv), "fingerprints")
    previous = last_committed(spark, store)
    target = jobs.new_version(spark, store)
    if previous is None:
        changed = fps.select("device_pk")
        rows = unsorted_report(inv)
    else:
        old = spark.read.parquet(files.join(previous, "fingerprints")).withColumnRenamed("fingerprint", "_old")
        changed = (
            fps.join(old, "device_pk", "full")
            .filter(~F.col("fingerprint").eqNullSafe(F.col("_old")))
            .select("device_pk")
        )
        changed = materialize(changed, "changed-devices")
        kept = _report_names(spark.read.parquet(files.join(previous, "report"))).join(
            changed, "device_pk", "left_anti"
        )
        fresh = unsorted_report(narrowed_inventory(inv, changed))
        rows = kept.unionByName(fresh)
    n_changed = changed.count()
    _stored_names(rows).write.mode("errorifexists").parquet(files.join(target, "report"), compression="zstd")
    fps.write.mode("errorifexists").parquet(files.join(target, "fingerprints"))
    jobs.commit_version(spark, target, f"{n_changed}\n")
    return read_report(spark, target), n_changed


def report_snapshot_diff(before: DataFrame, after: DataFrame, key: str = "device_pk") -> DataFrame:
    """Devices whose report rows differ between two snapshots of the same columns.

    One aggregation per side computes, per device, the row count, a hash sum
    over whole rows and a hash sum per column; a full outer join on the
    device then names the status ('appeared', 'disappeared', 'changed') and
    the columns whose values differ. Unchanged devices are left out.
    """
    cols = [c for c in before.columns if c != key]

    def summarise(df: DataFrame, side: str) -> DataFrame:
        aggs = [
            F.count(F.lit(1)).alias(f"{side}_rows"),
            F.sum(_row_hash(df.select(*[f"`{c}`" for c in before.columns]), "").cast(_HASH_SUM)).alias(f"{side}_all"),
        ]
        aggs += [F.sum(F.xxhash64(F.col(f"`{c}`")).cast(_HASH_SUM)).alias(f"{side}_{i}") for i, c in enumerate(cols)]
        return df.groupBy(key).agg(*aggs)

    b, a = summarise(before, "b"), summarise(after, "a")
    joined = b.join(a, key, "full")
    changed_cols = F.array_compact(F.array(*[
        F.when(~F.col(f"b_{i}").eqNullSafe(F.col(f"a_{i}")), F.lit(c)) for i, c in enumerate(cols)
    ]))
    status = (
        F.when(F.col("b_rows").isNull(), "appeared")
        .when(F.col("a_rows").isNull(), "disappeared")
        .when(~F.col("b_all").eqNullSafe(F.col("a_all")) | (F.col("b_rows") != F.col("a_rows")), "changed")
    )
    return joined.select(
        key,
        status.alias("status"),
        F.coalesce(F.col("b_rows"), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.col("a_rows"), F.lit(0)).cast("long").alias("rows_after"),
        F.when(status == "changed", changed_cols).alias("changed_columns"),
    ).filter(F.col("status").isNotNull())
