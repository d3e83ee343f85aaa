"""Fleet-wide censuses: operating systems, hardware, racks, compute, CPUs and software."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlens.functions.work import materialize
from assetlens.operators.enrich import CPU_TYPE_ID, hyperthreaded, ram_mb, total_cores
from assetlens.operators.network import distinct_per_key
from assetlens.sources.inventory import Inventory

EOL_AS_OF = dt.date(2026, 7, 1)


def _lifecycle_matches(inv: Inventory) -> DataFrame:
    """(device_pk, os_fk, os_version, eol, eos) for each device's exact lifecycle entries."""
    life = inv.lifecycle.select(F.col("os_pk").alias("os_fk"), F.col("version").alias("os_version"), "eol", "eos")
    return inv.devices.select("device_pk", "os_fk", "os_version").join(life, ["os_fk", "os_version"])


def os_eol_exposure(inv: Inventory, as_of: dt.date = EOL_AS_OF) -> DataFrame:
    """Per (OS, version) in use with lifecycle data: devices and whether support has ended."""
    day = F.lit(as_of)
    names = inv.operating_systems.select(F.col("os_pk").alias("os_fk"), F.col("name").alias("os_name"))
    return (
        _lifecycle_matches(inv)
        .groupBy("os_fk", "os_version")
        .agg(F.countDistinct("device_pk").alias("devices"), F.min("eol").alias("eol"), F.min("eos").alias("eos"))
        .join(names, "os_fk", "left")
        .select(
            "os_fk", "os_version", "os_name", "devices", "eol", "eos",
            (F.col("eol") < day).alias("past_eol"), (F.col("eos") < day).alias("past_eos"),
        )
    )


def os_version_census(inv: Inventory) -> DataFrame:
    """Devices per (os_fk, os_version), in service, and whether lifecycle data exists."""
    known = inv.lifecycle.select(
        F.col("os_pk").alias("_os"), F.col("version").alias("_ver")
    ).distinct().withColumn("_known", F.lit(True))
    counts = inv.devices.groupBy("os_fk", "os_version").agg(
        F.count(F.lit(1)).alias("devices"), F.count_if(F.col("in_service")).alias("in_service")
    )
    return counts.join(
        known, (F.col("os_fk") == F.col("_os")) & (F.col("os_version") == F.col("_ver")), "left"
    ).select(
        "os_fk", "os_version", "devices", "in_service",
        F.coalesce(F.col("_known"), F.lit(False)).alias("lifecycle_known"),
    )


def hardware_census(inv: Inventory) -> DataFrame:
    """Devices and rack units per hardware model; unknown models form one group."""
    hw = inv.models_of("hardware").select(
        F.col("model_pk"), F.col("name").alias("hardware_model"), "size_ru", F.col("vendor_fk").alias("_v")
    )
    vendors = inv.vendors.select(F.col("vendor_pk").alias("_vpk"), F.col("name").alias("manufacturer"))
    per_model = inv.devices.groupBy("hardware_fk").agg(F.count(F.lit(1)).alias("n"))
    joined = per_model.join(hw, F.col("hardware_fk") == F.col("model_pk"), "left")
    return (
        joined.groupBy("model_pk", "hardware_model", "size_ru", "_v")
        .agg(F.sum("n").cast("long").alias("devices"))
        .join(vendors, F.col("_v") == F.col("_vpk"), "left")
        .select(
            "model_pk", "hardware_model", "manufacturer", "devices",
            (F.col("devices") * F.col("size_ru")).alias("rack_units"),
        )
    )


def rack_unit_usage(inv: Inventory) -> DataFrame:
    """Per rack with devices: room, device count, rack units used and unsized devices."""
    racks = inv.locations_of("rack").select(
        F.col("location_pk").alias("rack_pk"), F.col("name").alias("rack_name"), "row_name",
        F.col("parent_fk").alias("_parent"),
    )
    rooms = inv.locations_of("room").select(F.col("location_pk").alias("_room_pk"), F.col("name").alias("room_name"))
    hw = inv.models_of("hardware").select(F.col("model_pk").alias("_hw"), "size_ru")
    devs = inv.devices.select("calculated_rack_fk", "hardware_fk").join(
        hw, F.col("hardware_fk") == F.col("_hw"), "left"
    )
    per_rack = devs.groupBy("calculated_rack_fk").agg(
        F.count(F.lit(1)).alias("devices"),
        F.coalesce(F.sum("size_ru"), F.lit(0.0)).alias("rack_units"),
        F.count_if(F.col("size_ru").isNull()).alias("unsized"),
    )
    return (
        per_rack.join(racks, F.col("calculated_rack_fk") == F.col("rack_pk"))
        .join(rooms, F.col("_parent") == F.col("_room_pk"), "left")
        .select("rack_pk", "rack_name", "row_name", "room_name", "devices", "rack_units", "unsized")
    )


def compute_by_service_level(inv: Inventory) -> DataFrame:
    """Per service level: devices, total cores, total RAM (MB) and hyperthreaded devices."""
    d = inv.devices
    return d.groupBy("service_level").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum(total_cores(F.col("total_cpus"), F.col("core_per_cpu"))).cast("long").alias("total_cores"),
        F.sum(ram_mb(F.col("ram"), F.col("ram_size_type"))).cast("double").alias("ram_mb"),
        F.count_if(hyperthreaded(F.col("threads_per_core")) == "YES").alias("hyperthreaded"),
    )


def cpu_model_census(inv: Inventory) -> DataFrame:
    """Per CPU model name: devices and CPU parts."""
    cpus = inv.models_of("part").filter(
        (F.col("type_id") == CPU_TYPE_ID) & F.col("name").isNotNull()
    ).select(F.col("model_pk"), F.col("name").alias("cpu_model"))
    return (
        inv.components_of("part")
        .join(cpus, F.col("model_fk") == F.col("model_pk"))
        .groupBy("cpu_model")
        .agg(F.countDistinct("device_fk").alias("devices"), F.count(F.lit(1)).alias("parts"))
    )


def software_census(inv: Inventory) -> DataFrame:
    """Installations and devices per (software title, version)."""
    return inv.components_of("software").groupBy("name", "version").agg(
        F.count(F.lit(1)).alias("installs"), F.countDistinct("device_fk").alias("devices")
    )


def _titles(inv: Inventory) -> DataFrame:
    return inv.components_of("software").filter(F.col("name").isNotNull())


def top_software_titles(inv: Inventory, k: int = 20) -> DataFrame:
    """The k titles on the most devices, ties by title; ranks 1..k without sharing.

    ``orderBy(...).limit(k)`` plans a top-k per partition followed by a merge of
    k rows per partition, so no task ever holds all titles.
    """
    per_title = (
        _titles(inv)
        .groupBy(F.col("name").alias("title"))
        .agg(F.countDistinct("device_fk").alias("devices"))
    )
    top = per_title.orderBy(F.col("devices").desc(), F.col("title").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(
            Window.orderBy(F.col("devices").desc(), F.col("title").asc())
        ).cast("long"),
    )
    return ranked.select("rank", "title", "devices")


def service_census(inv: Inventory) -> DataFrame:
    """Instances and devices per discovered service name."""
    return (
        inv.components_of("service")
        .filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("instances"), F.countDistinct("device_fk").alias("devices"))
    )


def network_share_census(inv: Inventory) -> DataFrame:
    """Shares and devices per share name; hidden administrative shares end with '$'."""
    return (
        inv.components_of("share")
        .filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("shares"), F.countDistinct("device_fk").alias("devices"))
        .withColumn("hidden", F.col("name").endswith("$"))
    )


def software_pairs(inv: Inventory, min_support: float = 0.01) -> DataFrame:
    """Pairs of titles installed together on at least ``min_support`` of devices with software.

    A-priori pruning: a pair can only be frequent when both titles are, so
    device title sets are first cut down to frequent titles and only those
    are paired (a self-join on device with title_a < title_b).
    """
    holdings = (
        _titles(inv)
        .filter(F.col("device_fk").isNotNull())
        .select("device_fk", F.col("name").alias("title"))
        .distinct()
    )
    holdings = materialize(holdings, "title-holdings")
    n_devices = holdings.select("device_fk").distinct().count()
    threshold = max(1, math.ceil(min_support * n_devices - 1e-9)) if n_devices else 1
    title_devices = holdings.groupBy("title").agg(F.count(F.lit(1)).alias("holders"))
    frequent = title_devices.filter(F.col("holders") >= threshold)
    kept = holdings.join(frequent.select("title"), "title", "left_semi")
    a = kept.select("device_fk", F.col("title").alias("title_a"))
    b = kept.select("device_fk", F.col("title").alias("title_b"))
    pairs = (
        a.join(b, "device_fk")
        .filter(F.col("title_a") < F.col("title_b"))
        .groupBy("title_a", "title_b")
        .agg(F.count(F.lit(1)).alias("devices"))
        .filter(F.col("devices") >= threshold)
    )
    ha = frequent.select(F.col("title").alias("title_a"), F.col("holders").alias("_ha"))
    hb = frequent.select(F.col("title").alias("title_b"), F.col("holders").alias("_hb"))
    return (
        pairs.join(ha, "title_a")
        .join(hb, "title_b")
        .select(
            "title_a", "title_b", "devices",
            (F.col("devices") / F.lit(float(max(n_devices, 1)))).alias("support"),
            (F.col("devices") / F.col("_ha")).alias("conf_a_b"),
            (F.col("devices") / F.col("_hb")).alias("conf_b_a"),
        )
    )


def approx_software_reach(inv: Inventory) -> DataFrame:
    """Per title: exact installs and an estimate of distinct devices (exact for small titles)."""
    titles = _titles(inv)
    installs = titles.groupBy("name").agg(F.count(F.lit(1)).alias("installs"))
    reach = distinct_per_key(titles, ["name"], F.col("device_fk"))
    return installs.join(reach, "name").select(
        "name", "installs", F.col("distinct_count").alias("devices")
    )
