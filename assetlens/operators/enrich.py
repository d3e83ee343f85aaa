"""Per-device enrichment: compute, OS, lifecycle, hardware, location, cloud, purchases, CPUs.

Lookups are left joins on the device's own keys; each lookup table is first
filtered to its role (for example locations of kind 'room') and renamed, so a
key that points at a row of another kind finds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.sources.inventory import Inventory

CPU_TYPE_ID = 1


def total_cores(total_cpus: Column, core_per_cpu: Column) -> Column:
    """Sockets times cores per socket; sockets alone when cores per socket is unknown."""
    return F.when(core_per_cpu.isNull(), total_cpus).otherwise(total_cpus * core_per_cpu)


def hyperthreaded(threads_per_core: Column) -> Column:
    """'YES' for two or more threads per core, else 'NO' (unknown included)."""
    return F.when(threads_per_core >= 2, F.lit("YES")).otherwise(F.lit("NO"))


def ram_mb(ram: Column, unit: Column) -> Column:
    """RAM in MB: multiplied by 1024 only when the unit is exactly 'GB'."""
    return F.when(unit == "GB", ram * 1024).otherwise(ram)


def os_display_name(os_name: Column, os_version: Column) -> Column:
    """'name - version'; just the name when the version is empty or unknown."""
    return (
        F.when(os_version == "", os_name)
        .when(os_version.isNotNull(), F.concat(os_name, F.lit(" - "), os_version))
        .otherwise(os_name)
    )


def with_compute(d: DataFrame) -> DataFrame:
    """Add total_cores, hyperthreaded and ram_mb to a frame of device rows."""
    return d.withColumns({
        "total_cores": total_cores(F.col("total_cpus"), F.col("core_per_cpu")).cast("long"),
        "hyperthreaded": hyperthreaded(F.col("threads_per_core")),
        "ram_mb": ram_mb(F.col("ram"), F.col("ram_size_type")).cast("double"),
    })


def compute_profile(inv: Inventory) -> DataFrame:
    """Per device: total cores, hyperthreading flag and RAM in MB."""
    return with_compute(inv.devices).select("device_pk", "total_cores", "hyperthreaded", "ram_mb")


def _vendor_names(inv: Inventory, alias: str) -> DataFrame:
    return inv.vendors.select(F.col("vendor_pk").alias(f"_{alias}_vpk"), F.col("name").alias(alias))


def with_os(d: DataFrame, inv: Inventory) -> DataFrame:
    """Add os_vendor, os_category and os_display_name to device rows (lookups on os_fk)."""
    oses = inv.operating_systems.select(
        F.col("os_pk").alias("_os_pk"), F.col("vendor_fk").alias("_os_vendor_fk"),
        F.col("category_name").alias("os_category"),
    )
    return (
        d.join(oses, F.col("os_fk") == F.col("_os_pk"), "left")
        .join(_vendor_names(inv, "os_vendor"), F.col("_os_vendor_fk") == F.col("_os_vendor_vpk"), "left")
        .withColumn("os_display_name", os_display_name(F.col("os_name"), F.col("os_version")))
        .drop("_os_pk", "_os_vendor_fk", "_os_vendor_vpk")
    )


def os_profile(inv: Inventory) -> DataFrame:
    """Per device: OS vendor, category and display name."""
    d = inv.devices.select("device_pk", "os_fk", "os_name", "os_version")
    return with_os(d, inv).select("device_pk", "os_vendor", "os_category", "os_display_name")


def with_lifecycle(d: DataFrame, inv: Inventory, once: bool = False) -> DataFrame:
    """Add eol and eos: one row per matching lifecycle entry (same OS, exact version), else NULLs.

    With ``once``, entries with equal dates give one row.
    """
    life = inv.lifecycle.select(
        F.col("os_pk").alias("_os_pk"), F.col("version").alias("_version"), "eol", "eos"
    )
    life = life.distinct() if once else life
    return d.join(
        life, (F.col("os_fk") == F.col("_os_pk")) & (F.col("os_version") == F.col("_version")), "left"
    ).drop("_os_pk", "_version")


def os_lifecycle(inv: Inventory) -> DataFrame:
    """Per device and matching lifecycle entry (same OS, exact version): eol and eos."""
    d = inv.devices.select("device_pk", "os_fk", "os_version")
    return with_lifecycle(d, inv).select("device_pk", "eol", "eos")


def with_hardware(d: DataFrame, inv: Inventory) -> DataFrame:
    """Add manufacturer, hardware_model and size_ru (lookups on hardware_fk)."""
    hw = inv.models_of("hardware").select(
        F.col("model_pk").alias("_hw_pk"), F.col("name").alias("hardware_model"),
        "size_ru", F.col("vendor_fk").alias("_hw_vendor_fk"),
    )
    return (
        d.join(hw, F.col("hardware_fk") == F.col("_hw_pk"), "left")
        .join(_vendor_names(inv, "manufacturer"), F.col("_hw_vendor_fk") == F.col("_manufacturer_vpk"), "left")
        .drop("_hw_pk", "_hw_vendor_fk", "_manufacturer_vpk")
    )


def hardware_profile(inv: Inventory) -> DataFrame:
    """Per device: hardware model, rack-unit height and manufacturer."""
    d = inv.devices.select("device_pk", "hardware_fk")
    return with_hardware(d, inv).select("device_pk", "manufacturer", "hardware_model", "size_ru")


def with_location(d: DataFrame, inv: Inventory) -> DataFrame:
    """Add storage_room, building_name, room_name, row_name and rack_name from the device's own keys."""

    def role(kind: str, prefix: str, cols: dict[str, str]) -> DataFrame:
        return inv.locations_of(kind).select(
            F.col("location_pk").alias(f"_{prefix}_pk"), *[F.col(s).alias(t) for s, t in cols.items()]
        )

    return (
        d.join(role("room", "sr", {"name": "storage_room"}), F.col("storage_room_fk") == F.col("_sr_pk"), "left")
        .join(role("building", "b", {"name": "building_name"}), F.col("calculated_building_fk") == F.col("_b_pk"), "left")
        .join(role("room", "r", {"name": "room_name"}), F.col("calculated_room_fk") == F.col("_r_pk"), "left")
        .join(
            role("rack", "k", {"name": "rack_name", "row_name": "row_name"}),
            F.col("calculated_rack_fk") == F.col("_k_pk"),
            "left",
        )
        .drop("_sr_pk", "_b_pk", "_r_pk", "_k_pk")
    )


def device_location(inv: Inventory) -> DataFrame:
    """Per device: storage room, building, room, row and rack names from its own keys."""
    d = inv.devices.select(
        "device_pk", "storage_room_fk", "calculated_building_fk", "calculated_room_fk", "calculated_rack_fk"
    )
    return with_location(d, inv).select(
        "device_pk", "storage_room", "building_name", "room_name", "row_name", "rack_name"
    )


CLOUD_COLUMNS = (
    "cloudinstance_pk", "vendor_fk", "account", "cloud_service_provider", "service_name",
    "instance_id", "instance_name", "instance_type", "status", "location", "notes",
)


def with_cloud(d: DataFrame, inv: Inventory, only: Sequence[str] | None = None) -> DataFrame:
    """Add the cloud columns: one row per instance of the device, one NULL row without.

    With ``only`` some columns, instances that agree in them give one row.
    """
    inst = inv.cloud_instances.withColumnRenamed("device_fk", "_ci_device_fk").join(
        _vendor_names(inv, "cloud_service_provider"),
        F.col("vendor_fk") == F.col("_cloud_service_provider_vpk"),
        "left",
    ).select("_ci_device_fk", *(only or CLOUD_COLUMNS))
    inst = inst.distinct() if only else inst
    return d.join(inst, F.col("device_pk") == F.col("_ci_device_fk"), "left").drop("_ci_device_fk")


def device_cloud_instances(inv: Inventory) -> DataFrame:
    """Per device and cloud instance (one NULL row without): provider and instance details."""
    return with_cloud(inv.devices.select("device_pk"), inv).select("device_pk", *CLOUD_COLUMNS)


PURCHASE_COLUMNS = (
    "purchase_pk", "purchaselineitem_pk", "po_date", "po_cost", "line_item_cost", "order_no",
    "cost_center", "cost_center_description",
)


def with_purchases(d: DataFrame, inv: Inventory, only: Sequence[str] | None = None) -> DataFrame:
    """Add the purchase columns: one row per link of a purchase line to the device, one NULL row without.

    With ``only`` some columns, links that agree in them give one row.
    """
    lines = inv.line_items.select(
        "purchaselineitem_pk", "purchase_pk", "po_date", "po_cost",
        F.col("line_cost").alias("line_item_cost"), "order_no",
        F.col("cc_code").alias("cost_center"), F.col("cc_description").alias("cost_center_description"),
        F.explode("device_fks").alias("_link_device_fk"),
    )
    lines = lines.select("_link_device_fk", *only).distinct() if only else lines
    return d.join(lines, F.col("device_pk") == F.col("_link_device_fk"), "left").drop("_link_device_fk")


def device_purchases(inv: Inventory) -> DataFrame:
    """Per device and linked purchase line (one NULL row without): order and line details."""
    return with_purchases(inv.devices.select("device_pk"), inv).select("device_pk", *PURCHASE_COLUMNS)


def cpu_parts(inv: Inventory) -> DataFrame:
    """Per device: distinct CPU model names and their vendors, each joined with ','.

    Only devices with at least one named model and one named vendor appear.
    Both lists come from one aggregation (two collect_set, one shuffle).
    """
    cpu_models = inv.models_of("part").filter(F.col("type_id") == CPU_TYPE_ID).select(
        F.col("model_pk"), F.col("name").alias("model_name"), F.col("vendor_fk").alias("_m_vendor_fk")
    )
    vendors = inv.vendors.select(F.col("vendor_pk").alias("_vpk"), F.col("name").alias("vendor_name"))
    parts = (
        inv.components_of("part")
        .filter(F.col("device_fk").isNotNull())
        .select("device_fk", "model_fk")
        .join(cpu_models, F.col("model_fk") == F.col("model_pk"), "inner")
        .join(vendors, F.col("_m_vendor_fk") == F.col("_vpk"), "left")
    )
    agg = parts.groupBy("device_fk").agg(
        F.array_sort(F.collect_set("model_name")).alias("_models"),
        F.array_sort(F.collect_set("vendor_name")).alias("_vendors"),
    )
    return agg.filter((F.size("_models") > 0) & (F.size("_vendors") > 0)).select(
        "device_fk",
        F.array_join("_models", ",").alias("cpu_model"),
        F.array_join("_vendors", ",").alias("cpu_manufacturer"),
    )
