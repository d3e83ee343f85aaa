"""What was discovered on each device: counts, share lists and mount sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.functions import REMOTE_FS, sorted_distinct_list, sorted_list
from assetlens.functions.columns import UNC_PREFIX
from assetlens.sources.inventory import Inventory

# Component kinds counted per device and the output column of each.
COMPONENT_COUNTS = (
    ("software", "software"),
    ("service", "services"),
    ("appcomp", "app_components"),
    ("part", "parts"),
)


def is_local_disk(fstype: Column, filesystem: Column) -> Column:
    """A mount is a local disk unless its type is a network filesystem or its source a UNC path.

    A NULL type or NULL filesystem makes the test NULL, so such mounts are not counted.
    """
    return (~F.lower(fstype).isin(*REMOTE_FS)) & (~filesystem.startswith(UNC_PREFIX))


COUNT_COLUMNS = ("software", "services", "app_components", "local_disks", "mounts", "ip_addresses", "parts")


def child_counts(inv: Inventory) -> DataFrame:
    """(device_fk, one count per feed) for devices with at least one child row.

    All child feeds are tagged and stacked, then counted in one aggregation by
    device, so the devices table is joined once instead of once per feed. Rows
    without a device can never join and are dropped before the shuffle.
    """
    comp = inv.components.filter(F.col("device_fk").isNotNull())
    kinds = [k for k, _ in COMPONENT_COUNTS]
    tagged = [
        comp.filter(F.col("kind").isin(*kinds)).select(
            "device_fk", F.col("kind").alias("tag"), F.lit(False).alias("local")
        ),
        inv.mounts_with("device_fk", "fstype_name", "filesystem").filter(F.col("device_fk").isNotNull()).select(
            "device_fk",
            F.lit("mount").alias("tag"),
            F.coalesce(is_local_disk(F.col("fstype_name"), F.col("filesystem")), F.lit(False)).alias(
                "local"
            ),
        ),
        inv.ip_addresses.filter(F.col("device_fk").isNotNull()).select(
            "device_fk", F.lit("ip").alias("tag"), F.lit(False).alias("local")
        ),
    ]
    stacked = tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
    tag = F.col("tag")
    return stacked.groupBy("device_fk").agg(
        *[F.count_if(tag == kind).alias(col) for kind, col in COMPONENT_COUNTS],
        F.count_if((tag == "mount") & F.col("local")).alias("local_disks"),
        F.count_if(tag == "mount").alias("mounts"),
        F.count_if(tag == "ip").alias("ip_addresses"),
    )


def zero_filled(df: DataFrame) -> DataFrame:
    """Replace missing counts (devices without children) by 0."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in COUNT_COLUMNS})


def discovery_counts(inv: Inventory) -> DataFrame:
    """Per device: software, services, app components, local disks, mounts, IPs and parts; 0 when none."""
    joined = inv.devices.select("device_pk").join(
        child_counts(inv), F.col("device_pk") == F.col("device_fk"), "left"
    )
    return zero_filled(joined).select("device_pk", *COUNT_COLUMNS)


def local_disk_count(inv: Inventory) -> DataFrame:
    """Per device, mounts that are neither network filesystems nor UNC shares; 0 when none."""
    local = (
        inv.mounts_with("device_fk", "fstype_name", "filesystem").filter(
            F.col("device_fk").isNotNull()
            & F.coalesce(is_local_disk(F.col("fstype_name"), F.col("filesystem")), F.lit(False))
        )
        .groupBy("device_fk")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        inv.devices.select("device_pk")
        .join(local, F.col("device_pk") == F.col("device_fk"), "left")
        .select("device_pk", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def network_shares(inv: Inventory) -> DataFrame:
    """Per device with shares: share names sorted and joined with ' | ', repeats kept."""
    return (
        inv.components_of("share")
        .filter(F.col("device_fk").isNotNull())
        .groupBy("device_fk")
        .agg(sorted_list(F.col("name")).alias("network_shares"))
    )


def mount_points(inv: Inventory) -> DataFrame:
    """Per device with mounts: its distinct filesystem sources, sorted and joined with ' | '."""
    return (
        inv.mounts_with("device_fk", "filesystem").filter(F.col("device_fk").isNotNull())
        .groupBy("device_fk")
        .agg(sorted_distinct_list(F.col("filesystem")).alias("mount_points"))
    )
