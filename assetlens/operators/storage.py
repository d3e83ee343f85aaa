"""Storage per device: Windows and non-Windows mounts, their GB totals and rollups.

Mounts reach devices through the resource bridge. The OS family comes from
the mount itself: a Windows mount has mountpoint = label; anything else with
a NULL or different label is non-Windows. Figures are whole GB, truncated per
mount before summing.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.functions import LOCAL_FS, REMOTE_FS, mb_to_gb
from assetlens.functions.columns import UNC_PREFIX
from assetlens.sources.inventory import Inventory

MOUNT_COLUMNS = (
    "mountpoint_pk", "device_fk", "mountpoint", "label", "filesystem", "fstype_name",
    "capacity", "free_capacity",
)
STORAGE_COLUMNS = ("device_fk", "local_gb", "local_free_gb", "remote_gb", "remote_free_gb", "mp_type")


def bridged_mounts(inv: Inventory) -> DataFrame:
    """Current mounts paired with every distinct mount bridge row; device_fk from the bridge."""
    mounts = inv.mounts.drop("device_fk", "last_edited")
    return mounts.join(inv.mount_bridge, "mountpoint_pk", "inner")


def windows_mounts(inv: Inventory) -> DataFrame:
    """Bridged mounts whose mount point equals its label (both non-NULL)."""
    return bridged_mounts(inv).filter(F.col("mountpoint") == F.col("label")).select(*MOUNT_COLUMNS)


def unix_mounts(inv: Inventory) -> DataFrame:
    """Bridged non-Windows mounts, one per distinct (device, type, capacity, free)."""
    kept = bridged_mounts(inv).filter(
        F.col("label").isNull() | (F.col("mountpoint") != F.col("label"))
    )
    return kept.select("device_fk", "fstype_name", "capacity", "free_capacity").distinct()


def gb_cut_per_mount(mb: Column) -> Column:
    """Sum of MB as GB, each mount cut to whole GB before adding."""
    return F.sum(mb_to_gb(mb))


def gb_rounded_once(mb: Column) -> Column:
    """Sum of MB as GB without loss, rounded to whole GB at the end, halves away from zero."""
    return F.round(F.sum(mb).cast("decimal(27,4)") * F.lit(Decimal("0.0009765625")))  # 1 / 1024, exactly


def _family_totals(rows: DataFrame, local: Column, remote: Column, mp_type: str, in_gb: Callable[[Column], Column]) -> DataFrame:
    """Sums over local and remote rows; only devices with a local row."""
    cap, free = F.col("capacity"), F.col("free_capacity")

    def total(cond: Column, value: Column) -> Column:
        return F.coalesce(in_gb(F.when(cond, value)), F.lit(0)).cast("long")

    return (
        rows.filter(F.col("device_fk").isNotNull())
        .withColumn("_local", F.coalesce(local, F.lit(False)))
        .withColumn("_remote", F.coalesce(remote, F.lit(False)))
        .groupBy("device_fk")
        .agg(
            F.count_if("_local").alias("_n_local"),
            total(F.col("_local"), cap).alias("local_gb"),
            total(F.col("_local"), free).alias("local_free_gb"),
            total(F.col("_remote"), cap).alias("remote_gb"),
            total(F.col("_remote"), free).alias("remote_free_gb"),
        )
        .filter(F.col("_n_local") > 0)
        .select(*STORAGE_COLUMNS[:-1], F.lit(mp_type).alias("mp_type"))
    )


def windows_storage(inv: Inventory, in_gb: Callable[[Column], Column] = gb_cut_per_mount) -> DataFrame:
    """Windows totals: local drives ('X:' with NULL filesystem) and UNC shares with a type."""
    local = F.col("mountpoint").contains(":") & F.col("filesystem").isNull()
    remote = F.col("mountpoint").contains(UNC_PREFIX) & F.col("fstype_name").isNotNull()
    return _family_totals(windows_mounts(inv), local, remote, "WIN", in_gb)


def unix_storage(inv: Inventory, in_gb: Callable[[Column], Column] = gb_cut_per_mount) -> DataFrame:
    """Non-Windows totals: local filesystem types (or NULL type) and network filesystems."""
    fstype = F.lower(F.col("fstype_name"))
    local = fstype.isin(*LOCAL_FS) | F.col("fstype_name").isNull()
    remote = fstype.isin(*REMOTE_FS)
    return _family_totals(unix_mounts(inv), local, remote, "NIX", in_gb)


def device_storage(inv: Inventory, in_gb: Callable[[Column], Column] = gb_cut_per_mount) -> DataFrame:
    """Both families stacked, with used_gb = local_gb - local_free_gb."""
    return (
        windows_storage(inv, in_gb)
        .unionByName(unix_storage(inv, in_gb))
        .withColumn("used_gb", F.col("local_gb") - F.col("local_free_gb"))
    )


def device_storage_totals(inv: Inventory) -> DataFrame:
    """One row per device: both families summed, with the number of families."""
    return device_storage(inv).groupBy("device_fk").agg(
        F.count(F.lit(1)).alias("families"),
        *[
            F.sum(c).cast("long").alias(c)
            for c in ("local_gb", "local_free_gb", "used_gb", "remote_gb", "remote_free_gb")
        ],
    )


def _storage_of_known_devices(inv: Inventory) -> DataFrame:
    return device_storage(inv).join(
        inv.devices.select(F.col("device_pk").alias("device_fk")), "device_fk", "left_semi"
    )


def _rollup(storage: DataFrame, key_cols: list[str]) -> DataFrame:
    return storage.groupBy(*key_cols).agg(
        F.countDistinct("device_fk").alias("devices"),
        F.sum("local_gb").cast("long").alias("local_gb"),
        F.sum("local_free_gb").cast("long").alias("local_free_gb"),
        F.sum("used_gb").cast("long").alias("used_gb"),
    )


def storage_by_building(inv: Inventory) -> DataFrame:
    """Local, free and used GB per building; devices without a building form one group."""
    buildings = inv.locations_of("building").select(
        F.col("location_pk").alias("building_pk"), F.col("name").alias("building_name")
    )
    dev = inv.devices.select(
        F.col("device_pk").alias("device_fk"), F.col("calculated_building_fk").alias("_fk")
    ).join(buildings, F.col("_fk") == F.col("building_pk"), "left").select(
        "device_fk", "building_pk", "building_name"
    )
    storage = _storage_of_known_devices(inv).join(dev, "device_fk", "inner")
    return _rollup(storage, ["building_pk", "building_name"])


def storage_by_os_category(inv: Inventory) -> DataFrame:
    """Local, free and used GB per OS category; unknown categories form one NULL group."""
    oses = inv.operating_systems.select(F.col("os_pk"), F.col("category_name").alias("os_category"))
    dev = inv.devices.select(F.col("device_pk").alias("device_fk"), F.col("os_fk").alias("os_pk")).join(
        oses, "os_pk", "left"
    )
    return _rollup(
        _storage_of_known_devices(inv).join(dev.select("device_fk", "os_category"), "device_fk", "inner"),
        ["os_category"],
    )


def low_free_space_devices(inv: Inventory) -> DataFrame:
    """Storage families with local free space under 10% of local capacity."""
    return device_storage(inv).filter(
        (F.col("local_gb") > 0) & (F.col("local_free_gb") * 10 < F.col("local_gb"))
    ).select(
        "device_fk", "mp_type", "local_gb", "local_free_gb",
        (F.col("local_free_gb").cast("double") * 100 / F.col("local_gb")).alias("free_pct"),
    )


def is_remote_source(fstype: Column, filesystem: Column) -> Column:
    """A mount served over the network: network filesystem type or a UNC source path."""
    return filesystem.isNotNull() & (
        F.coalesce(F.lower(fstype).isin(*REMOTE_FS), F.lit(False)) | filesystem.startswith(UNC_PREFIX)
    )


def remote_share_consumers(inv: Inventory) -> DataFrame:
    """Per remote filesystem source: mounts, devices and total capacity in MB."""
    return (
        inv.mounts.filter(is_remote_source(F.col("fstype_name"), F.col("filesystem")))
        .groupBy("filesystem")
        .agg(
            F.count(F.lit(1)).alias("mounts"),
            F.countDistinct("device_fk").alias("devices"),
            F.sum("capacity").cast("long").alias("capacity_mb"),
        )
    )


def fstype_summary(inv: Inventory) -> DataFrame:
    """Per lower-cased filesystem type: mounts, devices, capacity and free MB."""
    return (
        inv.mounts.groupBy(F.lower("fstype_name").alias("fstype"))
        .agg(
            F.count(F.lit(1)).alias("mounts"),
            F.countDistinct("device_fk").alias("devices"),
            F.sum("capacity").cast("long").alias("capacity_mb"),
            F.sum("free_capacity").cast("long").alias("free_mb"),
        )
    )


def mount_capacity_percentiles(inv: Inventory, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of mount capacity per lower-cased filesystem type.

    ``percentile_approx`` keeps a bounded quantile sketch per group (relative
    rank error 1/accuracy), merged across partitions, so a huge type never
    needs all its capacities in one task.
    """
    return (
        inv.mounts.filter(F.col("capacity").isNotNull())
        .groupBy(F.lower("fstype_name").alias("fstype"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("capacity", [0.5, 0.9, 0.99], accuracy).alias("_p"),
        )
        .select(
            "fstype", "n",
            F.col("_p")[0].cast("long").alias("p50"),
            F.col("_p")[1].cast("long").alias("p90"),
            F.col("_p")[2].cast("long").alias("p99"),
        )
    )


def mount_rediscovery_stats(inv: Inventory) -> DataFrame:
    """Per device of the raw mount feed: observations, mounts, exact copies, re-discoveries.

    Two map-side-combined aggregations by (device, row) and (device, key, time)
    feed one final aggregation per device; no distinct count of whole rows has
    to be kept per device.
    """
    feed = inv.mountpoints.filter(F.col("device_fk").isNotNull())
    per_row = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_row_dev = per_row.groupBy("device_fk").agg(
        F.sum("copies").alias("observations"),
        (F.sum("copies") - F.count(F.lit(1))).alias("exact_copies"),
    )
    per_obs = feed.select("device_fk", "mountpoint_pk", "last_edited").distinct()
    per_obs_dev = per_obs.groupBy("device_fk").agg(
        F.count(F.lit(1)).alias("_obs"), F.countDistinct("mountpoint_pk").alias("mounts")
    )
    return per_row_dev.join(per_obs_dev, "device_fk").select(
        "device_fk",
        F.col("observations").cast("long"),
        F.col("mounts").cast("long"),
        F.col("exact_copies").cast("long"),
        (F.col("_obs") - F.col("mounts")).cast("long").alias("rediscoveries"),
    )


_MAX_TS_SECONDS = 253402300799  # 9999-12-31 23:59:59


def free_space_forecast(inv: Inventory) -> DataFrame:
    """Per mount seen at two or more times: least-squares trend of free MB and when it hits 0.

    Repeated rows at one time are averaged first. The slope is
    covar_pop(t, free) / var_pop(t), computed with Spark's numerically stable
    streaming moments, with t in days since the epoch.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    obs = (
        inv.mountpoints.filter(F.col("free_capacity").isNotNull() & F.col("last_edited").isNotNull())
        .groupBy("mountpoint_pk", "last_edited")
        .agg(F.avg("free_capacity").alias("free"))
        .withColumn("t_days", F.timestamp_diff("MICROSECOND", epoch, F.col("last_edited")) / 86_400_000_000)
    )
    fit = (
        obs.groupBy("mountpoint_pk")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            (F.covar_pop("t_days", "free") / F.var_pop("t_days")).alias("slope_mb_per_day"),
            F.max_by("free", "last_edited").alias("latest_free_mb"),
            F.max("last_edited").alias("_latest"),
        )
        .filter(F.col("observations") >= 2)
    )
    seconds_left = F.col("latest_free_mb") / (-F.col("slope_mb_per_day")) * 86400
    latest_s = F.timestamp_diff("SECOND", epoch, F.col("_latest"))
    full_s = F.floor(
        F.timestamp_diff("MICROSECOND", epoch, F.col("_latest")) / 1_000_000 + seconds_left
    )
    full_at = F.when(
        (F.col("slope_mb_per_day") < 0) & (full_s <= _MAX_TS_SECONDS) & latest_s.isNotNull(),
        F.timestamp_add("SECOND", F.when(full_s <= _MAX_TS_SECONDS, full_s).cast("long"), epoch),
    )
    return fit.select(
        "mountpoint_pk",
        F.col("observations").cast("long"),
        "slope_mb_per_day",
        F.col("latest_free_mb").cast("double"),
        full_at.alias("full_at"),
    )
