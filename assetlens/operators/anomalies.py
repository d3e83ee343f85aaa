"""Mount anomalies: mounts whose size, free space or type is unusual for their device and family.

Mounts reach devices through the resource bridge; the family is Windows when
the mount point equals its label, else non-Windows. Per (device, family) a
robust centre and spread of log capacity (approximate median and median
absolute deviation, bounded sketches merged across partitions) flag mounts
far from their siblings. Free space is checked against capacity, and a
filesystem type is unusual when it is rare within its family fleet-wide.
When most siblings share one size the median deviation is 0, and the mean
absolute deviation (scaled to match) takes its place. A device holding a
tenth of all mounts is one group of sketches, not a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.operators.storage import bridged_mounts
from assetlens.sources.inventory import Inventory

ROBUST_Z = 3.5  # modified z-score beyond which a capacity is an outlier
MAD_SCALE = 0.6745  # makes the median absolute deviation comparable to a standard deviation
MEAN_AD_SCALE = 1.253314  # the same for the mean absolute deviation, used when the median one is 0
NEARLY_FULL = 0.02  # free share under which a mount is nearly full
RARE_TYPE = 0.001  # share of a family's mounts under which a type is rare
MIN_SIBLINGS = 5  # a smaller device family is compared with the whole fleet's mounts of its family and type


def mount_anomalies(inv: Inventory) -> DataFrame:
    """One row per bridged mount with at least one anomaly, listing the reasons."""
    m = (
        bridged_mounts(inv)
        .filter(F.col("device_fk").isNotNull())
        .filter(F.col("mountpoint").isNotNull() | F.col("label").isNull())  # of neither family
        .withColumn("family", F.when(F.col("mountpoint") == F.col("label"), "WIN").otherwise("NIX"))
        .withColumn("fstype", F.lower("fstype_name"))
        .withColumn("log_cap", F.log1p(F.greatest(F.col("capacity"), F.lit(0)).cast("double")))
    )
    centre = m.groupBy("device_fk", "family").agg(
        F.percentile_approx("log_cap", 0.5, 1000).alias("median_log_cap"),
        F.count("log_cap").alias("siblings"),
    )
    with_centre = m.join(centre, ["device_fk", "family"])
    spread = (
        with_centre.withColumn("dev", F.abs(F.col("log_cap") - F.col("median_log_cap")))
        .groupBy("device_fk", "family")
        .agg(F.percentile_approx("dev", 0.5, 1000).alias("mad"), F.avg("dev").alias("mean_ad"))
    )
    kind = ["family", "fstype"]
    usual = m.groupBy(*kind).agg(F.percentile_approx("log_cap", 0.5, 1000).alias("fleet_median"))
    usual = usual.withColumn("fstype", F.coalesce("fstype", F.lit("")))
    by_type = m.withColumn("fstype", F.coalesce("fstype", F.lit(""))).join(usual, kind)
    fleet = by_type.groupBy(*kind, "fleet_median").agg(
        F.percentile_approx(F.abs(F.col("log_cap") - F.col("fleet_median")), 0.5, 1000).alias("fleet_mad"),
        F.avg(F.abs(F.col("log_cap") - F.col("fleet_median"))).alias("fleet_mean_ad"),
    ).withColumnRenamed("fstype", "fleet_type").withColumnRenamed("family", "fleet_family")
    types = m.groupBy("family", "fstype").agg(F.count(F.lit(1)).alias("n_type"))
    family_size = m.groupBy("family").agg(F.count(F.lit(1)).alias("n_family"))
    share = types.join(family_size, "family").select(
        "family", "fstype", (F.col("n_type") / F.col("n_family")).alias("type_share")
    )
    scored = (
        with_centre.join(spread, ["device_fk", "family"])
        .join(share, ["family", "fstype"], "left")
        .join(fleet, (F.col("family") == F.col("fleet_family")) & (F.coalesce("fstype", F.lit("")) == F.col("fleet_type")), "left")
        .withColumns({
            name: F.when(F.col("siblings") < MIN_SIBLINGS, F.col(other)).otherwise(F.col(name))
            for name, other in (("median_log_cap", "fleet_median"), ("mad", "fleet_mad"), ("mean_ad", "fleet_mean_ad"))
        })
        .withColumn(
            "capacity_z",
            F.when(F.col("mad") > 0, MAD_SCALE * (F.col("log_cap") - F.col("median_log_cap")) / F.col("mad"))
            .when(
                F.col("mean_ad") > 0,
                (F.col("log_cap") - F.col("median_log_cap")) / (MEAN_AD_SCALE * F.col("mean_ad")),
            ),
        )
    )
    reasons = F.array_compact(F.array(
        F.when(F.abs(F.col("capacity_z")) > ROBUST_Z, F.lit("capacity_outlier")),
        F.when(F.col("free_capacity") > F.col("capacity"), F.lit("free_exceeds_capacity")),
        F.when(F.col("free_capacity") < 0, F.lit("negative_free")),
        F.when(
            (F.col("capacity") > 0) & (F.col("free_capacity") >= 0)
            & (F.col("free_capacity") < F.col("capacity") * NEARLY_FULL),
            F.lit("nearly_full"),
        ),
        F.when(F.col("type_share") < RARE_TYPE, F.lit("rare_type")),
    ))
    return scored.select(
        "mountpoint_pk", "device_fk", "family", "mountpoint", "fstype_name", "capacity", "free_capacity",
        F.round("capacity_z", 3).alias("capacity_z"), reasons.alias("reasons"),
    ).filter(F.size("reasons") > 0)
