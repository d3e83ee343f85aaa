"""Purchases and cloud instances: spend, per-device totals, unlinked lines, mismatches, providers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.functions import stripped
from assetlens.sources.inventory import Inventory

_SUM_DECIMAL = "decimal(28,2)"


def cost_center_key(cc_code):
    """Cost centre compared without case and surrounding white space."""
    return F.upper(stripped(cc_code))


def purchase_spend_by_cost_center(inv: Inventory) -> DataFrame:
    """Per cost centre: orders, lines, linked devices, line and header costs, each counted once.

    Line counts and costs are computed per order from its own line array
    (no shuffle), then rolled up by cost centre; devices need one distinct.
    """
    orders = inv.purchase_orders.select(
        "purchase_pk",
        cost_center_key(F.col("cc_code")).alias("cost_center"),
        F.col("cost").alias("header"),
        F.coalesce(F.size("line_items"), F.lit(0)).alias("n_lines"),
        F.aggregate(
            F.col("line_items"),
            F.lit(None).cast(_SUM_DECIMAL),
            lambda acc, x: F.when(x["cost"].isNull(), acc).otherwise(
                F.coalesce(acc, F.lit(0).cast(_SUM_DECIMAL)) + x["cost"]
            ).cast(_SUM_DECIMAL),
        ).alias("line_sum"),
    )
    per_cc = orders.groupBy("cost_center").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(F.col("n_lines") > 0, F.col("n_lines")).otherwise(0)).cast("long").alias("lines"),
        F.sum("line_sum").cast(_SUM_DECIMAL).alias("line_cost"),
        F.sum("header").cast(_SUM_DECIMAL).alias("header_cost"),
    )
    devices = (
        inv.line_item_devices.filter(F.col("device_fk").isNotNull())
        .join(orders.select("purchase_pk", "cost_center"), "purchase_pk")
        .select("cost_center", "device_fk")
        .distinct()
        .groupBy("cost_center")
        .agg(F.count(F.lit(1)).alias("devices"))
    )
    return per_cc.join(devices, per_cc["cost_center"].eqNullSafe(devices["cost_center"]), "left").select(
        per_cc["cost_center"], "orders", "lines", "line_cost", "header_cost",
        F.coalesce(F.col("devices"), F.lit(0)).cast("long").alias("devices"),
    )


def device_purchase_totals(inv: Inventory) -> DataFrame:
    """Per device key named by purchase lines: lines, orders, line cost and order date range."""
    lines = inv.line_items.select("purchaselineitem_pk", "purchase_pk", "po_date", "line_cost", "device_fks")
    per_link = lines.select(
        "purchaselineitem_pk", "purchase_pk", "po_date", "line_cost",
        F.explode(F.array_distinct("device_fks")).alias("device_fk"),
    ).filter(F.col("device_fk").isNotNull())
    known = inv.devices.select(F.col("device_pk").alias("device_fk"), F.lit(True).alias("_known"))
    return (
        per_link.groupBy("device_fk")
        .agg(
            F.countDistinct("purchaselineitem_pk").alias("lines"),
            F.countDistinct("purchase_pk").alias("orders"),
            F.sum("line_cost").cast(_SUM_DECIMAL).alias("line_cost"),
            F.min("po_date").alias("first_po_date"),
            F.max("po_date").alias("last_po_date"),
        )
        .join(known, "device_fk", "left")
        .select(
            "device_fk", "lines", "orders", "line_cost", "first_po_date", "last_po_date",
            F.coalesce(F.col("_known"), F.lit(False)).alias("known_device"),
        )
    )


def unlinked_purchase_lines(inv: Inventory) -> DataFrame:
    """Purchase lines that name no device, or only keys that are no device."""
    lines = inv.line_items.select("purchaselineitem_pk", "purchase_pk", "order_no", F.col("line_cost").alias("cost"), "device_fks")
    empty = lines.filter(F.coalesce(F.size("device_fks"), F.lit(0)) <= 0).select(
        "purchaselineitem_pk", "purchase_pk", "order_no", "cost", F.lit("no_devices").alias("reason")
    )
    known = inv.devices.select(F.col("device_pk").alias("k"), F.lit(True).alias("_known"))
    any_known = (
        lines.filter(F.size("device_fks") > 0)
        .select("purchaselineitem_pk", F.explode("device_fks").alias("k"))
        .join(known, "k", "left")
        .groupBy("purchaselineitem_pk")
        .agg(F.max(F.coalesce("_known", F.lit(False))).alias("_any"))
        .filter(~F.col("_any"))
    )
    unknown = lines.join(any_known, "purchaselineitem_pk").select(
        "purchaselineitem_pk", "purchase_pk", "order_no", "cost", F.lit("unknown_devices").alias("reason")
    )
    return empty.unionByName(unknown)


def purchase_cost_mismatch(inv: Inventory) -> DataFrame:
    """Orders with a missing header cost, a missing line cost, or a header unequal to the line sum.

    Evaluated per order row over its own line array with higher-order
    functions: no explode and no shuffle.
    """
    line_total = F.aggregate(
        F.coalesce(F.col("line_items"), F.array()),
        F.lit(0).cast(_SUM_DECIMAL),
        lambda acc, x: (acc + F.coalesce(x["cost"], F.lit(0))).cast(_SUM_DECIMAL),
    )
    some_null = F.coalesce(F.exists("line_items", lambda x: x["cost"].isNull()), F.lit(False))
    o = inv.purchase_orders.select("purchase_pk", "order_no", "cost", line_total.alias("line_total"), some_null.alias("_null_line"))
    return o.filter(
        F.col("cost").isNull() | F.col("_null_line") | (F.col("cost") != F.col("line_total"))
    ).select(
        "purchase_pk", "order_no", "cost", "line_total",
        (F.col("cost") - F.col("line_total")).cast("decimal(29,2)").alias("difference"),
    )


def cloud_provider_summary(inv: Inventory) -> DataFrame:
    """Per (provider, normalised status): instances and devices."""
    vendors = inv.vendors.select(F.col("vendor_pk").alias("_v"), F.col("name").alias("provider"))
    per = inv.cloud_instances.groupBy("vendor_fk", F.lower(stripped(F.col("status"))).alias("status_key")).agg(
        F.count(F.lit(1)).alias("instances"), F.countDistinct("device_fk").alias("devices")
    )
    return per.join(vendors, F.col("vendor_fk") == F.col("_v"), "left").select(
        "vendor_fk", "status_key", "provider", "instances", "devices"
    )


def cloud_instances_without_device(inv: Inventory) -> DataFrame:
    """Cloud instances with no device key, or a key that is no device."""
    ci = inv.cloud_instances.select("cloudinstance_pk", "instance_id", "vendor_fk", "status", "device_fk")
    no_device = ci.filter(F.col("device_fk").isNull()).withColumn("reason", F.lit("no_device"))
    unknown = (
        ci.filter(F.col("device_fk").isNotNull())
        .join(inv.devices.select(F.col("device_pk").alias("device_fk")), "device_fk", "left_anti")
        .select(*ci.columns)
        .withColumn("reason", F.lit("unknown_device"))
    )
    return no_device.unionByName(unknown)


def building_chargeback(inv: Inventory) -> DataFrame:
    """What purchase lines cost, charged to the buildings of the devices they paid for.

    A line is split into whole cents over its devices, smallest keys first for
    the cents left over, so all rows together cost exactly what the lines do.
    Shares without a known building, and lines without devices, go to the row
    without a building.
    """
    devices = F.array_sort(F.array_distinct(F.filter("device_fks", lambda d: d.isNotNull())))
    lines = inv.line_items.filter("line_cost is not null").select(
        (F.col("line_cost") * 100).cast("long").alias("cents"), F.coalesce(devices, F.array().cast("array<bigint>")).alias("devices")
    )
    payers = F.when(F.size("devices") > 0, F.col("devices")).otherwise(F.array(F.lit(None).cast("long")))
    shares = lines.select("cents", F.size(payers).alias("n"), F.posexplode(payers).alias("place", "device_fk"))
    left_over = F.expr("pmod(cents, n)")
    share = F.expr("(cents - pmod(cents, n)) div n") + (F.col("place") < left_over).cast("long")
    charged = shares.groupBy("device_fk").agg(F.sum(share.cast("decimal(20,0)")).alias("cents"))
    homes = inv.devices.join(
        inv.locations_of("building").select("location_pk", F.col("name").alias("building_name")), F.col("calculated_building_fk") == F.col("location_pk")
    ).select(F.col("device_pk").alias("device_fk"), F.col("location_pk").alias("building_pk"), "building_name")
    return charged.join(homes, "device_fk", "left").groupBy("building_pk", "building_name").agg(
        F.count("device_fk").alias("devices"), (F.sum("cents").cast("decimal(28,0)") * F.lit(Decimal("0.01"))).cast("decimal(28,2)").alias("cost")
    )
